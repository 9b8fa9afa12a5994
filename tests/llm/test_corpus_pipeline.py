"""Each stage of the corpus pipeline does its part on what the one before kept."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from fxspark.llm.decontamination import find_benchmark, is_contaminated
from fxspark.llm.jaccard_join import similar_groups
from tests.llm.helpers import prose

LINE = "this made up licence line stands in many documents"


def test_stages_take_effect_and_keep_clean_documents(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    passage = spark.read.parquet(f"{source}/benchmark.parquet").where("length(text) > 200").first().text
    # Planted, made-up documents: clean ones with a shared line, one of them twice with an edit, and a benchmark passage.
    clean = [" ".join(prose(k, 120)) for k in range(5)]
    texts = {900 + k: f"{t}\n{LINE}" for k, t in enumerate(clean)} | {950: f"{clean[0]} more\n{LINE}", 960: passage}
    planted = spark.createDataFrame([(k, t, "en", "planted", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    tables = str(tmp_path)
    docs.unionByName(planted.withColumn("doc_id", F.col("doc_id") + 10**6)).write.parquet(f"{tables}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    kept, rows = {}, spark.read.parquet(f"{tables}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        before = rows
        stage(spark, before, tables).write.parquet(f"{tables}/stage{k}")
        rows = spark.read.parquet(f"{tables}/stage{k}")
        kept[name] = {r.doc_id - 10**6: r.text for r in rows.where("doc_id >= 1000000").collect()}
        assert set(before.columns) <= set(rows.columns) and 0 < rows.count()
        if name == "near duplicates":
            assert similar_groups(rows).where("component_id <> doc_id").isEmpty()
        if name == "decontamination":
            assert find_benchmark(rows, spark.read.parquet(f"{tables}/benchmark.parquet")).where(is_contaminated()).isEmpty()
    assert kept["toxicity"] == texts
    assert [k for k, t in kept["line dedup"].items() if LINE in t] == [950]
    assert kept["near duplicates"].keys() == texts.keys() - {950}
    assert kept["decontamination"] == dict(enumerate(clean, 900))
    assert kept["mixing"].keys() <= kept["decontamination"].keys()
