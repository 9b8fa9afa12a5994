"""Clean and mix a corpus: drop toxic documents, shared lines, near-duplicates and benchmark leaks, then weigh the sources.

``run(spark, tables_dir)`` applies every stage to ``documents`` and returns the mixed corpus. Each stage's rows are
written under ``spark.checkpoint.dir`` and read again by the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.decontamination import find_benchmark, is_contaminated
from fxspark.llm.jaccard_join import similar_groups
from fxspark.llm.line_dedup import dedup_lines
from fxspark.llm.mixing import mix_sources, tempered_weights
from fxspark.llm.toxicity import score_toxicity, toxicity_model
from fxspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to ``labels``, doesn't reject."""
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir), column="__toxicity")
    return scored.where("__toxicity < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each without the lines that others repeat."""
    cut = dedup_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; documents without an id stay, and equal rows count once."""
    grouped = similar_groups(docs).where("component_id is null or component_id = doc_id").select(docs.columns)
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return grouped
    return grouped.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(grouped.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of ``benchmark``."""
    found = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus with sources weighted by the square root of their size."""
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
