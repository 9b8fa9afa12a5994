import random

import numpy as np
import pytest

from fxspark.llm.suffix_array import repeated_windows, suffix_array
from fxspark.llm.suffix_dedup import _Arrived, remove_repeats
from tests.llm.helpers import SCHEMA, documents, edited, prose


def expected(rows, length=50):
    first, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            if first.setdefault(raw[p : p + length], i) < i:
                gone[p : p + length] = b"\1" * length
        out[i] = (bytes(b for b, g in zip(raw, gone, strict=True) if not g), len(raw), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run))
    return out


def test_suffix_array_is_sorted():
    draw = random.Random(1)
    for _ in range(1500):
        text = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(1, 40))]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


@pytest.mark.parametrize("sorted_bytes", [1 << 20, 300])
def test_matches_a_direct_search(spark, monkeypatch, sorted_bytes):
    monkeypatch.setattr("fxspark.llm.suffix_dedup.SORTED_BYTES", sorted_bytes)
    passage = " ".join(prose(9, 20))
    texts = [" ".join(edited(prose(k % 5, 60), 15, k)) for k in range(30)]
    texts += [f"{' '.join(prose(k, 9))} {passage} é {' '.join(prose(k + 1, 9))}" for k in range(100, 110)]
    texts += [None, "", "a" * 49, "a" * 50, "a" * 200, "ab" * 100, texts[0], texts[0], passage[:50], passage[1:52] + "é" * 40, "é" * 40]
    ids = [(k * 7) % len(texts) if len(texts) % 7 else k for k in range(len(texts))]
    found = remove_repeats(documents(spark, texts, ids)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, len(r.spans)) for r in found} == expected(list(zip(ids, texts, strict=True)))


def test_missing_and_shared_ids_and_empty_table(spark):
    text = " ".join(prose(1, 40))
    rows = remove_repeats(documents(spark, [text, text, text, text], [None, 4, 4, 5])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (4, 0), (4, 0), (5, len(text))]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_windows_match_a_direct_search():
    draw = random.Random(2)
    for _ in range(500):
        length, letters = draw.choice([1, 2, 3, 8, 50]), draw.choice([b"ab ", b"a", b" ", b"\0a ", b"ab\0\xff", b"abcdefgh   "])
        passages = [bytes(draw.choice(letters) for _ in range(draw.randrange(70))) for _ in range(4)]
        texts = [b"".join(draw.choice(passages) for _ in range(draw.randrange(4))) for _ in range(draw.randrange(6))]
        places, before = {}, 0
        for t in texts:
            for p in range(len(t) - length + 1):
                places.setdefault(t[p : p + length], []).append(before + p)
            before += len(t) + 1
        found = {}
        for start, group in zip(*(x.tolist() for x in repeated_windows([np.frombuffer(t, np.uint8) for t in texts], length)), strict=True):
            found.setdefault(group, []).append(start)
        assert sorted(map(sorted, found.values())) == sorted(p for p in places.values() if len(p) > 1)


def test_last_text_of_a_large_home_is_compared_with_what_was_kept(monkeypatch):
    monkeypatch.setattr("fxspark.llm.suffix_dedup.SORTED_BYTES", 300)
    passage = " ".join(prose(1, 60)).encode()[:200]
    arrived = _Arrived(50)
    pieces = [(1, 1, passage), (1, 2, " ".join(prose(2, 60)).encode()[:200]), (1, 3, b"x" * 60), (1, 4, passage[20:120]), (2, 5, b"y" * 60)]
    found = [span for home, id, piece in pieces for span in arrived.add(home, id, 0, 0, piece)]
    assert [*found, *arrived.covered()] == [(4, 0, 0, 100)]


def test_text_is_shuffled_once(spark):
    kept = remove_repeats(documents(spark, [" ".join(prose(k % 3, 60)) for k in range(9)], range(9)))
    kept.collect()
    assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
