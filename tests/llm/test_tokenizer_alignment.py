import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxspark.llm import tokenizer_alignment
from fxspark.llm.tokenizer_alignment import align_tokenizers
from tests.llm.helpers import documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(ids, spelled):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(spelled(i)), i))
        at += len(spelled(i))
    return out


def expected(rows):
    """Every pair of tokens of every text compared, with the tokenizers' own libraries."""
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}

    def spelled_a(i):
        return bytes(byte[c] for c in a_model.id_to_token(i))

    def spelled_b(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for key, text in rows:
        a, b, links, groups = [], [], [], []
        if text:
            a, b = spans(a_model.encode(" " + text, add_special_tokens=False).ids, spelled_a), spans(b_model.encode(text), spelled_b)
            if any(b"".join(spell(i) for *_, i in side) != (" " + text).encode() for side, spell in ((a, spelled_a), (b, spelled_b))):
                a, b = [], []
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        start = 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
            start = end
        counts.update(links)
        found[key] = len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {k: (a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for k, (a, b, g, links, digest) in found.items()}, counts


def measured(found):
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found.collect()}


# All of these texts are made up for the test.
TEXTS = [None, "", " ", "word", "Two words", "Two words", "unbelievable antidisestablishment", "naïve café ☕ 漢字 🎉", "a▁b", "a\x00b\x07", "  spaced   out \n\n lines\t", "<|endoftext|> <s> </s> <0x41>", "don't 1234567 x=y;", "﻿mark"]


def test_matches_every_pair_of_tokens(spark):
    texts = TEXTS + ["Two words"] * 40 + [" ".join(prose(k, 50)) for k in range(5)]
    docs = documents(spark, texts).withColumn("n_a", F.lit("old")).withColumn("pairs", F.lit(1))
    found, pairs = align_tokenizers(docs, BYTES, PIECES)
    want, counts = expected(list(enumerate(texts)))
    assert measured(found) == want
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    assert "pairs" in found.columns


def test_parts_and_passes_change_nothing(spark, monkeypatch):
    texts = TEXTS + ["some words of a long text, " * 40]
    alignment = tokenizer_alignment.Alignment(*tokenizer_alignment._tokenizers(BYTES, PIECES), texts[-1]).row()
    monkeypatch.setattr(tokenizer_alignment, "PART", 50)
    assert tokenizer_alignment.Alignment(*tokenizer_alignment._tokenizers(BYTES, PIECES), texts[-1]).row() == alignment
    monkeypatch.setattr(tokenizer_alignment, "BROADCAST_PAIRS", 20)
    found, _ = align_tokenizers(documents(spark, texts), BYTES, PIECES)
    assert measured(found) == expected(list(enumerate(texts)))[0]


def test_empty_table(spark):
    found, pairs = align_tokenizers(documents(spark, ["x"]).where("doc_id < 0"), BYTES, PIECES)
    assert found.count() == pairs.count() == 0
