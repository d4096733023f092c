"""Packing and nearest neighbours against plain versions, on made-up rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import neighbours, packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["It's a test, isn't it? ABC-123", None, "", "für <|endoftext|> x's.'ll 'tis", "don't stop " * 700, "é a…b", "same", "same"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = packing.pack(packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string, piece int"), tokenizer_file, capacity=64),
                       capacity=64, block_pieces=10).collect()
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == i)
        assert pieces == [(n, a, len(ids[a:a + 64]), zlib.crc32(ids[a:a + 64].tobytes())) for n, a in enumerate(range(0, len(ids), 64))]
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_few_sequences_are_opened():
    lengths = np.random.default_rng(1).integers(1, 2500, 3000)
    sequence, _ = packing.match_and_fill(lengths, 4096)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 4096 + 1


def test_neighbours_recall_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "SAMPLE_LEAF_ROWS", 40)
    x = np.random.default_rng(2).normal(size=(800, 8))
    x[300:600] = x[0]  # a third of all rows alike
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8), (1300, [1.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 800, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        true = np.lexsort((np.arange(800), distance))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert [m[2] for m in mine] == [pytest.approx(distance[m[1]]) for m in mine]
        hits += len(set(true) & {m[1] for m in mine})
    assert hits >= 0.9 * 80 and len(got) == 80
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
