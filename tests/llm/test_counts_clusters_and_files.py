"""Centroid clustering, source divergence and token files against plain
versions of their rules, on made-up rows with nulls, ties and repeated rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlens.llm import divergence, hadamard, token_files


def test_transform_keeps_distances_and_search_is_exact():
    rng = np.random.default_rng(5)
    x = rng.integers(-hadamard.LARGEST, hadamard.LARGEST, (300, 64))
    x[:100] = rng.integers(-3, 4, (100, 64))
    centroids = np.concatenate([x[:20], x[:5], rng.integers(-3, 4, (10, 64))])  # five of them twice
    to, distance = hadamard.nearest(hadamard.transform(x), hadamard.transform(centroids))
    plain = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (to == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
    assert (hadamard._undone(hadamard.transform(x)) == x).all()


def plain_clusters(vectors, k, rounds):
    """{id: (cluster, distance, centroid)} by exhaustive search with Python's integers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: (near(v)[1], near(v)[0], centroids[near(v)[1]]) for i, v in vectors.items()}


def test_clusters_match_exhaustive_search(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 64)).round(3)
    x[50:100] = x[0]  # a third of all rows alike
    odd = [None, [0.1] * 63, [float("nan")] * 64, [float("inf")] * 64, [None] * 64, [1e30] * 64]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = hadamard.cluster(hadamard.integer_vectors(df), k=12, rounds=5).collect()
    vectors = {i: [int(np.floor(256 * c)) for c in v] for i, v in enumerate(x)}
    expected = plain_clusters(vectors, 12, 5)
    assert {r["id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == expected
    inertia = Counter()
    for to, distance, _ in expected.values():
        inertia[to] += distance
    assert all(r["cluster_inertia"] == inertia[r["cluster"]] and r["inertia"] == sum(inertia.values()) for r in got)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.0] * 64), (1, [0.0] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<double>")
    got = hadamard.cluster(hadamard.integer_vectors(df)).collect()
    assert len(got) == 3 and {r["distance"] for r in got} == {0}
    assert hadamard.cluster(hadamard.integer_vectors(df.limit(0))).count() == 0


def plain_divergence(rows, min_documents):
    texts = defaultdict(list)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
    out = set()
    for lang in {g[0] for g in texts}:
        groups = {s: docs for (la, s), docs in texts.items() if la == lang}
        spread = Counter(t for docs in groups.values() for words in docs for t in set(words))
        kept = [t for t, n in spread.items() if n >= min_documents]
        count = {s: Counter(t for words in docs for t in words if spread[t] >= min_documents) for s, docs in groups.items()}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in count.items()}, share(sum(count.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pair = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            term = [(-f(p[s][t], q[t]), t.encode()) for t in kept if count[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells,tile", [(1 << 21, 256), (50, 2)])
def test_divergence_matches_a_plain_version(spark, monkeypatch, cells, tile):
    monkeypatch.setattr(divergence, "TABLE_CELLS", cells)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "HELD_TERMS", 100)
    rng = random.Random(4)
    words = ["The", "the", "émile", "É", "a1b", "don't", "x" * 300, " wide"] + [f"{c}{d}" for c in "abcdefgh" for d in "klmnop"]
    rows = []
    for i in range(200):
        source = "hot" if i % 3 == 0 else f"s{i % 7}"
        text = " ".join(rng.choice(words[i % 5:]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "de", None]), source, text))
    rows += [("en", None, None), ("en", "empty", ""), ("xx", "a", "once"), ("xx", "b", None), ("yy", "alone", "1 2"), *rows[:5]]
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "p": F.lit(2)}).repartition(5)
    got = divergence.source_divergence(df, min_documents=4).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 4) and len(got) == len(set(got))
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_token_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(8)
    letters = "ab Zé'st,.1\t\n ́ᲀΣς中<|endoftext|> \x1c\x1f\x85İ😀"
    texts = ["It's a test, isn't it?", None, "", "x <|endoftext|>y", " ", "long text " * 30_000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in zip(ids, texts)], "doc_id long, text string, start int, file int").repartition(6)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, path)
    stored = token_files.read_token_files(spark, folder)
    start, expected = 0, []
    for i, text in sorted(zip(ids, texts)):
        coded = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, coded))
        start += len(coded)
    assert [tuple(r) for r in stored.orderBy("doc_id").collect()] == expected
    sums = token_files.with_checksums(stored).orderBy("doc_id").collect()
    assert [tuple(r) for r in sums] == [(i, s, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for i, s, c in expected]
    one = stored.where(F.col("doc_id") == ids[0])
    assert one.count() == 1 and f"EqualTo(doc_id,{ids[0]})" in one._jdf.queryExecution().toString()


def test_repeated_null_ids_and_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(2, "b a"), (None, "a"), (2, "a"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "odd"), path)
    got = token_files.with_checksums(token_files.read_token_files(spark, str(tmp_path / "odd"))).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 1), (None, 1, 2), (2, 3, 2), (2, 5, 3)]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert token_files.with_checksums(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


def test_words_are_learned_once_whatever_their_case_and_signs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files.WordIds(f.read())
    # Made up for the test; the last two have an accent that only makes one character with the small letter.
    texts = ["Word word, (WORD) word's", "Été! été? «été»", "word,été;Word", None, "H\u0331 h\u0331", "J\u030cA j\u030ca"]
    plain = [np.array(words.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(words.encode_column(pa.array(texts[:1]))) == plain[:1]
    assert set(words.known) == {"word", ",", "(", ")", "'s"}
    assert list(words.encode_column(pa.array(texts))) == plain


def test_workers_keep_the_words_that_earlier_tasks_learned(spark):
    words = token_files.shared_words(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def known(batches):
        for batch in batches:
            before = len(words().known)
            list(words().encode_column(pa.array(["some words", None])))
            yield pa.RecordBatch.from_pydict({"before": [before] * len(batch)})

    # Far more tasks than workers.
    found = spark.range(64, numPartitions=64).mapInArrow(known, "before long").collect()
    assert len(found) == 64 and max(r["before"] for r in found) == 2
