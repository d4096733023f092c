"""The text operators against plain versions of their rules, on made-up rows
with nulls, empty texts, ties, repeated rows and columns of clashing names."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import bwt, bytestrings, fingerprints, jaccard, language, licences, mixing, passages, quality, substrings

SCHEMA = "doc_id long, text string, lang string, source string, id long, spans string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta", "eta", "theta"] + [f"w{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = line(30)
    base = [line(60) for _ in range(8)]
    near = base[0].replace(base[0].split()[30], "changed", 1)
    periodic = "ab cd ef " * 40
    return [*base, base[1], near, f"{line(9)} {shared}\n{line(9)}", f"{line(12)}\t{shared}", shared + " " + line(15),
            periodic, "x" * 350, None, "", " \n ", "short text", "short text", line(3000), base[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 23, t, "en", None if i % 5 == 0 else f"s{i % 3}", -i, "other") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts(docs):
    return dict(sorted((r["doc_id"], r["text"] or "") for r in docs.collect()))


def test_passages_of_earlier_documents_go(docs):
    first, expected = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts(docs).items()}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    out = substrings.remove_repeats(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed", "kept_sha256"]
    got = by_id(out)
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in got.items()} == expected
    assert {i: len((r["text"] or "").split()) for i, r in got.items()} == {i: n - gone for i, (n, gone, _) in expected.items()}
    assert sum(gone > 0 for _, gone, _ in expected.values()) >= 4


@pytest.mark.parametrize("width", [100, 21])
def test_byte_strings_met_before_go(docs, width):
    got = by_id(bytestrings.cut_repeats(docs, width))
    assert {i: bytes(r["kept"]) for i, r in got.items()} == strings_left(texts(docs), width)
    assert all(sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"] for r in got.values())


@pytest.mark.parametrize("depth", [1, 7, 8, 13, 16, 21, 100])
def test_merged_suffixes_are_numbered_in_their_order(depth):
    rng = random.Random(depth)
    strings = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(6)]
    strings += [strings[0], "x" + strings[1] * 2, ""]
    places = {}
    for i, s in enumerate(strings):
        for k in range(len(s) - depth + 1):
            places.setdefault(s[k:k + depth], []).append((i, k))
    repeated = sorted(prefix for prefix, found in places.items() if len(found) > 1)
    offsets = np.cumsum([0, *map(len, strings)])
    expected = np.zeros(offsets[-1], np.int64)
    for number, prefix in enumerate(repeated, 1):
        expected[[offsets[i] + k for i, k in places[prefix]]] = number
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    assert bwt.common_prefixes(data, offsets, depth, np.arange(len(strings)) % 4).tolist() == expected.tolist()


def strings_left(texts: dict[int, str], width: int) -> dict[int, bytes]:
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        data, gone = text.encode(), set()
        for k in range(len(data) - width + 1):
            if data[k:k + width] in seen:
                gone.update(range(k, k + width))
            seen.add(data[k:k + width])
        left[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return left


def test_lines_repeated_in_one_document_go_at_every_length(spark):
    rng = random.Random(5)
    lengths = [74, 75, 76] * 4
    rows = {i: ("".join(rng.choices("abcdefghij ", k=n)) + "\n") * 4 for i, n in enumerate(lengths)}
    got = by_id(bytestrings.cut_repeats(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), 100))
    assert {i: bytes(r["kept"]) for i, r in got.items()} == strings_left(rows, 100)


@pytest.mark.parametrize("kind", [passages.Kind(passages.word_tokens, 13, 4, False), passages.Kind(passages.byte_tokens, 100, 25, True)])
def test_common_phrases_are_split_by_the_text_around_them(spark, docs, monkeypatch, kind):
    rng = random.Random(7)

    def line():
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(15))

    rows = [(100 + i, f"{line()} a phrase that very many of these documents have {line()}") for i in range(300)]
    rows += [(1000 + i, text[9:]) for i, text in rows[:5]]
    found = spark.createDataFrame(rows, "doc_id long, text string").union(docs.select("doc_id", "text"))

    def largest_group(crowded):
        data = "".join(text for _, text in rows[:300]).encode()
        tokens = kind.tokens(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(text) for _, text in rows[:300])]))
        stretches = passages.find_stretches(tokens, kind, crowded)
        return np.unique(stretches.key, return_counts=True)[1].max()

    monkeypatch.setattr(passages, "KEY_BYTES", 4000)
    monkeypatch.setattr(passages, "SAMPLED", 1)
    crowded = passages.crowded_keys(found.select("text"), kind)
    assert largest_group(passages.NO_KEYS) > 200 and largest_group(crowded) < 60
    remove = bytestrings.cut_repeats if kind.within else substrings.remove_repeats
    split = {r["doc_id"]: r["n_removed"] for r in remove(found).collect()}
    monkeypatch.setattr(passages, "KEY_BYTES", 1 << 40)
    assert split == {r["doc_id"]: r["n_removed"] for r in remove(found).collect()}
    assert all(split[1000 + i] > 0 for i, _ in rows[:5])


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = by_id(jaccard.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_large_candidate_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 3)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(12)]
    assert {r["component_id"] for r in jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_licence_phrases_are_found_everywhere(spark):
    rows = [(1, "All RIGHTS reserved. all rights, reserved; all rights"), (2, None), (3, "CC-BY 4.0 under the GNU General Public License, version 3"),
            (4, "general public"), (5, "x " * 5000 + "released under the MIT license"), (5, "cc"), (None, "cc by")]
    got = [(r["doc_id"], r["n_words"], [(m["label"], m["start"]) for m in r["matches"]]) for r in
           licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 8, [("reserved", 0), ("reserved", 3)]), (2, 0, []), (3, 12, [("cc-by", 0), ("gpl-3.0", 6), ("gpl", 7)]),
        (4, 2, []), (5, 5005, [("mit", 5003)]), (5, 1, []), (None, 2, [("cc-by", 0)])], key=str)


def test_short_notices_in_a_row_each_get_their_label(spark):
    notices = {"apache-2.0": "Licensed under the Apache License, Version 2.0", "gpl-3.0": "Licensed under the GNU General Public License version 3"}
    rows = [(i, text, label) for i, (label, text) in enumerate(sorted(notices.items()) * 2 + [x for x in notices.items() for _ in range(4)])]
    rows += [(100, "the apache license", None), (101, "version 2.0", None)]  # two halves are no notice
    found = licences.scan_licences(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").coalesce(1))
    got = {r["doc_id"]: {m["label"]: m["share"] for m in r["matches"]} for r in found.collect()}
    assert all(got[i].get(label) == 1 if label else not got[i] for i, _, label in rows)


def test_licence_texts_are_known_without_their_names(spark):
    rows = [("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    'documentation files (the "Software"), to deal in the Software without restriction, including'),
            ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                    "granted, provided that the above copyright notice and this permission notice appear in all copies."),
            ("cc-by-4.0", "Creative Commons Attribution 4.0 International"),
            ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License")]
    found = licences.scan_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"))
    got = {r["doc_id"]: {m["label"] for m in r["matches"]} - {"gpl"} for r in found.collect()}
    assert got == {i: {label} for i, (label, _) in enumerate(rows)}


def test_mix_reaches_targets(docs):
    got = mixing.mix_sources(docs, mixing.count_words(F.col("text"))).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = (r["target"], r["source_size"])
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(got) == docs.count()
    assert all(abs(taken[s] - t) <= 2 and t <= 3 * size for s, (t, size) in target.items())
    assert sum(t for t, _ in target.values()) == pytest.approx(sum(r["size"] for r in got))


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(940), "b": 30, "c": 60, None: 0}


def test_fingerprints_tell_equal_and_edited_texts(spark):
    rows = [("a\nb\nc", "a\nb\nc"), ("a\nb\nc", "a\nX\nc"), (None, ""), ("", "a"), ("\n" * 20 + "end", "\n" * 20 + "END")]
    df = spark.createDataFrame(rows, "text string, other string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df), "other", "other_")
    got = both.select((F.col("root") == F.col("other_root")).alias("same"), fingerprints.likeness().alias("near"),
                      fingerprints.edited_paragraphs().alias("edited")).collect()
    assert [(r["same"], r["edited"]) for r in got] == [(True, []), (False, [1]), (True, []), (False, [0]), (False, [20])]
    assert got[0]["near"] == 1 and 0 < got[1]["near"] < 1 and got[3]["near"] == 0


def test_models_on_documents_they_never_saw(spark, data_root):
    tables = f"{data_root}/sf0.01"
    all_docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 3 == 0
    scores = quality.score_quality(all_docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id")
    assert scores.select(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    model = language.fit_languages(all_docs.where(~unseen))
    found = language.predict_languages(all_docs.where(unseen), model).join(all_docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "der die und das ist")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_languages(odd, model).orderBy(F.col("doc_id").asc_nulls_last()).collect()] == ["und"] * 3 + ["de"]


def test_empty_tables(docs):
    none = docs.limit(0)
    for out in (substrings.remove_repeats(none), bytestrings.cut_repeats(none), jaccard.near_duplicates(none),
                licences.scan_licences(none), mixing.mix_sources(none, F.length("text")),
                quality.score_quality(none, none.select("doc_id", F.lit(1).alias("quality")))):
        assert out.count() == 0
