"""Find licence notices with a positional index of rare licence words.

The index holds, for every key phrase of a licence, the phrase's rarest word
(highest inverse document frequency over the whole corpus) and its place in
the licence's text.  A scan looks up only those words, keeps the places where
all phrases of a licence would start at matching relative positions, and then
verifies the phrases word by word.  A phrase contains its rarest word, so no
occurrence is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.textbytes import LOWER, Words, find_words, text_chunks

# Words are runs of 0-9, a-z (after lower-casing A-Z) and non-ASCII characters.
_NOT_WORD = np.ones(256, bool)
_NOT_WORD[48:58] = _NOT_WORD[97:123] = _NOT_WORD[128:] = False

# Words by which two phrases may stand nearer or farther apart than in the licence.
DRIFT = 8


@dataclass(frozen=True)
class Licence:
    """A notice's words and the phrases that must all be there, in order."""

    label: str
    text: str
    phrases: tuple[str, ...]


BASE_LICENCES = (
    Licence("cc-by", "cc by", ("cc by",)),
    Licence("gpl", "general public license", ("general public license",)),
    Licence("reserved", "all rights reserved", ("all rights reserved",)),
)

NOTICES = (
    Licence("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            ("redistribution and use", "source and binary forms")),
    Licence("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Licence("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Licence("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Licence("mit", "released under the mit license", ("mit license",)),
    Licence("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)

# Standard licence texts and headers, which need not name their licence.
TEXTS = (
    Licence("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted the software is provided as is and the author disclaims all warranties with regard to this software",
            ("fee is hereby granted the software is provided as is",)),
    Licence("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation "
            "either version 3 of the license", ("gnu affero general public license", "version 3")),
    Licence("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
            "promote products derived from this software without specific prior written permission",
            ("neither the name of", "endorse or promote products derived from this software")),
    Licence("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
            "and accompanying documentation covered by this license",
            ("any person or organization obtaining a copy", "accompanying documentation covered by this license")),
    Licence("cc-by-3.0", "creative commons attribution 3 0 unported", ("creative commons attribution 3 0",)),
    Licence("cc-by-4.0", "creative commons attribution 4 0 international", ("creative commons attribution 4 0",)),
    Licence("cc-by-nc", "creative commons attribution noncommercial 4 0 international", ("creative commons attribution noncommercial",)),
    Licence("cc-by-nd", "creative commons attribution noderivatives 4 0 international", ("creative commons attribution noderivatives",)),
    Licence("cc-by-sa", "creative commons attribution sharealike 4 0 international", ("creative commons attribution sharealike",)),
    Licence("cc0-1.0", "cc0 1 0 universal", ("cc0 1 0",)),
    Licence("epl", "the accompanying program is provided under the terms of this eclipse public license", ("eclipse public license",)),
    Licence("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either "
            "version 2 of the license or at your option any later version", ("gnu general public license", "version 2")),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
            "provided as is and the author disclaims all warranties with regard to this software",
            ("with or without fee is hereby granted", "copyright notice and this permission notice appear in all copies")),
    Licence("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
            ("gnu lesser general public license",)),
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the rights "
            "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
            "whom the software is furnished to do so subject to the following conditions the above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the software",
            ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Licence("unlicense", "this is free and unencumbered software released into the public domain",
            ("free and unencumbered software released into the public domain",)),
    Licence("zlib", "in no event will the authors be held liable for any damages arising from the use of this software permission is "
            "granted to anyone to use this software for any purpose including commercial applications and to alter it and "
            "redistribute it freely", ("authors be held liable for any damages", "permission is granted to anyone to use this software")),
)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    found = find_words(LOWER[data], offsets, _NOT_WORD)
    return found, found.hashes()


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[1]


def document_frequencies(docs: DataFrame, words: Sequence[str], text_col: str = "text") -> dict[str, int]:
    """How many documents hold each of a few ``words``."""
    names = sorted(set(words))
    hashes = np.array([_word_hashes(w)[0] for w in names])
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                found, h = _words(data, offsets)
                at = np.minimum(np.searchsorted(hashes[order], h), len(names) - 1)
                hit = np.flatnonzero(hashes[order][at] == h)
                doc = np.searchsorted(found.first, hit, "right")
                total += np.bincount(np.unique(doc * len(names) + at[hit]) % len(names), minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in order]), pa.array(total)], names=["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}


@dataclass
class _Phrase:
    hashes: np.ndarray
    rare: int  # index of its rarest word
    place: int  # index of its first word in the licence's text


def _index(licences: Sequence[Licence], frequency: dict[str, int]) -> list[tuple[str, np.ndarray, list[_Phrase]]]:
    index = []
    for licence in licences:
        text, phrases = licence.text.split(), []
        for phrase in licence.phrases:
            words = phrase.split()
            place = next(i for i in range(len(text)) if text[i:i + len(words)] == words)
            rare = min(range(len(words)), key=lambda i: frequency.get(words[i], 0))
            phrases.append(_Phrase(_word_hashes(phrase), rare, place))
        index.append((licence.label, _word_hashes(licence.text), phrases))
    return index


def _near(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``places`` have one of the sorted ``wanted`` within DRIFT."""
    return np.searchsorted(wanted, places - DRIFT) < np.searchsorted(wanted, places + DRIFT, "right")


def _find(hashes: np.ndarray, where: dict[int, np.ndarray], text: np.ndarray, phrases: list[_Phrase],
          doc: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the licence's first phrase, and the share of its text found there.

    ``doc`` has each word's document and ``first`` each document's first word.
    """
    starts = [where[int(p.hashes[p.rare])] - p.rare for p in phrases]
    zero = [s - p.place for s, p in zip(starts, phrases)]  # where the licence's text would begin
    for i, phrase in enumerate(phrases):
        keep = np.logical_and.reduce([_near(zero[i], z) for z in zero])
        s = starts[i][keep]
        s = s[(s >= 0) & (s + len(phrase.hashes) <= len(hashes))]
        for k, h in enumerate(phrase.hashes):
            s = s[hashes[s + k] == h]
        starts[i] = s[doc[s] == doc[s + len(phrase.hashes) - 1]]
        zero[i] = starts[i] - phrase.place
    keep = np.ones(len(starts[0]), bool)
    own = doc[starts[0]]
    for i in range(1, len(phrases)):
        # Only places in the match's own document count.
        low = np.maximum(zero[0] - DRIFT, first[own] - phrases[i].place)
        high = np.minimum(zero[0] + DRIFT, first[own + 1] - 1 - phrases[i].place)
        keep &= np.searchsorted(zero[i], low) < np.searchsorted(zero[i], high, "right")
    found = starts[0][keep]
    at = zero[0][keep][:, None] + np.arange(len(text))
    inside = (at >= 0) & (at < len(hashes))
    at = np.clip(at, 0, max(0, len(hashes) - 1))
    same = inside & (hashes[at] == text) & (doc[at] == doc[found][:, None]) if len(found) else np.zeros((0, 1), bool)
    return found, same.mean(axis=1)


def scan_licences(docs: DataFrame, licences: Sequence[Licence] = BASE_LICENCES + NOTICES + TEXTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_words, matches) for every row of ``docs``.

    ``matches`` lists each place of each licence by start: (label, start,
    words, share), with ``start`` the first key phrase's first word, counted
    from 0, ``words`` its length and ``share`` how much of the notice stands
    there.  Null and empty texts have no words and no matches.
    """
    frequency = document_frequencies(docs, [w for x in licences for p in x.phrases for w in p.split()], text_col)
    index = _index(licences, frequency)
    rare = np.unique([p.hashes[p.rare] for _, _, phrases in index for p in phrases])
    match = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], [[] for _ in range(batch.num_rows)]
            for row, _, data, offsets in text_chunks(batch.column(1)):
                found, h = _words(data, offsets)
                counts.append(np.diff(found.first))
                at = np.minimum(np.searchsorted(rare, h), len(rare) - 1)
                hits = np.flatnonzero(rare[at] == h)
                if not len(hits):
                    continue
                where = {int(x): hits[at[hits] == i] for i, x in enumerate(rare)}
                doc = np.repeat(np.arange(len(offsets) - 1), counts[-1])
                for label, text, phrases in index:
                    starts, shares = _find(h, where, text, phrases, doc, found.first)
                    for s, share in zip(starts.tolist(), shares.tolist()):
                        d = int(doc[s])
                        matches[row + d].append((s - int(found.first[d]), label, len(phrases[0].hashes), share))
            rows = [[{"label": b, "start": a, "words": c, "share": d} for a, b, c, d in sorted(m)] for m in matches]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(rows, match)],
                names=[id_col, "n_words", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, matches array<struct<label:string,start:long,words:long,share:double>>")
