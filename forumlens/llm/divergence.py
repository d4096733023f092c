"""How the sources of each language differ in the terms that they use.

One pass over the texts counts terms: a translation table lowers letters and
blanks everything else, white space then splits the terms, and a counter for
each document gives frequencies and numbers of documents.  Only these sparse
counts are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forumlens.llm.textbytes import word_lists
from forumlens.operators.ranking import top_k_per_group
from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root

# ASCII letters in lower case and all bytes above ASCII; blanks for the rest.
TERM_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Different terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Documents of a language that a term must occur in.
MIN_DOCUMENTS = 10
# Terms times sources compared at a time, and sources of one task's rows.
TABLE_CELLS, TILE_SOURCES = 1 << 21, 256


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents) of ``docs`` (lang, source, text).

    Null values are empty strings.  The empty term, with a count of 0, stands
    for the documents themselves, so groups without terms have a row too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (total, documents) in held.items():
                columns = [pa.repeat(lang, len(total)), pa.repeat(source, len(total)), pa.array(total, pa.binary()),
                           pa.array(total.values(), pa.int64()), pa.array(map(documents.__getitem__, total), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
            held.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.large_binary())):
                found: Counter = Counter({b"": 0})
                for words in word_lists((text.as_py() or b"").translate(TERM_BYTES)):
                    found.update(words)
                total, documents = held.setdefault((lang or "", source or ""), (Counter(), Counter()))
                for term, n in found.items():
                    total[term] += n
                documents.update(found.keys())
            if sum(len(total) for total, _ in held.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term binary, count long, documents long")
    # A language's counts of a term come together, so sums over its sources need no further shuffle.
    together = counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    return together.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share of all kept terms, in billionths from 1; exact for any counts."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * {terms})")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(docs: DataFrame, k: int = 10, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's terms differ.

    Part ``pair`` compares a source with every other source of its language,
    most different first.  Part ``term`` lists the ``k`` terms that it uses
    most beyond the language's share.  Terms in fewer than ``min_documents``
    documents of the language don't count; without any, sources don't differ.
    Null texts, languages and sources are empty strings, repeated rows are
    separate documents, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    everywhere = Window.partitionBy("lang", "term")
    counts = (
        count_terms(docs)
        .withColumn("in_lang", F.sum("count").over(everywhere))
        .withColumn("in_documents", F.sum("documents").over(everywhere))
        .where((F.col("in_documents") >= min_documents) | (F.col("term") == "")).checkpoint()
    )
    kept = counts.where("term <> ''").select("lang", "source", "term", "count", "in_lang")
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    groups = (
        counts.where("term = ''").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]).checkpoint()
    )
    shares = kept.join(maybe_broadcast(groups), ["lang", "source"]).withColumn("p", _share("count", "total", "terms"))
    own = shares.withColumn("q", _share("in_lang", "lang_total", "terms")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    pairs = source_pairs(shares, groups).withColumn("part", F.lit("pair"))
    order = [F.col("value").desc(), F.col("item").asc()]
    everyone = Window.partitionBy("lang", "source").orderBy(*order)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(everyone)).select(*columns).unionByName(
        top_k_per_group(own, ["lang", "source"], order, k).select(*columns))


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference between each two sources of a language.

    A language's terms are cut into blocks by hash, and its sources into
    tiles; a task compares one tile with all sources over one block of terms.
    """
    members = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.first("terms").alias("terms")).select(
        "lang", F.ceil(F.col("sources") * F.col("terms") / TABLE_CELLS + 0.01).cast("int").alias("blocks"),
        F.ceil(F.col("sources") / TILE_SOURCES).cast("int").alias("tiles"))
    members = maybe_broadcast(members)
    tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    cells = shares.join(members, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), tiles, "source", "term", "p")
    sources = groups.join(members, "lang").withColumn("level", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)"))).select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), tiles, "source", F.coalesce("level", F.lit(1)).alias("level"),
        (F.pmod(F.xxhash64("source"), "tiles") == F.col("tile")).alias("mine"))

    def compare(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].to_numpy(object)
        row, terms = pd.factorize(cells["term"])
        table = np.tile(sources["level"].to_numpy(np.int64), (len(terms), 1))  # a source without the term has its lowest share
        table[row, pd.Index(names).get_indexer(cells["source"])] = cells["p"]
        mine = np.flatnonzero(sources["mine"])
        value = np.zeros((len(mine), len(names)), np.int64)
        for i, p in enumerate(table.T[mine]):
            value[i] = ((p[:, None] - table) ** 2 // (p[:, None] + table)).sum(axis=0)
        one, other = np.nonzero(mine[:, None] != np.arange(len(names)))
        lang = sources["lang"].to_numpy(object)[other]
        return pd.DataFrame({"lang": lang, "source": names[mine[one]], "item": names[other], "value": value[one, other]})

    keys = ["lang", "block", "tile"]
    sources = sources.toDF(*sources.columns)  # columns of its own, though both sides come from the same tables
    compared = cells.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInPandas(compare, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
