"""Mix sources to target weights without sorting the corpus.

Every document has a fixed random number: the hash of its id.  A source's
share is the documents below a threshold.  The threshold is found from
histograms: sizes are summed by source and hash bucket, the bucket in which
the budget runs out is split into smaller buckets, and so on until it holds
one document (or equal ones).  Only bucket sums are shuffled, and a lower
budget always takes a subset of a higher one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root

# Hash bits that each histogram resolves; together they cover all 60 bits.
BITS, LEVELS = 12, 5
MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size.  A target above ``max_repeats`` times its source's size
    stops there, and the excess goes to the others by weight: with the sources
    ordered by limit per weight, those before the level at which the rest can
    take their full shares are at their limits.  An empty source has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("_weight").over(rest)
    full = F.col("_level") * F.col("_weight") >= F.col("_limit")
    # The level at the first source that stays below its limit holds for all after it.
    return (
        totals.select("*", place.alias("_place"), weight.alias("_weight"), (F.col("source_size") * max_repeats).alias("_limit"))
        .withColumn("_level", level)
        .withColumn("_common", F.min(F.when(~full, F.struct(F.col("_limit") / F.col("_weight"), "_place", "_level"))).over(everyone)["_level"])
        .select("source", "source_size", F.when(full, F.col("_limit")).otherwise(F.col("_common") * F.col("_weight")).cast("double").alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3),
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Rows (id, source, size, source_size, target, taken) of every document.

    ``taken`` is how much of the document the mix takes: whole repeats, one
    more for documents below the source's threshold, and a part of the
    document at it, so that a source's taken sizes reach its target to within
    one unit for each row that shares a hash there.  Reruns agree.  Null ids
    and repeated rows count as rows of their own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    number = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(seed)), 64 - BITS * LEVELS)
    sized = docs.select(id_col, F.col(source_col).alias("source"), size.cast("long").alias("size"), number.alias("_number")).checkpoint()
    targets = source_targets(sized)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_repeats", repeats).withColumn(
        "_left", F.round(F.col("target") - F.col("_repeats") * F.col("source_size")).cast("long")).checkpoint()

    # (source, first number of the boundary bucket, size to take from it, its own size)
    edge = targets.select(F.col("source").alias("_of"), F.lit(0).cast("long").alias("_from"), "_left", F.col("source_size").alias("_inside"))
    for step in range(LEVELS):
        width = BITS * (LEVELS - 1 - step)
        same_bucket = F.shiftright("_number", width + BITS) == F.shiftright("_from", width + BITS)
        inside = sized.join(maybe_broadcast(edge), F.col("source").eqNullSafe(F.col("_of")) & same_bucket)
        buckets = inside.groupBy("_of", F.shiftleft(F.shiftright("_number", width), width).alias("_bucket")).agg(
            F.sum("size").alias("_sum"), F.first("_left").alias("_left"))
        upto = F.sum("_sum").over(Window.partitionBy("_of").orderBy("_bucket"))
        edge = (
            buckets.withColumn("_upto", upto).where(F.col("_upto") > F.col("_left"))
            .groupBy("_of").agg(F.min(F.struct("_bucket", (F.col("_left") - F.col("_upto") + F.col("_sum")).alias("_left"), "_sum")).alias("_b"))
            .select("_of", F.col("_b._bucket").alias("_from"), F.col("_b._left").alias("_left"), F.col("_b._sum").alias("_inside"))
            .checkpoint()
        )
    edge = edge.withColumnRenamed("_left", "_part")
    cut = targets.withColumnRenamed("source", "_source").join(edge, F.col("_source").eqNullSafe(F.col("_of")), "left")
    share = (
        F.when(F.col("_from").isNull(), F.when(F.col("_left") > 0, F.col("size")).otherwise(0))
        .when(F.col("_number") < F.col("_from"), F.col("size"))
        .when(F.col("_number") == F.col("_from"), F.floor(F.col("size") * F.col("_part") / F.col("_inside")))
        .otherwise(0)
    )
    return sized.join(maybe_broadcast(cut), F.col("source").eqNullSafe(F.col("_source"))).select(
        id_col, "source", "size", "source_size", "target", (F.col("_repeats") * F.col("size") + share).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each document as often as ``mix`` (id, size, taken) takes it.

    Documents stay whole: a part of at least half counts as one more, a
    smaller part as none.  Documents without an id or a size are left out.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    wanted = mix.where(F.col("size") > 0).groupBy(F.col(id_col).alias("_id")).agg(F.max(times).alias("_times")).where("_times > 0")
    return docs.join(wanted, F.col(id_col) == F.col("_id")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)
