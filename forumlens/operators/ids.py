"""Gapless, stable ids: the rank of a row in a chosen order.

``row_number()`` over an unpartitioned window would move every row into one
task.  Instead rows are range-partitioned and sorted, each partition is
numbered locally, the result is checkpointed so the layout is fixed, and a
tiny table of per-partition offsets (one row per partition, broadcast) turns
local numbers into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.session import checkpoint_root


def rank_rows(df: DataFrame, order: Sequence[Column], id_col: str = "id", base: int = 0,
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = ``base`` + the row's 0-based position in
    ``order``.  Rows tied on ``order`` get distinct ids in no set order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(base)
    return joined.withColumn(id_col, position.cast("bigint")).drop("_part", "_mono", "_first", "_offset")


def rank_ids(keys: DataFrame, key: str, id_col: str = "id", base: int = 0,
             partitions: int | None = None) -> DataFrame:
    """(key, id) for every distinct non-null ``key``: ids ``base``, ``base+1``...
    in code-point order of the key, with no gaps."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return rank_rows(distinct, [F.col(key).asc()], id_col, base, partitions).select(key, id_col)
