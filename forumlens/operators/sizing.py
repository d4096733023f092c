"""Guarded broadcasts: a side is broadcast only when its row count is proven
small; otherwise the join is left to a shuffle (and AQE's skew handling)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a side is never broadcast (about 100 MB at 200 bytes a row).
BROADCAST_ROW_LIMIT = 500_000


def bounded_count(df: DataFrame, limit: int) -> int:
    """Exact row count when it is at most ``limit``, else ``limit + 1``.

    Only ``limit + 1`` rows are ever counted, so the check itself stays cheap
    on a huge side.
    """
    return df.limit(limit + 1).count()


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``."""
    if bounded_count(df, limit) <= limit:
        return F.broadcast(df)
    return df


def small_list(df: DataFrame, column: str, limit: int = 100_000) -> list:
    """Collect one column of a table that must be small (a word list).

    Raises instead of pulling an unbounded table to the driver.
    """
    rows = df.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column}: more than {limit} rows; not a small list")
    return [r[0] for r in rows]
