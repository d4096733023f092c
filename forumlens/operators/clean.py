"""Cleaning and validation of scraped posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETE_FIELDS = ("topic", "author", "content")
# Author values the scrapers write when a post has no real author.
AUTHOR_PLACEHOLDERS = ("", "Null")


def drop_incomplete(df: DataFrame, cols: Sequence[str] = COMPLETE_FIELDS) -> DataFrame:
    """Rows with no null in ``cols``; empty strings count as present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def missing(col: Column) -> Column:
    """True when a field is null or the empty string."""
    return col.isNull() | (col == "")


def reject_reason(required: Sequence[str] = ("topic", "author")) -> Column:
    """Name of the first required field that is null or '', else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(list(required)):
        reason = F.when(missing(F.col(name)), F.lit(name)).otherwise(reason)
    return reason


def validate_records(df: DataFrame, required: Sequence[str] = ("topic", "author")) -> DataFrame:
    """Adds ``reject_reason``; accepted rows have a null reason."""
    return df.withColumn("reject_reason", reject_reason(required))


def split_valid(df: DataFrame, required: Sequence[str] = ("topic", "author")) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the reason column, rejected rows with it)."""
    checked = validate_records(df, required)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def clean_author(col: Column, placeholders: Sequence[str] = AUTHOR_PLACEHOLDERS) -> Column:
    """Null for placeholder authors (exact, case-sensitive), else unchanged."""
    return F.when(col.isin(list(placeholders)), F.lit(None).cast("string")).otherwise(col)


def filter_cohort(df: DataFrame, year: int | str = 2008, col: str = "joined_date") -> DataFrame:
    """Rows whose join-date text ends with the year (no parsing, no trimming)."""
    return df.where(F.col(col).endswith(str(year)))


def join_year(col: Column) -> Column:
    """The last four characters as an int when they are four ASCII digits."""
    return F.when(col.rlike("[0-9]{4}\\z"), F.substring(col, -4, 4).cast("int"))
