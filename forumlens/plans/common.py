"""Shared inputs of the query plans: tables by name, stored tables and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators.sizing import small_list
from forumlens.sources import store as st
from forumlens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def stop_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop-word table as a list (a fixed word list, size-checked)."""
    return small_list(read_table(spark, tables_dir, "stop_words"), "word")


def stored_table(spark: SparkSession, tables_dir: str, store: str, name: str) -> DataFrame:
    """A table of the serving store, which starts as the input table."""
    if st.current_path(spark, store, name) is None:
        st.publish_version(table(spark, tables_dir, name), store, name)
    return st.read_current(spark, store, name)
