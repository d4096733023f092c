"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its inputs by name through :func:`read_table`, so columns are
addressed by name and a file with a drifted schema fails loudly at the scan
instead of being reinterpreted by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "forum_posts": (
        "post_id BIGINT, topic STRING, author STRING, content STRING, joined_date STRING, "
        "ts TIMESTAMP, thread_url STRING, crawled_at TIMESTAMP"
    ),
    "post_stream": "msg_offset BIGINT, shard INT, value BINARY, msg_time TIMESTAMP",
    "forum_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING",
    "member_docs": "doc_no BIGINT, body STRING",
    "forum_users": "user_id BIGINT, name STRING",
    "forum_topics": "topic_id BIGINT, name STRING",
    "topic_posts": "post_id BIGINT, content STRING, topic_id BIGINT, user_id BIGINT",
    "post_submissions": (
        "submission_id BIGINT, user_id BIGINT, topic_id BIGINT, content STRING, submitted_at TIMESTAMP"
    ),
    "removals": "removal_id BIGINT, user_id BIGINT, topic_id BIGINT, removed_at TIMESTAMP",
    "word_forms": "form STRING, lemma STRING",
    "stop_words": "word STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return tables_dir.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (column pruning and filter
    pushdown reach the Parquet reader because the scan stays declarative)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder is streamed as it grows; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
