"""A folder of Parquet tables used as the serving store of the dashboard and
as the landing place of job outputs.

Replacing a table is atomic for readers: the new version is written to its
own folder and a small pointer file is then renamed into place, so a reader
resolving the pointer sees either the old or the new version, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT-"
# Versions of tables that were published together, and the file that completes them.
TOGETHER, COMPLETE = "-together", "_COMPLETE-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def table_dir(store: str, name: str) -> str:
    return store.rstrip("/") + "/" + name


def write_table(df: DataFrame, store: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` of the store (append or overwrite)."""
    path = table_dir(store, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _new_version() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _create_file(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty file.  It is renamed to a name that does not exist yet,
    which is atomic on HDFS-like file systems."""
    fs, _, jvm = _fs(spark, folder)
    tmp = jvm.org.apache.hadoop.fs.Path(folder + f"/_tmp-{uuid.uuid4().hex}")
    fs.create(tmp, True).close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(folder + "/" + name)):
        raise RuntimeError(f"could not publish {folder}/{name}")


def publish_version(df: DataFrame, store: str, name: str) -> str:
    """Write a new version of table ``name`` and switch readers to it at once.

    The pointer is a new file whose name sorts after every earlier pointer.
    """
    base, version = table_dir(store, name), _new_version()
    df.write.mode("errorifexists").parquet(base + "/" + version)
    _create_file(df.sparkSession, base, POINTER + version)
    return base + "/" + version


def publish_together(tables: dict[str, DataFrame], store: str) -> None:
    """Write new versions of several tables and switch readers to all of them at once.

    Their pointers count only from the moment when one more file, in the
    store itself, says that all are complete.
    """
    spark, version = next(iter(tables.values())).sparkSession, _new_version() + TOGETHER
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_dir(store, name) + "/" + version)
        _create_file(spark, table_dir(store, name), POINTER + version)
    _create_file(spark, store.rstrip("/"), COMPLETE + version)


def current_path(spark: SparkSession, store: str, name: str) -> str | None:
    """Folder of the newest published version of a table, or None without one."""
    base = table_dir(store, name)
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    for version in sorted((n[len(POINTER):] for n in names if n.startswith(POINTER)), reverse=True):
        complete = jvm.org.apache.hadoop.fs.Path(store.rstrip("/") + "/" + COMPLETE + version)
        if not version.endswith(TOGETHER) or fs.exists(complete):
            return base + "/" + version
    return None


def read_current(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The newest published version of a table written by :func:`publish_version`."""
    path = current_path(spark, store, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name}")
    return spark.read.parquet(path)


def read_entities(spark: SparkSession, store: str, name: str, fields: list[str] | None = None) -> DataFrame:
    """All rows of a serving table (``user``, ``topic``, ``post``,
    ``post_count`` ...) with the chosen fields; a table published in
    versions is read at its newest version."""
    base = table_dir(store, name)
    fs, hpath, _ = _fs(spark, base)
    versioned = any(st.getPath().getName().startswith(POINTER) for st in fs.listStatus(hpath))
    df = read_current(spark, store, name) if versioned else spark.read.parquet(base)
    return df.select(*fields) if fields else df
