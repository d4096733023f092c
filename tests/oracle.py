"""Compare a Spark result with SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "forum_posts", "post_stream", "forum_pages", "member_docs", "forum_users", "forum_topics",
    "topic_posts", "post_submissions", "removals", "word_forms", "stop_words",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
        return v.isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    if got == want:
        return True, f"{len(got)} rows"
    g, w = set(got), set(want)
    return False, (
        f"spark {len(got)} rows, sql {len(want)} rows; only spark: {sorted(g - w, key=repr)[:3]}; "
        f"only sql: {sorted(w - g, key=repr)[:3]}"
    )
