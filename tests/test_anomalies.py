"""Anomalous authors on a made-up forum with one planted outlier."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from forumlens.plans.posts import anomalous_authors
from forumlens.sources.tables import SCHEMAS


def test_planted_outlier_is_flagged(spark, tmp_path):
    rows = []
    pid = 0
    for a in range(40):  # made up: 40 ordinary authors, 3 posts each over 3 topics
        for t in range(3):
            pid += 1
            rows.append((pid, f"topic {(a + t) % 10}", f"user{a}", "a normal sized post " * (1 + t), "Jan 1, 2010"))
    for _ in range(200):  # made up: one author posting 200 times in one topic
        pid += 1
        rows.append((pid, "topic 0", "spammer", "buy now", "Jan 1, 2010"))
    cols = list(zip(*rows))
    table = pa.table({
        "post_id": pa.array(cols[0], pa.int64()), "topic": cols[1], "author": cols[2], "content": cols[3],
        "joined_date": cols[4], "ts": pa.nulls(len(rows), pa.timestamp("us", tz="UTC")),
        "thread_url": ["u"] * len(rows), "crawled_at": pa.nulls(len(rows), pa.timestamp("us", tz="UTC")),
    })
    folder = tmp_path / "tables"
    os.makedirs(folder)
    pq.write_table(table, str(folder / "forum_posts.parquet"))
    assert set(SCHEMAS["forum_posts"].replace(",", " ").split()) >= set(table.column_names)
    flagged = {r.author: r.measure for r in anomalous_authors(spark, str(folder)).collect()}
    assert "spammer" in flagged
    assert len(flagged) <= 3
