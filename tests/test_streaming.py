"""Streaming jobs: restarts, several micro-batches, and late posts.

The message log is replayed from the given table as several files in a
scratch folder, so the jobs see it arrive in pieces.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from forumlens.plans import messages as mp
from forumlens.sources.tables import read_stream_table
from forumlens.streaming import jobs


def _stage(src_tables, folder, pieces):
    table = pq.read_table(os.path.join(src_tables, "post_stream.parquet")).sort_by("msg_offset")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return table, paths


def test_archive_survives_restart(spark, sf0001, tmp_path):
    log = str(tmp_path / "log" / "post_stream.parquet")
    table, _ = _stage(sf0001, log + "_all", 4)
    os.makedirs(log)
    files = sorted(os.listdir(log + "_all"))
    for f in files[:2]:
        os.rename(os.path.join(log + "_all", f), os.path.join(log, f))
    out, ck = str(tmp_path / "posts"), str(tmp_path / "ck")
    tables = str(tmp_path / "log")

    def run():
        q = jobs.archive(read_stream_table(spark, tables, "post_stream", max_files_per_trigger=1), out, ck, available_now=True)
        q.awaitTermination()

    run()
    # Lose the commit of the last batch, as a crash after writing would.
    commits = [c for c in os.listdir(os.path.join(ck, "commits")) if c.isdigit()]
    last = max(commits, key=int)
    os.remove(os.path.join(ck, "commits", last))
    crc = os.path.join(ck, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for f in files[2:]:
        os.rename(os.path.join(log + "_all", f), os.path.join(log, f))
    run()
    got = spark.read.parquet(out)
    assert got.count() == table.num_rows
    assert got.select("msg_offset").distinct().count() == table.num_rows
    dates = {r.ingest_date for r in got.select("ingest_date").distinct().collect()}
    assert dates <= {dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 3)}


def test_leaderboard_over_many_batches_equals_batch(spark, sf001, tmp_path):
    tables = str(tmp_path / "log")
    _stage(sf001, os.path.join(tables, "post_stream.parquet"), 5)
    sink, ck = str(tmp_path / "board"), str(tmp_path / "ck")
    q = jobs.leaderboard(read_stream_table(spark, tables, "post_stream", max_files_per_trigger=1), sink, ck,
                         available_now=True)
    q.awaitTermination()
    # One batch for each file, and one without posts that moves the watermark.
    assert len([d for d in os.listdir(sink) if d.startswith("batch=")]) == 6
    arrays = jobs.read_leaderboard(spark, sink).first()
    far = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    want = mp.latest_leaderboard(spark, sf001, as_of=far).orderBy("rank").collect()
    assert arrays.authors == [r.author for r in want]
    assert arrays.counts == [r["count"] for r in want]


def test_bounded_windows_drop_late_posts(spark, tmp_path):
    folder = tmp_path / "log" / "post_stream.parquet"
    os.makedirs(folder)
    schema = pa.schema([("msg_offset", pa.int64()), ("shard", pa.int32()), ("value", pa.binary()), ("msg_time", pa.timestamp("us", tz="UTC"))])

    def write(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table([list(c) for c in cols], schema=schema), str(folder / name))

    base = dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
    msg = b'{"topic": "t", "author": "ann", "content": "x"}'
    write("a.parquet", [(i, 0, msg, base + dt.timedelta(minutes=i)) for i in range(10)])
    write("b.parquet", [(100, 0, msg, base + dt.timedelta(minutes=20))])
    # made up: a post that arrives long after its time, once the watermark has moved on
    write("c.parquet", [(101, 0, msg, base - dt.timedelta(minutes=30)), (102, 0, msg, base + dt.timedelta(minutes=21))])
    for i, name in enumerate(["a.parquet", "b.parquet", "c.parquet"]):
        os.utime(folder / name, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.bounded_windows(read_stream_table(spark, str(tmp_path / "log"), "post_stream", max_files_per_trigger=1),
                             out, ck, available_now=True)
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    starts = {r.window_start.replace(tzinfo=None) for r in rows}
    assert (base - dt.timedelta(minutes=30)).replace(tzinfo=None) not in starts
    assert all(r["count"] <= 2 for r in rows)
    assert len(rows) >= 10


def test_window_counts_stream_equals_batch(spark, sf001, tmp_path):
    from forumlens.streaming import windows

    tables = str(tmp_path / "log")
    _stage(sf001, os.path.join(tables, "post_stream.parquet"), 4)
    stream = read_stream_table(spark, tables, "post_stream", max_files_per_trigger=1)
    counts = windows.sliding_counts(windows.decode_posts(stream), "author")
    path, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    jobs.update_log(counts, path, ck, available_now=True).awaitTermination()
    got = jobs.read_latest(spark, path, ["window_start", "author"])
    want = mp.author_window_counts(spark, sf001)
    cols = ["window_start", "window_end", "author", "count"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_chart_series(spark):
    from forumlens.streaming.windows import chart_series

    ranked = spark.createDataFrame([(2, "b", 3, "w"), (1, "a", 5, "w"), (1, "c", 1, "v")], "rank int, author string, count long, g string")
    rows = {r.g: (r.authors, r.counts) for r in chart_series(ranked, "author", "count", ["g"]).collect()}
    assert rows == {"w": (["a", "b"], [5, 3]), "v": (["c"], [1])}


def test_trending_stream_equals_batch(spark, sf001, tmp_path):
    from forumlens.streaming import windows

    tables = str(tmp_path / "log")
    _stage(sf001, os.path.join(tables, "post_stream.parquet"), 3)
    stream = read_stream_table(spark, tables, "post_stream", max_files_per_trigger=1)
    sink, ck = str(tmp_path / "trending"), str(tmp_path / "ck")
    jobs.trending_job(windows.decode_posts(stream), "author", sink, ck, available_now=True).awaitTermination()
    got = jobs.read_newest_batch(spark, sink)
    want = mp.trending_authors_per_window(spark, sf001)
    cols = ["window_start", "rank", "author", "count"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_bounded_leaderboard_reads_final_windows(spark, sf001, tmp_path):
    tables = str(tmp_path / "log")
    _stage(sf001, os.path.join(tables, "post_stream.parquet"), 3)
    out, ck = str(tmp_path / "windows"), str(tmp_path / "ck")
    jobs.bounded_windows(read_stream_table(spark, tables, "post_stream", max_files_per_trigger=1), out, ck,
                         available_now=True).awaitTermination()
    as_of = dt.datetime(2024, 3, 4, 20, 0, tzinfo=dt.timezone.utc)
    got = [tuple(r) for r in jobs.bounded_leaderboard(spark, out, as_of).orderBy("rank").collect()]
    want = [tuple(r) for r in mp.latest_leaderboard(spark, sf001, as_of=as_of).orderBy("rank").collect()]
    assert got == want


def test_leaderboard_resumes_without_double_counting(spark, sf001, tmp_path):
    log = tmp_path / "log" / "post_stream.parquet"
    staged = tmp_path / "staged"
    _stage(sf001, str(staged), 4)
    os.makedirs(log)
    files = sorted(os.listdir(staged))
    sink, ck = str(tmp_path / "board"), str(tmp_path / "ck")

    def run():
        stream = read_stream_table(spark, str(tmp_path / "log"), "post_stream", max_files_per_trigger=1)
        jobs.leaderboard(stream, sink, ck, available_now=True).awaitTermination()

    for f in files[:2]:
        os.rename(staged / f, log / f)
    run()
    for f in files[2:]:
        os.rename(staged / f, log / f)
    run()
    arrays = jobs.read_leaderboard(spark, sink).first()
    far = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    want = mp.latest_leaderboard(spark, sf001, as_of=far).orderBy("rank").collect()
    assert (arrays.authors, arrays.counts) == ([r.author for r in want], [r["count"] for r in want])


def test_read_leaderboard_counts_replayed_rows_once(spark, tmp_path):
    # made up: two emissions, the newer one replayed twice
    old = '{"window":{"start":"2024-03-04T08:00:00Z","end":"2024-03-04T08:02:00Z"},"author":"x","count":9,' \
          '"start":"2024-03-04T08:00:00Z","end":"2024-03-04T08:02:00Z","current_timestamp":"2024-03-04T08:03:00Z"}'
    new = ['{"window":{"start":"2024-03-04T08:01:00Z","end":"2024-03-04T08:03:00Z"},"author":"%s","count":%d,'
           '"start":"2024-03-04T08:01:00Z","end":"2024-03-04T08:03:00Z","current_timestamp":"2024-03-04T08:04:00Z"}' % (a, c)
           for a, c in (("b", 2), ("a", 5), ("c", 2))]
    folder = tmp_path / "board"
    folder.mkdir()
    (folder / "one.json").write_text("\n".join([old] + new) + "\n")
    (folder / "replay.json").write_text("\n".join(new) + "\n")
    got = jobs.read_leaderboard(spark, str(folder)).first()
    assert (got.authors, got.counts) == (["a", "b", "c"], [5, 2, 2])


def test_console_top_authors_counts_arrival_windows(spark, sf0001):
    from pyspark.sql import functions as F

    from forumlens.plans import stream_jobs
    from forumlens.streaming.windows import split_fields

    got = stream_jobs.console_top_authors(spark, sf0001).collect()
    # One micro-batch stamped with one arrival time: every message lies in
    # the same two windows, so each author's count is its message count.
    counts = split_fields(spark.read.parquet(os.path.join(sf0001, "post_stream.parquet"))).groupBy("author").count()
    exact = {r.author: r["count"] for r in counts.where(F.col("author").isNotNull()).collect()}
    assert len(got) == 10
    assert all(exact[r.author] == r["count"] for r in got if r.author is not None)
    assert max(r["count"] for r in got) == max(exact.values())
