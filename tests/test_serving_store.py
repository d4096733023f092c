"""The serving store keeps what earlier jobs did, and strict message parsing."""

from pyspark.sql import functions as F

from forumlens.functions.messages import parse_object
from forumlens.plans import serving
from forumlens.sources import store as st


def test_accept_twice_remove_then_count(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    before = spark.read.parquet(f"{sf0001}/topic_posts.parquet").count()
    first = serving.accept_submissions(spark, sf0001, store)
    second = serving.accept_submissions(spark, sf0001, store)
    posts = st.read_current(spark, store, "topic_posts")
    assert posts.count() == before + first.count() + second.count()
    assert posts.select("post_id").distinct().count() == posts.count()
    left = serving.cascade_removals(spark, sf0001, store)
    removed = {r[0] for r in spark.read.parquet(f"{sf0001}/removals.parquet").select("user_id").dropna().collect()}
    assert left.join(first.select("post_id"), "post_id").count() > 0
    assert left.where(F.col("user_id").isin(removed)).count() == 0
    counts = serving.user_post_counts(spark, sf0001, store)
    users = {r["user_id"] for r in counts.collect()}
    assert not users & removed
    assert counts.agg(F.sum("post_count")).first()[0] == left.where(F.col("user_id").isin(users)).count()


def test_entity_listing_names_unknown_fields(spark, sf0001):
    import pytest

    with pytest.raises(ValueError, match="age"):
        serving.list_entities(spark, sf0001, "user", ["id", "age"])
    with pytest.raises(ValueError, match="thread"):
        serving.list_entities(spark, sf0001, "thread", ["id"])


def test_only_whole_json_objects_parse(spark):
    # Made-up messages, most of them broken on purpose.
    good = ['{"topic": "T"}', ' {"topic": "a]b", "author": null} ']
    bad = ['{"topic": "T"}]', '{"topic": "T"}] junk', "{'topic': 'T'}", '{"topic": "T"} junk', '{"topic": "T"},{"topic": "U"}', '{"topic": "T', "", None, "[]", "7", '{"a": 1}\n{"b": 2}']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, v string")
    assert [r["i"] for r in rows.where(parse_object(F.col("v")).isNotNull()).orderBy("i").collect()] == [0, 1]
