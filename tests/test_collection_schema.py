"""Schema inference over JSON documents made up for the tests, some broken on purpose."""

import pytest

from forumlens.operators.schema import distinct_names, table_schema
from forumlens.plans.collection import collection_schema

DOCS = [
    '{"_id": {"$oid": "1"}, "n": 1, "x": 1, "mixed": {"gone": 1}, "o": {"a": 1, "b": [1, 2.5]}, "Topic": "T"}',
    '{"n": 2, "x": 1.0, "mixed": "text", "o": {"a": null, "c": {}}, "topic": "t", "e": [], "big": 9223372036854775808}',
    '{"n": null, "x": 1e2, "o": null, "l": [{"k": true}, {"k": null, "m": "s"}, null], "big": 1, "never": null, "ll": [[1], ["a"]]}',
    '{"n": 3} junk', '{"n": "cut', "[1]", "", '{"n": NaN}', "{}",
]
FIELDS = {
    ("n", "bigint", 3, 2), ("x", "double", 3, 3), ("mixed", "string", 2, 2), ("o", "object", 3, 2), ("o.a", "bigint", 2, 1),
    ("o.b", "array", 1, 1), ("o.b[]", "double", 1, 1), ("o.c", "object", 1, 1), ("Topic", "string", 1, 1), ("topic", "string", 1, 1),
    ("e", "array", 1, 1), ("big", "double", 2, 2), ("l", "array", 1, 1), ("l[]", "object", 1, 1), ("l[].k", "boolean", 1, 1),
    ("l[].m", "string", 1, 1), ("never", "string", 1, 0), ("ll", "array", 1, 1), ("ll[]", "array", 1, 1), ("ll[][]", "string", 1, 1),
}


@pytest.mark.parametrize("partitions", [1, 5])
def test_mixed_missing_and_nested_keys_give_one_schema(spark, tmp_path, partitions):
    docs = spark.createDataFrame(list(enumerate(DOCS)), "doc_no long, body string").repartition(partitions)
    docs.write.parquet(str(tmp_path / "member_docs.parquet"))
    got = collection_schema(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == FIELDS
    stored = spark.read.parquet(str(tmp_path / "out/documents"))
    assert stored.count() == 4 and "_id" not in stored.columns
    assert sorted(c for c in stored.columns if c.lower().startswith("topic")) == ["Topic", "topic_2"]
    rows = {r["n"]: r for r in stored.where("n is not null").collect()}
    assert rows[1]["mixed"] == '{"gone":1}' and rows[1]["o"]["b"] == [1.0, 2.5] and rows[2]["topic_2"] == "t" and rows[1]["topic_2"] is None


def test_no_documents_give_no_fields(spark, tmp_path):
    spark.createDataFrame([(1, "broken")], "doc_no long, body string").write.parquet(str(tmp_path / "member_docs.parquet"))
    assert collection_schema(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


def test_names_that_differ_in_case_only():
    schema = table_schema([(["a"], "string"), (["A"], "bigint"), (["a_2"], "string"), (["o"], "array"), (["o", None], "object"), (["o", None, "k"], "double")])
    assert distinct_names(schema).simpleString() == "struct<A:bigint,a_3:string,a_2:string,o:array<struct<k:double>>>"
