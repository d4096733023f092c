"""Document collection export on made-up documents, odd ones included."""

from forumlens.plans.serving import documents_to_rows, read_json_lines

DOCS = [
    (1, '{"_id": {"$oid": "1"}, "topic": "T", "author": "a", "joinedDate": "Mar 5, 2008"}'),
    (2, '{"author": "", "topic": null, "content": "caf\\u00e9", "extra": [1]}'),
    (3, '{"_id": {"$oid": "3"}, "topic": "T", "auth'),  # made up: a truncated line
    (4, '["not", "an", "object"]'),
    (5, '{"Topic": "upper", "joineddate": "x"}'),
    (6, '{"_id": {"$oid": "1"}, "topic": "T", "author": "a", "joinedDate": "Mar 5, 2008"}'),
]


def test_documents_to_rows(spark):
    df = spark.createDataFrame(DOCS, "doc_no long, body string")
    rows, rejected = documents_to_rows(df)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        (1, "T", "a", "Mar 5, 2008", None),
        (2, None, "", None, "café"),
        (5, None, None, None, None),
        (6, "T", "a", "Mar 5, 2008", None),
    ]
    assert sorted(r.doc_no for r in rejected.collect()) == [3, 4]


def test_read_json_lines_numbers_lines_in_order(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-0.json").write_text("\n".join(b for _, b in DOCS[:3]) + "\n", encoding="utf-8")
    (folder / "part-1.json").write_text("\n".join(b for _, b in DOCS[3:]) + "\n", encoding="utf-8")
    lines = read_json_lines(spark, str(folder))
    assert sorted(tuple(r) for r in lines.collect()) == sorted(DOCS)
