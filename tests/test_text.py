"""Tokenizers and message parsing on small hand-made rows, odd ones included."""

from pyspark.sql import functions as F

from forumlens.functions.text import content_words, literal_stream_words, title_token_array
from forumlens.streaming.windows import decode_posts, split_fields

STOP = ["a", "the", "don't", "is", "of"]


def _words(spark, text, stop=STOP):
    df = spark.createDataFrame([(1, text)], "post_id long, content string")
    return [r.word for r in content_words(df, "content", stop, keep=["post_id"]).collect()]


def test_content_words_example(spark):
    assert _words(spark, "Great GPU, great price!") == ["great", "gpu", "great", "price"]


def test_content_words_edges(spark):
    # stop word matched after stripping edge punctuation; inner punctuation deleted afterwards
    assert _words(spark, "Don't... the (price) is e-mail-ready") == ["price", "emailready"]
    # no-break space and tabs split; punctuation-only pieces vanish
    assert _words(spark, "fast ssd\t--- !!") == ["fast", "ssd"]
    # non-ASCII marks stay
    assert _words(spark, "it’s café — ok") == ["it’s", "café", "—", "ok"]
    assert _words(spark, "   ") == []


def test_content_words_null_and_empty_list(spark):
    df = spark.createDataFrame([(1, None), (2, "The cat")], "post_id long, content string")
    rows = content_words(df, "content", [], keep=["post_id"]).collect()
    assert [(r.post_id, r.word) for r in rows] == [(2, "the"), (2, "cat")]


def test_title_tokens(spark):
    df = spark.createDataFrame([("Best  games: the list",), ("The a",)], "topic string")
    got = [r.t for r in df.select(title_token_array(F.col("topic"), STOP).alias("t")).collect()]
    assert got == [["best", "games:", "list"], []]


def test_literal_stream_words_example(spark):
    df = spark.createDataFrame([(' "content": "hello big world"}',)], "content string")
    got = [r.word for r in literal_stream_words(df, "content", ["big"]).collect()]
    assert got == ['"hello', 'world"}']


def _messages(spark, values):
    rows = [(i, v if v is None else bytearray(v.encode("utf-8"))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_offset long, value binary")
    return df.withColumn("msg_time", F.lit("2024-03-04 08:00:00").cast("timestamp"))


def test_decode_accepts_both_key_spellings(spark):
    msgs = _messages(spark, [
        '{"topic": "T", "author": "a", "content": "c"}',
        '{"Author": "B", "Topic": "U", "content": "d", "extra": 1}',
        '{"topic": "T", "author": null, "Author": "x"}',
        '{"topic": "T", "auth',  # made up: a truncated message
        "",
        None,
        '{"topic": "caf\\u00e9 ☕"}',
    ])
    got = [(r.topic, r.author, r.content) for r in decode_posts(msgs).orderBy("msg_offset").collect()]
    assert got == [
        ("T", "a", "c"), ("U", "B", "d"), ("T", None, None), (None, None, None), (None, None, None),
        (None, None, None), ("café ☕", None, None),
    ]


def test_split_fields_example(spark):
    msgs = _messages(spark, ['{"topic": "T", "author": null, "content": "hi"}', None])
    got = [(r.topic, r.author, r.content) for r in split_fields(msgs).orderBy("msg_offset").collect()]
    assert got == [('{"topic": "T', ' "author": null, "content": "hi"}', None), (None, None, None)]
