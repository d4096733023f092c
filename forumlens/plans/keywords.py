"""Keyword jobs: content words, term shares, lemmatized counts, cohort title
words and their top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import content_words, title_token_array
from forumlens.operators.clean import drop_incomplete
from forumlens.operators import keywords
from forumlens.plans.common import stop_list, table

# Word pieces in SQL: RE2 needs the Unicode white-space set spelled out to
# match Java's (?U)\s; [[:punct:]] is ASCII punctuation in both engines.
POST_WORDS_SQL = r"""
WITH pieces AS (
  SELECT post_id, unnest(regexp_split_to_array(lower(content), '[\s\x{0B}\x{85}\p{Z}]+')) AS piece
  FROM forum_posts WHERE content IS NOT NULL
), stripped AS (
  SELECT post_id, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS piece FROM pieces
)
SELECT post_id, regexp_replace(piece, '[[:punct:]]', '', 'g') AS word
FROM stripped
WHERE piece NOT IN (SELECT word FROM stop_words)
  AND regexp_replace(piece, '[[:punct:]]', '', 'g') <> ''
"""


def post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, word) for every word occurrence of every post with content."""
    posts = table(spark, tables_dir, "forum_posts").select("post_id", "content")
    return keywords.post_words(posts, stop_list(spark, tables_dir))


TITLE_TOKENS_SQL = r"""
SELECT post_id, topic,
       list_filter(list_filter(regexp_split_to_array(lower(topic), '[\s\x{0B}\x{85}\p{Z}]'), lambda t: t <> ''),
                   lambda t: NOT list_contains(s.stop, t)) AS tokens
FROM forum_posts, (SELECT list(word) AS stop FROM stop_words) s WHERE topic IS NOT NULL
"""


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, topic, tokens): titles split at single white-space characters,
    punctuation kept, stop words removed."""
    posts = table(spark, tables_dir, "forum_posts").where(F.col("topic").isNotNull())
    stop = stop_list(spark, tables_dir)
    return posts.select("post_id", "topic", title_token_array(F.col("topic"), stop).alias("tokens"))


LEMMATIZED_WORDS_SQL = f"""
SELECT coalesce(f.lemma, w.word) AS word, count(*) AS count
FROM ({POST_WORDS_SQL}) w LEFT JOIN word_forms f ON w.word = f.form
GROUP BY 1
"""


def lemmatized_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count) of post words after mapping inflected forms to lemmas."""
    words = post_words(spark, tables_dir)
    return keywords.lemmatized_word_counts(words, table(spark, tables_dir, "word_forms"))


COMPLETE_POST_WORDS_SQL = POST_WORDS_SQL.replace(
    "FROM forum_posts WHERE content IS NOT NULL",
    "FROM forum_posts WHERE content IS NOT NULL AND topic IS NOT NULL AND author IS NOT NULL",
)

TERM_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS count, count(*) / sum(count(*)) OVER () AS tf
FROM ({COMPLETE_POST_WORDS_SQL}) w GROUP BY word
"""


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, count, tf) over complete posts; tf = count / all words."""
    posts = table(spark, tables_dir, "forum_posts").select("topic", "author", "content")
    return keywords.term_frequencies(posts, stop_list(spark, tables_dir))


TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tf DESC, word) AS INTEGER) AS rank, word, count, tf
FROM ({TERM_FREQUENCIES_SQL}) t ORDER BY tf DESC, word LIMIT 200
"""


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` words with the highest share."""
    return keywords.top_keywords(term_frequencies(spark, tables_dir), k)


KEYWORD_LINE_SQL = f"""
SELECT coalesce(string_agg(word, ', ' ORDER BY rank), '') AS keywords FROM ({TOP_KEYWORDS_SQL}) k
"""


def keyword_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top keywords as one ', '-joined line."""
    return keywords.keyword_line(top_keywords(spark, tables_dir))


COHORT_WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(list_filter(regexp_split_to_array(lower(topic), '[\s\x{0B}\x{85}\p{Z}]'), lambda t: t <> ''),
                lambda t: NOT list_contains(s.stop, t))) AS word
  FROM forum_posts, (SELECT list(word) AS stop FROM stop_words) s
  WHERE topic IS NOT NULL AND suffix(joined_date, '2008')
) GROUP BY word
"""


def cohort_word_counts(spark: SparkSession, tables_dir: str, year: int = 2008) -> DataFrame:
    """(word, count) of title tokens of the ``year`` join cohort."""
    posts = table(spark, tables_dir, "forum_posts").select("topic", "joined_date")
    return keywords.cohort_word_counts(posts, stop_list(spark, tables_dir), year)


TOP_COHORT_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({COHORT_WORD_COUNTS_SQL}) c ORDER BY count DESC, word LIMIT 40
"""


def top_cohort_words(spark: SparkSession, tables_dir: str, year: int = 2008, k: int = 40) -> DataFrame:
    """The cohort's ``k`` most frequent title words."""
    return keywords.top_cohort_words(cohort_word_counts(spark, tables_dir, year), k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Approximate top-``k`` corpus words (complete posts) with estimated counts."""
    posts = table(spark, tables_dir, "forum_posts").select("topic", "author", "content")
    words = content_words(drop_incomplete(posts), "content", stop_list(spark, tables_dir))
    return keywords.approx_top_words(words, k)


TOPIC_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT topic, word, count(*) AS count
  FROM ({POST_WORDS_SQL.replace("SELECT post_id,", "SELECT topic,").replace(
      "content IS NOT NULL", "topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL")}) p GROUP BY topic, word
), s AS (
  SELECT topic, word, count, count / sum(count) OVER (PARTITION BY topic)
         * ln((SELECT count(DISTINCT topic) FROM w) / count(*) OVER (PARTITION BY word)) AS score FROM w
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY round(score, 12) DESC, word) AS INTEGER) AS rank, word, count, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""


def topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, rank, word, count, score): the ten words that set each topic's
    complete posts apart, by term frequency times inverse topic frequency.
    Words that every topic has score 0 and are left out."""
    posts = drop_incomplete(table(spark, tables_dir, "forum_posts")).select("topic", "content")
    return keywords.topic_keywords(keywords.topic_words(posts, stop_list(spark, tables_dir)))
