"""Corpus keywords: word counts, term shares, top-k lists, lemmatized counts,
cohort title words and an approximate top-k that avoids shuffling the whole
vocabulary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import content_words, title_token_array
from forumlens.operators.clean import drop_incomplete, filter_cohort
from forumlens.operators.ranking import top_k, top_k_per_group
from forumlens.operators.sizing import maybe_broadcast
from forumlens.session import checkpoint_root


def post_words(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(post_id, word): one row per word occurrence of every post with content."""
    return content_words(posts.where(F.col("content").isNotNull()), "content", stop_words, keep=["post_id"])


def word_counts(words: DataFrame) -> DataFrame:
    """(word, count) over a bag of words."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(word, count, tf) over the contents of complete posts; tf sums to 1.

    The total is a scalar subquery over the same aggregate, so the shuffle of
    the word count is reused and nothing passes through the Python driver.
    """
    words = content_words(drop_incomplete(posts), "content", stop_words)
    counts = word_counts(words)
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("tf", F.col("count") / total.cast("double"))


def top_keywords(tf: DataFrame, k: int = 200) -> DataFrame:
    """(rank, word, count, tf): highest share first, ties by word."""
    ranked = top_k(tf, [F.col("tf").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "count", "tf")


def keyword_line(top: DataFrame, sep: str = ", ") -> DataFrame:
    """One row: the top words in rank order joined by ``sep``; '' when none."""
    sep_sql = sep.replace("'", "''")
    line = F.expr(f"listagg(word, '{sep_sql}') WITHIN GROUP (ORDER BY rank)")
    return top.agg(F.coalesce(line, F.lit("")).alias("keywords"))


def lemmatized_word_counts(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, count) after replacing each inflected form by its lemma.

    The lexicon is one row per form; it is broadcast only behind a size check.
    """
    forms = maybe_broadcast(lexicon.select("form", "lemma"))
    mapped = words.join(forms, words["word"] == forms["form"], "left")
    return word_counts(mapped.select(F.coalesce("lemma", "word").alias("word")))


def cohort_word_counts(posts: DataFrame, stop_words: Iterable[str], year: int | str = 2008) -> DataFrame:
    """(word, count): title tokens of posts whose author joined in ``year``."""
    rows = filter_cohort(posts.where(F.col("topic").isNotNull()), year)
    tokens = rows.select(F.explode(title_token_array(F.col("topic"), stop_words)).alias("word"))
    return word_counts(tokens)


def top_cohort_words(counts: DataFrame, k: int = 40) -> DataFrame:
    """(rank, word, count): the cohort's most frequent title words."""
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "count")


def approx_top_words(words: DataFrame, k: int = 200, oversample: int = 4,
                     tracked: int = 20_000, tolerance: float = 0.05) -> DataFrame:
    """The top-k words with their counts, without a vocabulary-wide shuffle if that is safe.

    A frequent-items sketch (``approx_top_k``, merged from per-task partial
    sketches of at most ``tracked`` items) nominates ``oversample * k``
    words in one pass, and a second one counts those.  The sketch also bounds
    how frequent any other word can be.  If that is more than ``tolerance``
    above the k-th count, as in a flat vocabulary, all words are counted.
    """
    n = oversample * k
    found, total = words.agg(F.expr(f"approx_top_k(word, {n}, {tracked})"), F.count("*")).first()
    counted = word_counts(words.where(F.col("word").isin([r["item"] for r in found])))
    top = counted.orderBy(F.col("count").desc(), F.col("word")).limit(k).select("word", F.col("count").cast("double").alias("count_est"))
    counts = [r["count_est"] for r in top.collect()]
    # The sketch may be wrong by 3.5 / tracked of all words, and leaves out words below twice that.
    others = max(7 * total / tracked, found[-1]["count"] if len(found) == n else 0)
    if len(counts) == k and others <= (1 + tolerance) * min(counts):
        return top
    every = word_counts(words).select("word", F.col("count").cast("double").alias("count_est"))
    return every.orderBy(F.col("count_est").desc(), F.col("word")).limit(k)


def busy_topics(posts: DataFrame, most: int = 1_000) -> list[str]:
    """The topics with more than one in ``most`` of the posts, so at most ``most`` topics
    at any data size.  Post counts are estimated: use this only to spread work."""
    found, total = posts.agg(F.expr(f"approx_top_k(topic, {most}, {10 * most})"), F.count("*")).first()
    return [r["item"] for r in found if r["count"] * most > total]


def topic_words(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """(topic, word, times) of the contents of ``posts``, all rows of a topic in one partition.

    Texts are smaller than the rows of their words, so the texts are moved to
    their topic's partition and split there.  Busy topics would overload one
    task: their words are counted where the posts are read, and the counts moved.
    A task's counted words take more memory than its texts, hence twice the usual partitions.
    """
    parts = 2 * int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = F.col("topic").isin(busy_topics(posts))
    stop_words = list(stop_words)
    words = content_words(posts.where(~busy).repartition(parts, "topic"), "content", stop_words, keep=["topic"])
    counted = content_words(posts.where(busy), "content", stop_words, keep=["topic"]).groupBy("topic", "word").agg(
        F.count(F.lit(1)).alias("times"))
    return words.withColumn("times", F.lit(1)).union(counted.repartition(parts, "topic"))


def topic_keywords(words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each topic with the highest tf-idf above 0, from rows
    (topic, word), one per occurrence, or (topic, word, times); ties by word.
    Scores that differ by rounding only, as 2 * ln(3) and ln(9) do, are ties.

    The occurrences are counted once and checkpointed with their topic's total;
    all else reads the counts.  If ``words`` has each topic in one partition, as
    ``topic_words`` returns them, counting moves no rows, and ranking few.
    """
    checkpoint_root(words.sparkSession)
    times = F.col("times") if "times" in words.columns else F.lit(1)
    counts = words.groupBy("topic", "word").agg(F.sum(times).alias("count"))
    counts = counts.withColumn("_total", F.sum("count").over(Window.partitionBy("topic"))).checkpoint()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_topics"))
    every = counts.select("topic").distinct().count()
    scored = counts.where(F.col("topic").isNotNull()).join(maybe_broadcast(spread.where(F.col("_topics") < every)), "word")
    score = F.col("count") / F.col("_total") * F.log(F.lit(every) / F.col("_topics"))
    ranked = top_k_per_group(scored.withColumn("score", score), ["topic"], [F.round("score", 12).desc(), F.col("word").asc()], k)
    return ranked.select("topic", "rank", "word", "count", "score")
