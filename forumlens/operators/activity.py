"""Author activity reports: posts per author, titles per author, top authors
and join-year cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.clean import join_year
from forumlens.operators.ranking import top_k


def _first_join_date() -> F.Column:
    # The join date of the row with the lowest post_id (null ids last); ties on
    # post_id take the smallest non-null date.  A struct minimum keeps this a
    # partial (map-side) aggregate.
    key = F.struct(
        F.col("post_id").isNull().alias("a"),
        F.col("post_id").alias("b"),
        F.col("joined_date").isNull().alias("c"),
        F.col("joined_date").alias("d"),
    )
    return F.min(key).getField("d")


def author_activity(posts: DataFrame) -> DataFrame:
    """(author, joined_date, num_of_posts); the null author is one group."""
    return posts.groupBy("author").agg(
        _first_join_date().alias("joined_date"),
        F.count(F.lit(1)).alias("num_of_posts"),
    )


def author_topics(posts: DataFrame, sep: str = " ") -> DataFrame:
    """Per author, the titles of all posts with a title, repeats kept, in
    post_id order (nulls last, then title), joined with ``sep``."""
    titled = posts.where(F.col("topic").isNotNull())
    sep_sql = sep.replace("'", "''")
    topics = F.expr(
        f"listagg(topic, '{sep_sql}') WITHIN GROUP (ORDER BY post_id ASC NULLS LAST, topic ASC)"
    )
    return titled.groupBy("author").agg(
        _first_join_date().alias("joined_date"),
        topics.alias("topics"),
        F.count(F.lit(1)).alias("num_of_posts"),
    )


def top_authors(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active authors: count descending, then name, null last."""
    order = [F.col("num_of_posts").desc(), F.col("author").asc_nulls_last()]
    ranked = top_k(activity, order, k)
    return ranked.select("rank", "author", "joined_date", "num_of_posts")


def cohort_sizes(posts: DataFrame) -> DataFrame:
    """Distinct authors per join year (the year is the date's last four digits)."""
    return (
        posts.where(F.col("author").isNotNull())
        .select(join_year(F.col("joined_date")).alias("join_year"), "author")
        .groupBy("join_year")
        .agg(F.count_distinct("author").alias("authors"))
    )
