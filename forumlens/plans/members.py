"""Member jobs over both sources of members: scraped posts and member documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.dates import utc_date
from forumlens.operators.clean import clean_author
from forumlens.plans.common import table
from forumlens.plans.serving import COLLECTION_TO_PARQUET_SQL, documents_to_rows

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_MONTH = f"({'|'.join(MONTHS)})"
# 'Mar 5, 2008' and '5 Mar 2008'.
_MONTH_FIRST = rf"\A{_MONTH} ([0-9]{{1,2}}), ([0-9]{{4}})\z"
_DAY_FIRST = rf"\A([0-9]{{1,2}}) {_MONTH} ([0-9]{{4}})\z"


def join_date(text: Column) -> Column:
    """The calendar date that a join-date text states, else null ('Yesterday')."""

    def read(pattern: str, month: int, day: int) -> Column:
        number = F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(text, pattern, month))
        return F.concat_ws("-", F.regexp_extract(text, pattern, 3), number, F.regexp_extract(text, pattern, day))

    written = F.when(text.rlike(_MONTH_FIRST), read(_MONTH_FIRST, 1, 2)).when(text.rlike(_DAY_FIRST), read(_DAY_FIRST, 2, 1))
    return written.try_cast("date")


def members(posts: DataFrame, docs: DataFrame) -> DataFrame:
    """(author, joined, posts, documents) of every known author of ``posts``
    (author, joined_date, post_id) and ``docs`` (author, joined_date, body)."""

    def known(rows: DataFrame, item: str) -> DataFrame:
        rows = rows.where(clean_author(F.col("author")).isNotNull())
        return rows.groupBy("author").agg(F.min(join_date(F.col("joined_date"))).alias("joined"), F.count_distinct(item).alias(item))

    # One row for each author and source; no join of the two sources is needed.
    both = known(posts, "post_id").unionByName(known(docs, "body"), allowMissingColumns=True)
    return both.groupBy("author").agg(
        F.min("joined").alias("joined"), F.coalesce(F.sum("post_id"), F.lit(0)).alias("posts"),
        F.coalesce(F.sum("body"), F.lit(0)).alias("documents"))


MEMBER_DIRECTORY_SQL = f"""
WITH docs AS (SELECT c.author, c.joined_date, m.body FROM ({COLLECTION_TO_PARQUET_SQL}) c JOIN member_docs m USING (doc_no)),
rows AS (
  SELECT author, joined_date, post_id, NULL AS body FROM forum_posts
  UNION ALL SELECT author, joined_date, NULL, body FROM docs
), dated AS (
  SELECT author, post_id, body, CASE
    WHEN regexp_full_match(joined_date, '{_MONTH} [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime(joined_date, '%b %d, %Y')
    WHEN regexp_full_match(joined_date, '[0-9]{{1,2}} {_MONTH} [0-9]{{4}}') THEN try_strptime(joined_date, '%d %b %Y') END AS joined
  FROM rows WHERE author NOT IN ('', 'Null')
)
SELECT author, CAST(min(joined) AS DATE) AS joined, count(DISTINCT post_id) AS posts, count(DISTINCT body) AS documents
FROM dated GROUP BY author
"""


def member_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per known member of the forum: author, earliest stated join date
    (null if none can be read), distinct posts and distinct member documents."""
    docs, _ = documents_to_rows(table(spark, tables_dir, "member_docs"), keep=("body",))
    return members(table(spark, tables_dir, "forum_posts"), docs)


COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT p.author, CAST(year(m.joined) AS INTEGER) AS join_year, CAST(date_trunc('month', p.ts) AS DATE) AS month
  FROM forum_posts p JOIN ({MEMBER_DIRECTORY_SQL}) m ON p.author = m.author WHERE m.joined IS NOT NULL
), sizes AS (SELECT join_year, count(DISTINCT author) AS members FROM a GROUP BY join_year)
SELECT join_year, month, count(*) AS active, any_value(members) AS members, count(*) / any_value(members) AS share
FROM a JOIN sizes USING (join_year) WHERE month IS NOT NULL GROUP BY join_year, month
"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join year and UTC month with activity: members of that year who
    posted in the month, all its members who ever posted, and the share.

    Every author also gets a row without a month, so that one aggregation gives
    the months' counts and the cohorts' sizes.
    """
    joined = member_directory(spark, tables_dir).where("joined IS NOT NULL").select("author", F.year("joined").alias("join_year"))
    month = F.trunc(utc_date(F.col("ts")), "month")
    active = table(spark, tables_dir, "forum_posts").select(
        "author", F.explode(F.array(month, F.lit(None).cast("date"))).alias("month")).distinct()
    counts = active.join(joined, "author").groupBy("join_year", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month").isNull(), F.col("active"))).over(Window.partitionBy("join_year"))
    return counts.withColumn("members", size).where("month IS NOT NULL").withColumn("share", F.col("active") / F.col("members"))
