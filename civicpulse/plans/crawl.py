"""Jobs on the crawl itself: JSON-lines files, hand-off to an external scorer, and what the crawl misses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import posts as P
from civicpulse.plans.common import CURRENT_POSTS_CTE, Inputs
from civicpulse.plans.posts import CREATED_TS_SQL
from civicpulse.session import job_folder
from civicpulse.sources import csvio
from civicpulse.sources.tables import ACCOUNTS, TWEETS, conform, read_json

SCORER_ANSWER = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", T.LongType()),
                              T.StructField("scoring", T.DoubleType())])
EXPORTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])


def _read_crawl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON-lines file with every field read as text, then cast: crawlers send 64-bit ids as strings."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return conform(read_json(spark, path, as_text), {}, schema)


def joined_crawl(spark: SparkSession, posts_path: str, accounts_path: str) -> DataFrame:
    """Current posts with their accounts, from JSON-lines files of crawled posts and of accounts.

    Fields that an object lacks are null. Text is lower-cased.
    """
    posts = P.current_posts(_read_crawl(spark, posts_path, TWEETS).where(F.col("id").isNotNull()))
    accounts = _read_crawl(spark, accounts_path, ACCOUNTS).where(F.col("screen_name").isNotNull()).select(
        F.col("id").alias("account_id"), F.col("created_at").alias("account_created_at"), "name", "screen_name")
    return posts.drop("created_at").join(accounts, "screen_name").select(
        "id", "account_id", "user_id", "account_created_at", "name", "screen_name", F.lower("text").alias("text"),
        "retweeted", "in_reply_to_screen_name", "in_reply_to_status_id", "in_reply_to_user_id")


def scored_elsewhere(spark: SparkSession, data_dir: str, scorer: Callable[[str, str], None],
                     out_dir: str | None = None) -> DataFrame:
    """Export all current posts as CSV, let ``scorer`` answer with another CSV, and attach its scores.

    ``scorer`` gets the folder of the export (``id``, ``text``) and the one to write its answer to: a row number,
    ``id`` and ``scoring``, with a header. Both are written and read in parallel, however many posts there are.
    """
    work = out_dir or job_folder(spark, "scored_elsewhere")
    csvio.write_csv(Inputs(spark, data_dir).current_texts().select("id", "text"), f"{work}/texts")
    scorer(f"{work}/texts", f"{work}/answer")
    texts = csvio.read_csv(spark, f"{work}/texts", EXPORTED)
    return texts.join(csvio.read_csv(spark, f"{work}/answer", SCORER_ANSWER).drop("row"), "id", "left")


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account handle: crawled posts, posts known only from replies to them, and months without posts.

    A silent handle with missing posts or empty months may be badly crawled rather than silent.
    """
    inp = Inputs(spark, data_dir)
    posts = inp.current_posts()
    handles = inp.accounts.where(F.col("screen_name").isNotNull()).select("screen_name").distinct()

    # Months are counted from year 0, in UTC whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_created_at("created_at")) / 86400).cast("int"))
    monthly = (posts.select("screen_name", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
                    .groupBy("screen_name", "month").agg(F.count(F.lit(1)).alias("n")))
    crawled = monthly.groupBy("screen_name").agg(
        F.sum("n").alias("n_posts"), F.min("month").alias("first"), F.max("month").alias("last"),
        F.count("month").alias("n_months"))

    replied_to = posts.where("in_reply_to_status_id is not null and in_reply_to_screen_name is not null").select(
        F.col("in_reply_to_screen_name").alias("screen_name"), F.col("in_reply_to_status_id").alias("id")).distinct()
    missing = replied_to.join(posts.select("id"), "id", "left_anti").groupBy("screen_name").agg(F.count(F.lit(1)).alias("n_missing"))

    def month_text(c: str):
        return F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)

    return handles.join(crawled, "screen_name", "left").join(missing, "screen_name", "left").select(
        "screen_name", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.when(F.col("first").isNotNull(), month_text("first")).alias("first_month"),
        F.when(F.col("last").isNotNull(), month_text("last")).alias("last_month"),
        (F.col("last") - F.col("first") + 1 - F.col("n_months")).cast("bigint").alias("empty_months"))


# ---------------------------------------------------------------- reference SQL

CRAWL_COMPLETENESS_SQL = f"""WITH {CURRENT_POSTS_CTE},
dated AS (SELECT screen_name, {CREATED_TS_SQL} AS ts FROM current_posts),
own AS (
  SELECT screen_name, count(*) AS n, strftime(min(ts), '%Y-%m') AS f, strftime(max(ts), '%Y-%m') AS l,
         date_diff('month', date_trunc('month', min(ts)), date_trunc('month', max(ts))) + 1
           - count(DISTINCT date_trunc('month', ts)) AS e
  FROM dated GROUP BY screen_name),
missing AS (
  SELECT in_reply_to_screen_name AS screen_name, count(DISTINCT in_reply_to_status_id) AS n
  FROM current_posts WHERE in_reply_to_status_id NOT IN (SELECT id FROM current_posts) GROUP BY 1)
SELECT h.screen_name, coalesce(own.n, 0) AS n_posts, coalesce(missing.n, 0) AS n_missing,
       f AS first_month, l AS last_month, CASE WHEN f IS NOT NULL THEN e END AS empty_months
FROM (SELECT DISTINCT screen_name FROM accounts WHERE screen_name IS NOT NULL) h
LEFT JOIN own USING (screen_name) LEFT JOIN missing USING (screen_name)"""
