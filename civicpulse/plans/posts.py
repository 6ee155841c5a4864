"""Jobs over the raw tables: registration, ingest, current posts and hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import presets
from civicpulse.functions.phrases import flag_any
from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import numbering
from civicpulse.operators import topics as TP
from civicpulse.plans.common import CURRENT_POSTS_CTE, MENTION_SQL, Inputs
from civicpulse.session import job_folder
from civicpulse.sources import csvio, ingest, tables
from civicpulse.sources.keyed import KeyedTable

POSTS_ORDER = ("collected_at",)


def register_tables(spark: SparkSession, data_dir: str, database: str = "civicpulse",
                    cache: bool = False) -> DataFrame:
    """Publish the six input tables in ``database``; one row per table with its sizes."""
    return tables.register_tables(spark, data_dir, database, cache)


def describe_table(spark: SparkSession, data_dir: str, database: str = "civicpulse") -> DataFrame:
    """Columns and simple types of each table registered from ``data_dir``."""
    tables.register_tables(spark, data_dir, database, cache=False)
    return tables.describe_tables(spark, database)


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed posts table with ``created_ts``; unreadable times also go to a quarantine table."""
    raw = tables.load_table(spark, data_dir, "tweets")
    out = out_dir or job_folder(spark, "ingest_posts")
    return ingest.ingest(spark, raw, ingest.typed_posts(raw), out)


def ingest_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed accounts table with ``created_ts``; unreadable times also go to a quarantine table."""
    raw = tables.load_table(spark, data_dir, "accounts")
    out = out_dir or job_folder(spark, "ingest_accounts")
    return ingest.ingest(spark, raw, ingest.typed_accounts(raw), out)


def posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current-posts table at ``path``: one row per id, latest crawl winning."""
    return KeyedTable(spark, path, "id", POSTS_ORDER)


def current_posts(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the crawled rows into the posts table and return the current table."""
    table = posts_table(spark, table_path or job_folder(spark, "posts"))
    table.upsert(tables.load_table(spark, data_dir, "tweets"))
    return table.current()


def export_texts(spark: SparkSession, data_dir: str, limit: int = 1_000_000,
                 out_dir: str | None = None) -> DataFrame:
    """The ``limit`` current posts with the smallest ids as ``(id, text)``, written as CSV and read back.

    The folder's files follow the order of the ids; large extracts have several.
    """
    posts = Inputs(spark, data_dir).current_posts()
    extract = numbering.first_rows(posts, "id", limit).select("id", "text").orderBy("id")
    path = out_dir or job_folder(spark, "export_texts")
    csvio.write_csv(extract, path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    return csvio.read_csv(spark, path, schema)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current posts' id, handle, text and replied-to id, written as CSV and read back."""
    posts = Inputs(spark, data_dir).current_posts()
    cols = posts.select("id", "screen_name", "text", "in_reply_to_status_id")
    path = out_dir or job_folder(spark, "csv_round_trip")
    csvio.write_csv(cols, path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("in_reply_to_status_id", T.LongType())])
    return csvio.read_csv(spark, path, schema)


def unmatched_post_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post handles that no account has, which the account join would drop."""
    inp = Inputs(spark, data_dir)
    return TP.unmatched_handles(inp.current_posts(), inp.accounts)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled rows 1..N by ``row_no``."""
    labelled = tables.load_table(spark, data_dir, "stance_training").select("row_no", "tweet")
    return numbering.assign_ids(labelled, "row_no", out="id").select("id", "row_no", "tweet")


def topic_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts and topic-mentioning posts per UTC calendar month of creation."""
    posts = Inputs(spark, data_dir).current_posts()
    ts = parse_created_at("created_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    monthly = (posts.select(F.date_format(day, "yyyy-MM").alias("month"),
                            flag_any(F.col("text"), presets.MENTION).alias("mention"))
                    .where(F.col("month").isNotNull())
                    .groupBy("month")
                    .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"),
                         F.sum("mention").cast("bigint").alias("n_mentions")))
    return monthly.orderBy("month")


# ---------------------------------------------------------------- reference SQL

# DuckDB parse of the three creation-time forms, as UTC timestamps.
CREATED_TS_SQL = """CASE
  WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}$')
    THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y')
  WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_matches(created_at, '^[0-9]+$') THEN epoch_ms(TRY_CAST(created_at AS BIGINT))
END"""

INGEST_POSTS_SQL = f"""SELECT id, user_id, screen_name, text, retweeted, in_reply_to_screen_name, in_reply_to_status_id,
       in_reply_to_user_id, source, collected_at, {CREATED_TS_SQL} AS created_ts
FROM tweets"""

INGEST_ACCOUNTS_SQL = f"""SELECT id, name, screen_name, {CREATED_TS_SQL} AS created_ts, description FROM accounts"""

CURRENT_POSTS_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT * FROM current_posts"""

REGISTER_TABLES_SQL = """
SELECT 'tweets' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 11 AS n_columns FROM tweets
UNION ALL SELECT 'accounts', CAST(count(*) AS BIGINT), 5 FROM accounts
UNION ALL SELECT 'stance_training', CAST(count(*) AS BIGINT), 4 FROM stance_training
UNION ALL SELECT 'lexicon_polarity', CAST(count(*) AS BIGINT), 2 FROM lexicon_polarity
UNION ALL SELECT 'lexicon_shifters', CAST(count(*) AS BIGINT), 2 FROM lexicon_shifters
UNION ALL SELECT 'dictionary_words', CAST(count(*) AS BIGINT), 1 FROM dictionary_words"""

EXPORT_TEXTS_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT id, text FROM current_posts ORDER BY id LIMIT 1000000"""

CSV_ROUND_TRIP_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT id, screen_name, text, in_reply_to_status_id FROM current_posts"""

UNMATCHED_POST_HANDLES_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT p.screen_name, CAST(count(*) AS BIGINT) AS n_posts,
       coalesce(bool_or(lower(p.screen_name) IN (SELECT lower(screen_name) FROM accounts WHERE screen_name IS NOT NULL)), false) AS lower_match
FROM current_posts p
WHERE p.screen_name IS NULL OR p.screen_name NOT IN (SELECT screen_name FROM accounts WHERE screen_name IS NOT NULL)
GROUP BY p.screen_name"""

ASSIGN_IDS_SQL = """SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS id, row_no, tweet FROM stance_training"""

TOPIC_MENTIONS_BY_MONTH_SQL = f"""WITH {CURRENT_POSTS_CTE},
dated AS (SELECT {CREATED_TS_SQL} AS ts, text FROM current_posts)
SELECT strftime(ts, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_posts,
       CAST(sum(CASE WHEN {MENTION_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS n_mentions
FROM dated WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREAM_HOURLY_MENTIONS_SQL = f"""WITH dated AS (SELECT id, collected_at, {MENTION_SQL} AS mention, {CREATED_TS_SQL} AS ts FROM tweets)
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT id) AS n_posts, count(DISTINCT id) FILTER (WHERE mention) AS n_mentions
FROM dated WHERE ts <= collected_at AND ts >= collected_at - INTERVAL 48 HOURS GROUP BY 1"""
