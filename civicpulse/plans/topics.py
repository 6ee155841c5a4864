"""Topic jobs: who mentions the topic, who never does, and who replies about it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicpulse import presets
from civicpulse.operators import posts as P
from civicpulse.operators import topics as TP
from civicpulse.plans.common import (CURRENT_POSTS_CTE, JOINED_POSTS_CTE, MENTION_RAW_SQL, MENTION_SQL,
                                     TOPIC_SQL, Inputs)
from civicpulse.plans.posts import CREATED_TS_SQL
from civicpulse.session import job_folder


def filter_phrases(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.TOPIC,
                   ignore_case: bool = False) -> DataFrame:
    """Current posts whose text contains a phrase as a plain substring."""
    posts = Inputs(spark, data_dir).current_posts()
    return P.filter_phrases(posts, phrases, ignore_case).select("id", "screen_name", "text", "in_reply_to_screen_name")


def flag_phrases(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Each current post flagged 1 when its lowercased text mentions the topic."""
    posts = Inputs(spark, data_dir).current_posts()
    return P.flag_phrases(posts, phrases).select("id", "mention")


def flag_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current post flagged 1 when it is a reply."""
    return P.flag_reply(Inputs(spark, data_dir).current_posts()).select("id", "replied")


def join_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with their account, matched by exact handle."""
    return Inputs(spark, data_dir).joined_posts()


def mentions_by_author(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Topic-mentioning posts per display name, zeros included, busiest first."""
    inp = Inputs(spark, data_dir)
    return TP.order_mentions(TP.mentions_by_name(inp.current_posts(), inp.accounts, phrases))


def mentions_by_account(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Topic-mentioning posts per account, namesakes kept apart."""
    inp = Inputs(spark, data_dir)
    return TP.mentions_by_account(inp.current_posts(), inp.accounts, phrases)


def silent_authors(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Display names that post but never mention the topic."""
    inp = Inputs(spark, data_dir)
    return TP.silent_names(TP.mentions_by_name(inp.current_posts(), inp.accounts, phrases)).orderBy("name")


def topic_coverage(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """How many posting display names mention the topic, out of all posting names."""
    inp = Inputs(spark, data_dir)
    return TP.coverage(TP.mentions_by_name(inp.current_posts(), inp.accounts, phrases))


def approx_topic_coverage(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Sketch estimates of mentioning and posting display names."""
    inp = Inputs(spark, data_dir)
    return TP.approx_coverage(inp.current_posts(), inp.accounts, phrases)


def reply_split(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Topic posts by known accounts that are and are not replies (case-sensitive phrases)."""
    inp = Inputs(spark, data_dir)
    return TP.reply_split(TP.topic_posts_by_accounts(inp.current_posts(), inp.accounts, phrases)).orderBy("replied")


def replies_by_author(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Topic replies per display name, most first."""
    inp = Inputs(spark, data_dir)
    return TP.replies_by_name(TP.topic_posts_by_accounts(inp.current_posts(), inp.accounts, phrases))


def monthly_topic_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names posting and names mentioning the topic per month, year and overall, from saved monthly sketches.

    The sketches (``month``, ``kind``, ``sketch``) are written first; longer periods merge them, so any other
    period can be answered later without reading posts again.
    """
    inp = Inputs(spark, data_dir)
    path = f"{out_dir or job_folder(spark, 'topic_sketches')}/monthly"
    TP.monthly_sketches(inp.current_posts(), inp.accounts).write.parquet(path)
    return TP.sketched_periods(spark.read.parquet(path))


# ---------------------------------------------------------------- reference SQL

FILTER_PHRASES_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT id, screen_name, text, in_reply_to_screen_name FROM current_posts WHERE {TOPIC_SQL}"""

FLAG_PHRASES_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT id, CASE WHEN {MENTION_SQL} THEN 1 ELSE 0 END AS mention FROM current_posts"""

FLAG_REPLY_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT id, CASE WHEN in_reply_to_screen_name IS NOT NULL THEN 1 ELSE 0 END AS replied FROM current_posts"""

JOIN_AUTHORS_SQL = f"""WITH {JOINED_POSTS_CTE}
SELECT * FROM joined_posts"""

MENTIONS_BY_NAME_SQL = f"""WITH {JOINED_POSTS_CTE},
by_name AS (
  SELECT name, CAST(sum(CASE WHEN {MENTION_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS mentions
  FROM joined_posts GROUP BY name)"""

MENTIONS_BY_AUTHOR_SQL = MENTIONS_BY_NAME_SQL + """
SELECT name, mentions FROM by_name ORDER BY mentions DESC, name ASC NULLS LAST"""

SILENT_AUTHORS_SQL = MENTIONS_BY_NAME_SQL + """
SELECT name, mentions FROM by_name WHERE mentions = 0 ORDER BY name"""

TOPIC_COVERAGE_SQL = MENTIONS_BY_NAME_SQL + """
SELECT CAST(count(*) FILTER (WHERE mentions > 0) AS BIGINT) AS n_mentioning, CAST(count(*) AS BIGINT) AS n_authors
FROM by_name"""

APPROX_TOPIC_COVERAGE_SQL = MENTIONS_BY_NAME_SQL + """
SELECT CAST(count(*) FILTER (WHERE mentions > 0) AS DOUBLE) AS n_mentioning_est,
       CAST(count(*) AS DOUBLE) AS n_authors_est
FROM by_name"""

MENTIONS_BY_ACCOUNT_SQL = f"""WITH {JOINED_POSTS_CTE}
SELECT account_id, screen_name, name, CAST(sum(CASE WHEN {MENTION_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS mentions
FROM joined_posts GROUP BY account_id, screen_name, name ORDER BY mentions DESC, account_id"""

REPLY_SPLIT_SQL = f"""WITH {JOINED_POSTS_CTE}
SELECT CASE WHEN in_reply_to_screen_name IS NOT NULL THEN 1 ELSE 0 END AS replied,
       CAST(count(*) AS BIGINT) AS responses
FROM joined_posts WHERE {MENTION_RAW_SQL} GROUP BY 1 ORDER BY 1"""

REPLIES_BY_AUTHOR_SQL = f"""WITH {JOINED_POSTS_CTE}
SELECT CAST(count(in_reply_to_screen_name) AS BIGINT) AS responses, name
FROM joined_posts WHERE {MENTION_RAW_SQL} GROUP BY name HAVING count(in_reply_to_screen_name) > 0
ORDER BY responses DESC, name ASC NULLS LAST"""


def topic_reply_network(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Who replies to whom about the topic: reply counts from display names to replied-to handles."""
    inp = Inputs(spark, data_dir)
    return TP.reply_network(inp.current_posts(), inp.accounts, phrases)


TOPIC_REPLY_NETWORK_SQL = f"""WITH {CURRENT_POSTS_CTE}
SELECT a.name AS from_name, p.in_reply_to_screen_name AS to_screen_name, t.name AS to_name,
       CAST(count(*) AS BIGINT) AS replies
FROM current_posts p
JOIN accounts a ON p.screen_name = a.screen_name
LEFT JOIN accounts t ON p.in_reply_to_screen_name = t.screen_name
WHERE {MENTION_SQL} AND p.in_reply_to_screen_name IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY replies DESC, from_name ASC NULLS LAST, to_screen_name"""

MONTHLY_TOPIC_SKETCHES_SQL = f"""WITH {CURRENT_POSTS_CTE},
d AS (SELECT coalesce('=' || a.name, '') AS name, {MENTION_SQL} AS m, {CREATED_TS_SQL.replace('created_at', 'p.created_at')} AS ts
      FROM current_posts p JOIN accounts a ON p.screen_name = a.screen_name),
e AS (SELECT name, m, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period FROM d WHERE ts IS NOT NULL)
SELECT period, CAST(count(DISTINCT name) FILTER (WHERE m) AS DOUBLE) AS n_mentioning_est,
       CAST(count(DISTINCT name) AS DOUBLE) AS n_authors_est
FROM e GROUP BY period"""
