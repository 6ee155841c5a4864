"""Jobs on how the topic spreads over accounts and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import flag_any
from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import posts as P
from civicpulse.operators import spread
from civicpulse.plans.common import CURRENT_POSTS_CTE, Inputs
from civicpulse.plans.posts import CREATED_TS_SQL


def _dated_posts(inp: Inputs) -> DataFrame:
    """Joined posts with their creation time."""
    return P.join_authors(inp.current_posts(), inp.accounts).withColumn("created_ts", parse_created_at("created_at"))


def wording_adoption(spark: SparkSession, data_dir: str, wordings: Sequence[str] = presets.WORDINGS) -> DataFrame:
    """Which account took up which wording of the topic, and after whom."""
    inp = Inputs(spark, data_dir)
    return spread.wording_adoption(_dated_posts(inp), inp.accounts, wordings)


def topic_bursts(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION, start_cost: float = 1.0) -> DataFrame:
    """Periods in which an account suddenly mentions the topic far more often than usual."""
    posts = _dated_posts(Inputs(spark, data_dir)).withColumn("mention", flag_any(F.col("text"), phrases))
    return spread.topic_bursts(posts, start_cost)


# ---------------------------------------------------------------- reference SQL

WORDING_ADOPTION_SQL = f"""WITH {CURRENT_POSTS_CTE},
dated AS (
  SELECT p.id, a.id AS account_id, lower(p.text) AS text, p.in_reply_to_screen_name AS replied, {CREATED_TS_SQL.replace('created_at', 'p.created_at')} AS ts
  FROM current_posts p JOIN accounts a ON p.screen_name = a.screen_name),
uses AS (
  SELECT account_id, wording, ts, id FROM dated, (SELECT unnest({list(presets.WORDINGS)}) AS wording)
  WHERE ts IS NOT NULL AND contains(text, wording)),
first AS (SELECT account_id, wording, min((ts, id)) AS f FROM uses GROUP BY ALL),
source AS (
  SELECT f.account_id, f.wording, max((u.ts, u.id, u.account_id)) AS s
  FROM first f JOIN dated r ON r.account_id = f.account_id AND r.ts <= f.f[1]
  JOIN accounts a ON a.screen_name = r.replied AND a.id <> f.account_id
  JOIN uses u ON u.account_id = a.id AND u.wording = f.wording AND u.ts < f.f[1]
  GROUP BY ALL)
SELECT account_id, wording, f[2] AS first_id, f[1] AS first_ts, s[3] AS source_account_id, s[2] AS source_id, s[1] AS source_ts
FROM first LEFT JOIN source USING (account_id, wording)"""
