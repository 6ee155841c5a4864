"""Reply jobs: conversations, and influence among the accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import flag_any
from civicpulse.operators import replies as R
from civicpulse.plans.common import CURRENT_POSTS_CTE, MENTION_SQL, Inputs
from civicpulse.session import staged


def reply_threads(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Conversations of two posts or more: who started them, how far they went and how often they mention the topic."""
    posts = Inputs(spark, data_dir).current_posts().select(
        "id", "in_reply_to_status_id", "screen_name", flag_any(F.col("text"), phrases).alias("mention"))
    return R.reply_threads(staged(posts, "posts"))


def reply_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Known handles by their influence in the network of who replies to whom."""
    inp = Inputs(spark, data_dir)
    return R.reply_influence(inp.current_posts(), inp.accounts, damping)


# ---------------------------------------------------------------- reference SQL

# Walks up from every post until there is no parent or the path closes a loop.
REPLY_THREADS_SQL = f"""WITH RECURSIVE {CURRENT_POSTS_CTE},
links AS (SELECT id, in_reply_to_status_id AS up FROM current_posts WHERE in_reply_to_status_id IN (SELECT id FROM current_posts)),
walk AS (
  SELECT id, [id] AS path FROM current_posts
  UNION ALL
  SELECT w.id, list_append(path, up) FROM walk w JOIN links l ON path[-1] = l.id WHERE NOT list_contains(path, up)),
ends AS (
  SELECT w.id, path, list_min(path[list_position(path, up):]) AS head
  FROM (SELECT id, max_by(path, len(path)) AS path FROM walk GROUP BY id) w LEFT JOIN links l ON path[-1] = l.id),
members AS (SELECT id, coalesce(head, path[-1]) AS root, list_position(path, coalesce(head, path[-1])) - 1 AS steps FROM ends)
SELECT root AS root_id, max(screen_name) FILTER (WHERE steps = 0) AS screen_name, count(*) AS n_posts,
       count(DISTINCT screen_name) AS n_authors, CAST(max(steps) AS INTEGER) AS depth,
       CAST(sum(CASE WHEN {MENTION_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS mentions
FROM members JOIN current_posts USING (id) GROUP BY root HAVING count(*) > 1"""
