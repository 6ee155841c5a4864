"""Post-level operators: current posts, the account join, scores, flags and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import contains_any, flag_any
from civicpulse.sources.keyed import latest_rows


def current_posts(tweets: DataFrame) -> DataFrame:
    """One row per post id: the latest crawl wins, ties broken by the whole row."""
    return latest_rows(tweets, "id", ["collected_at"])


def join_authors(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach each post's account by exact handle equality (inner join).

    NULL handles never match. The join is left to the planner: adaptive
    execution broadcasts the account side when its measured size is small and
    otherwise splits the hot handle's partition in a sort-merge join.
    """
    acc = accounts.where(F.col("screen_name").isNotNull()).select(
        F.col("id").alias("account_id"), "name", F.col("screen_name").alias("_handle"))
    return (posts.join(acc, posts["screen_name"] == acc["_handle"], "inner")
                 .drop("_handle"))


def joined_posts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The columns other reports read from joined posts."""
    return join_authors(posts, accounts).select(
        "id", "account_id", "name", "screen_name", "text", "in_reply_to_screen_name")


def join_scores(joined: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join scores by post id; posts without a score keep a NULL scoring."""
    return joined.join(scores.select("id", "scoring"), "id", "left")


def to_polarity(df: DataFrame, score_col: str = "scoring", out: str = "polarity",
                unscored: str = "negative") -> DataFrame:
    """+1 when the score is above 0, else -1.

    Zero and negative scores give -1. A missing score gives -1 too
    (``unscored="negative"``, the study's rule) or NULL (``unscored="null"``),
    which keeps unscored posts out of means and deviations.
    """
    if unscored not in ("negative", "null"):
        raise ValueError("unscored must be 'negative' or 'null'")
    polarity = F.when(F.col(score_col) > 0, F.lit(1)).otherwise(F.lit(-1))
    if unscored == "null":
        polarity = F.when(F.col(score_col).isNotNull(), polarity)
    return df.withColumn(out, polarity)


def sign_level(df: DataFrame, level_col: str = "sentiment_level", out: str = "level") -> DataFrame:
    """Recode a boolean level as +1 (true) or -1 (false); NULL stays NULL."""
    c = F.col(level_col)
    return df.withColumn(out, F.when(c, F.lit(1)).when(~c, F.lit(-1)))


def filter_phrases(posts: DataFrame, phrases: Sequence[str] = presets.TOPIC,
                   ignore_case: bool = False) -> DataFrame:
    """Posts whose text contains any phrase as a plain substring (NULL text never matches)."""
    return posts.where(contains_any(F.col("text"), phrases, ignore_case))


def flag_phrases(posts: DataFrame, phrases: Sequence[str] = presets.MENTION,
                 ignore_case: bool = True, out: str = "mention") -> DataFrame:
    """Add ``out`` = 1 when the (lowercased) text contains any phrase, else 0."""
    return posts.withColumn(out, flag_any(F.col("text"), phrases, ignore_case))


def flag_reply(posts: DataFrame, out: str = "replied") -> DataFrame:
    """Add ``out`` = 1 when ``in_reply_to_screen_name`` is not NULL, else 0."""
    return posts.withColumn(out, F.col("in_reply_to_screen_name").isNotNull().cast("int"))
