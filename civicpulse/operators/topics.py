"""Who mentions a topic, who never does, and who replies about it.

Reports over joined posts group by display name, so namesake accounts merge.
Flags are summed per handle before the account join: the partial aggregation
collapses a hot account's rows map-side, and the join then sees one row per
handle instead of one per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import contains_any, flag_any
from civicpulse.functions.timeparse import parse_created_at


def _per_handle(posts: DataFrame, flag) -> DataFrame:
    return (posts.where(F.col("screen_name").isNotNull())
                 .groupBy("screen_name")
                 .agg(F.count(F.lit(1)).alias("n_posts"), F.sum(flag).alias("n_flagged")))


def _with_accounts(per_handle: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.where(F.col("screen_name").isNotNull()).select(
        F.col("id").alias("account_id"), "name", "screen_name")
    return per_handle.join(acc, "screen_name", "inner")


def mentions_by_account(posts: DataFrame, accounts: DataFrame,
                        phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Mentioning posts per account with at least one joined post, namesakes apart."""
    flagged = _per_handle(posts, flag_any(F.col("text"), phrases, ignore_case=True))
    return (_with_accounts(flagged, accounts)
            .select("account_id", "screen_name", "name",
                    F.col("n_flagged").cast("bigint").alias("mentions"))
            .orderBy(F.desc("mentions"), F.asc("account_id")))


def mentions_by_name(posts: DataFrame, accounts: DataFrame,
                     phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Mentioning posts per display name, zeros included, busiest first."""
    flagged = _per_handle(posts, flag_any(F.col("text"), phrases, ignore_case=True))
    return (_with_accounts(flagged, accounts)
            .groupBy("name").agg(F.sum("n_flagged").cast("bigint").alias("mentions")))


def order_mentions(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("mentions"), F.asc_nulls_last("name"))


def silent_names(mentions: DataFrame) -> DataFrame:
    """Names whose joined posts never mention the topic."""
    return mentions.where(F.col("mentions") == 0).select("name", "mentions")


def coverage(mentions: DataFrame) -> DataFrame:
    """How many posting names mention the topic, out of all posting names."""
    return mentions.agg(F.count_if(F.col("mentions") > 0).cast("bigint").alias("n_mentioning"),
                        F.count(F.lit(1)).cast("bigint").alias("n_authors"))


def approx_coverage(posts: DataFrame, accounts: DataFrame,
                    phrases: Sequence[str] = presets.MENTION, lg_config_k: int = 14) -> DataFrame:
    """Distinct-count sketch estimates of mentioning and posting names.

    Names go into HyperLogLog sketches (``hll_sketch_agg``) that merge across
    partitions and could be kept per batch and unioned later. The sketches keep
    exact coupon lists for small counts, so small estimates are exact; with
    ``lg_config_k`` 14 the relative standard error is under 1%. A NULL name is
    one more name, counted by a flag beside the sketch.
    """
    flagged = _per_handle(posts, flag_any(F.col("text"), phrases, ignore_case=True))
    joined = _with_accounts(flagged, accounts)
    mentioning = F.col("n_flagged") > 0
    null_name = F.col("name").isNull()
    return joined.agg(
        (F.hll_sketch_estimate(F.hll_sketch_agg(F.when(mentioning, F.col("name")), lg_config_k))
         + F.coalesce(F.max(F.when(mentioning & null_name, 1).otherwise(0)), F.lit(0))).cast("double").alias("n_mentioning_est"),
        (F.hll_sketch_estimate(F.hll_sketch_agg(F.col("name"), lg_config_k))
         + F.coalesce(F.max(F.when(null_name, 1).otherwise(0)), F.lit(0))).cast("double").alias("n_authors_est"),
    )


def monthly_sketches(posts: DataFrame, accounts: DataFrame, phrases: Sequence[str] = presets.MENTION,
                     lg_config_k: int = 14) -> DataFrame:
    """Two distinct-name sketches per UTC month of creation: of ``posting`` and of ``mentioning`` names.

    Posts are reduced to one row per handle and month before the account join. NULL counts as one name.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_created_at("created_at")) / 86400).cast("int"))
    flagged = posts.select("screen_name", F.date_format(day, "yyyy-MM").alias("month"),
                           flag_any(F.col("text"), phrases, ignore_case=True).alias("mention"))
    active = flagged.where("month is not null and screen_name is not null").groupBy("screen_name", "month").agg(F.max("mention").alias("mention"))
    name = F.coalesce(F.concat(F.lit("="), "name"), F.lit("null"))
    kinds = F.when(F.col("mention") == 1, F.array(F.lit("posting"), F.lit("mentioning"))).otherwise(F.array(F.lit("posting"), F.lit(None)))
    names = _with_accounts(active, accounts).select("month", F.explode(kinds).alias("kind"), name.alias("name"))
    # A month without mentions still has its (empty) sketch.
    names = names.select("month", F.coalesce("kind", F.lit("mentioning")).alias("kind"), F.when(F.col("kind").isNotNull(), F.col("name")).alias("name"))
    return names.groupBy("month", "kind").agg(F.hll_sketch_agg("name", lg_config_k).alias("sketch"))


def sketched_periods(sketches: DataFrame) -> DataFrame:
    """Estimated distinct names for each month, each year and ``all``, by merging monthly sketches."""
    def estimate(kind: str, out: str):
        merged = F.hll_union_agg(F.when(F.col("kind") == kind, F.col("sketch")))
        return F.coalesce(F.round(F.hll_sketch_estimate(merged)), F.lit(0)).cast("double").alias(out)

    estimates = [estimate("mentioning", "n_mentioning_est"), estimate("posting", "n_authors_est")]
    periods = sketches.withColumn("period", F.explode(F.array("month", F.substring("month", 1, 4))))
    return periods.groupBy("period").agg(*estimates).unionByName(sketches.agg(*estimates).withColumn("period", F.lit("all")))


def topic_posts_by_accounts(posts: DataFrame, accounts: DataFrame,
                            phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Joined posts whose raw text contains a phrase (case-sensitive), with the reply flag."""
    acc = accounts.where(F.col("screen_name").isNotNull()).select("name", F.col("screen_name").alias("_h"))
    topic = posts.where(contains_any(F.col("text"), phrases, ignore_case=False))
    return (topic.join(acc, topic["screen_name"] == acc["_h"], "inner")
                 .select("id", "name", F.col("in_reply_to_screen_name").isNotNull().cast("int").alias("replied")))


def reply_split(topic: DataFrame) -> DataFrame:
    """Topic posts that are and are not replies."""
    return topic.groupBy("replied").agg(F.count(F.lit(1)).cast("bigint").alias("responses"))


def replies_by_name(topic: DataFrame) -> DataFrame:
    """Topic replies per name, names with at least one, most first."""
    return (topic.groupBy("name").agg(F.sum("replied").cast("bigint").alias("responses"))
                 .where(F.col("responses") > 0)
                 .select("responses", "name")
                 .orderBy(F.desc("responses"), F.asc_nulls_last("name")))


def unmatched_handles(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Post handles that match no account exactly, with counts and a lowercase-match flag."""
    per_handle = posts.groupBy("screen_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
    exact = accounts.where(F.col("screen_name").isNotNull()).select(F.col("screen_name").alias("_h")).distinct()
    lowered = (accounts.where(F.col("screen_name").isNotNull())
                       .select(F.lower("screen_name").alias("_l")).distinct())
    unmatched = per_handle.join(exact, per_handle["screen_name"] == exact["_h"], "left_anti")
    return (unmatched.join(lowered, F.lower(unmatched["screen_name"]) == lowered["_l"], "left")
                     .select("screen_name", "n_posts", F.col("_l").isNotNull().alias("lower_match")))


def reply_network(posts: DataFrame, accounts: DataFrame, phrases: Sequence[str] = presets.MENTION) -> DataFrame:
    """Topic replies as name-to-handle edges: who replies to whom about the topic.

    Replies are counted per (author handle, replied-to handle) before either
    account join, so a hot account's rows are combined map-side. The replying
    side must be a known account (exact handle); the replied-to handle keeps
    its text as sent and gets a name only when an account has exactly that handle.
    """
    edges = (posts.where(flag_any(F.col("text"), phrases, ignore_case=True) == 1)
                  .where(F.col("screen_name").isNotNull() & F.col("in_reply_to_screen_name").isNotNull())
                  .groupBy("screen_name", "in_reply_to_screen_name")
                  .agg(F.count(F.lit(1)).alias("_n")))
    acc = accounts.where(F.col("screen_name").isNotNull())
    authors = acc.select(F.col("screen_name").alias("_from"), F.col("name").alias("from_name"))
    targets = acc.select(F.col("screen_name").alias("_to"), F.col("name").alias("to_name"))
    named = (edges.join(authors, edges["screen_name"] == authors["_from"], "inner")
                  .join(targets, edges["in_reply_to_screen_name"] == targets["_to"], "left"))
    return (named.groupBy("from_name", F.col("in_reply_to_screen_name").alias("to_screen_name"), "to_name")
                 .agg(F.sum("_n").cast("bigint").alias("replies"))
                 .orderBy(F.desc("replies"), F.asc_nulls_last("from_name"), F.asc("to_screen_name")))
