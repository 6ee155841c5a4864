"""The briefing: everything the reports know about each account, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.numeric import ratio_half_up
from civicpulse.functions.phrases import flag_any
from civicpulse.plans.stance import Training, classify_topic_posts


def account_briefing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts, topic mentions, topic replies, sentiment and denial rate of every account, silent ones included.

    Writes ``predictions`` (one row per topic post) and ``briefing`` under the job folder. Everything is summed up per handle
    before it meets the accounts. ``mean_polarity`` and ``denial_rate`` are null without topic posts.
    """
    tr = Training(spark, data_dir, out_dir)
    tr.inp.keep_posts()
    mention = flag_any(F.col("text"), presets.MENTION)
    replied = F.col("in_reply_to_screen_name").isNotNull().cast("int")
    activity = tr.inp.current_posts().groupBy("screen_name").agg(
        F.count("*").alias("n_posts"), F.sum(mention).alias("mentions"), F.sum(mention * replied).alias("topic_replies"))

    path = f"{tr.work_dir}/predictions"
    classify_topic_posts(tr, tr.fit("random_forest")).write.parquet(path)
    # Accounts that share a handle have a topic post each; the handle has one.
    polarity = tr.inp.topic_posts().dropDuplicates(["id"]).groupBy("screen_name").agg(
        F.count("*").alias("topic_posts"), F.sum("polarity").alias("polarity"))
    denial = spark.read.parquet(path).dropDuplicates(["id"]).groupBy("screen_name").agg(F.sum("denial").alias("denial"))

    briefing = tr.inp.accounts.select(F.col("id").alias("account_id"), "name", "screen_name")
    for part in (activity, polarity, denial):
        briefing = briefing.join(part, "screen_name", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_posts", "mentions", "topic_replies", "topic_posts")]
    rates = [ratio_half_up(F.col(c), F.col("topic_posts"), 2).alias(out) for c, out in (("polarity", "mean_polarity"), ("denial", "denial_rate"))]
    briefing.select("account_id", "name", "screen_name", *counts, *rates).write.parquet(f"{tr.work_dir}/briefing")
    return spark.read.parquet(f"{tr.work_dir}/briefing")
