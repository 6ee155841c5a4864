"""How the topic spreads: who took up a wording after whom, and when an account suddenly talks about it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.phrases import flag_any
from civicpulse.operators.asof import last_before
from civicpulse.session import staged


def wording_adoption(posts: DataFrame, accounts: DataFrame, wordings: Sequence[str]) -> DataFrame:
    """Each account's first use of a wording, and the latest earlier use by an account it had replied to.

    ``posts`` holds ``id, account_id, text, in_reply_to_screen_name, created_ts``. The source is another account whose
    handle the first one had replied to by then. Returns ``account_id``, ``wording``, ``first_id``, ``first_ts``,
    ``source_account_id``, ``source_id`` and ``source_ts``, the last three null without a source.
    """
    posts = posts.where("created_ts is not null")
    used = F.array_compact(F.array(*[F.when(flag_any(F.col("text"), [w]) == 1, F.lit(w)) for w in wordings]))
    uses = staged(posts.select("account_id", F.explode(used).alias("wording"), "created_ts", "id"), "uses")
    first = uses.groupBy("account_id", "wording").agg(F.min(F.struct("created_ts", "id")).alias("first"))
    first = staged(first.select("account_id", "wording", F.col("first.id").alias("first_id"), F.col("first.created_ts").alias("first_ts")), "first-uses")

    replied = posts.where("in_reply_to_screen_name is not null").groupBy("account_id", "in_reply_to_screen_name").agg(F.min("created_ts").alias("since"))
    named = accounts.select(F.col("id").alias("source_account_id"), F.col("screen_name").alias("in_reply_to_screen_name"))
    known = replied.join(named, "in_reply_to_screen_name").where("source_account_id <> account_id")
    asked = first.join(known, "account_id").where("since <= first_ts").select(
        F.col("account_id").alias("adopter"), "wording", F.col("source_account_id").alias("account_id"), F.col("first_ts").alias("created_ts")).distinct()
    found = last_before(asked, uses, ["account_id", "wording"], "created_ts").where("last is not null")
    source = found.groupBy(F.col("adopter").alias("account_id"), "wording").agg(F.max(F.struct("last", "account_id")).alias("source"))
    return first.join(source, ["account_id", "wording"], "left").select(
        "account_id", "wording", "first_id", "first_ts", F.col("source.account_id").alias("source_account_id"),
        F.col("source.last.id").alias("source_id"), F.col("source.last.created_ts").alias("source_ts"))


def burst_runs(days: Sequence[int], posts: Sequence[int], mentions: Sequence[int], start_cost: float) -> list[tuple[int, int, int, int, float]]:
    """Runs of days with the greatest summed weight, as first and last day, posts, mentions and weight.

    In a burst the odds of a mention double. Days are taken in order with two states, inside and outside a burst; each
    keeps the best choice so far as mentions, posts, bursts and days covered, and its bursts. Weights follow
    from these whole numbers, so equally good choices compare equal and the shorter one wins.
    """
    usual = math.log1p(sum(mentions) / sum(posts))

    def weight(m: int, n: int, runs: int) -> float:
        return m * math.log(2) - n * usual - runs * start_cost

    def worth(choice):
        (m, n, runs, covered), _ = choice
        return weight(m, n, runs), -covered

    outside, inside = ((0, 0, 0, 0), None), None
    for day, n, m in zip(days, posts, mentions, strict=True):
        (a, b, runs, covered), earlier = outside
        options = [((a + m, b + n, runs + 1, covered + 1), (earlier, day, day, n, m))]
        if inside:
            (a, b, runs, covered), (earlier, first, last, own_n, own_m) = inside
            options.append(((a + m, b + n, runs, covered + day - last), (earlier, first, day, own_n + n, own_m + m)))
        inside = max(options, key=worth)
        outside = max(outside, inside, key=worth)
    found, bursts = outside[1], []
    while found:
        found, first, last, n, m = found
        bursts.append((first, last, n, m, weight(m, n, 1)))
    return bursts[::-1]


def topic_bursts(posts: DataFrame, start_cost: float = 1.0) -> DataFrame:
    """Periods in which an account mentions the topic far more often than it usually does.

    ``posts`` holds ``account_id, created_ts, mention``. Posts are counted per account and UTC day first; what is left of
    an account, one row per day, is searched as a whole. Returns ``account_id``, ``first_day``, ``last_day``, ``n_posts``,
    ``n_mentions`` and ``weight``. Accounts without mentions have no bursts.
    """
    find = F.udf(lambda days, n, m: burst_runs(days, n, m, start_cost),
                 "array<struct<first: int, last: int, n_posts: long, n_mentions: long, weight: double>>")
    day = F.floor(F.unix_micros("created_ts") / 86_400_000_000).cast("int").alias("day")
    daily = posts.where("created_ts is not null").groupBy("account_id", day).agg(F.count("*").alias("n"), F.sum("mention").alias("m"))
    days = daily.groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "m"))).alias("days"), F.sum("m").alias("m")).where("m > 0")
    bursts = days.select("account_id", F.explode(find("days.day", "days.n", "days.m")).alias("burst"))
    return bursts.select("account_id", F.date_from_unix_date("burst.first").alias("first_day"), F.date_from_unix_date("burst.last").alias("last_day"),
                         "burst.n_posts", "burst.n_mentions", "burst.weight")
