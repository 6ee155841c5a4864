"""The reply network: conversations rebuilt from parent links, and who has influence in it.

Both need many passes over the network. Every pass works on a slim table of links, which is written to the
session's shared folder, so the plan stays short and a lost executor costs one pass at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.session import staged

# Passes of the influence ranking that run as one job.
PASSES_PER_JOB = 5


def _follow(links: DataFrame) -> tuple[DataFrame, int]:
    """Follow parent links to the end by pointer doubling: every pass doubles the distance covered.

    ``links`` holds ``id, up``. Returns ``id, up, steps, least, open`` and the number of open rows: closed ones have
    reached the post ``up`` that has no parent; open ones lead into a loop, have gone around it and now
    point at a post of the loop, with the smallest id passed on the way (their own included).
    """
    jumps = staged(links.select("id", "up", F.lit(1).cast("long").alias("steps"), F.col("id").alias("least"), F.lit(True).alias("open")), "jumps")
    reach, before = 1, -1
    while True:
        n_open = jumps.where("open").count()
        # If no post reached its end in a pass, none ever will; then no path or loop is longer than the open posts.
        if n_open == 0 or (n_open == before and reach > n_open):
            return jumps, n_open
        before = n_open
        ahead = jumps.select(*[F.col(c).alias(f"next_{c}") for c in jumps.columns])
        moved = jumps.where("open").join(ahead, F.col("up") == F.col("next_id"), "left").select(
            "id", F.coalesce("next_up", "up").alias("up"), (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
            F.least("least", "next_least").alias("least"), F.coalesce("next_open", F.lit(False)).alias("open"))
        jumps = staged(jumps.where("not open").unionByName(moved), "jumps")
        reach *= 2


def thread_roots(posts: DataFrame) -> DataFrame:
    """The first post of each reply's conversation: ``id, root, steps`` for every post with a parent.

    A post's parent is the row of ``posts`` (unique ``id``) that ``in_reply_to_status_id`` names. Where parents form a
    loop, the post with the loop's smallest id counts as having none, and has no row. A chain of n replies takes
    about log2(n) passes.
    """
    links = posts.where("in_reply_to_status_id is not null").select("id", F.col("in_reply_to_status_id").alias("up"))
    links = staged(links.join(posts.select(F.col("id").alias("up")), "up", "left_semi").select("id", "up"), "links")
    found, n_open = _follow(links)
    ended = found.where("not open")
    if n_open:
        looped = found.where("open")
        heads = looped.join(looped.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select(F.col("least").alias("id")).distinct()
        rest, _ = _follow(links.join(looped, "id", "left_semi").join(heads, "id", "left_anti"))
        ended = ended.unionByName(rest)
    return ended.select("id", F.col("up").alias("root"), "steps")


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per conversation of two posts or more.

    ``posts`` holds ``id, in_reply_to_status_id, screen_name, mention`` with one row per id. Returns ``root_id``,
    the root's ``screen_name``, ``n_posts``, ``n_authors`` (different handles), ``depth`` (most steps to the root)
    and ``mentions`` (posts with ``mention`` 1).
    """
    replies = thread_roots(posts)
    roots = replies.select(F.col("root").alias("id"), "root", F.lit(0).cast("long").alias("steps")).distinct()
    members = replies.unionByName(roots).join(posts.select("id", "screen_name", "mention"), "id")
    # One row per handle of a thread first, so that a large thread is summed up where its posts are read.
    handles = members.groupBy("root", "screen_name").agg(
        F.count("*").alias("n"), F.max("steps").alias("depth"), F.sum("mention").alias("mentions"), F.max(F.col("steps") == 0).alias("starts"))
    return handles.groupBy(F.col("root").alias("root_id")).agg(
        F.max(F.when(F.col("starts"), F.col("screen_name"))).alias("screen_name"), F.sum("n").alias("n_posts"),
        F.count("screen_name").alias("n_authors"), F.max("depth").cast("int").alias("depth"), F.sum("mentions").alias("mentions"))


def reply_influence(posts: DataFrame, accounts: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Influence of the accounts' handles in the network of who replies to whom, and the replies they received.

    A member's influence is its equal share of ``1 - damping``, plus ``damping`` times what others pass on: each in
    proportion to its replies, and members who never reply in equal parts to all. Influence sums to 1.

    Equal parts for all only scale the result, so the ranking is solved without them,
    ``x = 1 + damping * (passed on)``, and scaled to 1 at the end. Before each job the values are scaled so that their sum
    is already right, which leaves only their proportions to settle. Passes stop when all that is still to come is less
    than ``tolerance`` of the smallest possible value, whatever the network.
    """
    members = accounts.where("screen_name is not null").select("screen_name").distinct()
    sent = (posts.where("screen_name <> in_reply_to_screen_name").groupBy("screen_name", "in_reply_to_screen_name").agg(F.count("*").alias("n"))
            .join(members, "screen_name", "left_semi").withColumnRenamed("screen_name", "source")
            .join(members.withColumnRenamed("screen_name", "in_reply_to_screen_name"), "in_reply_to_screen_name", "left_semi")
            .withColumnRenamed("in_reply_to_screen_name", "screen_name"))
    sent = staged(sent, "replies")
    totals = sent.groupBy("source").agg(F.sum("n").alias("total"))
    shares = staged(sent.join(totals, "source").select("source", "screen_name", (damping * F.col("n") / F.col("total")).alias("share")), "shares")
    ranks = staged(members.withColumn("x", F.lit(1.0)), "ranks")

    def passed(ranks: DataFrame, _: int) -> DataFrame:
        received = shares.join(ranks.select(F.col("screen_name").alias("source"), "x"), "source").select("screen_name", (F.col("share") * F.col("x")).alias("x"), F.lit(0.0).alias("before"))
        own = ranks.select("screen_name", F.lit(1.0).alias("x"), F.col("x").alias("before"))
        return received.unionByName(own).groupBy("screen_name").agg(F.sum("x").alias("x"), F.sum("before").alias("before"))

    while True:
        ranks = staged(reduce(passed, range(PASSES_PER_JOB), ranks), "ranks")
        size, total, before, change = ranks.agg(F.count("*"), F.sum("x"), F.sum("before"), F.sum(F.abs(F.col("x") - F.col("before")))).first()
        if not size or change * damping <= tolerance * (1 - damping):
            break
        ranks = ranks.withColumn("x", 1 + (F.col("x") - 1) * F.lit(size / (before - (total - size))))
    received = sent.groupBy("screen_name").agg(F.sum("n").alias("replies_received"))
    return ranks.join(received, "screen_name", "left").select(
        "screen_name", (F.col("x") / F.lit(total)).alias("influence"), F.coalesce("replies_received", F.lit(0)).alias("replies_received")
    ).orderBy(F.desc("influence"), "screen_name")
