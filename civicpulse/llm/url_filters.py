"""Allow and block decisions for web pages by URL rules and by their hosts' links.

Pages that a rule fits get the rule's verdict. For all others the host decides: trust flows from hosts with
allowed pages along links (personalised PageRank), and distrust flows from hosts with blocked pages against
the links' direction, to those who link there. A host with a larger share of distrust than the threshold
is blocked. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged, table

# Host and path of each rule, with its verdict.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null: a rule covers its host, all subdomains, and paths that start as its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        covers = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(covers, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``share`` of the source's links."""
    return (pages.where(F.col("html").contains("//")).select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("target"))
             .select(F.col("host").alias("source"), lower_ascii(F.col("target")).alias("target"))
             .where("source <> '' and source <> target").groupBy("source", "target").count())


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of hosts: ``host``, ``rank``.

    ``seeds`` has ``host`` and ``weight``; ranks are in the same unit, so two propagations compare. Every step
    changes the ranks by at most ``damping`` times the last change. Steps stop when all changes still to come add up to less
    than ``tolerance`` of all weight.
    """
    total = seeds.agg(F.sum("weight")).first()[0] or 1
    start = staged(seeds.select("host", (F.col("weight") * (1 - damping)).alias("rank")), "seeds")
    out = links.groupBy("source").agg(F.sum("count").alias("out"))
    shares = staged(links.join(out, "source").select("source", "target", (F.col("count") / F.col("out") * damping).alias("share")), "links")
    ranks = start
    while True:
        moved = (shares.join(ranks, F.col("source") == F.col("host")).groupBy("target").agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
                 .withColumnRenamed("target", "host"))
        after = staged(start.union(moved).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")
        change = (after.join(ranks.withColumnRenamed("rank", "before"), "host", "left")
                  .agg(F.sum(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))))).first()[0])
        ranks = after
        if (change or 0.0) * damping <= tolerance * total * (1 - damping):
            return ranks


def filter_urls(pages: DataFrame, rules: dict[str, str], max_distrust: float = 0.75) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not used. ``rules`` maps host and path,
    such as ``example.org/shop/``, to ``allow`` or ``block``. A page without a rule is blocked if more than
    ``max_distrust`` of what reached its host is distrust. Hosts that nothing reached, pages without a URL and
    null ``html`` are allowed or contribute no links. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("by_rule", verdicts[F.col("rule")])
    seeds = staged(judged.where("rule is not null").groupBy("host", "by_rule").agg(F.count("*").alias("weight")), "seeds")
    links = staged(host_links(pages), "links")
    trust = propagate(seeds.where("by_rule = 'allow'"), links)
    distrust = propagate(seeds.where("by_rule = 'block'"), links.select(F.col("target").alias("source"), F.col("source").alias("target"), "count"))
    hosts = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    result = judged.drop("html").join(hosts.na.fill(0.0), "host", "left").na.fill(0.0, ["trust", "distrust"])
    blocked = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("by_rule", F.when(blocked, "block").otherwise("allow"))
    return result.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for ``pages`` under the standing rules."""
    return filter_urls(table(spark, data_dir, "pages"), RULES)
