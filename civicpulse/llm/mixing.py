"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources equal) and 1
(as they are), normalised. The exponent is bisected until the weights meet a target entropy, or until no
source repeats more often than allowed. Weights and budget give each source its number of passes, and each
pass is a new permutation of the source's documents, made block by block. The last pass ends where the
source's token budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.encoders import default_tokenizer
from civicpulse.llm.staging import staged, table
from civicpulse.llm.token_counts import token_counts

BLOCK_BITS, ORDER_BITS = 10, 40


def bisect(meets: Callable[[float], bool], steps: int = 50) -> float:
    """The smallest exponent from 0 to 1 that meets a condition which holds from some exponent on."""
    low, high = 0.0, 1.0
    if meets(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def choose_exponent(sizes: list[tuple[float, int]], max_repeats: float | None, entropy: float | None,
                    budget: float | None) -> tuple[float, float]:
    """Exponent and budget in tokens for sources given as (tokens, number of such sources).

    Without a budget, it is the least that uses every document at least once.
    """
    def weights(exponent: float) -> list[float]:
        top = max(t for t, _ in sizes)
        raw = [(t / top) ** exponent for t, _ in sizes]
        total = sum(r * n for r, (_, n) in zip(raw, sizes, strict=True))
        return [r / total for r in raw]

    def tokens(exponent: float) -> float:
        return budget or max(t / w for w, (t, _) in zip(weights(exponent), sizes, strict=True))

    if entropy is not None:
        exponent = bisect(lambda e: -sum(n * w * math.log(w) for w, (_, n) in zip(weights(e), sizes, strict=True)) <= entropy)
    else:
        exponent = bisect(lambda e: max(w * tokens(e) / t for w, (t, _) in zip(weights(e), sizes, strict=True)) <= max_repeats)
    return exponent, tokens(exponent)


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: float | None = None,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                tokenizer_path: str | None = None) -> DataFrame:
    """Repeat or thin out each source's documents to its weight.

    Tokens are those of the given or the default tokenizer, at least one per document. With ``entropy`` (in nats) the weights meet that
    entropy or the nearest possible, else no source is used more than ``max_repeats`` times on average. If
    ``budget`` (tokens in all) is not given, no document is left out.

    Returns the rows of ``docs``, each as often as it is used, with its columns and ``mix_pass`` (from 0) and
    ``mix_block`` (the block in that pass); order by these two for training. Null and empty sources are one
    source. Repeated rows are used alike, and an empty table stays empty.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    place = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(2**ORDER_BITS))
    texts = docs.select(place.alias("place"), F.col(text_col).alias("text"), source.alias("source"))
    counts = token_counts(texts, tokenizer_path or default_tokenizer(), id_col="place", keep=("source",))
    rows = staged(counts.select("source", F.col("doc_id").alias("place"), F.greatest("n_tokens", F.lit(1)).alias("tokens")), "places")
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("total"))
    least, most = totals.agg(F.min("total"), F.max("total")).first()
    if most is None:
        return docs.withColumn("mix_pass", F.lit(0)).withColumn("mix_block", F.lit(0))
    # Sources of nearly the same size are counted together, so the summary stays small. The smallest and the
    # largest, which set the limits, are exact.
    alike = [F.round(F.log("total"), 3), F.col("total") == least, F.col("total") == most]
    sizes = totals.groupBy(*alike).agg(F.avg("total").alias("size"), F.count("*").alias("n")).collect()
    exponent, _ = choose_exponent([(r["size"], r["n"]) for r in sizes], max_repeats, entropy, budget)
    norm = totals.agg(F.sum(F.pow("total", F.lit(exponent)))).first()[0]
    tokens = budget or norm * most ** (1 - exponent)  # the largest source is used exactly once
    repeats = F.round(F.pow("total", F.lit(exponent)) / norm * tokens / F.col("total"), 6)
    quotas = totals.withColumn("passes", F.floor(repeats)).withColumn("rest", (repeats - F.floor(repeats)) * F.col("total"))

    # Where each source's last pass ends: first the block, then the place within it.
    block = F.shiftright("place", ORDER_BITS - BLOCK_BITS)
    by_block = Window.partitionBy("source").orderBy("block")
    blocks = rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("held"))
    blocks = blocks.withColumn("before", F.sum("held").over(by_block) - F.col("held")).join(quotas, "source")
    last = blocks.where("before <= rest and rest < before + held").select("source", "block", "before", "rest")
    inside = (rows.withColumn("block", block).join(last, ["source", "block"])
              .withColumn("used", F.col("before") + F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("place"))))
    ends = inside.where("used <= rest").groupBy("source").agg(F.max("place").alias("end"))
    starts = last.select("source", F.shiftleft(F.col("block"), ORDER_BITS - BLOCK_BITS).alias("start"))
    quotas = staged(quotas.join(starts, "source", "left").join(ends, "source", "left")
                    .select(F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.coalesce("end", F.col("start") - 1, F.lit(-1)).alias("_end")), "quotas")

    uses = F.col("_passes") + F.when(place <= F.col("_end"), 1).otherwise(0)
    passes = F.when(uses > 0, F.sequence(F.lit(0), (uses - 1).cast("int")))
    return (docs.join(quotas, source == F.col("_source")).withColumn("mix_pass", F.explode(passes))
            .withColumn("mix_block", F.pmod(F.xxhash64(F.lit(seed + 1), "mix_pass", id_col), F.lit(2**BLOCK_BITS)).cast("int"))
            .drop("_source", "_passes", "_end"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of ``documents`` with small sources used up to twice."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_block")
