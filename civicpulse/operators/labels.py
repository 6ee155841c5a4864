"""Labelled stance posts: filtering, label codes, conflicts, numbering and splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.operators.numbering import rank_within


def drop_unlabelled(df: DataFrame, label_col: str = "existence",
                    confidence_col: str = "existence_confidence") -> DataFrame:
    """Drop rows whose label or confidence is NULL or a not-available marker (exact match)."""
    return df.where(F.col(label_col).isNotNull() & ~F.col(label_col).isin(*presets.LABEL_NA)
                    & F.col(confidence_col).isNotNull()
                    & ~F.col(confidence_col).isin(*presets.CONFIDENCE_NA))


def label_code(c: Column, accept: Sequence[str] = presets.ACCEPT_ANSWERS,
               deny: Sequence[str] = presets.DENY_ANSWERS, other: int = presets.OTHER_LABEL) -> Column:
    """0 for an accepting answer, 1 for a denying one, ``other`` for anything else (case-sensitive)."""
    return (F.when(c.isin(*accept), F.lit(0)).when(c.isin(*deny), F.lit(1))
             .otherwise(F.lit(other)).cast("int"))


def encode_label(df: DataFrame, label_col: str = "existence", out: str = "label") -> DataFrame:
    return df.withColumn(out, label_code(F.col(label_col)))


def label_conflicts(encoded: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Texts that occur with both an accepting and a denying label, byte for byte."""
    return (encoded.where(F.col(text_col).isNotNull())
                   .groupBy(text_col)
                   .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                        F.count_if(F.col("label") == 0).cast("bigint").alias("n_accept"),
                        F.count_if(F.col("label") == 1).cast("bigint").alias("n_deny"))
                   .where((F.col("n_accept") > 0) & (F.col("n_deny") > 0)))


def split_order_key(seed: int, key: str) -> Column:
    """Lower-case hex MD5 of ``seed:key``: a reproducible, partition-independent shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(df: DataFrame, label_col: str = "label", key: str = "row_no",
                     seed: int = presets.SPLIT_SEED, train_fraction: float = presets.TRAIN_FRACTION,
                     labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Split 60/20/20 within each label by the MD5 order of ``seed:key``.

    Of n rows of a label the first ceil(0.6 n) train, the next ceil(r / 2) of
    the r left validate and the rest test. Ranks come from
    :func:`rank_within`, which numbers rows in hash-prefix buckets instead of
    one window per label.
    """
    rows = df.where(F.col(label_col).isin(*labels)).withColumn("_order", split_order_key(seed, key))
    ranked = rank_within(rows, [label_col], "_order", key, bucket_expr=F.conv(F.substring("_order", 1, 3), 16, 10).cast("int"))
    frac = Fraction(train_fraction).limit_denominator(10_000)
    # Integer ceilings: ceil(n * p / q) = floor((n * p + q - 1) / q), exact for any n.
    n_train = F.floor((F.col("_n") * frac.numerator + (frac.denominator - 1)) / F.lit(frac.denominator))
    n_val = F.floor((F.col("_n") - n_train + 1) / F.lit(2))
    split = (F.when(F.col("_rank") <= n_train, F.lit("train"))
              .when(F.col("_rank") <= n_train + n_val, F.lit("validation"))
              .otherwise(F.lit("test")))
    return ranked.select(key, F.col(label_col).cast("int").alias(label_col), split.alias("split"))
