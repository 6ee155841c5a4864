"""Statistics over posts and predictions: cohorts, the Welch test, rates and confusion metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.numeric import ratio_half_up
from civicpulse.functions.phrases import contains_any

COHORT_SCHEMA = "cohort string, mean double, std double, sample_size bigint, n_rows bigint"


def cohort_stats(posts: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
    """Polarity mean, sample SD, scored and total sizes per cohort, in one pass.

    ``cohorts`` maps a label to a membership test; a post may be in several.
    All cohorts are computed by one aggregation of conditional aggregates and
    then unpivoted, so every cohort gets a row even when it is empty.
    """
    aggs = []
    for i, (label, member) in enumerate(cohorts.items()):
        pol = F.when(member, F.col("polarity"))
        aggs += [
            F.avg(pol).alias(f"m{i}"),
            F.stddev_samp(pol).alias(f"s{i}"),
            F.count_if(member & F.col("scoring").isNotNull()).cast("bigint").alias(f"k{i}"),
            F.count_if(member).cast("bigint").alias(f"n{i}"),
        ]
    one = posts.agg(*aggs)
    rows = [F.struct(F.lit(label).alias("cohort"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                     F.col(f"k{i}").alias("sample_size"), F.col(f"n{i}").alias("n_rows"))
            for i, label in enumerate(cohorts)]
    return one.select(F.inline(F.array(*rows)))


def phrase_cohorts(control: Sequence[str], treatment: Sequence[str], exclusive: bool = False) -> dict[str, Column]:
    """Membership tests for the control and treatment cohorts on raw text (case-sensitive)."""
    text = F.col("text")
    in_control = contains_any(text, control)
    in_treatment = contains_any(text, treatment)
    if exclusive:
        in_control = in_control & ~F.coalesce(in_treatment, F.lit(False))
    return {"control": F.coalesce(in_control, F.lit(False)), "treatment": F.coalesce(in_treatment, F.lit(False))}


def _pick(c: str, label: str) -> Column:
    return F.max(F.when(F.col("cohort") == label, F.col(c)))


def welch_columns(m1: Column, s1: Column, n1: Column, m2: Column, s2: Column, n2: Column) -> tuple[Column, Column]:
    """Welch's t (second minus first) and degrees of freedom; NULL when undefined."""
    v1 = s1 * s1 / n1
    v2 = s2 * s2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & s1.isNotNull() & s2.isNotNull() & ((s1 != 0) | (s2 != 0))
    t = (m2 - m1) / F.sqrt(v1 + v2)
    df = (v1 + v2) * (v1 + v2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1))
    return F.when(ok, t).cast("double"), F.when(ok, df).cast("double")


def wide_cohort_report(cohorts: DataFrame, first: str = "control", second: str = "treatment") -> DataFrame:
    """One row: both cohorts' mean, SD and scored size beside Welch's t and df."""
    wide = cohorts.agg(_pick("mean", first).alias(f"{first}_mean"), _pick("std", first).alias(f"{first}_std"),
                       _pick("sample_size", first).alias(f"{first}_n"),
                       _pick("mean", second).alias(f"{second}_mean"), _pick("std", second).alias(f"{second}_std"),
                       _pick("sample_size", second).alias(f"{second}_n"))
    t, df = welch_columns(*(F.col(f"{c}_{s}") for c in (first, second) for s in ("mean", "std", "n")))
    return wide.select("*", t.alias("t"), df.alias("df"))


def welch_test(cohorts: DataFrame, first: str = "control", second: str = "treatment") -> DataFrame:
    """Welch's t (``second`` minus ``first``) and its degrees of freedom, from cohort rows."""
    return wide_cohort_report(cohorts, first, second).select("t", "df")


def rate_by(df: DataFrame, keys: Sequence[str], flag: str, min_rows: int = 1,
            digits: int = 2, out: str = "rate") -> DataFrame:
    """Share of rows with ``flag`` = 1 per group, rounded half-up; groups with at least ``min_rows``."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(flag)).alias("_k"))
              .where(F.col("_n") >= min_rows)
              .select(*keys, ratio_half_up(F.col("_k"), F.col("_n"), digits).alias(out)))


def confusion_metrics(predicted: DataFrame, label: str = "label", prediction: str = "prediction",
                      positive: int = 0, digits: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts with ``positive`` as the positive class, and three rounded rates, for each group of ``by``."""
    neg = 1 - positive
    lab, pred = F.col(label), F.col(prediction)
    counts = predicted.groupBy(*by).agg(
        F.count_if((lab == positive) & (pred == positive)).cast("bigint").alias("tp"),
        F.count_if((lab == positive) & (pred == neg)).cast("bigint").alias("fn"),
        F.count_if((lab == neg) & (pred == positive)).cast("bigint").alias("fp"),
        F.count_if((lab == neg) & (pred == neg)).cast("bigint").alias("tn"),
    )
    tp, fn, fp, tn = (F.col(c) for c in ("tp", "fn", "fp", "tn"))
    return counts.select(
        *by, "tp", "fn", "fp", "tn",
        ratio_half_up(tp, tp + fn, digits).alias("sensitivity"),
        ratio_half_up(tn, tn + fp, digits).alias("specificity"),
        ratio_half_up(tp + tn, tp + fn + fp + tn, digits).alias("accuracy"),
    )


def stack_labelled(frames: Mapping[str, DataFrame], label_col: str = "model") -> DataFrame:
    """Stack result frames with the same columns, each row labelled with its frame's key.

    Duplicates are kept: two frames with equal values still give two rows.
    """
    out = None
    for label, frame in frames.items():
        labelled = frame.select(F.lit(label).alias(label_col), *frame.columns)
        out = labelled if out is None else out.unionByName(labelled)
    if out is None:
        raise ValueError("no frames to stack")
    return out
