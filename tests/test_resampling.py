"""Intervals from redrawn accounts; the numbers are made up for the test."""

import numpy as np
import pytest

from civicpulse.operators.resampling import difference_interval
from civicpulse.plans import sentiment
from conftest import data_dir

GROUPS = "key long, sum_a long, n_a long, sum_b long, n_b long"


def made_up_groups(rng, n=60, effect=0.0):
    """Groups whose rows resemble each other, with values 1 and -1."""
    level = rng.uniform(0.1, 0.7, n)
    rows = []
    for i in range(n):
        n_a, n_b = rng.integers(0, 30, 2)
        a, b = rng.binomial(n_a, level[i]), rng.binomial(n_b, min(1, level[i] + effect / 2))
        rows.append((i - 5, int(2 * a - n_a), int(n_a), int(2 * b - n_b), int(n_b)))
    return rows


def test_ends_lie_in_the_tails_of_redrawn_differences(spark):
    rng = np.random.default_rng(4)
    rows = made_up_groups(rng, effect=0.3)
    found = difference_interval(spark.createDataFrame(rows, GROUPS).repartition(5), seed=1).first()
    own = np.array(rows)[:, 1:]
    sums = rng.poisson(1, (50_000, len(rows))) @ own
    differences = sums[:, 2] / sums[:, 3] - sums[:, 0] / sums[:, 1]
    total = own.sum(axis=0)
    assert found.difference == pytest.approx(total[2] / total[3] - total[0] / total[1])
    assert found.n_groups == len(rows)
    assert 0.01 < (differences <= found.low).mean() < 0.04
    assert 0.01 < (differences >= found.high).mean() < 0.04
    assert difference_interval(spark.createDataFrame(rows[::-1], GROUPS).coalesce(1), seed=1).first() == found
    assert difference_interval(spark.createDataFrame(rows, GROUPS), seed=2).first() != found


def test_interval_covers_a_known_difference(spark):
    rng = np.random.default_rng(8)
    covered = 0
    for _ in range(20):
        found = difference_interval(spark.createDataFrame(made_up_groups(rng, effect=0.3), GROUPS).coalesce(1), seed=3, draws=500).first()
        covered += found.low <= 0.3 <= found.high
    assert covered >= 16


def test_a_side_without_rows(spark):
    found = difference_interval(spark.createDataFrame([(1, 3, 5, None, 0)], GROUPS), seed=1).first()
    assert tuple(found) == (None, None, None, 1)
    assert tuple(difference_interval(spark.createDataFrame([], GROUPS), seed=1).first()) == (None, None, None, 0)


def test_cohort_interval(spark):
    found = sentiment.cohort_difference_interval(spark, data_dir("odd")).first()
    means = {r.cohort: r["mean"] for r in sentiment.cohort_sentiment(spark, data_dir("odd")).collect()}
    assert found.difference == pytest.approx(means["treatment"] - means["control"])
    assert found.low < found.difference < found.high
