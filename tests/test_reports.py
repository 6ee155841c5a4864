"""Hand-sized fixture for the topic, sentiment and stance reports.

The posts, accounts, scores and predictions below are made up for the test.
"""

import math

import pytest
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.operators import posts as P
from civicpulse.operators import stats as S
from civicpulse.operators import topics as TP
from civicpulse.plans.common import stand_in_predictions
from civicpulse.plans.stance import stance_and_sentiment, stance_rates

POSTS = [
    (1, "ann", "combat climate change now", None),
    (2, "ann", "Climate Change is real", "bo"),
    (3, "ann", "global warming and climate change", "cy"),
    (4, "ann", "a changing climate", None),
    (5, "bo", "climate crisis", "ann"),
    (6, "bo2", "global warming hoax", None),
    (7, "cy", "hello", None),
    (8, "zed", "climate change", None),
    (9, "cy", None, None),
]
ACCOUNTS = [(10, "ann", "Ann"), (11, "bo", "Bo"), (12, "bo2", "Bo"), (13, "cy", "Cy"), (14, "di", "Di")]
SCORES = [(1, 0.5), (2, 0.2), (3, 0.0), (5, -0.4), (6, -0.3), (7, 0.1), (8, 0.9)]
DENIAL = [(1, 0), (3, 1), (4, 0), (6, 1)]


@pytest.fixture()
def tables(spark):
    posts = spark.createDataFrame(POSTS, "id long, screen_name string, text string, in_reply_to_screen_name string")
    accounts = spark.createDataFrame(ACCOUNTS, "id long, screen_name string, name string")
    scores = spark.createDataFrame(SCORES, "id long, scoring double")
    denial = spark.createDataFrame(DENIAL, "id long, denial int")
    return posts, accounts, scores, denial


def _topic(posts, accounts, scores):
    joined = P.joined_posts(posts, accounts).where(F.col("text").isNotNull())
    scored = P.to_polarity(P.join_scores(joined, scores))
    return P.filter_phrases(scored, presets.TOPIC)


def test_mentions_silence_and_coverage(tables):
    posts, accounts, _, _ = tables
    by_name = TP.mentions_by_name(posts, accounts)
    assert {r["name"]: r["mentions"] for r in by_name.collect()} == {"Ann": 4, "Bo": 2, "Cy": 0}
    assert [r["name"] for r in TP.silent_names(by_name).collect()] == ["Cy"]
    cov = TP.coverage(by_name).collect()[0]
    assert (cov["n_mentioning"], cov["n_authors"]) == (2, 3)
    est = TP.approx_coverage(posts, accounts).collect()[0]
    assert (est["n_mentioning_est"], est["n_authors_est"]) == (2.0, 3.0)


def test_mentions_by_account_sum_to_names(tables):
    posts, accounts, _, _ = tables
    per_account = TP.mentions_by_account(posts, accounts).collect()
    assert [(r["screen_name"], r["mentions"]) for r in per_account] == [("ann", 4), ("bo", 1), ("bo2", 1), ("cy", 0)]


def test_replies(tables):
    posts, accounts, _, _ = tables
    topic = TP.topic_posts_by_accounts(posts, accounts)
    assert sorted(tuple(r) for r in TP.reply_split(topic).collect()) == [(0, 3), (1, 2)]
    assert [tuple(r) for r in TP.replies_by_name(topic).collect()] == [(1, "Ann"), (1, "Bo")]


def test_cohorts_and_welch(tables):
    posts, accounts, scores, _ = tables
    joined = P.to_polarity(P.join_scores(P.joined_posts(posts, accounts), scores))
    cohorts = S.cohort_stats(joined, S.phrase_cohorts(presets.TOPIC, presets.ACTION))
    rows = {r["cohort"]: r for r in cohorts.collect()}
    c, t = rows["control"], rows["treatment"]
    assert (c["mean"], c["std"], c["sample_size"], c["n_rows"]) == (-0.5, 1.0, 3, 4)
    assert (t["mean"], round(t["std"], 4), t["sample_size"], t["n_rows"]) == (0.0, 1.4142, 2, 2)
    test = S.welch_test(cohorts).collect()[0]
    assert (round(test["t"], 4), round(test["df"], 4)) == (0.4330, 1.6842)


def test_exclusive_cohorts_are_disjoint(tables):
    posts, accounts, scores, _ = tables
    joined = P.to_polarity(P.join_scores(P.joined_posts(posts, accounts), scores))
    rows = {r["cohort"]: r["n_rows"] for r in
            S.cohort_stats(joined, S.phrase_cohorts(presets.TOPIC, presets.ACTION, exclusive=True)).collect()}
    either = joined.where(F.col("text").contains("climate change") | F.col("text").contains("global warming")
                          | F.col("text").contains("changing climate") | F.col("text").contains("climate action")
                          | F.col("text").contains("climate crisis")).count()
    assert rows["control"] + rows["treatment"] == either


def test_empty_cohort_gets_a_row(spark):
    empty = spark.createDataFrame([], "id long, text string, scoring double, polarity int")
    rows = S.cohort_stats(empty, S.phrase_cohorts(presets.TOPIC, presets.ACTION)).collect()
    assert [(r["cohort"], r["mean"], r["std"], r["sample_size"], r["n_rows"]) for r in rows] == [
        ("control", None, None, 0, 0), ("treatment", None, None, 0, 0)]


def test_topic_posts_and_author_sentiment(tables):
    posts, accounts, scores, _ = tables
    topic = _topic(posts, accounts, scores)
    assert sorted((r["id"], r["polarity"]) for r in topic.collect()) == [(1, 1), (3, -1), (4, -1), (6, -1)]
    by_author = (topic.groupBy("name", "screen_name").agg(F.count("*").alias("n"), F.avg("polarity").alias("m"))
                      .where("n >= 3").collect())
    assert [(r["name"], r["screen_name"], r["n"], round(r["m"], 4)) for r in by_author] == [("Ann", "ann", 3, -0.3333)]


def test_stance_rates(tables):
    posts, accounts, scores, denial = tables
    topic = _topic(posts, accounts, scores)
    predictions = topic.join(denial, "id")
    assert stance_rates(predictions, ["name"], 6).count() == 0
    rates = {r["name"]: r["denial_rate"] for r in stance_rates(predictions, ["name"], 1).collect()}
    assert rates == {"Bo": 1.0, "Ann": 0.33}
    report = [tuple(r) for r in stance_and_sentiment(topic, denial).collect()]
    assert report == [("Ann", 0.33, -0.33, False)]


def test_stance_report_unchanged_by_pairing_rows(tables):
    """Pairing every prediction with every topic row of the same name leaves both averages unchanged."""
    posts, accounts, scores, denial = tables
    topic = _topic(posts, accounts, scores)
    preds = topic.select("id", "name").join(denial, "id")
    paired = topic.select("name", "polarity").join(preds.select("name", "denial"), "name")
    agg = paired.groupBy("name").agg(F.avg("denial").alias("d"), F.avg("polarity").alias("p")).collect()
    direct = {r["name"]: (r["denial_rate"], r["mean_polarity"]) for r in
              stance_and_sentiment(topic, denial.where("id != 6")).collect()}
    for r in agg:
        if r["name"] in direct:
            assert direct[r["name"]] == (round(r["d"] + 1e-9, 2), round(r["p"] - 1e-9, 2))


def test_stand_in_predictions_rule(spark):
    df = spark.createDataFrame([(i,) for i in range(14)], "id long")
    got = [r["denial"] for r in stand_in_predictions(df).orderBy("id").collect()]
    assert got == [1 if i % 7 < 2 else 0 for i in range(14)]
    assert not math.isnan(sum(got))


def test_name_join_matches_id_join(tables):
    posts, accounts, scores, denial = tables
    topic = _topic(posts, accounts, scores)
    predictions = topic.select("id", "name").join(denial, "id")
    by_id = [tuple(r) for r in stance_and_sentiment(topic, predictions).collect()]
    by_name = [tuple(r) for r in stance_and_sentiment(topic.join(denial, "id", "left_semi"), predictions, by="name").collect()]
    assert by_id == by_name


def test_unscored_as_null_and_sign_level(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.0), (3, None)], "id long, scoring double")
    assert [r["polarity"] for r in P.to_polarity(df).orderBy("id").collect()] == [1, -1, -1]
    assert [r["polarity"] for r in P.to_polarity(df, unscored="null").orderBy("id").collect()] == [1, -1, None]
    lv = spark.createDataFrame([(True,), (False,), (None,)], "sentiment_level boolean")
    assert [r["level"] for r in P.sign_level(lv).collect()] == [1, -1, None]


def test_conform_casts_and_renames(spark):
    from pyspark.sql import types as T

    from civicpulse.sources.tables import conform
    raw = spark.createDataFrame([("7", "x", "0.25"), ("bad", "y", "NA")], "a string, b string, c string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("scoring", T.DoubleType())])
    got = [tuple(r) for r in conform(raw, {"id": "a", "text": "b", "scoring": "c"}, schema).collect()]
    assert got == [(7, "x", 0.25), (None, "y", None)]


def test_stacking_keeps_equal_rows(spark):
    from civicpulse.operators.stats import stack_labelled

    a = spark.createDataFrame([(1.0, 2)], "mean double, n long")
    got = [tuple(r) for r in stack_labelled({"control": a, "treatment": a}, "cohort").collect()]
    assert got == [("control", 1.0, 2), ("treatment", 1.0, 2)]
