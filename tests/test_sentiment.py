"""Lexicon sentiment on hand-made sentences."""

import math

import pytest
from pyspark.sql import functions as F

from civicpulse.operators.sentiment import score_sentiment, scored_words
from civicpulse.plans import sentiment
from civicpulse.plans.common import Inputs
from civicpulse.sources import tables
from conftest import data_dir


def _scores(spark, texts, polarity, shifters):
    posts = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pol = spark.createDataFrame(polarity, "word string, value double")
    shf = spark.createDataFrame(shifters, "word string, kind string")
    rows = score_sentiment(posts, pol, shf).collect()
    return [dict((r["id"], r["scoring"]) for r in rows)[i] for i in range(len(texts))]


def test_reference_examples(spark):
    texts = ["good", "not good", "very good", "not very good", "not, good", "good. table.", None, "", "!!!"]
    got = _scores(spark, texts, [("good", 1.0)], [("not", "negator"), ("very", "amplifier")])
    assert got == [1.0, -0.707107, 1.272792, -0.11547, 0.707107, 0.545686, 0.0, 0.0, 0.0]


def test_shifter_windows(spark):
    polarity = [("good", 1.0), ("bad", -1.0), ("but", 0.5)]
    shifters = [("not", "negator"), ("hardly", "de-amplifier"), ("but", "adversative"), ("yet", "adversative")]
    texts = ["not a b c d good", "not a b c d e good", "good yet", "yet good", "hardly good", "but good",
             "not not good"]
    got = _scores(spark, texts, polarity, shifters)
    assert got[0] == round(-1 / 6 ** 0.5, 6)
    assert got[1] == round(1 / 7 ** 0.5, 6)
    assert got[2] == round(0.75 / 2 ** 0.5, 6)
    assert got[3] == round(1.25 / 2 ** 0.5, 6)
    assert got[4] == round(0.2 / 2 ** 0.5, 6)
    # "but" is polar as well as a shifter, so it counts as polar only.
    assert got[5] == round(1.5 / 2 ** 0.5, 6)
    assert got[6] == round(1 / 3 ** 0.5, 6)


def test_rows_of_one_id_count_as_one_post(spark):
    """Posts joined to two accounts of one handle come twice: their words add up, their sentences don't."""
    posts = spark.createDataFrame([(1, "good day. table"), (1, "good day. table"), (None, "good"), (None, None)], "id long, text string")
    pol, shf = spark.createDataFrame([("good", 1.0)], "word string, value double"), spark.createDataFrame([], "word string, kind string")
    scores = dict(map(tuple, score_sentiment(posts, pol, shf).collect()))
    assert scores == {1: round(2 / 2 ** 0.5 / (1 + math.log(2) ** 0.5), 6), None: 1.0}


def test_only_lexicon_words_are_sorted(spark):
    polarity = spark.createDataFrame([("good", 1.0)], "word string, value double")
    shifters = spark.createDataFrame([("not", "negator"), ("good", "negator")], "word string, kind string")
    posts = spark.createDataFrame([(1, "this is, well, not so good. a table"), (2, None), (3, "good")], "id long, text string")
    found = sorted((r.id, r.s, r.n_words, r._value or 0, r._kind or "") for r in scored_words(posts, polarity, shifters).collect())
    assert found == [(1, 0, 6, 0, ""), (1, 0, 6, 0, "negator"), (1, 0, 6, 1, ""), (1, 1, 2, 0, ""), (2, 0, 0, 0, ""), (3, 0, 1, 1, "")]


def test_words_are_shuffled_once_and_not_if_posts_are_dealt_by_id(spark, scratch):
    """Posts read from files need one shuffle; current posts have had theirs. Both give the same scores, also of odd texts."""
    inp = Inputs(spark, data_dir("odd"))
    current = inp.current_texts().select("id", "text")
    current.write.parquet(f"{scratch}/texts")
    found = {}
    for name, posts, sorts in (("current", current, 2), ("read", spark.read.parquet(f"{scratch}/texts"), 1)):
        scores = score_sentiment(posts, inp.polarity, inp.shifters)
        plan = scores._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert plan.split("Exchange hashpartitioning")[0].count("Sort [") == sorts
        found[name] = sorted(map(tuple, scores.collect()))
    assert found["read"] == found["current"] != []


@pytest.mark.parametrize("job", [sentiment.score_sentiment, sentiment.cohort_sentiment_ttest])
def test_sentiment_jobs_leave_later_columns_of_the_crawl_unread(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "collected_at" in plan and "created_at" not in plan


def test_current_texts_are_those_of_the_current_posts(spark, scratch):
    rows = [(1, None, "ann", "old", 1), (1, None, "ann", "new", 2), (2, 5, "bo", "b", 1), (2, 5, "bo", "a", 1), (2, 4, "bo", "c", 1), (3, 1, None, None, 1)]
    tweets = spark.createDataFrame(rows, "id long, user_id long, screen_name string, text string, collected_at int")
    tweets = tweets.withColumn("collected_at", F.timestamp_seconds("collected_at"))
    tweets = tweets.select(*(F.col(f.name) if f.name in tweets.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in tables.TWEETS))
    tweets.write.parquet(f"{scratch}/tweets.parquet")
    found = Inputs(spark, scratch).current_texts()
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "ann", "new"), (2, "bo", "b"), (3, None, None)]
    assert found.exceptAll(Inputs(spark, scratch).current_posts().select("id", "screen_name", "text")).count() == 0
