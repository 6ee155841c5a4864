"""Cleaning, stemming, label codes, rounding, vocabulary and presence boundary cases."""

import pytest
from pyspark.sql import functions as F

from civicpulse.functions import text as TX
from civicpulse.functions.numeric import ratio_half_up
from civicpulse.functions.stemmer import stem
from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import corpus as C
from civicpulse.operators import labels as L
from civicpulse.operators import stats as S

# Made-up post texts covering retweets, links, punctuation and non-ASCII characters.
CLEANING = [
    ("RT @bob: The Truth about warming [link]", "about warming ", "rt the truth about warming "),
    ("see http://a.co/x1 and b.org now", "see now", "see now"),
    ("Really? It's COLD...", " it s cold ", "really it s cold "),
    ("a+b=$5 “ok” café", "a b 5 “ok” café", "a b 5 “ok” café"),
]


def _one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("o")).collect()[0]["o"]


@pytest.mark.parametrize("raw,training,scoring", CLEANING)
def test_cleaning_orders(spark, raw, training, scoring):
    assert _one(spark, raw, TX.clean_training) == training
    assert _one(spark, raw, TX.clean_scoring) == scoring


def test_single_steps(spark):
    assert _one(spark, "[[a]] x [VIDEO]", TX.strip_brackets) == "[] x "
    assert _one(spark, "a\nb http://x.y/z\nmid www.q.com end", TX.strip_urls) == "a\nb end"
    assert _one(spark, "The cat @me!", TX.strip_mentions) == "cat"
    assert _one(spark, "a \t!!b\nc", TX.collapse_punct) == "a b\nc"
    assert _one(spark, "ÀÉÎ Straße ΣΑΣ", TX.normalize_case) == "àéî straße σας"
    assert _one(spark, None, TX.clean_training) is None


def test_strict_cleaning(spark):
    assert _one(spark, "RT @bob: The Truth about warming [link]", TX.clean_strict) == " the truth about warming "
    assert _one(spark, "see http://a.co/x1 and b.org now", TX.clean_strict) == "see and b org now"
    assert _one(spark, "ART and RT. HTTPS://X.Y ok", TX.clean_strict) == "art and rt ok"


def test_stems():
    cases = {"consolidating": "consolid", "generously": "generous", "knackeries": "knackeri", "hopping": "hop",
             "cries": "cri", "gaps": "gap", "gas": "gas", "dying": "die", "skies": "sky", "news": "news",
             "innings": "inning", "proceeding": "proceed", "communication": "communic", "happy": "happi",
             "electrical": "electr", "adoption": "adopt", "controll": "control", "warming": "warm",
             "climate": "climat", "only": "onli", "by": "by", "say": "say"}
    assert {w: stem(w) for w in cases} == cases


def test_labels(spark):
    rows = [(i, f"t{i}", v, "1") for i, v in enumerate(["Yes", "Y", "No", "N", "yes", "na", "N/A", None])]
    df = spark.createDataFrame(rows, "row_no long, tweet string, existence string, existence_confidence string")
    got = [r["label"] for r in L.encode_label(L.drop_unlabelled(df)).orderBy("row_no").collect()]
    assert got == [0, 0, 1, 1, 420]
    conf = spark.createDataFrame([(1, "t", "Yes", "na"), (2, "t", "Yes", None), (3, "t", "Yes", "NA")],
                                 "row_no long, tweet string, existence string, existence_confidence string")
    assert [r["row_no"] for r in L.drop_unlabelled(conf).collect()] == [3]


def test_label_conflicts(spark):
    rows = [(1, "a", "Yes", "1"), (2, "a", "No", "1"), (3, "a", "maybe", "1"), (4, "A", "No", "1"), (5, None, "Y", "1"),
            (6, None, "N", "1")]
    df = spark.createDataFrame(rows, "row_no long, tweet string, existence string, existence_confidence string")
    got = [tuple(r) for r in L.label_conflicts(L.encode_label(df)).collect()]
    assert got == [("a", 3, 1, 1)]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(29, 200), (-29, 200), (1, 3), (2, 3), (0, 5), (1, 0)], "n long, d long")
    got = [r["r"] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [0.15, -0.15, 0.33, 0.67, 0.0, None]


def test_confusion_metrics(spark):
    rows = [(0, 0)] * 70 + [(1, 0)] * 2 + [(1, 1)] * 8
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = S.confusion_metrics(df).collect()[0]
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (70, 0, 2, 8)
    assert (r["sensitivity"], r["specificity"], r["accuracy"]) == (1.0, 0.8, 0.975)


def test_welch_published_figures(spark):
    cohorts = spark.createDataFrame([("control", -0.26, 0.96, 1418, 1418), ("treatment", -0.13, 0.99, 166, 166)],
                                    S.COHORT_SCHEMA)
    r = S.welch_test(cohorts).collect()[0]
    assert (round(r["t"], 4), round(r["df"], 2)) == (1.6058, 203.04)
    degenerate = spark.createDataFrame([("control", 0.0, 0.0, 5, 5), ("treatment", 1.0, 0.0, 5, 5)], S.COHORT_SCHEMA)
    r = S.welch_test(degenerate).collect()[0]
    assert (r["t"], r["df"]) == (None, None)


def test_vocabulary_boundary(spark):
    docs = [(i, "common" if i < 2 else ("rare" if i == 2 else "")) for i in range(100)]
    docs[0] = (0, "common rare2")
    corpus = spark.createDataFrame(docs, "row_no long, text string")
    vocab = C.prune_vocabulary(C.term_counts(corpus), corpus.count())
    assert [tuple(r) for r in vocab.collect()] == [("common", 2)]


def test_term_counts_min_length(spark):
    corpus = spark.createDataFrame([(1, "ab abc abc  ééé\nxyz")], "row_no long, text string")
    got = sorted(tuple(r) for r in C.term_counts(corpus).collect())
    assert got == [(1, "abc", 2), (1, "xyz", 1), (1, "ééé", 1)]


def test_presence_is_substring(spark):
    vocab = spark.createDataFrame([("war", 5), ("warm", 5)], "term string, doc_freq long")
    dictionary = spark.createDataFrame([("warm",), ("war",)], "word string")
    text = spark.createDataFrame([(1, "warm warm"), (2, "nothing here"), (3, None)], "id long, text string")
    got = sorted(tuple(r) for r in C.presence_features(text, dictionary, vocab).collect())
    assert got == [(1, "war"), (1, "warm")]
    counts = C.term_counts(text.withColumnRenamed("id", "row_no"))
    assert sorted(tuple(r) for r in counts.where("row_no = 1").collect()) == [(1, "warm", 2)]


def test_dictionary_and_stems(spark):
    dictionary = spark.createDataFrame([("the",), ("warming",), ("changes",)], "word string")
    text = spark.createDataFrame([(1, "the  warming x changes the"), (2, "nope"), (3, None), (4, "the\nwarming")],
                                 "row_no long, text string")
    kept = {r["row_no"]: r["text"] for r in C.keep_dictionary_words(text, dictionary).collect()}
    assert kept == {1: "the warming changes the", 2: "", 3: None, 4: ""}
    stemmed = {r["row_no"]: r["text"] for r in C.stem_corpus(C.keep_dictionary_words(text, dictionary)).collect()}
    assert stemmed == {1: "the warm chang the", 2: "", 3: None, 4: ""}
    fused = {r["row_no"]: r["text"] for r in C.dictionary_stems(text, dictionary).collect()}
    assert fused == stemmed


def test_created_at_forms(spark):
    values = ["Tue Jan 01 06:22:28 +0000 2008", "2010-05-06T07:08:09Z", "1199168548000", "", " ", None,
              "Tue Feb 30 06:22:28 +0000 2008", "2010-05-06 07:08:09", "Tue Jan 01 06:22:28 +0100 2008",
              "123456789012345678", "1199168548000\n", "2010-05-06T07:08:09Z\n"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["ts"] for r in df.select(F.date_format(parse_created_at("c"), "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()]
    assert got == ["2008-01-01 06:22:28", "2010-05-06 07:08:09", "2008-01-01 06:22:28", None, None, None, None, None,
                   None, None, None, None]
