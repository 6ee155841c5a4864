"""The stance jobs from labelled posts to reports: hand-made rows for preparation, laws for the fitted models."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import stats as S
from civicpulse.plans import briefing, posts, sentiment, stance, topics
from conftest import data_dir

# Made-up labelled posts: number, text, answer, confidence.
LABELLED = [
    (1, "RT @ann: Climate changes are REAL http://t.co/x.yz ok", "Yes", "0.9"),
    (2, "[link] a hoax, the climate hoax!", "N", "1"),
    (3, "Climates change @bo_1 www.x.org see", "Y", "0.7"),
    (4, "hoax hoax", "maybe", "0.7"),
    (5, "dropped", "N/A", "1"),
    (6, None, "No", "1"),
    (7, "unlisted words", "No", "0.5"),
]
DICTIONARY = ["climate", "climates", "change", "changes", "real", "hoax", "a", "the", "are", "see", "ok"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame(LABELLED, "row_no long, tweet string, existence string, existence_confidence string").write.parquet(f"{path}/stance_training.parquet")
    spark.createDataFrame([(w,) for w in DICTIONARY], "word string").write.parquet(f"{path}/dictionary_words.parquet")
    return path


def test_prepared_corpus_and_features(spark, folder):
    corpus = {r.row_no: (r.text, r.label) for r in stance.prepare_training_corpus(spark, folder).collect()}
    # Handles, and words with a capital R or T, go with the spaces around them: "are REAL ok" becomes "areok".
    assert corpus == {1: ("climat chang", 0), 2: ("a hoax the climat hoax", 1), 3: ("climat", 0),
                      4: ("hoax hoax", 420), 6: (None, 1), 7: ("", 1)}
    features = {(r.row_no, r.term): (r["count"], r.label) for r in stance.count_features(spark, folder).collect()}
    expected = {(i, t): (n, label) for i, (text, label) in corpus.items() for t, n in Counter((text or "").split()).items() if len(t) > 2}
    assert features == expected


def test_strict_cleaning_keeps_words_around_links(spark, folder):
    cleaned = {r.row_no: r.text for r in stance.strict_clean_text(spark, folder).collect()}
    assert " ".join(cleaned[1].split()) == "climate changes are real ok"
    assert " ".join(cleaned[3].split()) == "climates change see"
    assert cleaned[6] is None


def test_vocabulary_comes_from_training_rows_alone(spark):
    d = data_dir("sf0.01")
    train = stance.stratified_split(spark, d).where("split = 'train'").select("row_no")
    texts = stance.prepare_training_corpus(spark, d).join(train, "row_no", "left_semi").collect()
    counts = Counter(t for r in texts for t in set((r.text or "").split()) if len(t) > 2)
    assert {r.term: r.doc_freq for r in stance.vocabulary_from_train(spark, d).collect()} == {t: n for t, n in counts.items() if 100 * n > len(texts)}


def test_described_columns(spark):
    rows = posts.describe_table(spark, data_dir("sf0.001")).collect()
    accounts = [tuple(r)[1:] for r in rows if r[0] == "accounts"]
    assert accounts == [(1, "id", "bigint"), (2, "name", "string"), (3, "screen_name", "string"), (4, "created_at", "string"), (5, "description", "string")]


def rates(predictions):
    return tuple(S.confusion_metrics(predictions).select("sensitivity", "specificity", "accuracy").first())


def test_comparison_and_holdout_follow_from_written_predictions(spark, scratch):
    d = data_dir("sf0.01")
    split = {r.row_no: (r.split, r.label) for r in stance.stratified_split(spark, d).where("label in (0, 1)").collect()}
    found = {r.model: tuple(r)[1:] for r in stance.compare_models(spark, d, f"{scratch}/a").collect()}
    assert found.keys() == {"random_forest", "naive_bayes", "decision_tree", "linear_svm"}
    for model, metrics in found.items():
        written = spark.read.parquet(f"{scratch}/a/predictions/{model}")
        assert metrics == rates(written)
        assert sorted((r.row_no, r.label) for r in written.collect()) == sorted((i, y) for i, (s, y) in split.items() if s == "validation")
    report = {r.metric: r.result for r in stance.holdout_report(spark, d, out_dir=f"{scratch}/b").collect()}
    written = spark.read.parquet(f"{scratch}/b/test_predictions")
    assert (report["sensitivity"], report["specificity"], report["accuracy"]) == rates(written)
    assert {r.row_no for r in written.collect()} == {i for i, (s, _) in split.items() if s == "test"}


def test_single_learners_predict_the_validation_rows(spark):
    d = data_dir("sf0.01")
    expected = stance.stratified_split(spark, d).where("label in (0, 1) and split = 'validation'").count()
    for job in (stance.fit_naive_bayes, stance.fit_decision_tree, stance.fit_linear_svm):
        found = job(spark, d).collect()
        assert len(found) == expected and {r.prediction for r in found} <= {0, 1}


def test_cross_validation_predicts_every_row_once(spark, scratch):
    d = data_dir("sf0.1")
    found = stance.cross_validate_stance(spark, d, out_dir=scratch).collect()
    written = spark.read.parquet(f"{scratch}/fold_predictions")
    corpus = spark.read.parquet(f"{scratch}/corpus").where("label in (0, 1)")
    assert sorted((r.row_no, r.label) for r in written.collect()) == sorted((r.row_no, r.label) for r in corpus.collect())
    assert written.join(corpus.select("row_no", F.coalesce("text", F.lit("")).alias("text")), "row_no").groupBy("text").agg(
        F.countDistinct("fold").alias("n")).where("n > 1").count() == 0
    assert [r.fold for r in found] == [1, 2, 3, 4, 5]
    for r in found:
        own = written.where(F.col("fold") == r.fold)
        assert (r.n_rows, r.n_denial, r.sensitivity, r.specificity, r.accuracy) == (own.count(), own.where("label = 1").count(), *rates(own))
        assert 0.1 < r.n_rows / corpus.count() < 0.3
    sensitivity, specificity = (sum(r[c] for r in found) / 5 for c in ("sensitivity", "specificity"))
    assert min(sensitivity, specificity) >= 0.3 and sensitivity + specificity >= 1.2


def test_detection_and_author_report(spark, scratch):
    d = data_dir("sf0.01")
    topic = {r.id: r for r in sentiment.topic_posts(spark, d).collect()}
    for job in (stance.detect_stance, stance.detect_stance_consistent):
        found = job(spark, d).collect()
        assert sorted((r.id, r.name, r.screen_name) for r in found) == sorted((r.id, r.name, r.screen_name) for r in topic.values())
        assert {r.denial for r in found} == {0, 1}
    report = {r.name: (r.denial_rate, r.mean_polarity, r.sentiment_level) for r in stance.denial_author_report(spark, d, scratch).collect()}
    by_name = {}
    for r in spark.read.parquet(f"{scratch}/predictions").collect():
        by_name.setdefault(r.name, []).append((r.denial, topic[r.id].polarity))

    def rounded(total, n):
        return (1 if total >= 0 else -1) * ((200 * abs(total) + n) // (2 * n)) / 100

    expected = {name: [rounded(sum(x), len(x)) for x in zip(*rows, strict=True)] for name, rows in by_name.items()}
    assert report == {name: (rate, mean, mean > 0) for name, (rate, mean) in expected.items() if 0 < rate < 1}


def test_briefing_adds_up(spark, scratch):
    d = data_dir("odd")
    rows = briefing.account_briefing(spark, d, scratch).collect()
    accounts = spark.read.parquet(f"{d}/accounts.parquet").collect()
    assert sorted((r.account_id, r.name or "", r.screen_name or "") for r in rows) == sorted((r.id, r.name or "", r.screen_name or "") for r in accounts)
    assert sum(r.n_posts for r in rows) == topics.join_authors(spark, d).count()
    mentions = {r.account_id: r.mentions for r in topics.mentions_by_account(spark, d).collect()}
    assert {r.account_id: r.mentions for r in rows if r.n_posts} == mentions
    assert spark.read.parquet(f"{scratch}/predictions").count() == sum(r.topic_posts for r in rows) == sentiment.topic_posts(spark, d).count()
    assert all((r.mean_polarity is None) == (r.denial_rate is None) == (r.topic_posts == 0) for r in rows)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/briefing").collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_classified_posts_move_only_texts(spark):
    plan = stance.clean_scoring_text(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "collected_at" in plan and "retweeted" not in plan
