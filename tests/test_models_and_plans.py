"""Classifier quality on the larger tables, prediction laws, and plan shape."""

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import stats as S
from civicpulse.plans import stance, topics
from civicpulse.plans import sentiment as SP
from conftest import data_dir


@pytest.fixture(scope="module")
def training(spark):
    return stance.Training(spark, data_dir("sf0.1"))


def _recalls(pred):
    m = S.confusion_metrics(pred).collect()[0]
    return m["sensitivity"], m["specificity"]


@pytest.mark.parametrize("name", ["naive_bayes", "decision_tree", "linear_svm"])
def test_learners_find_both_classes(training, name):
    feats = training.features()
    n1 = feats.where("split = 'train' AND label = 1").count()
    assert n1 >= 100
    sens, spec = _recalls(stance._validation_predictions(training, name, feats))
    assert sens >= 0.3 and spec >= 0.3 and (sens + spec) / 2 >= 0.6


def test_detection_laws(spark):
    tr = stance.Training(spark, data_dir("sf0.01"))
    model = tr.fit("decision_tree")
    whole = tr.inp.joined_posts().where(F.col("text").contains("climate change") | F.col("text").contains("global warming")
                                        | F.col("text").contains("changing climate"))
    got = stance.classify_topic_posts(tr, model)
    assert got.count() == whole.count() == got.select("id").distinct().count()
    cleaned = stance.clean_scoring_text(spark, data_dir("sf0.01"))
    same_text = (got.join(cleaned, "id").groupBy("text").agg(F.countDistinct("denial").alias("k"))
                    .where("k > 1").count())
    assert same_text == 0
    consistent = stance.classify_topic_posts(tr, model, consistent=True)
    assert consistent.count() == got.count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [topics.mentions_by_author, topics.replies_by_author, SP.cohort_sentiment,
                                 SP.score_sentiment, stance.stance_with_sentiment])
def test_plans_have_no_cartesian_product_or_single_partition(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only global aggregates and limits may gather one partition, never a window.
            assert not any("Window" in above for above in lines[max(0, i - 2):i]), plan


def test_sentiment_plan_runs_no_python():
    import inspect

    from civicpulse.operators import sentiment
    assert "udf" not in inspect.getsource(sentiment).lower()


def test_stream_detection_equals_batch_detection(spark, scratch):
    from civicpulse.streaming import jobs as streams

    tr = stance.Training(spark, data_dir("sf0.01"), f"{scratch}/training")
    stance.save_model(tr, tr.fit("decision_tree"), f"{scratch}/saved")
    model, _ = stance.load_model(spark, f"{scratch}/saved")
    batch = sorted(tuple(r) for r in stance.classify_topic_posts(tr, model).collect())
    streamed = streams.stream_detect_stance(spark, data_dir("sf0.01"), work_dir=f"{scratch}/stream",
                                            model_dir=f"{scratch}/saved")
    assert sorted(tuple(r) for r in streamed.collect()) == batch


def test_sketch_coverage_within_error(spark):
    d = data_dir("sf0.1")
    exact = topics.topic_coverage(spark, d).collect()[0]
    est = topics.approx_topic_coverage(spark, d).collect()[0]
    for e, x in ((est["n_mentioning_est"], exact["n_mentioning"]), (est["n_authors_est"], exact["n_authors"])):
        assert e >= 0
        assert (e == x) if x < 100 else abs(e - x) <= 0.05 * x
    assert est["n_mentioning_est"] <= est["n_authors_est"] * 1.05


def test_tune_model_picks_one_point(spark):
    out = stance.tune_model(spark, data_dir("sf0.01"), model="decision_tree", resamples=3).collect()
    assert len(out) == 3 and sum(1 for r in out if r["chosen"]) == 1
    chosen = next(r for r in out if r["chosen"])
    assert chosen["oob_accuracy"] == max(r["oob_accuracy"] for r in out)
    assert 0 <= chosen["accuracy"] <= 1


def test_stream_detection_restart_reuses_its_model(spark, scratch):
    from civicpulse.streaming import jobs as streams

    first = streams.stream_detect_stance(spark, data_dir("sf0.001"), work_dir=f"{scratch}/w")
    again = streams.stream_detect_stance(spark, data_dir("sf0.001"), work_dir=f"{scratch}/w")
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in again.collect())


def test_reports_read_the_crawl_once(spark):
    import re

    from civicpulse.plans import sentiment, stance

    for report in (sentiment.to_polarity, sentiment.join_scores, sentiment.topic_posts, sentiment.sentiment_by_author,
                   sentiment.cohort_sentiment, sentiment.union_cohort_summaries, stance.stance_with_sentiment):
        df = report(spark, data_dir("sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert len(re.findall(r"FileScan parquet[^\n]*tweets", plan)) == 1, report.__name__


def test_model_does_not_depend_on_shuffle_partitions(spark):
    from civicpulse.operators import models
    from civicpulse.plans.stance import Training

    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            training = Training(spark, data_dir("sf0.01"))
            model = training.fit("random_forest", numTrees=20)
            rows = models.predict(model, training.features(), ["row_no"]).orderBy("row_no").collect()
            found.append([tuple(r) for r in rows])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and {p for _, p in found[0]} == {0, 1}


def test_training_rows_are_bounded_per_class(spark):
    from civicpulse.operators.models import bounded_split

    split = spark.createDataFrame([(i, i % 2, "test" if i % 5 == 0 else "train") for i in range(100)], "row_no long, label int, split string")
    counts = {tuple(r)[:2]: r["count"] for r in bounded_split(split, 20).groupBy("split", "label").count().collect()}
    assert counts == {("train", 0): 10, ("train", 1): 10, ("test", 0): 10, ("test", 1): 10}


def test_forest_finds_both_classes(spark):
    from civicpulse.plans import stance

    recall = {r["label"]: r["hit"] for r in stance.fit_random_forest(spark, data_dir("sf0.1"))
              .groupBy("label").agg(F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("hit")).collect()}
    assert recall[0] > 0.85 and recall[1] > 0.55


def test_forest_in_parts(spark, scratch, monkeypatch):
    from pyspark.ml.classification import RandomForestClassificationModel

    from civicpulse.operators import models

    tr = stance.Training(spark, data_dir("sf0.01"), f"{scratch}/training")
    rows = tr.features()
    monkeypatch.setattr(models, "PART_ROWS", rows.count() * 4)
    forest = tr.fit("random_forest", numTrees=10)
    parts = [RandomForestClassificationModel.load(p) for p in forest.paths]
    assert sum(p.getNumTrees for p in parts) == 10 and all(p.getNumTrees <= 4 for p in parts)

    # The class with more votes over all parts wins; repeated rows all get a prediction.
    expected = []
    for part in parts:
        votes = [(r.row_no, r.rawPrediction) for r in part.transform(rows).select("row_no", "rawPrediction").orderBy("row_no").collect()]
        expected = [(n, v + w) for (n, v), (_, w) in zip(expected, votes, strict=True)] if expected else votes
    expected = [(n, int(round(v[1] - v[0], 6) > 0)) for n, v in expected]
    stance.save_model(tr, forest, f"{scratch}/saved")
    loaded, _ = stance.load_model(spark, f"{scratch}/saved")
    for model in (forest, loaded):
        found = sorted(tuple(r) for r in models.predict(model, rows.union(rows), ["row_no"]).collect())
        assert found == sorted(expected * 2)
    assert {p for _, p in expected} == {0, 1}


def test_all_training_rows_are_used(spark, monkeypatch):
    from civicpulse.operators import models

    monkeypatch.setattr(models.bounded_split, "__defaults__", (20, "row_no"))
    tr = stance.Training(spark, data_dir("sf0.01"))
    assert tr.features().count() == tr.split().where("split = 'train'").count() > 20


def test_predictions_use_all_cores(spark):
    from civicpulse.operators import models

    tr = stance.Training(spark, data_dir("sf0.01"))
    predicted = models.predict(tr.fit("decision_tree"), tr.held_out("validation").coalesce(1), ["row_no"])
    assert predicted.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_stream_keeps_its_forest_in_parts(spark, scratch, monkeypatch):
    from civicpulse.operators import models
    from civicpulse.streaming import jobs as streams

    monkeypatch.setattr(models, "PART_ROWS", 1)
    whole = models.estimator
    monkeypatch.setattr(models, "estimator", lambda *a, **k: whole(*a, **{"numTrees": 3, **k}))
    first = streams.stream_detect_stance(spark, data_dir("sf0.001"), work_dir=f"{scratch}/w")
    saved = streams._saved_model(spark, f"{scratch}/w")
    assert len(stance.load_model(spark, saved)[0].paths) == 3
    found = sorted(tuple(r) for r in first.collect())
    tr = stance.Training(spark, data_dir("sf0.001"))
    assert found and found == sorted(tuple(r) for r in stance.classify_topic_posts(tr, stance.load_model(spark, saved)[0]).collect())


def test_size_of_trees_limits_a_part(spark, monkeypatch):
    from pyspark.ml.classification import RandomForestClassificationModel

    from civicpulse.operators import models

    tr = stance.Training(spark, data_dir("sf0.01"))
    rows = tr.features()
    monkeypatch.setattr(models, "PART_ROWS", rows.count() * 5)
    monkeypatch.setattr(models, "PART_NODES", 1)
    parts = [RandomForestClassificationModel.load(p) for p in tr.fit("random_forest", numTrees=6).paths]
    assert [p.getNumTrees for p in parts] == [1] * 6
    assert len({p.trees[0].toDebugString.split("\n", 1)[1] for p in parts}) > 1


def test_many_training_rows_get_more_partitions(spark):
    from civicpulse.operators import models

    rows = spark.range(100).withColumnRenamed("id", "row_no")
    assert [models.training_layout(rows, n).rdd.getNumPartitions() for n in (100, 60_000, 10_000_000)] == [4, 6, 12]


def test_large_forest_has_few_parts(spark, monkeypatch):
    from types import SimpleNamespace

    from civicpulse.operators import models

    fitted = []

    def estimator(name, n_features, numTrees, **params):
        fitted.append(numTrees)
        return SimpleNamespace(fit=lambda train: SimpleNamespace(save=lambda path: None, totalNumNodes=11_000 * numTrees))

    monkeypatch.setattr(models, "estimator", estimator)
    # Each part reads all training rows and all rows to classify, so 720,000 rows mustn't split 500 trees into many.
    forest = models.Forest.fit(spark.range(1), 198, 500, models.PART_ROWS // 720_000)
    assert sum(fitted) == 500 and len(forest.paths) <= 25
