"""Stance jobs: label preparation, text cleaning, vocabulary, features, models and reports.

The training path is: drop unlabelled rows, encode labels, clean in training
order, keep dictionary words, stem, count terms, prune the vocabulary, split
60/20/20 per class and fit. Topic posts are classified on the scoring path
(lowercase first, substring presence features), or on the training path with
``detect_stance_consistent``. Reports compare denial rates with sentiment.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions import text as TX
from civicpulse.functions.numeric import ratio_half_up
from civicpulse.functions.phrases import contains_any
from civicpulse.operators import corpus as C
from civicpulse.operators import labels as L
from civicpulse.operators import models as M
from civicpulse.operators import posts as P
from civicpulse.operators import stats as S
from civicpulse.plans.sentiment import POLARITY_CTE
from civicpulse.plans.common import JOINED_POSTS_CTE, TOPIC_SQL, Inputs, round_ratio_sql, stand_in_predictions
from civicpulse.session import job_folder

# ---------------------------------------------------------------- labelled text


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stance_training


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows whose label and confidence are present and not a not-available marker."""
    return L.drop_unlabelled(_labelled(spark, data_dir))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of :func:`drop_unlabelled` with label 0 (accepts), 1 (denies) or 420."""
    return L.encode_label(L.drop_unlabelled(_labelled(spark, data_dir)))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts labelled both accepting and denying."""
    return L.label_conflicts(encode_label(spark, data_dir)).orderBy("tweet")


def _cleaned(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return _labelled(spark, data_dir).select("row_no", fn(F.col("tweet")).alias("text"))


def strip_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text with bracketed tags removed."""
    return _cleaned(spark, data_dir, TX.strip_brackets)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text with links removed greedily."""
    return _cleaned(spark, data_dir, TX.strip_urls)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text with retweet markers and handles removed."""
    return _cleaned(spark, data_dir, TX.strip_mentions)


def collapse_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text with punctuation and blank runs collapsed to one space."""
    return _cleaned(spark, data_dir, TX.collapse_punct)


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text lowercased."""
    return _cleaned(spark, data_dir, TX.normalize_case)


def clean_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text cleaned in training order."""
    return _cleaned(spark, data_dir, TX.clean_training)


def strict_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text with only real links, RT and handles removed, then punctuation and case."""
    return _cleaned(spark, data_dir, TX.clean_strict)


def keep_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled text reduced to dictionary words."""
    inp = Inputs(spark, data_dir)
    cleaned = inp.stance_training.select("row_no", TX.clean_training(F.col("tweet")).alias("text"))
    return C.keep_dictionary_words(cleaned, inp.dictionary)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-reduced labelled text with every word stemmed."""
    return C.stem_corpus(keep_dictionary_words(spark, data_dir))


def clean_scoring_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic post text cleaned in scoring order (lowercase first)."""
    topic = _topic_rows(Inputs(spark, data_dir))
    return topic.select("id", TX.clean_scoring(F.col("text")).alias("text"))


# ---------------------------------------------------------------- training corpus


class Training:
    """The prepared corpus, vocabulary and split of one labelled table, built once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.inp = Inputs(spark, data_dir)
        self.work_dir = work_dir or job_folder(spark, "stance")
        self._corpus: DataFrame | None = None
        self._terms: list[str] | None = None
        self._features: DataFrame | None = None
        self._vocabulary: DataFrame | None = None
        self._stems: DataFrame | None = None

    def _written(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under the work folder and read it back, cutting the lineage."""
        path = f"{self.work_dir}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @property
    def stems(self) -> DataFrame:
        """``(word, stem)`` for every dictionary word, stemmed once per job."""
        if self._stems is None:
            self._stems = self._written("stems", C.stem_table(self.inp.dictionary))
        return self._stems

    def build_corpus(self) -> DataFrame:
        """Labels encoded, text cleaned, reduced to dictionary words and stemmed."""
        labelled = L.encode_label(L.drop_unlabelled(self.inp.stance_training))
        cleaned = labelled.select("row_no", "label", TX.clean_training(F.col("tweet")).alias("text"))
        return C.dictionary_stems(cleaned, self.inp.dictionary, carry=["label"], stems=self.stems).select(
            "row_no", "text", "label")

    @property
    def corpus(self) -> DataFrame:
        """The prepared corpus, written once under the work folder (cuts the lineage)."""
        if self._corpus is None:
            self._corpus = self._written("corpus", self.build_corpus())
        return self._corpus

    def counts(self) -> DataFrame:
        return C.term_counts(self.corpus)

    def vocabulary(self) -> DataFrame:
        """The pruned vocabulary ``(term, doc_freq)``, written once per job."""
        if self._vocabulary is None:
            self._vocabulary = self._written("vocabulary", C.prune_vocabulary(self.counts(), self.corpus.count()))
        return self._vocabulary

    def split(self, seed: int = presets.SPLIT_SEED) -> DataFrame:
        """Train, validation and test rows, from the labels alone."""
        labelled = L.encode_label(L.drop_unlabelled(self.inp.stance_training))
        return L.stratified_split(labelled.select("row_no", "label"), seed=seed)

    def vocabulary_from_train(self) -> DataFrame:
        train = self.corpus.join(self.split().where(F.col("split") == "train").select("row_no"), "row_no", "left_semi")
        return C.prune_vocabulary(C.term_counts(train), train.count())

    @property
    def terms(self) -> list[str]:
        if self._terms is None:
            self._terms = M.vocabulary_terms(self.vocabulary())
        return self._terms

    def _vectors(self, split: DataFrame) -> DataFrame:
        vectors = M.count_vectors(self.corpus.where(F.col("label").isin(0, 1)), self.terms)
        return vectors.join(split.select("row_no", "split"), "row_no")

    def features(self) -> DataFrame:
        """``(row_no, label, split, features)`` of the training rows with labels 0 and 1, cached for repeated fits."""
        if self._features is None:
            train = self.split().where(F.col("split") == "train")
            self._features = M.training_layout(self._vectors(train), train.count())
        return self._features

    def held_out(self, *splits: str) -> DataFrame:
        """The same columns for the rows of other splits, spread over all tasks."""
        return self._vectors(self.split().where(F.col("split").isin(*splits)))

    def release(self) -> None:
        """Give back the memory of the cached training rows once the models are fitted."""
        if self._features is not None:
            self._features.unpersist()
            self._features = None

    def fit(self, name: str, features: DataFrame | None = None, **params):
        feats = features if features is not None else self.features()
        return M.fit(name, feats.where(F.col("split") == "train"), len(self.terms), **params)


def prepare_training_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the prepared corpus ``(row_no, text, label)``."""
    return Training(spark, data_dir, out_dir).corpus


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_no, term, tf)`` over the prepared corpus."""
    return Training(spark, data_dir).counts()


def prune_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in strictly more than 1% of prepared documents, with their document frequency."""
    return Training(spark, data_dir).vocabulary().orderBy("term")


def vocabulary_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`prune_vocabulary`, over the training split only."""
    return Training(spark, data_dir).vocabulary_from_train().orderBy("term")


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_no, label, term, count)`` for vocabulary terms present in each document."""
    tr = Training(spark, data_dir)
    return C.count_features(tr.counts(), tr.vocabulary(), tr.corpus)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Train, validation and test per class, by the MD5 order of ``seed:row_no``."""
    return Training(spark, data_dir).split(seed)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of rule-based predictions on the validation split."""
    split = Training(spark, data_dir).split().where(F.col("split") == "validation")
    predicted = split.withColumn("prediction", F.when(F.pmod("row_no", F.lit(7)) < 2, 1).otherwise(0))
    return S.confusion_metrics(predicted)


# ---------------------------------------------------------------- models


def _validation_predictions(tr: Training, name: str, features: DataFrame | None = None) -> DataFrame:
    model = tr.fit(name, features)
    if features is None:
        tr.release()
    return M.predict(model, tr.held_out("validation"), ["row_no", "label"])


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of a 500-tree random forest."""
    return _validation_predictions(Training(spark, data_dir), "random_forest")


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of Gaussian naive Bayes."""
    return _validation_predictions(Training(spark, data_dir), "naive_bayes")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of one Gini decision tree."""
    return _validation_predictions(Training(spark, data_dir), "decision_tree")


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of a linear SVM (cost 1, standardised features)."""
    return _validation_predictions(Training(spark, data_dir), "linear_svm")


def tune_model(spark: SparkSession, data_dir: str, model: str = "decision_tree", resamples: int = 25) -> DataFrame:
    """Grid of parameters with bootstrap out-of-bag accuracy; the chosen point is refitted.

    Returns the grid rows, plus the chosen model's validation metrics.
    """
    tr = Training(spark, data_dir)
    feats = tr.features()
    grid_table, best = M.tune(model, feats.where(F.col("split") == "train"), len(tr.terms),
                              M.default_grid(model), resamples=resamples)
    refit = tr.fit(model, feats, **best)
    tr.release()
    predicted = M.predict(refit, tr.held_out("validation"), ["row_no", "label"])
    metrics = S.confusion_metrics(predicted).select("sensitivity", "specificity", "accuracy")
    return (grid_table.join(metrics.withColumn("chosen", F.lit(True)), "chosen", "left")
                      .select("grid_point", "params", "oob_accuracy", "n_resamples", "chosen",
                              "sensitivity", "specificity", "accuracy")
                      .orderBy("grid_point"))


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sensitivity, specificity and accuracy of the four learners on the validation split.

    Each learner's validation predictions are written under the job folder and
    the metrics are computed from the written rows.
    """
    tr = Training(spark, data_dir, out_dir)
    feats = tr.features()
    per_model = {}
    for name in M.MODEL_NAMES:
        path = f"{tr.work_dir}/predictions/{name}"
        _validation_predictions(tr, name, feats).write.parquet(path)
        per_model[name] = S.confusion_metrics(spark.read.parquet(path)).select("sensitivity", "specificity", "accuracy")
    tr.release()
    return S.stack_labelled(per_model, "model")


def holdout_report(spark: SparkSession, data_dir: str, model: str = "linear_svm",
                   out_dir: str | None = None) -> DataFrame:
    """The chosen learner evaluated once on the test split, as ``(metric, result)`` rows."""
    tr = Training(spark, data_dir, out_dir)
    fitted = tr.fit(model)
    tr.release()
    path = f"{tr.work_dir}/test_predictions"
    M.predict(fitted, tr.held_out("test"), ["row_no", "label"]).write.parquet(path)
    metrics = S.confusion_metrics(spark.read.parquet(path))
    return metrics.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("result"))
        for m in ("sensitivity", "specificity", "accuracy")])))


def cross_validate_stance(spark: SparkSession, data_dir: str, model: str = "linear_svm", folds: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """Quality of a learner on every labelled row, each predicted by a model that was not fitted on its fold.

    Rows with equal prepared text share a fold, as copies on both sides would flatter the model, and each fold's
    vocabulary comes from the other folds alone. The predictions ``(row_no, fold, label, prediction)`` are written under the
    job folder first. Returns ``fold``, ``n_rows``, ``n_denial`` and the three rates; folds without rows are left out.
    """
    tr = Training(spark, data_dir, out_dir)
    rows = tr.corpus.where(F.col("label").isin(0, 1))
    rows = rows.withColumn("fold", (F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds)) + 1).cast("int"))
    path = f"{tr.work_dir}/fold_predictions"

    def predict_fold(fold: int) -> None:
        others = rows.where(F.col("fold") != fold)
        terms = M.vocabulary_terms(C.prune_vocabulary(C.term_counts(others), others.count()))
        vectors = M.count_vectors(rows, terms, extra=("fold", "label"))
        split = F.when(F.col("fold") == fold, "test").otherwise("train").alias("split")
        features = M.training_layout(M.bounded_split(vectors.select("*", split)).where(F.col("split") == "train"))
        fitted = M.fit(model, features, len(terms))
        features.unpersist()
        M.predict(fitted, vectors.where(F.col("fold") == fold), ["row_no", "fold", "label"]).write.parquet(f"{path}/part={fold}")

    # Fits are many small jobs, so the folds share the cluster.
    with ThreadPoolExecutor(folds) as pool:
        list(pool.map(predict_fold, range(1, folds + 1)))
    metrics = S.confusion_metrics(spark.read.parquet(path), by=["fold"])
    return metrics.select("fold", F.expr("tp + fn + fp + tn").alias("n_rows"), F.expr("fp + tn").alias("n_denial"),
                          "sensitivity", "specificity", "accuracy").orderBy("fold")


# ---------------------------------------------------------------- classifying topic posts


def _topic_rows(inp: Inputs) -> DataFrame:
    """Topic posts by known accounts, without scoring: ``(id, name, screen_name, text)``."""
    return (P.join_authors(inp.current_texts(), inp.accounts).where(contains_any(F.col("text"), presets.TOPIC))
               .select("id", "name", "screen_name", "text"))


def presence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, term)`` for vocabulary terms found in each topic post's reduced scoring text."""
    tr = Training(spark, data_dir)
    cleaned = _topic_rows(tr.inp).select("id", TX.clean_scoring(F.col("text")).alias("text"))
    return C.presence_features(cleaned, tr.inp.dictionary, tr.vocabulary(), stems=tr.stems)


def classify_topic_posts(tr: Training, model, consistent: bool = False) -> DataFrame:
    """``(id, name, screen_name, denial)`` for every topic post."""
    topic = _topic_rows(tr.inp)
    if consistent:
        cleaned = topic.select("id", "name", "screen_name", TX.clean_training(F.col("text")).alias("text"))
        prepared = C.dictionary_stems(cleaned, tr.inp.dictionary, key="id", carry=["name", "screen_name"],
                                      stems=tr.stems)
        vectors = M.count_vectors(prepared, tr.terms, key="id", extra=("name", "screen_name"))
    else:
        cleaned = topic.select("id", TX.clean_scoring(F.col("text")).alias("text"))
        present = C.presence_features(cleaned, tr.inp.dictionary, tr.vocabulary(), stems=tr.stems)
        vectors = M.presence_vectors(topic, present, tr.terms, carry=("name", "screen_name"))
    return M.predict(model, vectors, ["id", "name", "screen_name"], out="denial")


def detect_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic posts classified by a random forest on substring presence features."""
    tr = Training(spark, data_dir)
    model = tr.fit("random_forest")
    tr.release()
    return classify_topic_posts(tr, model)


def detect_stance_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic posts classified with text prepared exactly as the training text."""
    tr = Training(spark, data_dir)
    model = tr.fit("random_forest")
    tr.release()
    return classify_topic_posts(tr, model, consistent=True)


def save_model(tr: Training, model, path: str) -> None:
    """Save the fitted classifier and its vocabulary side by side."""
    if isinstance(model, M.Forest):
        model.save(f"{path}/model")
    else:
        PipelineModel(stages=[model]).write().save(f"{path}/model")
    tr.vocabulary().write.parquet(f"{path}/vocabulary")


def load_model(spark: SparkSession, path: str):
    """The classifier and the vocabulary table saved by :func:`save_model`."""
    model = M.Forest.load(spark, f"{path}/model") or PipelineModel.load(f"{path}/model").stages[0]
    return model, spark.read.parquet(f"{path}/vocabulary")


def train_stance_model(spark: SparkSession, data_dir: str, model: str = "random_forest",
                       out_dir: str | None = None) -> DataFrame:
    """Train on the labelled posts, save model and vocabulary, and report validation and test metrics."""
    tr = Training(spark, data_dir, out_dir)
    fitted = tr.fit(model)
    tr.release()
    save_model(tr, fitted, f"{tr.work_dir}/saved")
    predicted = M.predict(fitted, tr.held_out("validation", "test"), ["row_no", "label", "split"])
    path = f"{tr.work_dir}/evaluation_predictions"
    predicted.write.parquet(path)
    written = spark.read.parquet(path)
    parts = [S.confusion_metrics(written.where(F.col("split") == s)).select(
        F.lit(model).alias("model"), F.lit(s).alias("split"), "tp", "fn", "fp", "tn",
        "sensitivity", "specificity", "accuracy") for s in ("validation", "test")]
    return parts[0].unionByName(parts[1]).withColumn("n_terms", F.lit(len(tr.terms)))


# ---------------------------------------------------------------- reports


def stance_rates(predictions: DataFrame, keys: list[str], min_posts: int) -> DataFrame:
    """Rounded denial share per group with at least ``min_posts`` rows and a rate above 0."""
    return (S.rate_by(predictions, keys, "denial", min_rows=min_posts, out="denial_rate")
              .where(F.col("denial_rate") > 0))


def stance_rate_by_author(spark: SparkSession, data_dir: str, min_posts: int = 6) -> DataFrame:
    """Denial share per display name (rule-based predictions over topic posts)."""
    topic = stand_in_predictions(_topic_rows(Inputs(spark, data_dir)))
    return stance_rates(topic, ["name"], min_posts).orderBy(F.desc("denial_rate"), F.asc_nulls_last("name"))


def stance_rate_by_account(spark: SparkSession, data_dir: str, min_posts: int = 6) -> DataFrame:
    """Denial share per account handle, namesakes kept apart."""
    topic = stand_in_predictions(_topic_rows(Inputs(spark, data_dir)))
    return (stance_rates(topic, ["screen_name", "name"], min_posts)
            .select("screen_name", "name", "denial_rate")
            .orderBy(F.desc("denial_rate"), F.asc("screen_name")))


def join_by_name(topic: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per-name counts and sums of both tables, each aggregated before the join on name.

    Joining the row tables on name would pair every prediction with every
    topic post of that name (m x k rows); aggregating first gives the same
    averages from one row per name on each side.
    """
    t = topic.groupBy("name").agg(F.count(F.lit(1)).alias("_nt"), F.sum("polarity").alias("_p"))
    p = predictions.groupBy("name").agg(F.count(F.lit(1)).alias("_np"), F.sum("denial").alias("_d"))
    return t.join(p, "name", "inner")


def stance_and_sentiment(topic: DataFrame, predictions: DataFrame | None = None, by: str = "id") -> DataFrame:
    """Denial rate beside mean polarity per name, for rounded rates strictly between 0 and 1.

    With ``by="id"`` predictions are attached to topic posts by post id, so
    each post counts once and both measures come from one pass per name. With
    ``by="name"`` the two tables are matched by display name only, each side
    aggregated first (:func:`join_by_name`). Without ``predictions``, ``topic`` has its own ``denial``.
    """
    if predictions is None or by == "id":
        rows = topic if predictions is None else topic.select("id", "name", "polarity").join(predictions.select("id", "denial"), "id", "inner")
        agg = (rows.groupBy("name")
                   .agg(F.count(F.lit(1)).alias("_np"), F.sum("denial").alias("_d"), F.sum("polarity").alias("_p"))
                   .withColumn("_nt", F.col("_np")))
    elif by == "name":
        agg = join_by_name(topic, predictions)
    else:
        raise ValueError("by must be 'id' or 'name'")
    out = agg.select("name", ratio_half_up(F.col("_d"), F.col("_np"), 2).alias("denial_rate"),
                     ratio_half_up(F.col("_p"), F.col("_nt"), 2).alias("mean_polarity"))
    return (out.where((F.col("denial_rate") > 0) & (F.col("denial_rate") < 1))
               .withColumn("sentiment_level", F.col("mean_polarity") > 0)
               .orderBy(F.desc("denial_rate"), F.asc_nulls_last("name")))


def stance_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial rate (rule-based predictions) beside mean topic polarity per name."""
    return stance_and_sentiment(stand_in_predictions(Inputs(spark, data_dir).topic_posts()))


def denial_report_from_names(spark: SparkSession, data_dir: str, predictions: DataFrame) -> DataFrame:
    """Denial rate beside mean topic polarity per name, from predictions ``(name, denial)`` that carry no post id."""
    report = stance_and_sentiment(Inputs(spark, data_dir).topic_posts(), predictions, by="name")
    return report.select("name", "denial_rate", "mean_polarity")


def top_denial_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the highest denial rate, sentiment level as +1 or -1."""
    report = stance_with_sentiment(spark, data_dir)
    return (report.orderBy(F.desc("denial_rate"), F.asc_nulls_last("name")).limit(k)
                  .transform(P.sign_level).select("name", "denial_rate", "level"))


def denial_author_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, classify every topic post, write the predictions and the per-name report."""
    tr = Training(spark, data_dir, out_dir)
    model = tr.fit("random_forest")
    tr.release()
    pred_path = f"{tr.work_dir}/predictions"
    classify_topic_posts(tr, model).write.parquet(pred_path)
    predictions = spark.read.parquet(pred_path)
    report = stance_and_sentiment(tr.inp.topic_posts(), predictions)
    report_path = f"{tr.work_dir}/author_report"
    report.write.parquet(report_path)
    return spark.read.parquet(report_path).orderBy(F.desc("denial_rate"), F.asc_nulls_last("name"))


# ---------------------------------------------------------------- reference SQL

_LABELLED_FILTER = ("existence IS NOT NULL AND existence NOT IN ('na', 'N/A') "
                    "AND existence_confidence IS NOT NULL AND existence_confidence <> 'na'")
_LABEL_SQL = ("CAST(CASE WHEN existence IN ('Yes', 'Y') THEN 0 WHEN existence IN ('No', 'N') THEN 1 "
              "ELSE 420 END AS INTEGER)")

DROP_UNLABELLED_SQL = f"SELECT * FROM stance_training WHERE {_LABELLED_FILTER}"

ENCODE_LABEL_SQL = f"SELECT *, {_LABEL_SQL} AS label FROM stance_training WHERE {_LABELLED_FILTER}"

LABEL_CONFLICTS_SQL = f"""SELECT tweet, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_accept,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_deny
FROM ({ENCODE_LABEL_SQL}) WHERE tweet IS NOT NULL GROUP BY tweet
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0 ORDER BY tweet"""


def _brackets(x: str) -> str:
    return rf"regexp_replace({x}, '\[[^\]\[]*\]', '', 'g')"


def _urls(x: str) -> str:
    return rf"regexp_replace({x}, '(?s) ?(?:(?:f|ht)tps?://|www).*\.[a-z]+', '', 'g')"


def _mentions(x: str) -> str:
    return rf"regexp_replace({x}, '(?s) ?[RT?@]\w+.', '', 'g')"


def _punct(x: str) -> str:
    return f"regexp_replace({x}, '[[:punct:][:blank:]]+', ' ', 'g')"


def _training(x: str) -> str:
    return f"lower({_punct(_mentions(_urls(_brackets(x))))})"


STRIP_BRACKETS_SQL = f"SELECT row_no, {_brackets('tweet')} AS text FROM stance_training"
STRIP_URLS_SQL = f"SELECT row_no, {_urls('tweet')} AS text FROM stance_training"
STRIP_MENTIONS_SQL = f"SELECT row_no, {_mentions('tweet')} AS text FROM stance_training"
COLLAPSE_PUNCT_SQL = f"SELECT row_no, {_punct('tweet')} AS text FROM stance_training"
NORMALIZE_CASE_SQL = "SELECT row_no, lower(tweet) AS text FROM stance_training"
CLEAN_TRAINING_TEXT_SQL = f"SELECT row_no, {_training('tweet')} AS text FROM stance_training"

CLEAN_SCORING_TEXT_SQL = f"""WITH {JOINED_POSTS_CTE}
SELECT id, {_punct(_mentions(_urls(_brackets('lower(text)'))))} AS text FROM joined_posts WHERE {TOPIC_SQL}"""

KEEP_DICTIONARY_WORDS_SQL = f"""WITH cleaned AS (SELECT row_no, {_training('tweet')} AS text FROM stance_training),
toks AS (
  SELECT row_no, unnest(string_split(text, ' ')) AS tok, generate_subscripts(string_split(text, ' '), 1) AS pos
  FROM cleaned WHERE text IS NOT NULL),
kept AS (
  SELECT row_no, string_agg(tok, ' ' ORDER BY pos) AS t FROM toks
  WHERE tok IN (SELECT word FROM dictionary_words) GROUP BY row_no)
SELECT c.row_no, CASE WHEN c.text IS NULL THEN NULL ELSE coalesce(k.t, '') END AS text
FROM cleaned c LEFT JOIN kept k ON c.row_no = k.row_no"""

STRATIFIED_SPLIT_SQL = f"""WITH lab AS (SELECT row_no, {_LABEL_SQL} AS label FROM stance_training WHERE {_LABELLED_FILTER}),
r AS (
  SELECT row_no, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('345:' || CAST(row_no AS VARCHAR)), row_no) AS rk,
         count(*) OVER (PARTITION BY label) AS n
  FROM lab WHERE label IN (0, 1)),
b AS (SELECT *, (6 * n + 9) // 10 AS n_train FROM r)
SELECT row_no, label,
       CASE WHEN rk <= n_train THEN 'train' WHEN rk <= n_train + (n - n_train + 1) // 2 THEN 'validation'
            ELSE 'test' END AS split
FROM b"""

CONFUSION_METRICS_SQL = f"""WITH v AS (
  SELECT label, CASE WHEN ((row_no % 7) + 7) % 7 < 2 THEN 1 ELSE 0 END AS prediction
  FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'validation'),
c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tn
  FROM v)
SELECT tp, fn, fp, tn,
       CASE WHEN tp + fn > 0 THEN {round_ratio_sql('tp', 'tp + fn', 4)} END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN {round_ratio_sql('tn', 'tn + fp', 4)} END AS specificity,
       CASE WHEN tp + fn + fp + tn > 0 THEN {round_ratio_sql('tp + tn', 'tp + fn + fp + tn', 4)} END AS accuracy
FROM c"""

_TOPIC_DENIAL = f"""WITH {JOINED_POSTS_CTE},
topic AS (
  SELECT id, name, screen_name, CASE WHEN ((id % 7) + 7) % 7 < 2 THEN 1 ELSE 0 END AS denial
  FROM joined_posts WHERE {TOPIC_SQL})"""

STANCE_RATE_BY_AUTHOR_SQL = f"""{_TOPIC_DENIAL},
r AS (SELECT name, count(*) AS n, {round_ratio_sql('sum(denial)', 'count(*)', 2)} AS denial_rate FROM topic GROUP BY name)
SELECT name, denial_rate FROM r WHERE n >= 6 AND denial_rate > 0 ORDER BY denial_rate DESC, name ASC NULLS LAST"""

STANCE_RATE_BY_ACCOUNT_SQL = f"""{_TOPIC_DENIAL},
r AS (SELECT screen_name, name, count(*) AS n, {round_ratio_sql('sum(denial)', 'count(*)', 2)} AS denial_rate
      FROM topic GROUP BY screen_name, name)
SELECT screen_name, name, denial_rate FROM r WHERE n >= 6 AND denial_rate > 0
ORDER BY denial_rate DESC, screen_name"""

STANCE_WITH_SENTIMENT_SQL = f"""WITH {POLARITY_CTE},
agg AS (
  SELECT name, count(*) AS n, sum(CASE WHEN ((id % 7) + 7) % 7 < 2 THEN 1 ELSE 0 END) AS d, sum(polarity) AS p
  FROM with_polarity WHERE {TOPIC_SQL} GROUP BY name),
r AS (SELECT name, {round_ratio_sql('d', 'n', 2)} AS denial_rate, {round_ratio_sql('p', 'n', 2)} AS mean_polarity FROM agg)
SELECT name, denial_rate, mean_polarity, mean_polarity > 0 AS sentiment_level
FROM r WHERE denial_rate > 0 AND denial_rate < 1
ORDER BY denial_rate DESC, name ASC NULLS LAST"""

TOP_DENIAL_AUTHORS_SQL = f"""SELECT name, denial_rate, CASE WHEN sentiment_level THEN 1 ELSE -1 END AS level
FROM ({STANCE_WITH_SENTIMENT_SQL}) ORDER BY denial_rate DESC, name ASC NULLS LAST LIMIT 10"""
