"""Stance classifiers on term features with MLlib.

Documents become sparse count vectors over a sorted vocabulary with
``CountVectorizerModel.from_vocabulary`` (JVM-side, no Python per row). The
vocabulary and the fitted models are the only things that reach the driver, a
large forest in parts; predictions are ``model.transform`` over the distributed
rows, so a row's prediction depends only on its own features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, NaiveBayes,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.operators.corpus import term_array
from civicpulse.session import job_folder, staged

MODEL_NAMES = ("random_forest", "naive_bayes", "decision_tree", "linear_svm")
SEED = presets.SPLIT_SEED
# Most labelled rows that each model of a cross-validation is fitted on.
MAX_TRAIN_ROWS = 1_000_000
# The least and the most partitions that training rows are laid out in, and the rows of one in between.
TRAIN_PARTITIONS = (4, 12)
PARTITION_ROWS = 10_000
# Most trees times training rows of a forest that is kept whole.
WHOLE_ROWS = 6_000_000
# Most trees times training rows and most tree nodes of one part of a forest, and how many parts are worked on at a time.
# Each part reads the training rows some 30 times, and the rows to classify once, so few large parts are faster.
PART_ROWS = 30_000_000
PART_NODES = 300_000
PARTS_AT_A_TIME = 2
# Deepest tree MLlib grows; stands for "no depth limit".
MAX_TREE_DEPTH = 30


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a sorted list: the feature order of every model."""
    return sorted(r["term"] for r in vocabulary.select("term").collect())


def vectorizer(terms: Sequence[str], input_col: str = "terms", binary: bool = False) -> CountVectorizerModel:
    model = CountVectorizerModel.from_vocabulary(list(terms), inputCol=input_col, outputCol="features")
    return model.setBinary(binary)


def count_vectors(corpus: DataFrame, terms: Sequence[str], key: str = "row_no",
                  text_col: str = "text", extra: Sequence[str] = ("label",)) -> DataFrame:
    """``(key, *extra, features)`` with term counts over ``terms`` (absent terms are 0)."""
    tokens = corpus.select(key, *extra, term_array(text_col).alias("terms"))
    return vectorizer(terms).transform(tokens).select(key, *extra, "features")


def presence_vectors(posts: DataFrame, present: DataFrame, terms: Sequence[str],
                     key: str = "id", carry: Sequence[str] = ()) -> DataFrame:
    """``(key, *carry, features)`` with 1 for each present term; posts without terms get zeros."""
    per_post = present.groupBy(key).agg(F.collect_set("term").alias("terms"))
    joined = (posts.select(key, *carry).join(per_post, key, "left")
                   .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    return vectorizer(terms, binary=True).transform(joined).select(key, *carry, "features")


def bounded_split(split: DataFrame, max_train_rows: int = MAX_TRAIN_ROWS, key: str = "row_no") -> DataFrame:
    """``split`` with at most half of ``max_train_rows`` training rows of each class, by hash order.

    Jobs that fit many models at once keep all their training rows in memory, so these are bounded.
    Validation and test rows all stay.
    """
    train = F.col("split") == "train"
    per_class = [split.where(train & (F.col("label") == label)).orderBy(F.md5(F.col(key).cast("string")), key)
                 .limit(max_train_rows // 2) for label in (0, 1)]
    return per_class[0].union(per_class[1]).union(split.where(~train))


def training_layout(df: DataFrame, n_rows: int = 0, key: str = "row_no") -> DataFrame:
    """``df`` cached in a fixed layout: the same rows in the same partitions and order, whatever the session.

    Learners draw their samples per partition, so the layout is part of the model. It depends on the number of rows alone.
    """
    least, most = TRAIN_PARTITIONS
    return df.repartition(min(max(n_rows // PARTITION_ROWS, least), most), key).sortWithinPartitions(key).cache()


def estimator(name: str, n_features: int, n_train: int | None = None, **params):
    """A configured MLlib estimator for one of :data:`MODEL_NAMES`."""
    common = {"featuresCol": "features", "labelCol": "_y"}
    if name == "random_forest":
        subset = max(1, int(math.floor(math.sqrt(max(n_features, 1)))))
        # Deep trees: a larger node batch per pass over the data and cached node ids
        # keep the number of Spark jobs per tree level small.
        conf = dict(numTrees=500, maxDepth=MAX_TREE_DEPTH, featureSubsetStrategy=str(subset),
                    impurity="gini", minInstancesPerNode=1, bootstrap=True, seed=SEED,
                    maxMemoryInMB=1024, cacheNodeIds=True)
        conf.update(params)
        return RandomForestClassifier(**common, **conf)
    if name == "naive_bayes":
        conf = dict(modelType="gaussian")
        conf.update(params)
        return NaiveBayes(**common, **conf)
    if name == "decision_tree":
        conf = dict(impurity="gini", maxDepth=MAX_TREE_DEPTH, minInstancesPerNode=7, minInfoGain=0.0, seed=SEED)
        conf.update(params)
        return DecisionTreeClassifier(**common, **conf)
    if name == "linear_svm":
        cost = params.pop("C", 1.0)
        n = max(n_train or 1, 1)
        conf = dict(regParam=1.0 / (cost * n), standardization=True, maxIter=100, tol=1e-6)
        conf.update(params)
        return LinearSVC(**common, **conf)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def dense(rows: DataFrame) -> DataFrame:
    """``rows`` with dense features: trees look up a feature at each node, which sparse vectors have to search for."""
    return rows.withColumn("features", array_to_vector(vector_to_array("features")))


class Forest:
    """A random forest saved as several smaller ones, whose trees vote together.

    Trees grow with the training rows, so a whole forest can be too large for the driver. Here only single parts reach it.
    """

    def __init__(self, paths: Sequence[str]):
        self.paths = list(paths)

    @classmethod
    def fit(cls, train: DataFrame, n_features: int, n_trees: int, part_trees: int, **params) -> Forest:
        """Fit parts of at most ``part_trees`` trees, some at a time, and save each at once.

        The driver holds the nodes of the trees that are being fitted. Their number depends on how well the features tell the
        classes apart, so the first tree is fitted alone, and its size limits the trees of the other parts.
        """
        folder = job_folder(train.sparkSession, "forest")
        seed = params.pop("seed", SEED)

        def one(part: int, trees: int) -> tuple[str, int]:
            path = f"{folder}/part-{part:05d}"
            model = estimator("random_forest", n_features, numTrees=trees, seed=seed + part, **params).fit(train)
            model.save(path)
            return path, model.totalNumNodes

        first, n_nodes = one(0, 1)
        part_trees = max(1, min(part_trees, PART_NODES // n_nodes))
        trees = [min(part_trees, n_trees - start) for start in range(1, n_trees, part_trees)]
        with ThreadPoolExecutor(PARTS_AT_A_TIME) as pool:
            return cls([first, *(path for path, _ in pool.map(one, range(1, len(trees) + 1), trees))])

    def save(self, path: str) -> None:
        def copy(part: int) -> None:
            RandomForestClassificationModel.load(self.paths[part]).save(f"{path}/part-{part:05d}")

        with ThreadPoolExecutor(PARTS_AT_A_TIME) as pool:
            list(pool.map(copy, range(len(self.paths))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest | None:
        """The forest saved at ``path``, or None if another kind of model is there."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*")
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = sorted(status.getPath().toString() for status in found or [])
        return cls(paths) if paths else None

    def predict(self, rows: DataFrame, keep: Sequence[str], out: str) -> DataFrame:
        """As :func:`predict`; only some parts are loaded at a time, and each one's votes are written."""
        rows = staged(rows.select(*keep, "features").withColumn("_row", F.monotonically_increasing_id()), "unclassified")
        votes = job_folder(rows.sparkSession, "votes")

        def vote(part: int) -> str:
            voted = RandomForestClassificationModel.load(self.paths[part]).transform(dense(rows))
            voted = voted.select("_row", vector_to_array("rawPrediction").alias("_votes"))
            voted.select("_row", (F.col("_votes")[1] - F.col("_votes")[0]).alias("_lead")).write.parquet(f"{votes}/{part}")
            return f"{votes}/{part}"

        with ThreadPoolExecutor(PARTS_AT_A_TIME) as pool:
            written = list(pool.map(vote, range(len(self.paths))))
        # Rounding keeps the order of summation from deciding ties, which go to class 0.
        lead = rows.sparkSession.read.schema("_row long, _lead double").parquet(*written).groupBy("_row").agg(F.round(F.sum("_lead"), 6).alias("_lead"))
        return rows.join(lead, "_row").select(*keep, (F.col("_lead") > 0).cast("int").alias(out))


def fit(name: str, train: DataFrame, n_features: int, **params):
    """Fit ``name`` on ``train`` rows ``(label, features)`` with labels 0 and 1; a large forest becomes a :class:`Forest`."""
    rows = train.withColumn("_y", F.col("label").cast("double"))
    n_train = rows.count() if name in ("linear_svm", "random_forest") else None
    model = estimator(name, n_features, n_train, **params)
    if name == "random_forest" and model.getNumTrees() * n_train > min(WHOLE_ROWS, PART_ROWS):
        n_trees = params.pop("numTrees", model.getNumTrees())
        return Forest.fit(rows, n_features, n_trees, PART_ROWS // n_train, **params)
    return model.fit(rows)


def predict(model, rows: DataFrame, keep: Sequence[str], out: str = "prediction") -> DataFrame:
    """Apply a fitted model; ``out`` is the predicted class as an int.

    The rows are small, but a forest takes long for each, so they are spread over all cores.
    """
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    if isinstance(model, Forest):
        return model.predict(rows, keep, out)
    return model.transform(dense(rows)).select(*keep, F.col("prediction").cast("int").alias(out))


def tune(name: str, train: DataFrame, n_features: int, grid: Sequence[dict], resamples: int = 25,
         key: str = "row_no", parallelism: int = 4, seed: int = SEED) -> tuple[DataFrame, dict]:
    """Pick parameters by mean out-of-bag accuracy over bootstrap resamples.

    Each resample draws the training rows with replacement (``sample`` with
    replacement, seeded) once, fits every grid point on the bag and scores the
    rows left out. Resamples run concurrently as separate Spark jobs. Returns the grid
    with mean accuracy per point and the chosen parameters.
    """
    spark = train.sparkSession
    train = train.withColumn("_y", F.col("label").cast("double"))

    def one(r: int) -> list[tuple[int, float | None]]:
        bag = train.sample(withReplacement=True, fraction=1.0, seed=seed + r).cache()
        oob = train.join(bag.select(key).distinct(), key, "left_anti").cache()
        n_train = bag.count() if name == "linear_svm" else None
        right = F.avg((F.col("prediction") == F.col("_y")).cast("double"))
        models = [estimator(name, n_features, n_train, **dict(point)).fit(bag) for point in grid]
        accuracies = [(g, model.transform(oob).agg(right).first()[0]) for g, model in enumerate(models)]
        bag.unpersist()
        oob.unpersist()
        return accuracies

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = [result for resample in pool.map(one, range(resamples)) for result in resample]
    scores = {}
    for g, acc in results:
        if acc is not None:
            scores.setdefault(g, []).append(acc)
    means = {g: sum(v) / len(v) for g, v in scores.items()}
    best = max(sorted(means), key=lambda g: means[g])
    rows = [(g, str(sorted(grid[g].items())), float(means.get(g, float("nan"))), len(scores.get(g, [])), g == best)
            for g in range(len(grid))]
    table = spark.createDataFrame(rows, "grid_point int, params string, oob_accuracy double, n_resamples int, chosen boolean")
    return table, dict(grid[best])


def default_grid(name: str) -> list[dict]:
    """A small parameter grid per learner around its default settings."""
    if name == "decision_tree":
        return [{"minInfoGain": v} for v in (0.0, 0.01, 0.05)]
    if name == "naive_bayes":
        return [{"modelType": v} for v in ("gaussian", "multinomial", "complement")]
    if name == "linear_svm":
        return [{"C": v} for v in (0.25, 1.0, 4.0)]
    if name == "random_forest":
        return [{"numTrees": 100, "featureSubsetStrategy": s} for s in ("sqrt", "onethird")]
    raise ValueError(name)


__all__ = ["MODEL_NAMES", "Forest", "count_vectors", "presence_vectors", "estimator", "fit", "predict", "tune",
           "default_grid", "vocabulary_terms"]
