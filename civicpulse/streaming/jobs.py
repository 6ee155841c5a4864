"""Streaming jobs over crawled posts.

Posts arrive as files of the tweets table. Each micro-batch is handed to
``foreachBatch``, which upserts it into a keyed table (see
:mod:`civicpulse.sources.keyed`) under the batch id as version. The streaming
checkpoint records which files each batch read; a batch re-run after a stop
rebuilds its version from the same base, so a restart neither loses nor
doubles rows. Tables of posts drop nothing as late: the latest crawl wins by
``collected_at`` whenever it arrives, so no watermark is set. The hourly counts
do set one, to forget the posts of hours that are over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions import text as TX
from civicpulse.functions.phrases import contains_any, flag_any
from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import corpus as C
from civicpulse.operators import models as M
from civicpulse.operators import topics as TP
from civicpulse.operators.sentiment import score_sentiment
from civicpulse.sources import tables
from civicpulse.sources.keyed import KeyedTable, latest_rows
from civicpulse.session import job_folder, staged

POST_COLUMNS = tables.TWEETS.fieldNames()
# The columns that tell rows of one crawl time apart, as far as they can change what a post says or whose it is.
ORDER_COLUMNS = POST_COLUMNS[1:POST_COLUMNS.index("text") + 1]


def tweet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read tweets files under ``source`` (a folder or glob) as a stream, under the declared schema."""
    reader = spark.readStream.schema(tables.TWEETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def default_source(data_dir: str) -> str:
    """A glob that matches exactly the tweets table file of ``data_dir``."""
    return f"{data_dir.rstrip('/')}/[t]weets.parquet"


def post_order(df: DataFrame) -> F.Column:
    """The crawl order of a post row: ``collected_at`` first, then the columns up to the text in table order.

    Rows that agree in all of these have the same handle and text, so tables made from those can keep either.
    """
    return F.struct("collected_at", *ORDER_COLUMNS)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch until the available input is consumed."""
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or job_folder(spark, name)).rstrip("/")


def stream_current_posts(spark: SparkSession, data_dir: str, source: str | None = None,
                         work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a posts table (one row per id, latest crawl) current from a stream of crawled rows."""
    work = _work(spark, work_dir, "stream_posts")
    table = KeyedTable(spark, f"{work}/posts", "id", ["collected_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*POST_COLUMNS), version=batch_id)

    run_to_end(tweet_stream(spark, source or default_source(data_dir), max_files_per_trigger),
               handle, f"{work}/checkpoint")
    return table.current()


def stream_sentiment_scores(spark: SparkSession, data_dir: str, source: str | None = None,
                            work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a scores table current: each post id scored on its latest crawl."""
    work = _work(spark, work_dir, "stream_scores")
    polarity = tables.load_table(spark, data_dir, "lexicon_polarity")
    shifters = tables.load_table(spark, data_dir, "lexicon_shifters")
    table = KeyedTable(spark, f"{work}/scores", "id", ["_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select(*POST_COLUMNS), "id", ["collected_at"])
        scores = score_sentiment(latest.select("id", "text"), polarity, shifters)
        rows = latest.select("id", post_order(latest).alias("_order")).join(scores, "id")
        table.upsert(rows.select("id", "_order", "scoring"), version=batch_id)

    run_to_end(tweet_stream(spark, source or default_source(data_dir), max_files_per_trigger),
               handle, f"{work}/checkpoint")
    return table.current().select("id", "scoring")


def stream_mentions_by_author(spark: SparkSession, data_dir: str, source: str | None = None,
                              work_dir: str | None = None, max_files_per_trigger: int | None = None,
                              phrases=presets.MENTION) -> DataFrame:
    """Per-name mention counts over the current posts, kept current from a stream."""
    work = _work(spark, work_dir, "stream_mentions")
    accounts = tables.load_table(spark, data_dir, "accounts")
    table = KeyedTable(spark, f"{work}/posts", "id", ["_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select(*POST_COLUMNS), "id", ["collected_at"])
        table.upsert(latest.select("id", post_order(latest).alias("_order")), version=batch_id)

    run_to_end(tweet_stream(spark, source or default_source(data_dir), max_files_per_trigger),
               handle, f"{work}/checkpoint")
    current = table.current().select("id", "_order.screen_name", "_order.text")
    counts = TP.order_mentions(TP.mentions_by_name(current, accounts, phrases))
    # Each run writes its own snapshot of the counts; earlier runs' snapshots stay as they are.
    path = f"{work}/mentions/run-{uuid.uuid4().hex[:12]}"
    counts.write.parquet(path)
    return TP.order_mentions(spark.read.parquet(path))


def hourly_marks(posts: DataFrame, max_delay_hours: int = 48, phrases=presets.MENTION) -> DataFrame:
    """What each crawled row says about its hour: ``hour_end, id, mark``, with mark ``post`` and, on the topic, ``mention``.

    Rows without a readable creation time, created after they were crawled or more than ``max_delay_hours`` before are left out.
    """
    delay = F.unix_micros("collected_at") - F.unix_micros("created_ts")
    timely = posts.withColumn("created_ts", parse_created_at("created_at")).where(delay.between(0, max_delay_hours * 3_600_000_000))
    hour_end = F.timestamp_seconds((F.floor(F.unix_micros("created_ts") / 3_600_000_000) + 1) * 3600).alias("hour_end")
    marks = F.when(flag_any(F.col("text"), phrases) == 1, F.array(F.lit("post"), F.lit("mention"))).otherwise(F.array(F.lit("post")))
    return timely.select(hour_end, "id", F.explode(marks).alias("mark"))


def stream_hourly_mentions(spark: SparkSession, data_dir: str, source: str | None = None, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, max_delay_hours: int = 48, phrases=presets.MENTION) -> DataFrame:
    """Posts and topic mentions per UTC hour of creation, while posts arrive late and repeatedly.

    Expects files in the order of ``collected_at``. Each post counts once per hour, and once as a mention if any of
    its rows mentions the topic. Spark keeps the ids of an hour only until no further row can count for it: a row arrives
    at most ``max_delay_hours`` after its creation, which is up to an hour before the end of its hour. Batches add what is
    new to a table of counts, so open hours are included at any time.
    """
    work = _work(spark, work_dir, "stream_hours")
    table = KeyedTable(spark, f"{work}/hours", "part", ["hour"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = (F.col("hour_end") - F.expr("interval 1 hour")).alias("hour")
        counts = batch.groupBy(hour).agg(F.count_if(F.col("mark") == "post").alias("n_posts"), F.count_if(F.col("mark") == "mention").alias("n_mentions"))
        part = F.concat_ws("/", F.lit(batch_id), F.unix_seconds("hour"))
        table.upsert(counts.select(part.alias("part"), "*"), version=batch_id)

    marks = hourly_marks(tweet_stream(spark, source or default_source(data_dir), max_files_per_trigger), max_delay_hours, phrases)
    new = marks.withWatermark("hour_end", f"{max_delay_hours + 1} hours").dropDuplicates(["hour_end", "id", "mark"])
    run_to_end(new, handle, f"{work}/checkpoint")
    return table.current().groupBy("hour").agg(F.sum("n_posts").alias("n_posts"), F.sum("n_mentions").alias("n_mentions"))


def _saved_model(spark: SparkSession, work: str) -> str | None:
    """The first completely saved model folder under ``work``, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(work)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.getPath().getName().startswith("saved-")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "vocabulary/_SUCCESS")))
    return done[0] if done else None


def stream_detect_stance(spark: SparkSession, data_dir: str, source: str | None = None,
                         work_dir: str | None = None, model_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify topic posts as they arrive with a saved model; one prediction per topic post id.

    A post's latest crawl decides whether it is a topic post by a known
    account, so a re-crawl can add, change or withdraw its prediction.
    Without ``model_dir`` a random forest is trained and saved first.
    """
    from civicpulse.plans import stance

    work = _work(spark, work_dir, "stream_stance")
    if model_dir is None:
        model_dir = _saved_model(spark, work)
    if model_dir is None:
        # First run: train once and save; restarts find the saved model and reuse it.
        tr = stance.Training(spark, data_dir, f"{work}/training-{uuid.uuid4().hex[:12]}")
        model_dir = f"{work}/saved-{uuid.uuid4().hex[:12]}"
        stance.save_model(tr, tr.fit("random_forest"), model_dir)
    model, vocabulary = stance.load_model(spark, model_dir)
    terms = M.vocabulary_terms(vocabulary)
    accounts = tables.load_table(spark, data_dir, "accounts")
    dictionary = tables.load_table(spark, data_dir, "dictionary_words")
    stems = staged(C.stem_table(dictionary), "stems")  # once, not in every batch
    acc = accounts.where(F.col("screen_name").isNotNull()).select("name", F.col("screen_name").alias("_h"))
    table = KeyedTable(spark, f"{work}/predictions", "id", ["_order"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select(*POST_COLUMNS), "id", ["collected_at"])
        keyed = latest.select("id", "screen_name", "text", post_order(latest).alias("_order"))
        topic = (keyed.where(contains_any(F.col("text"), presets.TOPIC))
                      .join(acc, F.col("screen_name") == F.col("_h"), "inner")
                      .select("id", "name", "screen_name", "text"))
        cleaned = topic.select("id", TX.clean_scoring(F.col("text")).alias("text"))
        present = C.presence_features(cleaned, dictionary, vocabulary, stems=stems)
        vectors = M.presence_vectors(topic, present, terms, carry=("name", "screen_name"))
        predicted = M.predict(model, vectors, ["id", "name", "screen_name"], out="denial")
        rows = (keyed.select("id", "_order").join(predicted, "id", "left")
                     .withColumn("_topic", F.col("denial").isNotNull()))
        table.upsert(rows.select("id", "_order", "_topic", "name", "screen_name", "denial"), version=batch_id)

    run_to_end(tweet_stream(spark, source or default_source(data_dir), max_files_per_trigger),
               handle, f"{work}/checkpoint")
    return table.current().where("_topic").select("id", "name", "screen_name", "denial")


__all__ = ["stream_current_posts", "stream_sentiment_scores", "stream_mentions_by_author",
           "stream_hourly_mentions", "stream_detect_stance", "tweet_stream"]
