"""Hourly counts from a stream in several batches, stopped and restarted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.plans.posts import STREAM_HOURLY_MENTIONS_SQL
from civicpulse.sources import tables
from civicpulse.streaming import jobs
from conftest import data_dir
from oracle import compare, duck


@pytest.mark.parametrize("per_batch", [1, 3])
def test_batches_and_restarts_change_nothing(spark, scratch, per_batch):
    tweets = tables.load_table(spark, data_dir("odd"), "tweets")
    cuts = tweets.agg(F.percentile_approx("collected_at", [0.3, 0.5, 0.8])).first()[0]
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True)):
        part = tweets.where((F.lit(low).isNull() | (F.col("collected_at") > F.lit(low))) & (F.lit(high).isNull() | (F.col("collected_at") <= F.lit(high))))
        # Rows of one batch come in any order, some twice.
        part.unionByName(part.sample(0.2, seed=i)).orderBy(F.rand(i)).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        if i != 2:  # the third file waits for the fourth
            found = jobs.stream_hourly_mentions(spark, "", source=f"{scratch}/in/*/*.parquet", work_dir=f"{scratch}/work", max_files_per_trigger=per_batch)
    compare(found, duck(data_dir("odd")), STREAM_HOURLY_MENTIONS_SQL)


def test_late_rows_and_forgotten_hours(spark, scratch):
    start = dt.datetime(2015, 3, 1, 10, 59, 59)

    def write(name, rows):
        # Made-up posts: id, text, creation and crawl time in hours after the start.
        full = [(i, 1, "ann", text, False, None, None, None, (start + dt.timedelta(hours=made)).strftime("%Y-%m-%dT%H:%M:%SZ"), "web", start + dt.timedelta(hours=crawled))
                for i, text, made, crawled in rows]
        spark.createDataFrame(full, tables.TWEETS).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        return jobs.stream_hourly_mentions(spark, "", source=f"{scratch}/in/*/*.parquet", work_dir=f"{scratch}/work")

    def counts(df):
        return {(r.hour - start.replace(minute=0, second=0)).total_seconds() / 3600: (r.n_posts, r.n_mentions) for r in df.collect()}

    assert counts(write("a", [(1, "hi", 0, 0), (2, "climate change", 0, 1)])) == {0: (2, 1)}
    # Exactly 48 hours late counts, more doesn't; a re-crawl adds its mention; a post from the future doesn't count.
    later = write("b", [(3, "hi", 0, 48), (4, "hi", 0, 48.001), (1, "Global Warming", 0, 47), (5, "hi", 50, 48), (6, "hi", 48, 48)])
    assert counts(later) == {0: (3, 2), 48: (1, 0)}
    assert counts(write("c", [(6, "hi", 48, 90), (7, "hi", 120, 120), (1, "climate crisis", 0, 121)])) == {0: (3, 2), 48: (1, 0), 120: (1, 0)}
    write("d", [(7, "hi", 120, 122)])
    state = spark.read.format("statestore").load(f"{scratch}/work/checkpoint")
    assert {r.key.id for r in state.collect()} == {7}
