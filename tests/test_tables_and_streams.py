"""Upserts, streaming restarts, CSV round trips, numbering and splits."""

import os

import pytest

from pyspark.sql import functions as F

from civicpulse.operators import labels as L
from civicpulse.operators import numbering
from civicpulse.operators.posts import current_posts
from civicpulse.plans import posts as PP
from civicpulse.sources import csvio, tables
from civicpulse.sources.keyed import KeyedTable
from civicpulse.streaming import jobs as streams
from conftest import data_dir


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    tweets = tables.load_table(spark, data_dir("odd"), "tweets")
    expected = _sorted(current_posts(tweets))
    a, b = tweets.randomSplit([0.5, 0.5], seed=7)
    t1 = PP.posts_table(spark, os.path.join(scratch, "t1"))
    t1.upsert(a)
    t1.upsert(b)
    t1.upsert(a)
    assert _sorted(t1.current()) == expected
    t2 = PP.posts_table(spark, os.path.join(scratch, "t2"))
    t2.upsert(b)
    t2.upsert(a)
    assert _sorted(t2.current()) == expected


def test_rerun_of_a_version_rebuilds_from_the_same_base(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id long, v string, t int")
    newer = spark.createDataFrame([(1, "c", 2)], "id long, v string, t int")
    table = KeyedTable(spark, os.path.join(scratch, "k"), "id", ["t"])
    table.upsert(rows, version=0)
    table.upsert(newer, version=1)
    table.upsert(newer, version=1)
    assert table.committed_versions() == [0, 1]
    assert _sorted(table.current()) == [(1, "c", 2), (2, "b", 1)]


def test_stream_survives_stop_and_restart(spark, scratch):
    tweets = tables.load_table(spark, data_dir("odd"), "tweets")
    expected = _sorted(current_posts(tweets))
    cut = tweets.agg(F.percentile_approx("collected_at", 0.5)).collect()[0][0]
    src = os.path.join(scratch, "src")
    tweets.where(F.col("collected_at") <= cut).repartition(3).write.parquet(os.path.join(src, "part1"))
    work = os.path.join(scratch, "work")
    glob = os.path.join(src, "*", "*.parquet")
    first = streams.stream_current_posts(spark, data_dir("odd"), source=glob, work_dir=work, max_files_per_trigger=1)
    assert first.count() < len(expected)
    tweets.where(F.col("collected_at") > cut).repartition(2).write.parquet(os.path.join(src, "part2"))
    final = streams.stream_current_posts(spark, data_dir("odd"), source=glob, work_dir=work, max_files_per_trigger=1)
    assert _sorted(final) == expected
    again = streams.stream_current_posts(spark, data_dir("odd"), source=glob, work_dir=work)
    assert _sorted(again) == expected


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows: 64-bit ids, NULL against empty text, quotes, commas, tabs, line breaks, emoji, padding.
    rows = [(800000000000000001, "a", 'text, with "quote"\nand newline', 9007199254740993),
            (800000000000000002, None, "", None), (800000000000000003, "c", None, 1),
            (800000000000000004, "d", "  padded\t🙂  ", None), (800000000000000005, "e", '""', None)]
    schema = "id long, screen_name string, text string, in_reply_to_status_id long"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path, df.schema)
    assert _sorted(back) == _sorted(df)


def test_assign_ids_are_dense(spark):
    df = spark.createDataFrame([(n * 37 + (n % 5),) for n in range(3000)], "row_no long")
    out = numbering.assign_ids(df, "row_no", n_buckets=16).orderBy("row_no").collect()
    assert [r["id"] for r in out] == list(range(1, 3001))


def test_split_laws(spark):
    labelled = spark.createDataFrame([(i, i % 3 == 0 and 1 or 0) for i in range(1, 1001)], "row_no long, label int")
    split = L.stratified_split(labelled)
    rows = split.collect()
    assert len(rows) == 1000 and len({r["row_no"] for r in rows}) == 1000
    for label in (0, 1):
        n = sum(1 for i in range(1, 1001) if (i % 3 == 0) == bool(label))
        counts = {s: sum(1 for r in rows if r["label"] == label and r["split"] == s) for s in ("train", "validation", "test")}
        n_train = -(-6 * n // 10)
        assert counts["train"] == n_train
        assert counts["validation"] == -(-(n - n_train) // 2)
    again = L.stratified_split(labelled.repartition(7))
    assert _sorted(again) == _sorted(split)


def test_reports_can_read_a_maintained_posts_table(spark, scratch):
    from civicpulse.plans import topics
    from civicpulse.plans.common import DataFolder

    d = data_dir("odd")
    expected = _sorted(topics.mentions_by_author(spark, d))
    PP.current_posts(spark, d, table_path=os.path.join(scratch, "posts"))
    assert _sorted(topics.mentions_by_author(spark, DataFolder(d, os.path.join(scratch, "posts")))) == expected
    other = data_dir("sf0.001")
    assert _sorted(topics.mentions_by_author(spark, other)) != expected


def _two_part_source(spark, tweets, scratch, first: bool):
    cut = tweets.agg(F.percentile_approx("collected_at", 0.4)).collect()[0][0]
    src = os.path.join(scratch, "src")
    if first:
        tweets.where(F.col("collected_at") <= cut).repartition(3).write.parquet(os.path.join(src, "part1"))
    else:
        tweets.where(F.col("collected_at") > cut).repartition(3).write.parquet(os.path.join(src, "part2"))
    return os.path.join(src, "*", "*.parquet")


def test_streamed_scores_and_mentions_equal_batch_results(spark, scratch):
    from civicpulse.plans import sentiment, topics

    d = data_dir("odd")
    tweets = tables.load_table(spark, d, "tweets")
    want_scores = _sorted(sentiment.score_sentiment(spark, d))
    want_mentions = _sorted(topics.mentions_by_author(spark, d))
    for part in (True, False):
        glob = _two_part_source(spark, tweets, scratch, part)
        scores = streams.stream_sentiment_scores(spark, d, source=glob, work_dir=os.path.join(scratch, "s"),
                                                 max_files_per_trigger=2)
        mentions = streams.stream_mentions_by_author(spark, d, source=glob, work_dir=os.path.join(scratch, "m"),
                                                     max_files_per_trigger=2)
    assert _sorted(scores) == want_scores
    assert _sorted(mentions) == want_mentions


def test_snapshots_fold_deltas_without_changing_rows(spark, scratch):
    from civicpulse.sources.keyed import latest_rows

    tweets = tables.load_table(spark, data_dir("odd"), "tweets")
    parts = tweets.randomSplit([0.2] * 5, seed=11)
    table = KeyedTable(spark, os.path.join(scratch, "snap"), "id", ["collected_at"], compact_every=2)
    for i, part in enumerate(parts):
        table.upsert(part, version=i)
    table.upsert(parts[4], version=4)
    names = os.listdir(os.path.join(scratch, "snap"))
    assert any(n.startswith("s=") for n in names)
    assert _sorted(table.current()) == _sorted(latest_rows(tweets, "id", ["collected_at"]))


@pytest.mark.parametrize("compact_every", [2, 32])
def test_writers_never_hide_each_others_rows(spark, scratch, compact_every):
    from concurrent.futures import ThreadPoolExecutor

    def rows(*ids):
        return spark.createDataFrame([(i, f"v{i}", 1) for i in ids], "id long, v string, t int")

    table = KeyedTable(spark, os.path.join(scratch, "mixed"), "id", ["t"], compact_every=compact_every)
    table.upsert(rows(1), version=0)  # a stream's first batch
    table.upsert(rows(2))  # a backfill
    table.upsert(rows(3), version=1)
    table.upsert(rows(3), version=1)  # the same batch, tried again
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(table.upsert, [rows(4), rows(5)]))
    table.upsert(rows(6), version=2)
    assert [r[0] for r in _sorted(table.current())] == [1, 2, 3, 4, 5, 6]


def test_coverage_estimate_of_no_posts_is_zero(spark):
    from civicpulse.operators.topics import approx_coverage

    posts = tables.load_table(spark, data_dir("sf0.001"), "tweets").limit(0)
    accounts = tables.load_table(spark, data_dir("sf0.001"), "accounts")
    assert [tuple(r) for r in approx_coverage(posts, accounts).collect()] == [(0.0, 0.0)]


@pytest.mark.parametrize("limit", [0, 1, 300, 5000])
def test_first_rows(spark, limit):
    from civicpulse.operators.numbering import first_rows

    ids = [(i * 7919) % 100_003 - 50_000 for i in range(2000)]
    df = spark.createDataFrame([(2**61 + i, str(i)) for i in ids] + [(None, "no id")], "id long, text string").repartition(5)
    assert sorted(r.text for r in first_rows(df, "id", limit).collect()) == sorted(map(str, sorted(ids)[:limit]))


def test_export_keeps_the_smallest_ids(spark, scratch):
    d = data_dir("odd")
    current = {r.id: r.text for r in PP.Inputs(spark, d).current_posts().select("id", "text").collect()}
    found = [tuple(r) for r in PP.export_texts(spark, d, limit=20, out_dir=os.path.join(scratch, "texts")).collect()]
    assert sorted(found) == sorted(current.items())[:20]
