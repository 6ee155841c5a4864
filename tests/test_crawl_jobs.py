"""Crawl jobs on small tables worked out by hand; all posts and accounts are made up for the tests."""

import json
import os
from datetime import datetime

from civicpulse.plans import crawl, sentiment, topics
from civicpulse.sources import csvio
from civicpulse.sources.tables import ACCOUNTS, LEXICON_POLARITY, LEXICON_SHIFTERS, TWEETS
from conftest import data_dir

TEXTS = [None, "", "NA", " padded ", 'a "quote", comma', "tab\tand\nline", "back\\slash\\", "\\", "smile \U0001F600", "carriage\r\nreturn"]


def folder(spark, scratch, posts, accounts=(), polarity=()):
    """Write small tables; posts are (id, handle, text, reply handle, reply id, created_at)."""
    at = datetime(2018, 1, 1)
    rows = [(i, None, who, text, None, to, to_id, None, created, None, at) for i, who, text, to, to_id, created in posts]
    for name, data, schema in (("tweets", rows, TWEETS), ("accounts", [(i, n, h, None, None) for i, n, h in accounts], ACCOUNTS),
                               ("lexicon_polarity", list(polarity), LEXICON_POLARITY), ("lexicon_shifters", [], LEXICON_SHIFTERS)):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_texts_survive_the_exchange_with_a_scorer(spark, scratch):
    data = folder(spark, scratch, [(2**62 + i, "a", t, None, None, None) for i, t in enumerate(TEXTS)])

    def scorer(texts, answer):
        read = csvio.read_csv(spark, texts, crawl.EXPORTED).where(f"id <> {2**62}")
        csvio.write_csv(read.selectExpr("1L as row", "id", "id % 10 / 10D as scoring"), answer)

    found = {r.id - 2**62: (r.text, r.scoring) for r in crawl.scored_elsewhere(spark, data, scorer).collect()}
    assert {i: t for i, (t, _) in found.items()} == dict(enumerate(TEXTS))
    assert found[0][1] is None and found[1][1] == (2**62 + 1) % 10 / 10


def test_missing_posts_and_empty_months(spark, scratch):
    data = folder(spark, scratch, [
        (1, "a", "x", "b", 90, "2017-11-30T23:59:59Z"), (2, "a", "x", "b", 90, "2018-02-01T00:00:00Z"), (3, "b", "x", "a", 1, None),
        (4, None, "x", "a", 91, None), (5, "z", "x", "a", 92, None)], [(1, "A", "a"), (2, "B", "b"), (3, "C", "c"), (4, "D", None)])
    assert sorted(map(tuple, crawl.crawl_completeness(spark, data).collect())) == [
        ("a", 2, 2, "2017-11", "2018-02", 2), ("b", 1, 1, None, None, None), ("c", 0, 0, None, None, None)]


def test_json_crawl_files(spark, scratch):
    posts = [{"id": str(2**60 + 1), "screen_name": "a", "text": 'Line\n"Q" \\', "retweeted": True, "collected_at": "2018-01-01 00:00:00.000002"},
             {"id": str(2**60 + 1), "screen_name": "a", "text": "older", "collected_at": "2018-01-01 00:00:00.000001"},
             {"id": "7", "screen_name": "nobody"}, {"text": "no id", "screen_name": "a"}]
    for name, rows in (("posts", posts), ("accounts", [{"id": "5", "name": "", "screen_name": "a"}])):
        with open(os.path.join(scratch, f"{name}.json"), "w") as f:
            f.write("\n".join(map(json.dumps, rows)))
    rows = crawl.joined_crawl(spark, f"{scratch}/posts.json", f"{scratch}/accounts.json").collect()
    assert [tuple(r) for r in rows] == [(2**60 + 1, 5, None, None, "", "a", 'line\n"q" \\', True, None, None, None)]


def test_effect_within_accounts_by_hand(spark, scratch):
    """One stratum has both wordings (treatment +1, -1; control -1), the other only one."""
    when = "2017-05-05T00:00:00Z"
    data = folder(spark, scratch, [
        (1, "a", "good climate action", None, None, when), (2, "a", "bad climate action", None, None, when),
        (3, "a", "bad climate change", None, None, when), (4, "a", "good climate change", None, None, None),
        (5, "b", "good climate change", None, None, when)], [(1, "A", "a"), (2, "B", "b")], [("good", 1.0), ("bad", -1.0)])
    row = sentiment.cohort_effect_within_accounts(spark, data).first()
    # w = 2/3, e = 0 - (-1) = 1, R = 2, df = 3 - 1 - 1 = 1, t = 1 / sqrt(2 / (2/3))
    assert (row.effect, row.df, row.n_strata, row.n_treatment, row.n_control) == (1.0, 1, 1, 2, 1)
    assert abs(row.t - 3 ** -0.5) < 1e-9


def test_no_posts(spark, scratch):
    data = folder(spark, scratch, [], [(1, "A", "a")])
    assert [tuple(r) for r in topics.monthly_topic_sketches(spark, data).select("period", "n_mentioning_est", "n_authors_est").collect()] == [("all", 0.0, 0.0)]
    assert tuple(sentiment.cohort_effect_within_accounts(spark, data).first()) == (None, None, None, 0, 0, 0)


def test_export_leaves_later_columns_of_the_crawl_unread(spark, monkeypatch):
    plans, write = [], csvio.write_csv

    def write_csv(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(csvio, "write_csv", write_csv)

    def scorer(texts, answer):
        scores = csvio.read_csv(spark, texts, crawl.EXPORTED).selectExpr("id as row", "id", "0.5d as scoring")
        write(scores, answer)

    assert crawl.scored_elsewhere(spark, data_dir("sf0.001"), scorer).where("scoring = 0.5").count() > 0
    assert "collected_at" in plans[0] and "created_at" not in plans[0]
