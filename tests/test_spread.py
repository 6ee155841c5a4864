"""Wording adoption, as-of joins and topic bursts on made-up posts."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from civicpulse.operators.asof import last_before
from civicpulse.operators.spread import burst_runs, topic_bursts, wording_adoption
from civicpulse.plans import spread
from conftest import data_dir
from oracle import compare, duck

START = dt.datetime(2015, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adoption_matches_reference_sql(spark, folder):
    compare(spread.wording_adoption(spark, data_dir(folder)), duck(data_dir(folder)), spread.WORDING_ADOPTION_SQL)


def test_last_before_equals_brute_force(spark):
    draw = random.Random(6)

    def time():
        return START + dt.timedelta(hours=draw.choice([0, 0, 1, 23, 24, 25, 48, 700]) + draw.randrange(3))

    events = [(draw.choice("abc"), time(), draw.randrange(4)) for _ in range(80)] + [(None, START, 1), ("a", None, 1)]
    queries = [(i, draw.choice("abcd"), time()) for i in range(120)] + [(998, None, START), (999, "a", None)]
    found = last_before(spark.createDataFrame(queries, "no int, k string, at timestamp"),
                        spark.createDataFrame(events, "k string, at timestamp, v int"), ["k"], "at").collect()
    assert len(found) == len(queries)
    for r in found:
        earlier = [(t, v) for k, t, v in events if r.at and t and k == r.k and t < r.at]
        assert (tuple(r.last) if r.last else None) == max(earlier, default=None)


def test_adoption_cases(spark):
    def post(i, account, text, reply=None, hours=0):
        return i, account, text, reply, START + dt.timedelta(hours=hours)

    posts = [
        post(1, 10, "Climate ACTION now", hours=0), post(2, 10, "climate action", hours=5),
        post(3, 20, "hello", "ann", hours=6), post(4, 20, "climate action", hours=8),  # replied to ann before
        post(5, 30, "climate action", "ann", hours=5),  # the reply itself is the first use; ann's use at hour 5 is not earlier
        post(6, 40, "climate action", hours=9), post(7, 40, "x", "ann", hours=10),  # replied only later
        post(8, 10, "x", "ann", hours=0),  # a reply to itself
        (9, 20, "global warming", None, None),
    ]
    accounts = spark.createDataFrame([(10, "ann"), (20, "bo"), (30, "cy"), (40, "di")], "id long, screen_name string")
    posts = spark.createDataFrame(posts, "id long, account_id long, text string, in_reply_to_screen_name string, created_ts timestamp")
    found = {r.account_id: (r.first_id, r.source_account_id, r.source_id) for r in wording_adoption(posts, accounts, ["climate action", "global warming"]).collect()}
    assert found == {10: (1, None, None), 20: (4, 10, 2), 30: (5, 10, 1), 40: (6, None, None)}


def best_runs(days, posts, mentions):
    """All choices of runs tried one by one: the greatest weight, then the fewest days covered."""
    usual = math.log1p(sum(mentions) / sum(posts))
    best = (0.0, 0, [])
    for size in range(2, len(days) * 2 + 1, 2):
        for ends in combinations(range(len(days) * 2), size):
            runs = [(a // 2, b // 2) for a, b in zip(ends[::2], ends[1::2], strict=True) if a % 2 == 0 and b % 2 == 1]
            if 2 * len(runs) < size:
                continue
            total = sum(sum(mentions[a:b + 1]) * math.log(2) - sum(posts[a:b + 1]) * usual - 1 for a, b in runs)
            covered = sum(days[b] - days[a] + 1 for a, b in runs)
            if total > best[0] + 1e-9 or (total > best[0] - 1e-9 and covered < best[1]):
                best = total, covered, [(days[a], days[b]) for a, b in runs]
    return best


def test_bursts_are_the_best_choice():
    draw = random.Random(9)
    several = 0
    for _ in range(150):
        days = sorted(draw.sample(range(14), draw.randrange(1, 8)))
        posts = [draw.choice([1, 4, 9]) for _ in days]
        mentions = [draw.choice([0, 0, n]) for n in posts]
        runs = burst_runs(days, posts, mentions, 1.0)
        total, covered, _ = best_runs(days, posts, mentions)
        assert sum(r[4] for r in runs) == pytest.approx(total)
        assert sum(r[1] - r[0] + 1 for r in runs) == covered
        several += len(runs) > 1
    assert several


def test_bursts_of_accounts(spark):
    rows = [(1, START + dt.timedelta(days=d, hours=h), int(3 <= d <= 5)) for d, h in enumerate([23, 0, 1] * 3 + [5])]
    rows += [(2, START, 0), (3, START, 1), (4, None, 1)]
    found = topic_bursts(spark.createDataFrame(rows, "account_id long, created_ts timestamp, mention int")).collect()
    assert [tuple(r)[:5] for r in found] == [(1, dt.date(2015, 3, 4), dt.date(2015, 3, 6), 3, 3)]
    assert found[0].weight == pytest.approx(0.292349, abs=1e-6)


def test_bursts_of_the_tables(spark):
    found = spread.topic_bursts(spark, data_dir("sf0.01")).collect()
    assert found and all(r.weight > 0 and r.first_day <= r.last_day and r.n_mentions <= r.n_posts for r in found)
    own = sorted((r.account_id, r.first_day, r.last_day) for r in found)
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(own, own[1:], strict=False))
