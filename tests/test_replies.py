"""Conversations and influence on small made-up reply networks."""

import random

import numpy as np
import pytest

from civicpulse.operators.replies import reply_influence, reply_threads, thread_roots
from civicpulse.plans import replies
from conftest import data_dir
from oracle import compare, duck

POSTS = "id long, in_reply_to_status_id long, screen_name string, mention int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threads_match_reference_sql(spark, folder):
    compare(replies.reply_threads(spark, data_dir(folder)), duck(data_dir(folder)), replies.REPLY_THREADS_SQL)


def test_threads_with_loops_and_lost_parents(spark):
    rows = [
        (1, None, "ann", 1), (2, 1, "bo", 0), (3, 2, "ann", 1), (4, 1, None, 1),  # a branching thread
        (10, 999, "cy", 0), (11, 10, "cy", 0),  # its parent was never crawled
        (20, 22, "di", 0), (21, 20, "ed", 1), (22, 21, "fy", 0), (23, 22, "di", 0), (24, 23, "di", 0),  # a loop of three and its replies
        (30, 30, "ann", 1), (31, 30, "bo", 0),  # a reply to itself, with a reply
        (40, 40, "ann", 1), (50, None, "ann", 1),  # alone
        (61, 60, "bo", 0), (60, 61, None, 0),  # a loop of two whose first post has no handle
    ]
    found = sorted(tuple(r) for r in reply_threads(spark.createDataFrame(rows, POSTS)).collect())
    assert found == [(1, "ann", 4, 2, 2, 3), (10, "cy", 2, 1, 1, 0), (20, "di", 5, 3, 4, 1), (30, "ann", 2, 2, 1, 1), (60, None, 2, 1, 1, 0)]


def test_long_chain_takes_few_passes(spark, monkeypatch):
    from civicpulse.operators import replies as operators

    written = []
    monkeypatch.setattr(operators, "staged", lambda df, name, stage=operators.staged: written.append(name) or stage(df, name))
    n = 10_000
    order = list(range(n))
    random.Random(1).shuffle(order)
    posts = spark.createDataFrame([(order[i], order[i - 1] if i else None) for i in range(n)], "id long, in_reply_to_status_id long")
    found = {r.id: (r.root, r.steps) for r in thread_roots(posts).collect()}
    assert found == {order[i]: (order[0], i) for i in range(1, n)}
    assert len(written) <= 17


def test_posts_without_replies_form_no_thread(spark):
    assert reply_threads(spark.createDataFrame([(1, None, "ann", 0), (2, 7, "bo", 0)], POSTS)).count() == 0
    assert reply_threads(spark.createDataFrame([], POSTS)).count() == 0


def solved(members, replies, damping):
    """Influence by solving the equations directly."""
    at = {m: i for i, m in enumerate(members)}
    weight = np.zeros((len(members), len(members)))
    for a, b in replies:
        if a != b and a in at and b in at:
            weight[at[b], at[a]] += 1
    sent = weight.sum(axis=0)
    moves = np.where(sent > 0, weight / np.where(sent > 0, sent, 1), 1 / len(members))
    values = np.linalg.solve(np.eye(len(members)) - damping * moves, np.full(len(members), (1 - damping) / len(members)))
    return {m: (values[i], int(weight[i].sum())) for m, i in at.items()}


def influence_of(spark, members, replies, **kwargs):
    posts = spark.createDataFrame(replies, "screen_name string, in_reply_to_screen_name string")
    accounts = spark.createDataFrame([(i, m) for i, m in enumerate(members)], "id long, screen_name string")
    return {r.screen_name: (r.influence, r.replies_received) for r in reply_influence(posts, accounts, **kwargs).collect()}


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_influence_equals_the_direct_solution(spark, damping):
    draw = random.Random(2)
    members = [f"m{i}" for i in range(25)]
    ring = [(f"m{i}", f"m{(i + 1) % 6}") for i in range(6)]
    replies = ring + [(f"m{draw.randrange(5, 18)}", f"m{int(draw.random() ** 2 * 25)}") for _ in range(90)]
    replies += [("m3", None), (None, "m3"), ("outsider", "m1"), ("m1", "outsider"), ("m2", "m2"), ("M1", "m2")]
    expected = solved(members, replies, damping)
    found = influence_of(spark, [*members, None, "m1"], replies, damping=damping)
    assert found.keys() == expected.keys()
    for member, (influence, received) in expected.items():
        assert found[member] == (pytest.approx(influence, rel=1e-4), received)
    assert sum(v for v, _ in found.values()) == pytest.approx(1)


def test_influence_of_small_networks(spark):
    assert influence_of(spark, ["a", "b"], [("a", "b")]) == {"b": (pytest.approx(0.649123, abs=1e-5), 1), "a": (pytest.approx(0.350877, abs=1e-5), 0)}
    assert influence_of(spark, ["a", "b"], []) == {"a": (0.5, 0), "b": (0.5, 0)}
    assert influence_of(spark, [None], [("a", "b")]) == {}
