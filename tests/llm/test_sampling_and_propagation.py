"""Language samples, link propagation and quality weights against direct solutions; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicpulse.llm import language, nearest_vectors, quality, url_filters


def test_languages_learn_from_whole_texts_of_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 5)
    rows = [(i, f"Text {i % 20} " + "word " * 500 + f"END{i % 20}", "aa" if i % 3 else "bb", "clash") for i in range(120)]
    rows += [(200, "   ", "cc", ""), (201, None, "cc", ""), (202, "x", None, "")]
    found = language.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string, place string"))
    assert found.keys() == {"aa", "bb"}
    for content in found.values():
        texts = content.decode().split("\n")
        assert len(texts) == len(set(texts)) == 5
        assert all(t.startswith("text") and t.count("word") == 500 and t.endswith("end" + t.split()[1]) for t in texts)


def test_numbers_that_look_like_letters_have_no_language(spark):
    texts = ["½", "² ³", "①", "1/2", "a", "ª", "漢"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as lang", "1 as best_lang", "2 as score")
    found = {r.doc_id: r.best_lang for r in language.identify_language(rows, {"aa": b"aaa"}).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "aa", 5: "aa", 6: "aa"}
    assert language.identify_language(rows.limit(0), {"aa": b"aaa"}).count() == 0


@pytest.mark.parametrize("n", [3, 12])
def test_ranks_equal_a_direct_solution_with_loops(spark, n):
    draw = random.Random(n)
    links = Counter({(i, (i + 1) % n): 1 for i in range(n)})  # one ring keeps everything in circulation
    links.update((draw.randrange(n), draw.randrange(n)) for _ in range(n if n > 3 else 0))
    links = {(a, b): c for (a, b), c in links.items() if a != b}
    moves = np.zeros((n, n))
    for (a, b), c in links.items():
        moves[b, a] = c / sum(k for (x, _), k in links.items() if x == a)
    expected = np.linalg.solve(np.eye(n) - 0.85 * moves, 0.15 * np.array([7.0, 2.0] + [0.0] * (n - 2)))
    found = url_filters.propagate(spark.createDataFrame([("h0", 7), ("h1", 2)], "host string, weight long"),
                                  spark.createDataFrame([(f"h{a}", f"h{b}", c) for (a, b), c in links.items()], "source string, target string, count long"))
    ranks = {r.host: r["rank"] for r in found.collect()}
    assert [ranks[f"h{i}"] for i in range(n)] == pytest.approx(expected, abs=9 * 1e-6)


def test_texts_with_a_common_footer_all_count(spark):
    draw = random.Random(5)
    footer = " ".join(f"f{i}" for i in range(15))
    texts = [" ".join(draw.choices([f"w{i}" for i in range(500)], k=40)) + " " + footer for _ in range(1000)]
    own = " ".join(draw.choices([f"w{i}" for i in range(500)], k=150))
    copies = [texts[0]] * 50 + [own.replace(f" {w} ", " changed ", 1) for w in own.split()[20:60]]
    rows = spark.createDataFrame([(i, t, False) for i, t in enumerate([*texts, *copies])], "doc_id long, text string, target boolean")
    counted = quality._without_copies(rows).count()
    assert 1000 < counted < 1020


def test_weights_equal_plain_ratios(spark):
    """Good texts prefer one half of the words and avoid a few; slots are compared."""
    draw = random.Random(7)
    words = [f"v{i}" for i in range(40)]
    good = [" ".join(draw.choices(words[:10] * 6 + words[10:38], k=12)) + f" own{i}" for i in range(600)]
    other = [" ".join(draw.choices(words, k=12)) + f" own{i + 600}" for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *other])], "doc_id long, text string")
    labelled = docs.where("doc_id < 1500").selectExpr("*", "doc_id < 600 as target")
    weights = quality.fit_weights(docs, labelled)

    def slots(text):
        """Table and slot of each of a text's features."""
        return {(i, int(s)) for hashes, _ in quality._features(pa.array([text])) for i, own in enumerate(quality._slots(hashes)) for s in own}

    counts = [Counter(s for t in texts for s in slots(t)) for texts in (good, [*good, *other], [*good, *other[:900]])]
    total = [sum(c.values()) for c in counts]

    def ratio(slot, raw):
        share = total[0] / total[raw]
        expected, held = counts[raw][slot] * share, counts[0][slot]
        clear = abs(expected - held) > 5 * (expected * (1 - share)) ** 0.5 and (2 * held < expected or held > expected)
        return np.log((held + 0.5) / (expected + 0.5)) if clear else 0.0

    plain = {s: min(ratio(s, 1), ratio(s, 2)) for s in counts[1]}
    assert {s: weights[s] for s in plain} == pytest.approx(plain)
    assert min(plain.values()) < 0 < max(plain.values())
    found = {r.doc_id: r.log_weight for r in quality.log_weights(docs, weights).collect()}
    assert np.mean([found[i] for i in range(600)]) > np.mean([found[i] for i in range(600, 1800)])


def test_repeated_query_rows_are_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(3, [3.0, 1.0])] * 2 + [(9, None)] * 2
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id in (3, 9)"), k=6, scale=1).collect()
    assert sorted(tuple(r) for r in found) == [(3, rank, i, 3 * i + 1) for rank, i in enumerate([7, 6, 5, 4, 2, 1], 1)]
