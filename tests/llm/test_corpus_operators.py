"""Corpus operators against brute force on small tables with odd rows; all texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from civicpulse.llm import (
    fingerprints, language, mixing, nearest_vectors, ngram_join, packing, quality, repeated_passages, token_counts, url_filters,
)
from civicpulse.llm.components import connected_components
from civicpulse.llm.encoders import default_tokenizer

COLUMNS = "doc_id long, text string, source string, lang string, part int, component long, slot int, grams string"
WORDS = [f"w{i}" for i in range(300)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact and near copies, a shared passage, repeated words, and odd rows."""
    draw = random.Random(5)
    made = [" ".join(draw.choices(WORDS, k=draw.choice([1, 3, 5, 30, 80, 200]))) for _ in range(60)]
    passage = " ".join(draw.choices(WORDS, k=70))
    made += [f"{a} {passage} {b}" for a, b in zip(made[:10], made[10:20], strict=True)]
    for text in made[:25]:
        own = text.split()
        own[draw.randrange(len(own))] = "changed"
        made += [" ".join(own), text.upper()]
    made += [None, "", " \n\t", "to " * 150, "to " * 180, "<|endoftext|> a's  \n b", "1 2 3", "x" * 40_000, "ä ß 日本語 " * 900]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "xx" if i % 2 else None, i, i, i, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 95), (7, 7), (50, 50)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {95: 90, 100: 90}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similarity_join_is_exact(docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, size=size, percent=percent).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_repeated_passages_and_cutting(docs, texts):
    first, repeated = {}, {i: set() for i in texts}
    for i, text in texts.items():
        w = words(text)
        for k in range(len(w) - 49):
            run = tuple(w[k:k + 50])
            seen = first.setdefault(run, (i, k))
            if seen[0] != i or k - seen[1] >= 50:
                repeated[i].update(range(k, k + 50))
    passages = repeated_passages.repeated_passages(docs)
    found = {i: set() for i in texts}
    for row in passages.collect():
        found[row.doc_id].update(range(row.begin_word, row.end_word))
        assert row.kept_id <= row.doc_id
    assert found == repeated
    cut = repeated_passages.without_passages(docs, passages)
    assert cut.columns == docs.columns
    assert {r.doc_id: words(r.text) for r in cut.collect()} == {
        i: [w for k, w in enumerate(words(t)) if k not in repeated[i]] for i, t in texts.items()}


def test_token_counts_and_packing(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, default_tokenizer()).collect()}
    assert counts == {i: (len((t or "").encode()), len(ids[i])) for i, t in texts.items()}

    pieces = packing.pack_documents(docs, default_tokenizer(), length=256).orderBy("sequence_id", "offset").collect()
    line, back = 0, {i: {} for i in texts}
    for p in pieces:
        assert p.sequence_id * 256 + p.offset == line and p.offset + p.length <= 256
        line += p.length
        back[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
    assert {i: sum((b[k] for k in sorted(b)), []) for i, b in back.items()} == {i: [*v, 0] for i, v in ids.items()}


def test_other_tokenizer_kinds(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    assert counts == {i: len(library.encode(t or "")) for i, t in texts.items()}


def test_nearest_vectors_are_exact(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 8) / 4]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [1.0, 2.0]), (304, []), (305, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.pad(np.floor(1024 * np.array(v, float)).astype(int), (0, 8 - len(v))) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    found = {}
    for r in nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 25 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:7]
                for q in whole if q % 25 == 0}
    assert found == expected
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearest_vectors_do_not_broadcast_the_repeated_queries(spark):
    vectors = spark.range(300).selectExpr("id as vec_id", "array(double(id), 1d) as embedding")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
    found.collect()
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_url_verdicts(spark):
    link = '<a href="https://{}/x">'
    pages = [(1, "https://A.Example.org/es/1?q#f", None), (2, "http://example.org/en/15", ""), (3, "http://x.com/fr/2", link.format("good.net")),
             (4, "http://x.com/de/2", None), (5, "http://good.net/a", "<a href='/own'>"), (6, "http://bad.net", link.format("ads.com") * 3),
             (7, "http://ads.com/de/1", None), (8, None, None), (9, "no host", "x"), (10, "http://notexample.org", None), (10, "http://notexample.org", None)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.filter_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), url_filters.RULES).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/15", "example.org/en/1", "block"),
        3: ("x.com", "/fr/2", "com/fr/", "allow"), 4: ("x.com", "/de/2", "com/de/", "block"), 5: ("good.net", "/a", None, "allow"),
        6: ("bad.net", "", None, "block"), 7: ("ads.com", "/de/1", "com/de/", "block"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("notexample.org", "", None, "allow")}


def test_fingerprints(docs, texts):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    by_text = {}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, row = texts[i] or "", found[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[after] or "")[:half]
        assert row.n_chars == len(text)
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or edited != text)
    assert np.mean([r.near_edited for r in found.values()]) > np.mean([r.near_next for r in found.values()])


def test_language_by_held_out_accuracy(spark):
    draw = random.Random(3)
    syllables = {"aa": ["tha", "wen", "ing", "ost"], "bb": ["qui", "eau", "oir", "ble"], "cc": ["sch", "ung", "pfe", "keit"]}
    text = {lang: lambda s=s: " ".join("".join(draw.choices(s, k=3)) for _ in range(25)) for lang, s in syllables.items()}
    rows = [(i, text[lang](), lang) for i, lang in enumerate(sorted(syllables) * 60)]
    table = spark.createDataFrame([*rows, (997, None, "aa"), (998, "12 !", None), (999, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_language(table, language.fit_dictionaries(table.where("doc_id < 90"))).collect()}
    assert np.mean([found[i].best_lang == lang for i, _, lang in rows if i >= 90]) > 0.95
    assert [found[i].lang for i in (997, 998, 999)] == ["und"] * 3
    assert {r.lang for r in language.identify_language(table, {}).collect()} == {"und"}


def test_quality_rejects_junk_and_insults(spark):
    """Labels teach the word that bad texts have in common, even where it is one word in a long text."""
    draw = random.Random(4)
    good = [" ".join(draw.choices(WORDS, k=n)) for n in (10, 1000) for _ in range(500)]
    junk = [" ".join(w + "$$$" for w in draw.choices(WORDS, k=60)) for _ in range(60)]
    rude = [" ".join([*draw.choices(WORDS, k=n), "Oaf!", *draw.choices(WORDS, k=n)]) for n in (5, 500) for _ in range(60)]
    stutter = [" ".join(w for w in draw.choices(WORDS, k=5) for _ in range(15)) for _ in range(60)]
    copies = [good[0] + f" end {i}" for i in range(200)]
    bad = range(1000, 1240)
    texts = [*good, *junk, *rude, *stutter, *copies, None, " ", ""]
    rows = spark.createDataFrame([(i, t, "clash", True) for i, t in enumerate(texts)], "doc_id long, text string, key string, target boolean")
    labels = spark.createDataFrame([(i, i not in bad) for i in range(1240) if i % 2], "doc_id long, target boolean")
    chosen = {r.doc_id: r.selected for r in quality.importance_sample(rows, labels, target_share=0.99).collect()}
    # The draw drops 1 %, give or take 1 % for a percentile of 125 held-out documents.
    assert np.mean([chosen[i] for i in range(0, 1000, 2)]) > 0.95 and np.mean([chosen[i] for i in range(1240, 1440)]) > 0.95
    assert np.mean([chosen[i] for i in bad if i % 2 == 0]) < 0.05
    assert not any(chosen[i] for i in range(1440, 1443))
    unlabelled = quality.importance_sample(rows, labels.limit(0)).where("selected").count()
    assert unlabelled == 1440


def test_mixing_meets_its_limits(docs, texts):
    used = mixing.mix_sources(docs, max_repeats=1.5)
    assert set(docs.columns) | {"mix_pass", "mix_block"} == set(used.columns)
    uses = {}
    for r in used.collect():
        uses[r.doc_id] = uses.get(r.doc_id, 0) + 1
    assert set(uses) == set(texts) and max(uses.values()) <= 2
    exponent, _ = mixing.choose_exponent([(1000.0, 1), (10.0, 3)], None, 1.0, None)
    shares = np.array([1000.0, 10, 10, 10]) ** exponent
    shares /= shares.sum()
    assert abs(-(shares * np.log(shares)).sum() - 1.0) < 1e-6


def test_empty_tables(none, spark):
    path = default_tokenizer()
    assert token_counts.token_counts(none, path).count() == packing.pack_documents(none, path).count() == 0
    assert ngram_join.ngram_components(none).count() == repeated_passages.repeated_passages(none).count() == 0
    assert fingerprints.edited_fingerprints(none).count() == mixing.mix_sources(none).count() == 0
    assert quality.importance_sample(none, none.selectExpr("doc_id", "true as target")).count() == 0
    assert url_filters.filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), url_filters.RULES).count() == 0


def test_checksums_of_ids(docs):
    from pyspark.sql import functions as F

    for r in packing.pack_documents(docs, default_tokenizer()).select("ids", F.crc32("ids").alias("crc")).limit(20).collect():
        assert zlib.crc32(r.ids) == r.crc


def test_mixing_uses_all_of_sources_of_nearly_equal_size(spark):
    """Totals of 10,002 and 10,010 words: the larger source is used to its last document as well."""
    longer = {0, 2, *range(1, 17, 2)}
    rows = [(i, " ".join(["word"] * (6 if i in longer else 5)), "ab"[i % 2]) for i in range(4000)]
    used = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert used.select("doc_id").distinct().count() == len(rows)


def test_mixing_counts_tokens_of_texts_without_spaces(spark):
    """Both sources hold the same letters, one without spaces; neither is small enough to be used twice."""
    rows = [(i, ("" if i % 2 else " ").join(["word"] * 50), "ab"[i % 2]) for i in range(400)]
    used = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=50.0)
    uses = dict(used.groupBy("source").count().collect())
    assert uses["a"] == 200 and uses["b"] < 2.5 * 200


def test_repeated_passages_that_fill_several_batches(spark, monkeypatch):
    """Three passages of 40 documents each, sorted in batches of 30, so that one batch ends one and begins another."""
    monkeypatch.setattr(repeated_passages, "HELD_SUFFIXES", 8)
    draw = random.Random(9)
    passages = [" ".join(draw.choices(WORDS, k=50)) for _ in range(3)]
    docs = spark.createDataFrame([(i, passages[i % 3]) for i in range(120)], "doc_id long, text string")
    changed = {"spark.sql.shuffle.partitions": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = {r.doc_id: (r.begin_word, r.end_word) for r in repeated_passages.repeated_passages(docs).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: (0, 50) for i in range(3, 120)}


def test_language_of_texts_with_one_opening(spark):
    """All texts open with the same 60 characters, so that only their bodies tell the languages apart."""
    draw = random.Random(8)
    syllables = {"aa": ["tha", "wen", "ing", "ost"], "bb": ["qui", "eau", "oir", "ble"], "cc": ["sch", "ung", "pfe", "keit"]}
    opening = "0123456789 all rights reserved, see the licence for details. "
    rows = [(i, opening + " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(60)), lang)
            for i, lang in enumerate(sorted(syllables) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language.fit_dictionaries(table.where("doc_id < 90"))
    found = {r.doc_id: r.best_lang for r in language.identify_language(table, dictionaries).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i >= 90]) > 0.95


def test_fingerprints_of_equal_rows(spark):
    rows = [(i, " ".join(WORDS[i:i + 40])) for i in range(12)]
    rows += [rows[3]] * 2 + [rows[7]] * 3 + [(20, rows[3][1])]  # three and four equal rows, and one text under another id
    found = fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    assert len({r.fingerprint for r in found if r.doc_id in (3, 20)}) == 1
    assert len({r.fingerprint for r in found if r.doc_id == 7}) == 1
    assert not any("0" * 8 in r.fingerprint + r.edited_fingerprint for r in found)


def test_quality_rejects_junk_of_unlabelled_sources(spark):
    """Junk whose words no labelled text holds; made up for the test."""
    draw = random.Random(6)
    texts = [" ".join(draw.choices(WORDS, k=60)) for _ in range(1000)]
    texts += [" ".join(w + "$$$" for w in draw.choices(WORDS[:50], k=60)) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, True) for i in range(0, 1000, 2)], "doc_id long, target boolean")
    chosen = {r.doc_id: r.selected for r in quality.importance_sample(rows, labels, target_share=0.99).collect()}
    assert np.mean([chosen[i] for i in range(1, 1000, 2)]) > 0.95
    assert np.mean([chosen[i] for i in range(1000, 1600)]) < 0.05


def test_similarity_join_of_ids_with_several_texts(spark):
    draw = random.Random(8)
    a, b, c = (draw.choices(WORDS, k=60) for _ in range(3))
    near_a, near_b = [*a[:-1], "other"], [*b[:-1], "other"]
    rows = [(5, a), (5, b), (7, near_a), (9, near_b), (2, c), (8, c), (8, near_b), (8, near_b), (4, []), (5, [])]
    found = ngram_join.ngram_components(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found if r.n_shingles} == {(i, 2) for i in (2, 5, 7, 8, 9)}
    assert {(r.doc_id, r.component_id) for r in found if not r.n_shingles} == {(4, 4), (5, 5)}


@pytest.mark.parametrize(("percent", "groups"), [(50, {1: 1, 2: 1, 3: 3}), (51, {1: 1, 2: 2, 3: 3})])
def test_similarity_join_of_tiny_sets(spark, percent, groups):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b c"), (3, "c d e")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in ngram_join.ngram_components(docs, size=2, percent=percent).collect()} == groups


@pytest.mark.parametrize("sent", [0, fingerprints.SENT_TERMS])
def test_edited_texts_and_likeness_by_plain_python(spark, monkeypatch, sent):
    import hashlib

    monkeypatch.setattr(fingerprints, "SENT_TERMS", sent)
    draw = random.Random(2)
    texts = {i * 3: draw.choice(["", "ä😀x ", "Ünd "]) + " ".join(draw.choices(WORDS, k=draw.randrange(60))) for i in range(200)} | {601: None, 602: ""}
    ids = sorted(texts)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)).collect()}
    assert sorted(found) == ids
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].near_next == 1) == (found[i].fingerprint == found[after].fingerprint)
