"""Token alignment, runs of repeated words and license notices against brute force; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicpulse.llm import notices, periodic_runs, token_alignment
from civicpulse.llm.encoders import default_tokenizer

ODD = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "ä ß 日本語 " * 700, "x" * 40_000, "<|endoftext|> <s> a's  \n b", "a▁b", "nul \0 here",
       "MIT\nLicense", "mit license mit license", "1 2 1 2 1 2 1 2 1"]
COLUMNS = "doc_id long, text string, row int, pair long, links string, runs string, n int, notices string, n_words int"


def table_of(spark, texts):
    """Texts numbered from 0, the last twice, beside columns named like those the operators make."""
    rows = [(i, t, 1, 1, "clash", "clash", 1, "clash", 1) for i, t in [*enumerate(texts), (len(texts) - 1, texts[-1])]]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(3)
    letters = "abcdeéß漢 .,'\n1"
    made = ["".join(draw.choices(letters, k=draw.choice([5, 60, 900]))) for _ in range(30)] + ["the quick brown fox jumps " * 900]
    return [*made, *ODD]


def spelled_tokens(text):
    """Ids and bytes of both tokenizers' tokens, by the libraries themselves."""
    byte_level = Tokenizer.from_file(default_tokenizer())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    byte_of = {c: b for b in range(256) for c in [byte_level.id_to_token(byte_level.encode(bytes([b]).decode("latin-1")).ids[0])] if b < 128}
    whole = (" " + text).encode()
    b = pieces.encode(text)
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    # Byte-level tokens spell their text, so characters of each token are bytes of the text in order.
    a_bytes, at = [], 0
    for i in a:
        size = len(byte_level.id_to_token(i))
        assert all(byte_of.get(c, byte) == byte for c, byte in zip(byte_level.id_to_token(i), whole[at:at + size], strict=True))
        a_bytes.append(whole[at:at + size])
        at += size
    return (a, a_bytes, b, b_bytes) if at == len(whole) and b"".join(b_bytes) == whole else ([], [], [], [])


def plain_alignment(text):
    a, a_bytes, b, b_bytes = spelled_tokens(text) if text else ([], [], [], [])
    owner_a = [i for i, t in enumerate(a_bytes) for _ in t]
    owner_b = [i for i, t in enumerate(b_bytes) for _ in t]
    pairs = list(dict.fromkeys(zip(owner_a, owner_b, strict=True)))
    links = [(a[i], b[j]) for i, j in pairs]
    groups = []
    for i, j in pairs:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = a[i], b[j]
    written = ";".join(f"{','.join(map(str, x.values()))}|{','.join(map(str, y.values()))}" for x, y in groups)
    return len(a), len(b), len(groups), links, written


def test_alignment_matches_byte_owners(spark, prose, scratch):
    table_of(spark, prose).write.parquet(f"{scratch}/documents.parquet")
    expected = {i: plain_alignment(t) for i, t in enumerate(prose)}
    repeated = len(prose) - 1
    counts = Counter(p for i, e in expected.items() for p in set(e[3]) for _ in range(1 + (i == repeated)))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    rows = token_alignment.aligned_documents(spark, scratch).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(prose)), repeated])
    for r in rows:
        n_a, n_b, n_groups, links, written = expected[r.doc_id]
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        assert tuple(r)[1:] == (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
    aligned = token_alignment.align_tokens(table_of(spark, prose), default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
    assert {r.doc_id: r.groups for r in aligned.select("doc_id", "groups").collect()} == {i: e[4] for i, e in expected.items()}


def test_rare_pairs_are_counted_apart(spark, monkeypatch, prose):
    aligned = token_alignment.align_tokens(table_of(spark, prose), default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
    aligned = aligned.withColumn("row", F.col("doc_id")).where(F.size("links") > 0).cache()
    all_frequent = sorted(token_alignment.link_support(aligned).collect())
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 40)
    assert sorted(token_alignment.link_support(aligned).collect()) == all_frequent


def plain_runs(words, min_length):
    runs = []
    for q in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)]
        for m in re.finditer("1+", "".join("01"[e] for e in equal)):
            begin, end = m.start(), m.end() + q
            smaller = any(words[begin:end - r] == words[begin + r:end] for r in range(1, q))
            if end - begin >= max(min_length, 4 * q) and not smaller:
                runs.append((begin, end - begin, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive_texts():
    draw = random.Random(8)
    for _ in range(250):
        words = []
        while len(words) < draw.choice([10, 60, 250]):
            stretch = draw.choices("aAbcd"[:draw.choice([1, 2, 3, 5])], k=draw.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 33]))
            if draw.random() < 0.4:
                stretch = stretch[:2] * draw.choice([3, 6, 12]) + stretch
            words += (stretch * draw.choice([1, 3, 4, 6]))[:draw.randrange(1, 250)]
        yield " ".join(words)


def test_runs_are_exactly_the_periodic_stretches(spark):
    texts = [*repetitive_texts(), *ODD]
    found = periodic_runs.periodic_runs(table_of(spark, texts)).collect()
    assert Counter(r.doc_id for r in found) == Counter([*range(len(texts)), len(texts) - 1])
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words, 6)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def least_edits(words, text):
    """Fewest edits that turn ``words`` into a stretch of ``text`` between two spaces, by dynamic programming."""
    row = [99]
    for before in text:
        row.append(0 if before == " " else row[-1] + 1)
    for i, c in enumerate(words, 1):
        new = [row[0] + 1]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row[j] for j in range(len(text)) if text[j] == " ")


def test_notices_with_edits(spark):
    draw = random.Random(4)
    every = (*notices.NAMES, *notices.SENTENCES)
    texts = []
    for _ in range(300):
        notice = list(draw.choice(every).words)
        for _ in range(draw.randrange(8)):
            at = draw.randrange(len(notice))
            notice[at:at + draw.randrange(2)] = draw.choice(["", "x", "e"])
        around = [" ".join(draw.choices(["license", "general", "free", "copy", "by", "apache", "any"], k=6)) for _ in range(2)]
        texts.append(f"{around[0]} {''.join(notice)} {around[1]}")
    rows = notices.find_notices(table_of(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        line = f" {' '.join(texts[r.doc_id].split())} "
        fewest = {n.words: least_edits(n.words, line) for n in every}
        assert {n.notice: min(x.edits for x in r.notices if x.notice == n.notice) for n in r.notices} == {
            n.words: fewest[n.words] for n in every if fewest[n.words] <= n.edits}


def test_license_names_and_odd_texts(spark, scratch):
    texts = [*ODD, "Under the Apache\n\tLICENSE, or CC-BY 4.0; MIT Licence. apache licensee", "xmit license", "cc bye"]
    table_of(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in notices.document_notices(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = {i: n.label for n in notices.NAMES for k in [n.words.split()] for i in range(len(words)) if words[i:i + len(k)] == k}
        assert tuple(found[i])[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(set(at.values()))))
    assert (found[len(ODD)].labels, found[len(ODD)].score) == ("apache,cc-by,mit", 1.0)
    assert (found[0].labels, found[0].score) == ("", 0.0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    aligned = token_alignment.align_tokens(none, default_tokenizer(), default_tokenizer("piece_bpe_32k.model")).withColumn("row", F.col("doc_id"))
    assert token_alignment.link_support(aligned).count() == 0
    assert periodic_runs.periodic_runs(none).count() == notices.find_notices(none).count() == 0
