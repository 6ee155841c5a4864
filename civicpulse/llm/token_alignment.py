"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text spell the same bytes, so tokens belong together where their byte ranges
overlap. All texts of a batch are merged in lockstep: one vector holds a pair of pointers per text, and every
step links the two tokens under each pair, moves on past the token that ends first (past both where they end
together, which cuts the text into groups), and drops finished texts from the vector. Long texts enter as
several pairs of pointers, from places where tokens of both sides end.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicpulse.llm.encoders import ByteLevelEncoder, SentencePieceEncoder, default_tokenizer, encoder, read_tokenizer
from civicpulse.llm.staging import staged, table

BATCH_CHARS = 1 << 20
LANE_TOKENS = 1 << 9
ID_BITS = 20
# Pairs that make up more than this share of all links are sent to every task; there are at most 65,536 of them.
FREQUENT_SHARE = 1 << 16
LINKS = "array<struct<a: int, b: int, n: int>>"
ALIGNED = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}"


def plain_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind and content of a tokenizer file, without special tokens: their strings in texts are then plain text."""
    kind, content = read_tokenizer(path)
    if kind == ".json":
        parsed = json.loads(content)
        for token in parsed["added_tokens"]:
            parsed["model"]["vocab"].pop(token["content"], None)
        content = json.dumps(parsed | {"added_tokens": []}).encode()
    return kind, content


class Spelling:
    """A tokenizer whose tokens of a text spell a space and the text, byte by byte."""

    def __init__(self, kind: str, content: bytes):
        self.core = encoder(kind, content)
        if isinstance(self.core, ByteLevelEncoder):
            spelled = {i: self.core.core.decode_single_token_bytes(i) for i in self.core.core._mergeable_ranks.values()}
            self.before = " "
        elif isinstance(self.core, SentencePieceEncoder):
            pieces = self.core.core
            spelled = {i: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                       for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]}
            self.before = ""
        else:
            raise ValueError("only byte-level BPE files and sentencepiece models spell out a text's bytes")
        size = max(spelled) + 1
        if size > 1 << ID_BITS:
            raise ValueError(f"token ids need more than {ID_BITS} bits")
        self.bytes = np.array([spelled.get(i, b"") for i in range(size)], object)
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        # Each id as text, followed by what separates it from the next token, group or side.
        self.written = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(size)], object)

    def ids(self, text: str, spelled: bytes) -> np.ndarray | None:
        """Token ids of ``text``, or None if they don't spell ``spelled``."""
        ids = self.core.encode(self.before + text)
        return ids if b"".join(self.bytes[ids].tolist()) == spelled else None


@lru_cache(maxsize=4)
def _spelling(kind: str, content: bytes) -> Spelling:
    return Spelling(kind, content)


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of both sides for each pair of pointers, ascending: one per text, more for long texts."""
    first_a, first_b = [bounds_a[:-1]], [bounds_b[:-1]]
    for i in np.flatnonzero(np.diff(bounds_a) > 2 * LANE_TOKENS):
        own = ends_a[bounds_a[i]:bounds_a[i + 1]]
        shared = np.intersect1d(own, ends_b[bounds_b[i]:bounds_b[i + 1]], assume_unique=True)[:-1]
        at = np.unique(np.searchsorted(shared, own[LANE_TOKENS:-LANE_TOKENS:LANE_TOKENS]))
        cuts = shared[at[at < len(shared)]]
        first_a.append(np.searchsorted(ends_a, cuts) + 1)
        first_b.append(np.searchsorted(ends_b, cuts) + 1)
    return np.sort(np.concatenate(first_a)), np.sort(np.concatenate(first_b))


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between overlapping tokens, and which tokens of each side end a group.

    ``ends_*`` are the tokens' end offsets on one line of bytes that holds all texts, ``bounds_*`` the texts'
    first tokens and the number of tokens. Returns both sides' token numbers of every link, and two masks.
    """
    a, b = _lanes(ends_a, ends_b, bounds_a, bounds_b)
    last = np.append(a[1:], len(ends_a))
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    links_a, links_b = [a[:0]], [b[:0]]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cut_a[a[both]] = cut_b[b[both]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.cumsum([0, *sizes])


def _aligned_batch(doc_ids: pa.Array, texts: list[str | None], left: Spelling, right: Spelling) -> pa.RecordBatch:
    none = np.zeros(0, np.int64)
    ids_a, ids_b = [none] * len(texts), [none] * len(texts)
    for i, text in enumerate(texts):
        if text:
            spelled = f" {text}".encode()
            own_a, own_b = left.ids(text, spelled), right.ids(text, spelled)
            if own_a is not None and own_b is not None:
                ids_a[i], ids_b[i] = own_a.astype(np.int64), own_b.astype(np.int64)
    bounds_a, bounds_b = _offsets([len(x) for x in ids_a]), _offsets([len(x) for x in ids_b])
    some = np.flatnonzero(np.diff(bounds_a))
    all_a, all_b = np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b])
    a, b, cut_a, cut_b = merge_in_lockstep(np.cumsum(left.sizes[all_a]), np.cumsum(right.sizes[all_b]),
                                           np.append(bounds_a[some], len(all_a)), np.append(bounds_b[some], len(all_b)))

    # Different pairs of each text, with the number of their links.
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds_a))
    pairs, n = np.unique(text_of[a] << 2 * ID_BITS | all_a[a] << ID_BITS | all_b[b], return_counts=True)
    low = (1 << ID_BITS) - 1
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> ID_BITS & low, pairs & low, n)], ["a", "b", "n"])
    link_bounds = np.searchsorted(pairs >> 2 * ID_BITS, np.arange(len(texts) + 1))

    # Tokens as text: of each group first A's, then B's.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    written_a, written_b = left.written[all_a, cut_a.astype(int)], right.written[all_b, 2 * cut_b]
    groups = []
    for i in range(len(texts)):
        own_a, own_b = slice(bounds_a[i], bounds_a[i + 1]), slice(bounds_b[i], bounds_b[i + 1])
        order = np.argsort(np.concatenate([group_a[own_a], group_b[own_b]]), kind="stable")
        groups.append("".join(np.concatenate([written_a[own_a], written_b[own_b]])[order].tolist())[:-1])

    def per_text(values):
        return pa.array(np.asarray(values, np.int64))

    return pa.record_batch(
        [doc_ids, per_text(np.diff(bounds_a)), per_text(np.diff(bounds_b)),
         per_text(np.bincount(text_of[cut_a], minlength=len(texts))), per_text(np.bincount(text_of[a], minlength=len(texts))),
         pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(link_bounds, pa.int32()), links)],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text by two tokenizers, aligned by their bytes.

    Each tokenizer is a byte-level BPE ``.json`` file or a sentencepiece ``.model`` that puts a space before a
    text; both read a space and the text, and special tokens' strings as plain text. One row per row of
    ``docs``, repeated rows included: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches between
    places where tokens of both sides end), ``n_links`` (pairs of overlapping tokens), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (different id pairs with their number). A text that is null, empty or
    not spelled out exactly by both sides has no tokens. Other columns are not used, whatever their names.
    """
    tokenizer_a, tokenizer_b = plain_tokenizer(path_a), plain_tokenizer(path_b)

    def align(batches):
        sides = _spelling(*tokenizer_a), _spelling(*tokenizer_b)
        for batch in batches:
            start, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BATCH_CHARS or row == batch.num_rows - 1:
                    yield _aligned_batch(batch.column(0).slice(start, len(texts)), texts, *sides)
                    start, texts, held = row + 1, [], 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(align, ALIGNED)


def link_support(aligned: DataFrame, row_col: str = "row") -> DataFrame:
    """How well the whole corpus supports each text's links.

    A pair's count is the number of rows of ``aligned`` that hold it. Returns, for each row with links,
    ``row_col``, ``n_best`` (links whose count is the highest of their A id, ties included) and ``count_sum``
    (counts summed over links). The counts of frequent pairs, whose number is bounded, go to every task; only
    links of rare pairs, none of which holds a large share of the rows, are shuffled to theirs.
    """
    pairs = aligned.select(F.col(row_col).alias("row"), F.inline("links")).select(
        "row", F.shiftleft(F.col("a").cast("long"), ID_BITS).bitwiseOR(F.col("b")).alias("pair"), "n")
    counts = pairs.groupBy("pair").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = staged(counts.withColumn("best", (F.col("count") == highest).cast("long")), "pair-counts")
    frequent = F.col("count") * FREQUENT_SHARE > (counts.agg(F.sum("count")).first()[0] or 0)
    known = F.broadcast(counts.where(frequent))
    sums = [F.sum(F.expr("n * best")).alias("n_best"), F.sum(F.expr("n * count")).alias("count_sum")]
    common = pairs.join(known, "pair").groupBy("row").agg(*sums)
    rare = pairs.join(known, "pair", "left_anti").join(counts.where(~frequent), "pair").groupBy("row").agg(*sums)
    return common.unionByName(rare).groupBy(F.col("row").alias(row_col)).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Alignment of byte-level and sentencepiece tokens over ``documents``, with a digest in place of the groups."""
    path_a = path_a or default_tokenizer()
    path_b = path_b or default_tokenizer("piece_bpe_32k.model")
    aligned = align_tokens(table(spark, data_dir, "documents"), path_a, path_b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()), "aligned")
    found = aligned.join(link_support(aligned), "row", "left")
    support = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *support, "groups_sha256")
