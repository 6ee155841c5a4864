"""Similarity join of documents by the Jaccard similarity of their word n-gram sets.

Every pair of documents at or above the threshold is linked, and documents are grouped by links. The
join is exact and size-aware:

- Two sets of similarity ``j`` share at least ``j`` times the larger set's size. So under one order of
  all n-grams, rarest first, the sets' short prefixes must already share an element.
- **Small sets** post every *pair* of a slightly longer prefix: two such sets must share two elements,
  and pairs of n-grams seldom meet by chance.
- **Large sets** post single elements, because their pairs would be too many. Sets near the boundary
  post both ways. The boundary weighs the pairs to be posted against the length of the inverted lists
  that single elements meet.

Each inverted list is first compared with its most central member only, which joins nearly all of a
group of copies by as many comparisons as it has members. Only members that remain apart after that are
compared with the rest of their list. A parity bitmap per set gives a lower bound on the difference of
two sets and settles most comparisons; the exact sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.components import connected_components
from civicpulse.llm.counting import summed_counts
from civicpulse.llm.staging import staged, table
from civicpulse.llm.wordhash import mix, run_hashes, word_blocks

SKETCH_SLOTS = 1 << 20
BITMAP_WORDS = 8
RECORD_ROWS = 2000
# Sets above this size also have a wide bitmap, as they would fill the narrow one.
WIDE_FROM, WIDE_WORDS = 1000, 256
LONGEST_RARE_LIST = 4.0
RECORD = ("doc_id long, n int, digest_a long, digest_b long, grams array<long>, slack array<int>, "
          + ", ".join(f"bits{i} long" for i in range(BITMAP_WORDS)) + ", wide array<long>")


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; one for the whole of a text with fewer words."""
    for block in word_blocks(texts):
        runs = run_hashes(block.hashes, size)
        for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                yield mix(run_hashes(block.hashes[a:b], b - a) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def gram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Order of magnitude of each n-gram's document count, by hash slot.

    A fixed-size count sketch over all documents. It only decides the order of n-grams, so collisions
    cost time and never a link.
    """
    def count(batches):
        slots = np.zeros(SKETCH_SLOTS, np.int64)
        for batch in batches:
            for grams in gram_sets(batch.column(1), size):
                np.add.at(slots, grams >> np.uint64(44), 1)
        return slots

    return summed_counts(docs, count, SKETCH_SLOTS)


def _least_overlap(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` with any set that is similar enough."""
    return -(-percent * n // 100)


def pair_boundary(frequencies: np.ndarray, percent: int) -> int:
    """The largest set size at which posting pairs of the prefix costs no more than single elements.

    A single element costs the mean length of the inverted list that it meets, a pair costs one posting. As
    prefixes hold the rarest elements, their lists are taken to have ``LONGEST_RARE_LIST`` members at most.
    """
    total = float(frequencies.sum())
    met = min(LONGEST_RARE_LIST, float((frequencies.astype(float) ** 2).sum()) / total) if total else 1.0
    n = 2
    while True:
        prefix = n + 1 - _least_overlap(n + 1, percent) + 2
        if prefix * (prefix - 1) / 2 > met * (prefix - 1):
            return n
        n += 1


def _digest(grams: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums that tell different sets apart."""
    return grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)


def _parity(grams: np.ndarray, words: int) -> np.ndarray:
    """Bitmap of the slots that an odd number of elements fall into."""
    odd = np.bincount((grams & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_records(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Size, digest, prefix postings and parity bitmap of each document's n-gram set.

    ``slack`` is the number of set elements before a posting that another set may lack.
    """
    boundary = pair_boundary(frequencies, percent)
    # Sets up to this size can be similar by a single shared element, which no pair would find.
    tiny = 100 // percent
    rarity = np.log2(frequencies + 1).astype(np.uint8)

    def describe(batches):
        for batch in (b.slice(i, RECORD_ROWS) for b in batches for i in range(0, b.num_rows, RECORD_ROWS)):
            n, digests, bitmaps, wide, posts, slacks, ends = [], [], [], [], [], [], [0]
            for grams in gram_sets(batch.column(1), size):
                n.append(len(grams))
                digests.append(_digest(grams))
                bitmaps.append(_parity(grams, BITMAP_WORDS))
                wide.append(_parity(grams, WIDE_WORDS) if len(grams) > WIDE_FROM else None)
                free = len(grams) - _least_overlap(len(grams), percent)
                order = (rarity[grams >> np.uint64(44)].astype(np.uint64) << np.uint64(58)) | (grams & np.uint64(2**58 - 1))
                order.sort()
                added = 0
                if len(grams) >= _least_overlap(boundary + 1, percent) or 1 <= len(grams) <= tiny:
                    posts.append(order[:free + 1])
                    slacks.append(np.arange(free + 1))
                    added += free + 1
                if 2 <= len(grams) <= boundary:
                    i, j = np.triu_indices(min(free + 2, len(grams)), 1)
                    posts.append(mix(mix(order[i]) + order[j]))
                    slacks.append(j - 1)
                    added += len(i)
                ends.append(ends[-1] + added)
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            bitmaps = np.array(bitmaps, np.int64).reshape(-1, BITMAP_WORDS)
            posts = np.concatenate([*posts, np.zeros(0, np.uint64)]).view(np.int64)
            slacks = np.concatenate([*slacks, np.zeros(0, np.int64)]).astype(np.int32)
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int32()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(ends, pa.array(posts)), pa.ListArray.from_arrays(ends, pa.array(slacks)),
                 *(pa.array(np.ascontiguousarray(bitmaps[:, i])) for i in range(BITMAP_WORDS)),
                 pa.array(wide, pa.list_(pa.int64()))],
                names=[f.split()[0] for f in RECORD.split(", ")])

    return docs.mapInArrow(describe, RECORD)


def _similar_sizes(percent: int):
    """Whether the sets ``a`` and ``b`` can be similar by their sizes and parity bitmaps."""
    apart = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("a.n") + F.col("b.n")
    return ((100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & (apart * (100 + percent) <= total * (100 - percent)))


def exact_links(docs: DataFrame, pairs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (columns ``a``, ``b``) of members of ``classes`` whose n-gram sets are similar enough, by their whole sets."""
    def sets(batches):
        for batch in batches:
            found = list(gram_sets(batch.column(1), size))
            digests = np.array([_digest(g) for g in found], np.uint64).reshape(-1, 2).view(np.int64)
            # An id may have other texts than the one asked for.
            asked = pa.array((digests[:, 0] == batch.column(2).to_numpy()) & (digests[:, 1] == batch.column(3).to_numpy()))
            grams = pa.array([g.view(np.int64) for g in found], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), grams], names=["node", "grams"]).filter(asked)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node")
    sets = (docs.join(wanted, "doc_id").select("node", "text", "digest_a", "digest_b")
            .mapInArrow(sets, "node struct<doc_id:long,part:int>, grams array<long>").dropDuplicates(["node"]))
    first = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    second = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return pairs.join(first, "a").join(second, "b").where(100 * shared >= percent * union).select("a", "b")


def links_of_repeated_ids(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from each id that has several different sets to the first id with each of these."""
    several = (records.where("n > 0").groupBy("doc_id").agg(F.min("digest_a").alias("low"), F.max("digest_a").alias("high"))
               .where("low <> high").select("doc_id"))
    digest = ["n", "digest_a", "digest_b"]
    return (records.select("doc_id", *digest).join(several, "doc_id", "left_semi")
            .join(classes.select(*digest, F.col("doc_id").alias("first")), digest).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """Group documents that are linked by n-gram sets of at least ``percent`` / 100 Jaccard similarity.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable by links, its own included). A text with fewer than ``size``
    words has its whole word sequence as its only n-gram. A null text, or one without words, has an empty
    set and no links, and keeps its own id. Repeated rows are in one component, and an id that has several
    texts joins what each of them links to. Other columns of ``docs`` are not used, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    records = staged(set_records(docs, size, percent, gram_frequencies(docs, size)), "records")
    digest = ["n", "digest_a", "digest_b"]
    # Equal sets are compared once. A node is such a class, named by its smallest id and a number among that id's texts.
    classes = records.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("doc_id"))
    part = F.row_number().over(Window.partitionBy("doc_id").orderBy(*digest)).alias("part")
    classes = staged(classes.select("doc_id", *digest, part).select("doc_id", *digest, F.struct("doc_id", "part").alias("node")), "classes")
    sketches = records.drop("grams", "slack").join(classes, ["doc_id", *digest]).dropDuplicates(["node"])
    sketches = staged(sketches.drop("doc_id", "digest_a", "digest_b"), "sketches")
    wide = sketches.where("wide is not null").select("node", "n", "wide")
    sketches = sketches.drop("wide")

    postings = (records.select("doc_id", *digest, "grams", "slack").join(classes, ["doc_id", *digest])
                .select("node", F.explode(F.arrays_zip("grams", "slack")).alias("p"))
                .select(F.col("p.grams").alias("gram"), "node", F.col("p.slack").alias("slack")))
    lists = (postings.groupBy("gram").agg(F.count("*").alias("length"), F.min(F.struct("slack", "node")).alias("centre"))
             .where("length > 1").select("gram", F.col("centre.node").alias("centre")))
    lists = staged(postings.join(lists, "gram"), "lists")

    def plausible(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.alias("a"), F.col("one") == F.col("a.node"))
                .join(sketches.alias("b"), F.col("two") == F.col("b.node")).where(_similar_sizes(percent))
                .select(F.col("one").alias("a"), F.col("two").alias("b")))

    def compared(pairs: DataFrame) -> DataFrame:
        """Links between the ids of those pairs that are similar, by the wide bitmaps of large sets and then by the sets themselves."""
        apart = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
        sides = [wide.select(*(F.col(c).alias(new) for c, new in (("node", x), ("n", f"n_{x}"), ("wide", f"wide_{x}")))) for x in "ab"]
        near = F.coalesce(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent), F.lit(True))
        pairs = staged(pairs, "candidates").join(sides[0], "a", "left").join(sides[1], "b", "left").where(near).select("a", "b")
        return exact_links(docs, staged(pairs, "pairs"), classes, size, percent).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))

    stars = lists.where("node <> centre").select(F.least("node", "centre").alias("one"), F.greatest("node", "centre").alias("two")).distinct()
    links = staged(compared(plausible(stars)).union(links_of_repeated_ids(records, classes)), "links")
    found = connected_components(links)

    # Lists whose members are not all in one component yet: those apart from the centre meet the others.
    named = (lists.withColumn("doc_id", F.col("node.doc_id")).join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("gram", "node", "slack", "centre", F.coalesce("component", "doc_id").alias("component")))
    centres = named.where("node = centre").select("gram", F.col("component").alias("central")).distinct()
    named = named.drop("centre").join(centres, "gram")
    apart = named.where("component <> central")
    open_lists = apart.select("gram").distinct()
    members = named.join(open_lists, "gram", "left_semi").join(sketches, "node")
    members = staged(members, "members")
    total = F.col("a.n") + F.col("b.n")
    room = F.ceil(total * percent / (100 + percent))
    rest = (members.where("component <> central").alias("a").join(members.alias("b"), "gram")
            .where((F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.central")) | (F.col("a.node") < F.col("b.node")))
                   & (F.col("a.slack") <= F.col("a.n") - room) & (F.col("b.slack") <= F.col("b.n") - room)
                   & _similar_sizes(percent))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
    found = connected_components(links.union(compared(rest)))

    found = classes.drop("node").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *digest, F.coalesce("component", "doc_id").alias("component_id"))
    return records.select("doc_id", *digest).join(found, digest, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` linked by four-word n-gram sets of 0.85 Jaccard similarity or more."""
    return ngram_components(table(spark, data_dir, "documents"), size=4, percent=85)
