"""Quality selection by importance resampling.

Two generative models describe texts by the hashed words and word pairs that they hold: one of target text,
which people labelled as good, and one of raw text. The ratio of a text's likelihoods under the two is its
importance weight. Adding Gumbel noise to the log weights and taking the ``k`` largest draws ``k`` texts
without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.counting import summed_counts
from civicpulse.llm.staging import staged, table
from civicpulse.llm.wordhash import PUNCTUATION_APART, mix, run_hashes, word_blocks

# Each hash has a slot in two tables, and the milder of their weights: a feature must share both to be mistaken.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
# Frequencies in target and raw text differ clearly if by this many standard deviations.
LEAST_DEVIATION = 5.0
LABELLED_ROWS = 40_000
# Fewer near copies than this can't make a word stand out, so each of them counts.
MANY_COPIES = 10
# All runs of ten words in which every word equals the last but one are the same feature, whatever the words.
STUTTER_WORDS, STUTTER = 10, np.uint64(0x5DEECE66D1234567)


def _features(texts: pa.Array):
    """Hashes of each block's words, word pairs and stutters, and the row in the batch that each belongs to."""
    first = 0
    for block in word_blocks(texts, PUNCTUATION_APART):
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        same = row[1:] == row[:-1]
        pairs = run_hashes(block.hashes, 2)[same] if len(row) else block.hashes
        again = np.cumsum(np.concatenate([[0], (block.hashes[2:] == block.hashes[:-2]) & (row[2:] == row[:-2])]))
        stutters = row[np.flatnonzero(again[STUTTER_WORDS - 2:] - again[:2 - STUTTER_WORDS] == STUTTER_WORDS - 2)]
        hashes = np.concatenate([block.hashes, pairs, np.full(len(stutters), STUTTER)])
        yield hashes, first + np.concatenate([row, row[1:][same], stutters])
        first += len(block.bounds) - 1


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(shift)).astype(np.int64) & (SLOTS - 1) for shift in (64 - SLOT_BITS, 64 - 2 * SLOT_BITS)]


def _copy_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Least hash of each text's five-word runs under two orders of the hashes.

    Near copies have most runs in common, and so nearly always both. Texts of fewer words have a hash of all.
    """
    keys = [np.zeros((2, 0), np.uint64)]
    for block in word_blocks(texts, PUNCTUATION_APART):
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        key = np.zeros((2, len(block.bounds) - 1), np.uint64)
        np.add.at(key[0], row, block.hashes)
        whole = np.flatnonzero(row[4:] == row[:-4])
        runs = run_hashes(block.hashes, 5)[whole]
        key[0, row[whole]] = 2**64 - 1
        key[1] = key[0]
        np.minimum.at(key[0], row[whole], runs)
        np.minimum.at(key[1], row[whole], mix(runs))
        keys.append(key)
    first, second = np.concatenate(keys, axis=1).view(np.int64)
    return first, second


def _different_texts(docs: DataFrame) -> DataFrame:
    """``place``, the hash of text and label, of every different text, with one for each large group of near copies.

    Many texts with the same least run are near copies if most of them agree in the second key as well. Texts that
    merely share a passage, such as a footer, do not, and all of them count.
    """
    def find(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, _copy_keys(batch.column(2)))], names=["place", "target", "first", "second"])

    keys = docs.select("place", "target", "text").mapInArrow(find, "place long, target boolean, first long, second long").distinct()
    pairs = keys.groupBy("first", "target", "second").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    groups = pairs.groupBy("first", "target").agg(((F.sum("n") >= MANY_COPIES) & (2 * F.max("n") > F.sum("n"))).alias("copies"), F.min("place").alias("kept"))
    return keys.join(groups, ["first", "target"]).where("not copies or place = kept").select("place")


def _without_copies(docs: DataFrame) -> DataFrame:
    """``packed`` text and ``target`` of each different text; only compressed texts are shuffled."""
    def pack(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [compress((t.as_py() or "").encode()) for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["place", "target", "packed"])

    docs = docs.select(F.xxhash64("text", "target").alias("place"), "target", "text")
    texts = docs.mapInArrow(pack, "place long, target boolean, packed binary")
    texts = texts.groupBy("place").agg(F.first("packed").alias("packed"), F.first("target").alias("target"))
    return texts.join(_different_texts(docs), "place", "left_semi").select("packed", "target")


def fit_weights(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Log ratio of each slot's frequency in target text to that in raw text, where the two clearly differ.

    Raw text is all of ``docs`` (``doc_id``, ``text``), whether labelled or not. Target text is that of
    ``labelled`` (``doc_id``, ``text``, ``target``), a bounded sample. It is also held against the rest of that
    sample, where a word of few texts stands out sooner, and the lower ratio counts.
    """
    def count(batches):
        counts = np.zeros((2, 2, SLOTS), np.int64)
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False)
            texts = pa.array([unpack(t.as_py()).decode() for t in batch.column(0)], pa.large_string())
            for hashes, row in _features(texts):
                for i, slots in enumerate(_slots(hashes)):
                    held = np.unique(row * SLOTS + slots)
                    counts[0, i] += np.bincount(held % SLOTS, minlength=SLOTS)
                    counts[1, i] += np.bincount(held[target[held // SLOTS]] % SLOTS, minlength=SLOTS)
        return counts.ravel()

    sample, good = summed_counts(_without_copies(labelled), count, 4 * SLOTS).reshape(2, 2, SLOTS)
    raw, _ = summed_counts(_without_copies(docs.withColumn("target", F.lit(False))), count, 4 * SLOTS).reshape(2, 2, SLOTS)
    return np.minimum(log_ratio(good, raw), log_ratio(good, sample))


def log_ratio(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of how much more frequent each slot is in ``good`` than in ``raw``, 0 where that may be chance.

    A slot counts as avoided if ``good`` holds it less than half as often as expected, and as preferred if more
    often, both by ``LEAST_DEVIATION`` standard deviations.
    """
    share = min(1.0, good.sum() / max(1, raw.sum()))
    expected = raw * share
    clear = np.abs(expected - good) > LEAST_DEVIATION * np.sqrt(expected * (1 - share))
    return np.where(clear & ((2 * good < expected) | (good > expected)), np.log((good + 0.5) / (expected + 0.5)), 0.0)


def log_weights(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each text's log importance weight, 0 for a text without words.

    What target text avoids counts in full, so a few such words count in a long text. What it prefers counts by its
    average over the text's words, as the many small ratios of a long text would otherwise outweigh them.
    """
    def weigh(batches):
        for batch in batches:
            avoided, preferred, n = np.zeros((3, batch.num_rows))
            for hashes, row in _features(batch.column(1)):
                first, second = _slots(hashes)
                a, b = weights[0, first], weights[1, second]
                held, at = np.unique(row * SLOTS + first, return_index=True)
                row = held // SLOTS
                avoided += np.bincount(row, np.maximum(a, b).clip(max=0)[at], batch.num_rows)
                preferred += np.bincount(row, np.minimum(a, b).clip(min=0)[at], batch.num_rows)
                n += np.bincount(row, minlength=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(avoided + preferred / np.maximum(n, 1)), pa.array(n > 0)],
                                  names=["doc_id", "log_weight", "has_words"])

    return docs.mapInArrow(weigh, "doc_id long, log_weight double, has_words boolean")


def importance_sample(docs: DataFrame, labels: DataFrame, target_share: float = 0.995, seed: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw the documents that resemble target text.

    ``labels`` has the ids of labelled documents, ``doc_id``, and whether they are ``target`` text (null: no).
    The model of raw text is fitted on all of ``docs``, and that of target text on at most ``LABELLED_ROWS``
    labelled ones, chosen by a hash, with copies counted once. A quarter of these is kept out of the target
    model. The number drawn, ``k``, is the smallest for which the top ``k`` hold ``target_share`` of that
    quarter's target documents.

    Returns one row per row of ``docs``: ``doc_id``, ``log_weight`` and ``selected``. A text without words,
    or null, has weight 0 and is not selected. If no target document is given, all texts with words are.
    Equal rows get equal decisions. Other columns of ``docs`` are not used, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.coalesce(F.bool_and("target"), F.lit(False)).alias("target"))
    sample = staged(labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS), "labels")
    kept_out = F.pmod(F.xxhash64("doc_id", F.lit("kept out")), F.lit(4)) == 0
    texts = staged(docs.join(F.broadcast(sample.where(~kept_out)), "doc_id"), "labelled")
    any_target = not sample.where("target").isEmpty()
    weights = fit_weights(docs, texts) if any_target else np.zeros((2, SLOTS))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    scores = staged(log_weights(docs, weights), "weights").withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    least = (scores.join(F.broadcast(sample.where("target").where(kept_out)), "doc_id", "left_semi")
             .agg(F.percentile("key", F.lit(1 - target_share)).alias("least")).first()["least"])
    drawn = F.col("key") >= (float("-inf") if least is None else least)
    return scores.select("doc_id", "log_weight", (drawn & F.col("has_words")).alias("selected"))


def good_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Importance sample of ``documents`` towards those labelled as of good quality and not toxic."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 1 and coalesce(toxic, 0) = 0").alias("target"))
    return importance_sample(table(spark, data_dir, "documents") if docs is None else docs, labels)
