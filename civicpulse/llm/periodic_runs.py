"""Runs of repeated words: stretches of a text in which the same words come round again and again.

Periods are found scale by scale. For periods from ``t`` to ``2t`` a string synchronising set is chosen: the
positions at one end of whose next ``t`` windows lies the window with the smallest hash. Whether a position is
chosen depends on its ``2t`` words alone, so a run chooses the same places in each of its periods, and the
distance between neighbours with equal ``2t`` words proposes the period. Regions of much smaller period choose no
positions; their runs were found at smaller scales, and those of the smallest periods by comparing words directly.
Each proposal is extended to both sides as far as the period holds.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.wordhash import mix, powers

WORD = re.compile(rb"[^ \t-\r]+")
# Periods up to this one are compared directly; it must be at least 3.
SMALL_PERIODS = 3
# A run holds its period this many times.
REPEATS = 4
BATCH_WORDS = 1 << 17
RUNS = "array<struct<start: long, length: long, period: long>>"
EXCLUDED = np.uint64(2**64 - 1)


class Hashes:
    """Hash of any stretch of a sequence, from prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.total[1:])

    def of(self, begin: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.total[begin + size] - self.total[begin]) * self.down[begin]

    def extent(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How many equal words, at most ``limit``, follow (or precede) the positions ``a`` and ``b``."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = np.flatnonzero(found + step <= limit)
            shift = -found[longer] - step if back else found[longer]
            equal = self.of(a[longer] + shift, step) == self.of(b[longer] + shift, step)
            found[longer[equal]] += step
        return found


def _small_periods(words: np.ndarray) -> np.ndarray:
    """Runs with a period of up to ``SMALL_PERIODS``, as rows ``start, end, period``."""
    runs = []
    for period in range(1, SMALL_PERIODS + 1):
        equal = np.concatenate([[False], words[period:] == words[:-period], [False]])
        begin, end = np.flatnonzero(np.diff(equal.view(np.int8))).reshape(-1, 2).T
        end = end + period
        keep = end - begin >= REPEATS * period
        runs.append(np.stack([begin[keep], end[keep], np.full(keep.sum(), period)], axis=1))
    runs = np.concatenate(runs)
    # The same stretch under a multiple of its period comes later and is left out.
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _synchronising(ids: np.ndarray, t: int) -> np.ndarray:
    """Positions whose own window, or the one ``t`` later, has the smallest id of all from one to the other."""
    least, width = ids, 1
    while width < t:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    n = len(least)
    return np.flatnonzero((least != EXCLUDED) & ((ids[:n] == least) | (ids[t:t + n] == least)))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word hashes, as rows ``start, end, period`` in that order.

    A run is a stretch with smallest period ``period``, at least ``REPEATS`` times as long, that no
    neighbouring word extends. ``longest`` bounds the runs' length.
    """
    runs = [_small_periods(words)] if len(words) > SMALL_PERIODS else [np.zeros((0, 3), np.int64)]
    hashes = Hashes(words)
    t = SMALL_PERIODS + 1
    while REPEATS * t <= min(longest, len(words)):
        ids = mix(hashes.of(np.arange(len(words) - t + 1), t))
        # Windows inside a run of much smaller period take no part.
        begin, end, _ = np.concatenate([r[(REPEATS * r[:, 2] <= t) & (r[:, 1] - r[:, 0] >= t)] for r in runs]).T
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end - t + 1, -1)
        ids[np.cumsum(change[:-1]) > 0] = EXCLUDED

        at = _synchronising(ids, t)
        at = at[at <= len(words) - 2 * t]
        context = hashes.of(at, 2 * t)
        order = np.argsort(context, kind="stable")
        a, b = at[order[:-1]], at[order[1:]]
        near = (context[order[:-1]] == context[order[1:]]) & (b - a >= t) & (b - a < 2 * t)
        a, b = a[near], b[near]
        start = a - hashes.extent(a, b, a, back=True)
        end = b + hashes.extent(a, b, len(words) - b, back=False)
        found = np.stack([start, end, b - a], axis=1)
        runs.append(np.unique(found[end - start >= REPEATS * (b - a)], axis=0))
        t *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _batch(doc_ids: pa.Array, texts: list[list[bytes]], min_length: int) -> pa.RecordBatch:
    # Texts lie on one line, each followed by a word that occurs nowhere else, so no run crosses it.
    number: dict[bytes, int] = {}
    line = []
    for i, words in enumerate(texts):
        line += [number.setdefault(w, len(number)) for w in words]
        line.append(-1 - i)
    bounds = np.cumsum([0, *(len(words) + 1 for words in texts)])
    runs = find_runs(mix(np.array(line, np.int64).view(np.uint64) + np.uint64(2**32)), max(map(len, texts), default=0))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    again = np.zeros(len(line) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 1], -1)
    again = np.cumsum(again[:-1]) > 0
    kept = [b" ".join(w for w, a in zip(words, again[begin:begin + len(words)].tolist(), strict=True) if not a).decode()
            for words, begin in zip(texts, bounds[:-1], strict=True)]
    text_of = np.searchsorted(bounds, runs[:, 0], "right") - 1
    columns = [runs[:, 0] - bounds[text_of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()), found)
    return pa.record_batch([doc_ids, pa.array([len(words) for words in texts], pa.int64()), found, pa.array(kept, pa.string())],
                           names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every whole text, and the text with each run's first period alone.

    Words are what ASCII white space separates, compared exactly (by 64-bit hashes from two words on). A run
    repeats its smallest period four times or more, has ``min_length`` words at least, and is as long as it can be.
    One row per row of ``docs``, repeated rows included: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length``,
    ``period`` in words, by start, then period) and ``collapsed``, the words that no run repeats, joined by
    single spaces. A null or empty text has no words. Other columns are not used, whatever their names.
    """
    def find(batches):
        for batch in batches:
            start, texts, held = 0, [], 0
            for row, text in enumerate(batch.column(1)):
                texts.append(WORD.findall((text.as_py() or "").encode()))
                held += len(texts[-1])
                if held >= BATCH_WORDS or row == batch.num_rows - 1:
                    yield _batch(batch.column(0).slice(start, len(texts)), texts, min_length)
                    start, texts, held = row + 1, [], 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
