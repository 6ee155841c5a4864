"""Passages that repeat across documents, found with sparse suffix arrays.

A full suffix array has an entry for every word of the corpus. Here only suffixes at content-selected
places are kept: in every window of word runs, the run with the smallest hash. Two copies of a passage
of at least ``min_words`` words contain the same window, so they keep a suffix at the same place.

The kept suffixes are brought together by their first ``head_words`` words. Those with equal heads are sorted by
the words that follow, and once more by the words before them, read backwards. Neighbours in either order are
compared word by word, which shows how far to the right and to the left each match extends. As windows overlap,
the matches of successive suffixes cover the passage to both its ends. The copy in the document with the smallest
id stays, and later copies are reported. Heads are compared by 64-bit hashes, the words around them by 16-bit ones.

The sort splits ranges by head, document and place, so a passage that a third of all documents share is
spread over many tasks; the heads at the tasks' edges are then compared across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged, table
from civicpulse.llm.wordhash import mix, powers, run_hashes, word_blocks

SUFFIX = "head long, doc_id long, word int, fewest int, most int, left binary, right binary"
HELD_SUFFIXES = 8_000


def _fixed_binary(rows: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array as binary values."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def selected_suffixes(docs: DataFrame, min_words: int, head_words: int) -> DataFrame:
    """The suffixes to sort: head hash, place, and 16-bit hashes of the nearest words on either side.

    The windows that selected a suffix begin ``fewest`` to ``most`` words before it.
    """
    window = min_words - head_words + 1
    reach = window - 1

    def select(batches):
        for batch in batches:
            first = 0
            for block in word_blocks(batch.column(1)):
                heads = run_hashes(block.hashes, head_words)
                places = fewest = most = np.zeros(0, np.int64)
                if len(heads) >= window:
                    windows = np.lib.stride_tricks.sliding_window_view(heads, window)
                    smallest = np.arange(len(windows)) + windows.argmin(axis=1)
                    # Windows that lie within one text.
                    whole = np.zeros(len(windows) + 1, np.int64)
                    long = np.diff(block.bounds) >= min_words
                    np.add.at(whole, block.bounds[:-1][long], 1)
                    np.add.at(whole, block.bounds[1:][long] - min_words + 1, -1)
                    starts = np.flatnonzero(np.cumsum(whole[:-1]))
                    places, first_start, n = np.unique(smallest[starts], return_index=True, return_counts=True)
                    fewest, most = places - starts[first_start + n - 1], places - starts[first_start]
                row = np.searchsorted(block.bounds, places, "right") - 1
                near = np.pad((block.hashes >> np.uint64(48)).astype(np.uint16), (reach, reach + head_words))
                step = np.arange(reach)
                left = near[places[:, None] + (reach - 1 - step)]
                right = near[places[:, None] + (reach + head_words + step)]
                yield pa.record_batch(
                    [pa.array(heads[places].view(np.int64)), batch.column(0).take(pa.array(first + row)),
                     pa.array((places - block.bounds[row]).astype(np.int32)),
                     pa.array(fewest.astype(np.int32)), pa.array(most.astype(np.int32)), _fixed_binary(left), _fixed_binary(right)],
                    names=[c.split()[0] for c in SUFFIX.split(", ")])
                first += len(block.bounds) - 1

    return docs.mapInArrow(select, SUFFIX)


def _extents(head: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which suffixes agree in their head and in the next 0, 1, 2 ... of the given words.

    Returns one column per number of words; equal numbers within a column mean equal words.
    """
    spelled = np.hstack([head.view(np.uint16).reshape(len(head), -1), words])
    order = np.argsort(spelled.view(f"S{spelled.shape[1] * spelled.itemsize}").ravel())
    neighbours = spelled[order]
    apart = np.logical_or.accumulate(neighbours[1:] != neighbours[:-1], axis=1)[:, -words.shape[1] - 1:]
    groups = np.zeros((len(head), words.shape[1] + 1), np.int64)
    groups[order[1:]] = np.cumsum(apart, axis=0)
    return groups


def _window_hashes(head: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each window of words around a suffix's head, one column per number of words on the left."""
    reach = left.shape[1]
    up, _ = powers(2 * reach + 2)
    sides = np.zeros((2, len(head), reach + 1), np.uint64)
    for side, words, factors in zip(sides, (left, right), (up[1:reach + 1], up[reach + 1:2 * reach + 1]), strict=True):
        np.cumsum((words.astype(np.uint64) + np.uint64(1)) * factors, axis=1, out=side[:, 1:])
    return mix(mix(head.view(np.uint64))[:, None] + mix(sides[0] + up[:reach + 1]) + mix(sides[1])[:, ::-1])


def _compare_neighbours(sorted_suffixes: DataFrame, min_words: int, head_words: int) -> DataFrame:
    """Extend the matches of neighbours with equal heads.

    Each window of ``min_words`` words that selected a head is repeated if an earlier neighbour holds it, and
    all such windows together are the match. A head at either end of a partition may go on in the next one, so
    the windows first seen there are returned as well, with their hash.
    """
    reach = min_words - head_words

    def match(rows: pa.RecordBatch, at_edge: np.ndarray) -> pa.RecordBatch:
        head, doc_id, word, fewest, most = (rows.column(i).to_numpy() for i in range(5))
        left, right = (np.frombuffer(b"".join(rows.column(i).to_pylist()), np.uint16).reshape(-1, reach) for i in (5, 6))
        before = np.arange(reach + 1)
        # Windows are the same if they agree in all words on both sides of the head.
        windows = (_extents(head, left) * len(head) + _extents(head, right)[:, ::-1]) * (reach + 1) + before
        inside = (before >= fewest[:, None]) & (before <= most[:, None])
        row, column = np.nonzero(inside)
        _, first, which = np.unique(windows[row, column], return_index=True, return_inverse=True)
        first = first[which]
        begin = word[row] - column
        repeated = (doc_id[row] != doc_id[row[first]]) | (begin - begin[first] >= min_words)
        kept, start, end = np.full(len(head), 2**63 - 1), np.full(len(head), 2**31 - 1), np.zeros(len(head), np.int64)
        np.minimum.at(kept, row[repeated], doc_id[row[first]][repeated])
        np.minimum.at(start, row[repeated], begin[repeated])
        np.maximum.at(end, row[repeated], begin[repeated] + min_words)
        found = np.flatnonzero(end > 0)
        if len(found):  # ranges of one text that meet become one
            one, two = found[:-1], found[1:]
            apart = (doc_id[two] != doc_id[one]) | (start[two] < start[one]) | (start[two] > end[one])
            groups = np.flatnonzero(np.r_[True, apart])
            found, start, end, kept = (found[groups], np.minimum.reduceat(start[found], groups), np.maximum.reduceat(end[found], groups),
                                       np.minimum.reduceat(kept[found], groups))
        else:
            start, end, kept = start[found], end[found], kept[found]
        # What a task saw first, up to the last window that overlaps it in the same text.
        last = begin.copy()
        np.maximum.at(last, first[~repeated], begin[~repeated])
        new = (first == np.arange(len(row))) & at_edge[row]
        edge = np.unique(row[new])
        hashes = _window_hashes(head[edge], left[edge], right[edge])[np.searchsorted(edge, row[new]), column[new]]
        none, empty = pa.nulls(int(new.sum()), pa.int64()), pa.nulls(len(found), pa.int64())
        columns = [(doc_id[found], doc_id[row[new]]), (start, begin[new]), (end, last[new] + min_words), (kept, none),
                   (empty, hashes.view(np.int64))]
        return pa.record_batch([pa.concat_arrays([pa.array(c, pa.int64()) for c in pair]) for pair in columns],
                               names=["doc_id", "begin", "end", "kept_id", "window"])

    def compare(batches):
        held, first_head, cut_head = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
            head = rows.column(0).to_numpy()
            first_head = head[0] if first_head is None else first_head
            last = int(np.searchsorted(head, head[-1]))  # the last head may go on in the next batch
            held = rows.slice(last)
            edge = (head == first_head) | (head == cut_head if cut_head is not None else False)
            if held.num_rows > HELD_SUFFIXES:
                last, cut_head, held = len(head), head[-1], None
                edge |= head == cut_head  # as well as the head cut before, whose rest may begin this batch
            same = np.r_[False, head[1:] == head[:-1]]
            alike = same | np.r_[same[1:], False]
            wanted = np.flatnonzero((alike | edge)[:last])
            if len(wanted):
                yield match(rows.take(pa.array(wanted)), edge[wanted])
        if held:
            yield match(held, np.ones(held.num_rows, bool))

    return sorted_suffixes.mapInArrow(compare, "doc_id long, begin long, end long, kept_id long, window long")


def repeated_passages(docs: DataFrame, min_words: int = 50, head_words: int = 20, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Word ranges that an earlier document, or an earlier part of the same one, holds as well.

    Returns ``doc_id``, ``begin_word``, ``end_word`` (exclusive, from 0) and ``kept_id``, the smallest id
    of a document that holds part of the range and comes first. Every run of at least ``min_words`` words
    that repeats is found whole; words compare with A-Z lower-cased. Within one document, copies that
    overlap the first one do not count. Null, empty and shorter texts have no rows. Rows that share an id
    are one document. Other columns of ``docs`` are not used, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["head", "doc_id", "word"]
    suffixes = selected_suffixes(docs, min_words, head_words).repartitionByRange(*order).sortWithinPartitions(*order)
    found = staged(_compare_neighbours(suffixes, min_words, head_words), "matches")

    # Heads that were split between tasks: the first holder of each window, over all tasks.
    split = found.where("window is not null").select("doc_id", "begin", "end", "window")
    first = split.groupBy("window").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.col("doc_id") == F.col("first.doc_id")
    free = F.when(same, F.col("first.begin") + min_words).otherwise(F.col("begin"))
    across = (split.join(first, "window").where(~same | ((F.col("begin") > F.col("first.begin")) & (F.col("end") >= free + min_words)))
              .select("doc_id", F.greatest("begin", free).alias("begin"), "end", F.col("first.doc_id").alias("kept_id")))
    matches = found.where("window is null").drop("window").union(across)

    by_place = Window.partitionBy("doc_id").orderBy("begin", "end")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(True)).cast("int")
    return (matches.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("begin").alias("begin_word"), F.max("end").alias("end_word"), F.min("kept_id").alias("kept_id"))
            .drop("passage"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given word ranges cut from their texts; all rows and columns stay."""
    names, schema = docs.columns, docs.schema

    def cut(batches):
        for batch in batches:
            texts, ranges = batch.column(text_col), batch.column("_cuts").to_pylist()
            row, out = 0, texts.to_pylist()
            touched = np.flatnonzero([r is not None for r in ranges])
            for block in word_blocks(texts.take(pa.array(touched))):
                for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                    at = int(touched[row])
                    text, kept, last = out[at].encode(), [], 0
                    for begin, end in sorted((r["begin_word"], r["end_word"]) for r in ranges[at]):
                        begin, end = min(begin, b - a), min(end, b - a)
                        if begin < end:
                            kept.append(text[last:block.begin[a + begin]])
                            last = int(block.begin[a + end]) if a + end < b else len(text)
                    out[at] = b"".join([*kept, text[last:]]).decode()
                    row += 1
            columns = [pa.array(out, texts.type) if n == text_col else batch.column(n) for n in names]
            yield pa.record_batch(columns, names=names)

    cuts = passages.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_list(F.struct("begin_word", "end_word")).alias("_cuts"))
    return docs.join(cuts, F.col(id_col) == F.col("_cut_id"), "left").drop("_cut_id").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` repeat."""
    return repeated_passages(table(spark, data_dir, "documents"))
