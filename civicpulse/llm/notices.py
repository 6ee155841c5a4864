"""License notices in texts, found although letters are changed, missing or added.

A notice with up to ``k`` edits is cut into ``k + 1`` pieces, of which every such occurrence holds at least one
unchanged. One pass over a text finds all notices' pieces; only around them does the regex library search for
the whole notice with a bounded number of errors, which gives the edits and the span.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.staging import table


class Notice(NamedTuple):
    """Words in lower case, separated by single spaces, the label they stand for and the edits allowed."""

    words: str
    label: str
    edits: int


# Phrases that name a license by themselves.
NAMES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)
# Sentences that open or mark the notices of common licenses.
SENTENCES = (
    Notice("this program is free software you can redistribute it and or modify", "gpl", 6),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 6),
    Notice("permission to use copy modify and or distribute this software for any purpose", "isc", 6),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 6),
)
FOUND = "array<struct<label: string, notice: string, first_word: long, n_words: long, edits: int>>"
# Bytes of a text to bytes of its words: A-Z in lower case, other ASCII than letters and digits as spaces.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(words: str, parts: int) -> list[tuple[int, str]]:
    """Place and text of ``parts`` pieces of about the same length."""
    cuts = [len(words) * i // parts for i in range(parts + 1)]
    return [(a, words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


class Finder:
    """All notices' pieces in one automaton, and each notice as a pattern with bounded errors."""

    def __init__(self, notices: tuple[Notice, ...]):
        import ahocorasick
        import regex

        places: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            # The spaces around a notice keep it from matching within longer words.
            for place, piece in _pieces(f" {notice.words} ", notice.edits + 1):
                places.setdefault(piece, []).append((i, place + len(piece)))
        self.notices = notices
        self.pieces = ahocorasick.Automaton()
        for piece, uses in places.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()
        patterns = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.words)}){{e<={n.edits}}}(?= )") for n in notices]

        @lru_cache(maxsize=1 << 16)
        def verify(notice: int, around: str) -> tuple[int, int, int] | None:
            """Begin, end and edits of the notice's best match in a short stretch of text."""
            found = patterns[notice].search(around)
            return found and (*found.span(), sum(found.fuzzy_counts))

        self.verify = verify

    def find(self, text: str) -> tuple[int, list[tuple[str, str, int, int, int]]]:
        """Number of words of a text, and its notices as rows of ``FOUND``."""
        words = text.encode().translate(TO_WORDS).split()
        line = f" {b' '.join(words).decode()} "
        matches = set()
        for last, uses in self.pieces.iter(line):
            for i, length in uses:
                notice = self.notices[i]
                low = max(0, last + 1 - length - notice.edits)
                found = self.verify(i, line[low:last + 3 - length + len(notice.words) + notice.edits])
                if found:
                    matches.add((i, low + found[0], low + found[1], found[2]))
        rows, word, at = [], 0, 1
        for begin, end, i, edits in sorted((m[1], m[2], m[0], m[3]) for m in _apart(sorted(matches))):
            word += line.count(" ", at, begin)
            at = begin
            rows.append((self.notices[i].label, self.notices[i].words, word, 1 + line.count(" ", begin, end), edits))
        return len(words), rows


def _apart(matches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Matches (notice, begin, end, edits) of which, where a notice's overlap, the one with fewer edits stays."""
    kept: list[tuple[int, int, int, int]] = []
    for match in matches:
        if kept and kept[-1][0] == match[0] and match[1] < kept[-1][2]:
            if match[3] < kept[-1][3]:
                kept[-1] = match
        else:
            kept.append(match)
    return kept


@lru_cache(maxsize=2)
def _finder(notices: tuple[Notice, ...]) -> Finder:
    return Finder(notices)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = (*NAMES, *SENTENCES), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """License notices in every whole text, whatever the case, punctuation and line breaks.

    Words are runs of letters and digits; characters outside ASCII count as letters. One row per row of ``docs``,
    repeated rows included: ``doc_id``, ``n_words`` and ``notices``, an array in text order of ``label``, ``notice``,
    ``first_word`` (from 0), ``n_words`` and ``edits`` (letters changed, missing or added). Different notices may
    overlap; matches of one notice don't, and those with fewer edits are preferred. A null or empty text has no
    words. Other columns are not used, whatever their names.
    """
    notices = tuple(notices)

    def find(batches):
        finder = _finder(notices)
        for batch in batches:
            counts, rows = [], []
            for text in batch.column(1):
                n, found = finder.find(text.as_py() or "")
                counts.append(n)
                rows.append([dict(zip(("label", "notice", "first_word", "n_words", "edits"), row, strict=True)) for row in found])
            kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                       ("n_words", pa.int64()), ("edits", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(rows, kind)], names=["doc_id", "n_words", "notices"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"doc_id long, n_words long, notices {FOUND}")


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of ``documents``: by exact names of licenses, and by all notices with edits."""
    found = find_notices(table(spark, data_dir, "documents"))
    names = [n.words for n in NAMES]
    found = found.withColumn("exact", F.filter("notices", lambda x: (x["edits"] == 0) & x["notice"].isin(names)))

    def labels(column):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    likeness = F.array_max(F.transform("notices", lambda x: 1 - x["edits"] / F.length(x["notice"])))
    return found.select("doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min("exact.first_word").alias("first_word"),
                        F.array_max("exact.first_word").alias("last_word"), labels("exact").alias("base_labels"),
                        labels("notices").alias("labels"), F.coalesce(likeness, F.lit(0.0)).alias("score"))
