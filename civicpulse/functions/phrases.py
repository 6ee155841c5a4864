"""Phrase tests as column expressions.

Phrases are matched as plain substrings with ``contains`` (``%`` and ``_`` stay
literal, unlike LIKE), ORed together so the whole test is one JVM expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, phrases: Sequence[str], ignore_case: bool = False) -> Column:
    """True when ``text`` contains any phrase; NULL text gives NULL (false in a filter)."""
    if not phrases:
        return F.lit(False)
    subject = F.lower(text) if ignore_case else text
    test = None
    for p in phrases:
        term = subject.contains(F.lit(p.lower() if ignore_case else p))
        test = term if test is None else (test | term)
    return test


def flag_any(text: Column, phrases: Sequence[str], ignore_case: bool = True) -> Column:
    """1 when ``text`` contains any phrase, else 0 (NULL and empty text give 0)."""
    return F.when(contains_any(text, phrases, ignore_case), F.lit(1)).otherwise(F.lit(0))
