"""Text cleaning as Spark column expressions.

Every function maps a string Column to a string Column, stays inside the JVM
(``regexp_replace``, ``lower``) and keeps NULL as NULL, so the cleaning runs in
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_brackets(c: Column | str) -> Column:
    """Delete innermost bracketed spans such as ``[link]`` in one left-to-right pass."""
    return F.regexp_replace(_col(c), presets.BRACKET_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    """Delete from the first link start to the last dot-and-letters run (greedy)."""
    return F.regexp_replace(_col(c), presets.URL_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete one of R, T, ? or @ with the word characters after it and one more character."""
    return F.regexp_replace(_col(c), presets.MENTION_PATTERN, "")


def collapse_punct(c: Column | str) -> Column:
    """Replace each run of ASCII punctuation, spaces and tabs with one space."""
    return F.regexp_replace(_col(c), presets.PUNCT_PATTERN, " ")


def normalize_case(c: Column | str) -> Column:
    """Repair invalid UTF-8, then lowercase by the default Unicode mapping."""
    return F.lower(F.make_valid_utf8(_col(c)))


def clean_training(c: Column | str) -> Column:
    """Training order: brackets, links, handles, punctuation, then lowercase."""
    return normalize_case(collapse_punct(strip_mentions(strip_urls(strip_brackets(c)))))


def clean_scoring(c: Column | str) -> Column:
    """Scoring order: lowercase first, then brackets, links, handles and punctuation."""
    return collapse_punct(strip_mentions(strip_urls(strip_brackets(normalize_case(c)))))


def clean_strict(c: Column | str) -> Column:
    """Remove only real links, whole-word RT and @handles, then punctuation and case."""
    out = strip_brackets(c)
    out = F.regexp_replace(out, presets.STRICT_URL_PATTERN_TOKEN, "")
    out = F.regexp_replace(out, presets.STRICT_RT_PATTERN, "")
    out = F.regexp_replace(out, presets.STRICT_HANDLE_PATTERN, "")
    return normalize_case(collapse_punct(out))
