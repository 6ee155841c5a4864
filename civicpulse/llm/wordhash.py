"""64-bit hashes of words and word sequences, computed with numpy for many texts at a time.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z lower-cased.
Hashes are polynomial sums modulo 2**64 over random values per byte, so a prefix sum over a block of
texts gives the hash of every word, and a prefix sum over words that of every run of ``k`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 9
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
# Kinds of bytes: a word is a run of one kind, and kind 0 separates words.
SPACE_SEPARATED = np.ones(256, np.uint8)
SPACE_SEPARATED[[9, 10, 11, 12, 13, 32]] = 0
# The same with ASCII punctuation and symbols as words of their own.
PUNCTUATION_APART = SPACE_SEPARATED.copy()
PUNCTUATION_APART[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for each pair of bounds, whatever the position."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive word hashes."""
    at = np.arange(max(0, len(words) - k + 1))
    return _ranges(words, at, at + k)


class Block(NamedTuple):
    """Words of consecutive texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``begin`` and ``end`` are each word's byte offsets within its own text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of consecutive rows, about ``limit`` bytes at a time; null is empty."""
    if len(texts) > BLOCK_ROWS:
        for start in range(0, len(texts), BLOCK_ROWS):
            yield from text_blocks(texts.slice(start, BLOCK_ROWS), limit)
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_blocks(texts: pa.Array, kinds: np.ndarray = SPACE_SEPARATED) -> Iterator[Block]:
    """The words of all texts, in blocks of consecutive rows."""
    for data, offsets in text_blocks(texts):
        kind = kinds[data]
        change = np.ones(len(data) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[offsets] = True
        begin = np.flatnonzero((kind > 0) & change[:-1])
        end = np.flatnonzero((kind > 0) & change[1:]) + 1
        hashes = _ranges(BYTE_VALUES[data], begin, end)
        bounds = np.searchsorted(begin, offsets)
        home = np.repeat(offsets[:-1], np.diff(bounds))
        yield Block(hashes, bounds, begin - home, end - home)
