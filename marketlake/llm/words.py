"""Words of text columns as NumPy arrays of hashes.

The corpus operators compare documents by runs of words. Splitting a text
into string objects costs far more than the comparison itself, so these
helpers work on the bytes of a whole Arrow column at once: a word is a maximal
run of bytes other than space and the control characters 0x09-0x0D (none of
which occurs inside a UTF-8 sequence), and its hash is a polynomial over its
bytes, read off one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at a time inside a task; bounds its working memory. A longer
# text makes up a slice of its own.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers, 5 modulo 8, so that their powers repeat as late as possible.
BYTE_BASE, WORD_BASE, SECOND_WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xAF251AF3B0F025B5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers(base: int, log_size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    steps = np.full(1 << log_size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base % (1 << 64), max(16, int(size).bit_length()))[:size]


def run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """For every run values[start:end], the sum of value * base^place, modulo
    2^64. Equal runs get equal sums wherever they stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return (total[ends] - total[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay below
    ``max_bytes``, unless a single text is longer."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        low = 0
        while low < len(sizes):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(low, high - low)
            low = high


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text begins
    and ends in them. A null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each
    text (one more entry than texts). No word crosses from text to text."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hashed_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, in order, and the number of
    words before each text. With ``lower``, A-Z count as a-z."""
    data, bounds = column_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), bounds
    starts, ends, firsts = word_spans(data, bounds)
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    # Long texts are summed piece by piece, cut between words, to bound memory.
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + SLICE_BYTES, side="right")))
        piece = data[origin:ends[high - 1]]
        hashes[low:high] = run_sums(values[piece], starts[low:high] - origin, ends[low:high] - origin, BYTE_BASE)
        low = high
    return mix(hashes), firsts


def windows(words: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by its first word.
    Runs that cross from one text to the next are included; callers leave the
    last ``size - 1`` starts of each text out."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - size + 1)
    return mix(run_sums(words, starts, starts + size, base) + np.uint64(size))


def shingle_set(words: np.ndarray, grams: np.ndarray, first: int, end: int, size: int) -> np.ndarray:
    """Sorted distinct shingles of the text whose words are first..end. A text
    with fewer than ``size`` words has one shingle, all its words; an empty
    one has none. ``grams`` are the ``windows`` of all words."""
    if end - first >= size:
        return np.unique(grams[first:end - size + 1])
    return windows(words[first:end], end - first) if end > first else np.zeros(0, np.uint64)
