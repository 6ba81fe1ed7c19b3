"""Words of a column of texts as NumPy arrays, without a Python object per word.

Texts are scanned as UTF-8 bytes.  Two kinds of words are known:

* ``SPACED``: runs of anything but blanks and the controls tab to carriage
  return;
* ``PLAIN``: runs of digits, ASCII letters and non-ASCII characters.

Every word is represented by a 64-bit hash.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

SPACED = "spaced"
PLAIN = "plain"

#: Text bytes handled at once; a longer single text is one piece of its own.
PIECE_BYTES = 4 << 20
#: Bytes hashed at once.
HASH_BYTES = 1 << 17
#: An odd multiplier, so that its powers have inverses modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """Words of consecutive texts; word ``i`` covers bytes ``start[i]:end[i]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    text_start: np.ndarray  # first byte of each text, and the end of the last
    hash: np.ndarray  # uint64 per word
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Cut texts into slices of at most ``limit`` bytes (one text at least)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield slice(at, to)
        at = to


def text_function(function: Callable[..., pa.Array], returns: str, limit: int = PIECE_BYTES):
    """A Spark column function of a text column and any others.

    ``function`` gets Arrow arrays of bounded text size and returns as many
    values of the Spark type ``returns``.  All other columns of the frame stay
    with Spark.
    """

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        done = [function(texts[s], *(o[s] for o in others)) for s in pieces(texts, limit)]
        return pa.concat_arrays(done) if done else function(texts, *others)

    return F.arrow_udf(run, returns, F.ArrowUDFType.SCALAR)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bytes(kind: str) -> np.ndarray:
    """For each byte value, whether it belongs to words of this kind."""
    value = np.arange(256)
    if kind == SPACED:
        return ~((value == 0x20) | ((value >= 0x09) & (value <= 0x0D)))
    letter = ((value | 0x20) >= 0x61) & ((value | 0x20) <= 0x7A)
    return (value >= 0x80) | letter | ((value >= 0x30) & (value <= 0x39))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def split_words(texts: pa.Array, kind: str = SPACED, lower: bool = False) -> Words:
    """Find and hash the words; ``lower`` takes A-Z as a-z."""
    data, text_start = text_bytes(texts)
    start, end = runs(word_bytes(kind)[data], text_start)
    hashed = hash_runs(data, start, end, lower)
    return Words(data, text_start, hashed, start, end, np.searchsorted(start, text_start))


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the bytes ``start[i]:end[i]``, for runs in order that don't overlap."""
    value = np.arange(256, dtype=np.uint64)
    if lower:
        value[0x41:0x5B] += np.uint64(0x20)
    value = mix(value + np.uint64(MULTIPLIER))
    up = powers(MULTIPLIER, HASH_BYTES + 1)
    down = powers(pow(MULTIPLIER, -1, 1 << 64), HASH_BYTES + 1)
    hashed = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + HASH_BYTES, "right")))
        size = int(end[to - 1] - low)
        if size > len(up):
            up, down = powers(MULTIPLIER, size + 1), powers(pow(MULTIPLIER, -1, 1 << 64), size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[low : low + size]] * up[:size], dtype=np.uint64, out=total[1:])
        first, last = start[at:to] - low, end[at:to] - low
        hashed[at:to] = (total[last] - total[first]) * down[first]
        at = to
    return mix(hashed)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(MULTIPLIER) + hashes[i : i + count]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words at which a window begins that ends in the same text."""
    count = int(first[-1])
    inside = np.ones(count, bool)
    for back in range(1, size):
        ends = first[1:] - back
        inside[ends[ends >= first[:-1]]] = False
    return np.flatnonzero(inside)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + count - 1``, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def covered(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in any of the half-open ranges."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change)[:count] > 0


def runs(flags: np.ndarray, edges: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run doesn't pass an edge."""
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    if edges is not None:
        edges = edges[(edges > 0) & (edges < len(flags))]
        opens[edges] = flags[edges]
        closes[edges - 1] = flags[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def lists(values: pa.Array, first: np.ndarray) -> pa.ListArray:
    """Arrow lists of consecutive values; list ``i`` holds ``first[i]:first[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)


def without_words(found: Words, start: np.ndarray, end: np.ndarray) -> list[str | None]:
    """Texts without some runs of words, and None for texts that lose nothing.

    Run ``i`` has the words ``start[i]:end[i]``; runs are in order and each lies
    in one text.  What stands between words is kept.
    """
    rest: list[str | None] = [None] * (len(found.first) - 1)
    first = np.searchsorted(start, found.first)
    for t in np.flatnonzero(np.diff(first)).tolist():
        cut = slice(first[t], first[t + 1])
        kept_from = np.append(found.text_start[t], found.end[end[cut] - 1])
        kept_to = np.append(found.start[start[cut]], found.text_start[t + 1])
        rest[t] = b"".join(found.data[a:b].tobytes() for a, b in zip(kept_from, kept_to, strict=True)).decode()
    return rest
