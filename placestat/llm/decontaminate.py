"""Benchmark text inside training documents, found with an FM-index.

A benchmark item leaks where ``WINDOW`` of its consecutive words occur in a
document.  Documents are indexed shard by shard inside Spark tasks, and every
window of the benchmark is searched backwards in each index.  Words that no
benchmark item has can't lie in a window; they, and the short runs between
them, are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.tables import stored, table, unused_name
from placestat.llm.words import PLAIN, covered, lists, ranges, runs, split_words, text_function, whole_windows, without_words

#: Consecutive words that make a leak; a shorter item leaks as a whole.
WINDOW = 10
#: Document bytes in one index.
SHARD_BYTES = 8 << 20
#: Benchmark bytes searched at once; this much is sent to every task.
BLOCK_BYTES = 8 << 20
#: Every so manieth text position is kept in an index.
SAMPLE = 8

FOUND_TYPE = "struct<n_words:long,spans:array<struct<start:long,stop:long>>,items:array<string>,rest:string>"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, for a text whose last symbol is unique."""
    count = len(symbols)
    base = int(symbols.max()) + 2
    rank, step = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(count, np.int64)
        after[: max(0, count - step)] = rank[step:] + 1
        key = rank * base + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        if new[-1] == count - 1:
            return order
        rank = np.empty(count, np.int64)
        rank[order] = new
        base, step = count + 1, 2 * step


class FmIndex:
    """Compressed index of a text of small integers that ends in a single 0."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        counts = np.bincount(symbols, minlength=kinds)
        self.before = np.cumsum(counts) - counts
        self.size = len(symbols)
        # Wavelet tree, a level per bit: how many ones stand before each place.
        self.levels, rest, at = [], self.last, np.zeros(kinds, np.int64)
        for bit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            ones = (rest >> bit) & 1
            total = np.concatenate(([0], np.cumsum(ones)))
            zeros = len(rest) - int(total[-1])
            self.levels.append((bit, total, zeros))
            at = np.where((np.arange(kinds) >> bit) & 1, zeros + total[at], at - total[at])
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))
        self.first = at
        self.kept = order % SAMPLE == 0
        self.position = np.where(self.kept, order, 0)

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        for bit, total, zeros in self.levels:
            place = np.where((symbol >> bit) & 1, zeros + total[place], place - total[place])
        return place - self.first[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur, and their ranges of suffixes."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            going = lengths[alive] >= back
            symbol = phrases[alive[going], lengths[alive[going]] - back]
            low[going] = self.before[symbol] + self.rank(symbol, low[going])
            high[going] = self.before[symbol] + self.rank(symbol, high[going])
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the next kept position."""
        rows, out, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.kept[rows[open_]]
            out[open_[done]] = self.position[rows[open_[done]]] + steps
            open_ = open_[~done]
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps += 1
        return out


@dataclass
class Phrases:
    """Distinct windows of a block of benchmark items, as numbers of known words."""

    known: np.ndarray  # sorted hashes of the items' words; numbers begin at 2
    words: np.ndarray  # one row per window
    lengths: np.ndarray
    owner: np.ndarray  # items of each window, one window after another
    first: np.ndarray
    items: list[str | None]


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    found = split_words(pa.array([text for _, text in items], pa.string()), PLAIN, lower=True)
    known, number = np.unique(found.hash, return_inverse=True)
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < window))
    long_start = whole_windows(found.first, window)
    start = np.concatenate((long_start, found.first[short]))
    length = np.concatenate((np.full(len(long_start), window), counts[short]))
    words = np.zeros((len(start), window), np.int64)
    for i in range(window):
        has = length > i
        words[has, i] = number[start[has] + i] + 2
    words, which = np.unique(words, axis=0, return_inverse=True)
    pairs = np.unique(np.stack((which.ravel(), found.text_of()[start]), 1), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
    return Phrases(known, words, (words > 0).sum(1), pairs[:, 1], first, [i for i, _ in items])


def leak_finder(phrases: Phrases, shard_bytes: int = SHARD_BYTES):
    """Column function of texts and of what earlier blocks found in them."""

    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = split_words(texts, PLAIN, lower=True)
        count = len(found.hash)
        hits, items = np.zeros(count, bool), [set() for _ in range(len(texts))]
        if len(phrases.words) and count:
            number = np.minimum(np.searchsorted(phrases.known, found.hash), len(phrases.known) - 1)
            start, end = runs(phrases.known[number] == found.hash, found.first)
            enough = end - start >= phrases.lengths.min()
            start, end = start[enough], end[enough]
            # Each run is followed by a 1; the whole text by a 0.
            place = ranges(start, end - start + 1)
            symbols = number[np.minimum(place, count - 1)] + 2
            symbols[np.cumsum(end - start + 1) - 1] = 1
            index = FmIndex(np.append(symbols, 0), len(phrases.known) + 2)
            which, low, high = index.search(phrases.words, phrases.lengths)
            at = place[index.locate(ranges(low, high - low))]
            which = np.repeat(which, high - low)
            hits = covered(at, at + phrases.lengths[which], count)
            text = np.searchsorted(found.first, at, "right") - 1
            pairs = np.unique(np.stack((text, which), 1), axis=0)
            for t, w in pairs.tolist():
                items[t].update(phrases.items[i] for i in phrases.owner[phrases.first[w] : phrases.first[w + 1]])
        for t, old in enumerate(before.to_pylist()):
            if old:
                items[t].update(old["items"])
                for span in old["spans"]:
                    hits[found.first[t] + span["start"] : found.first[t] + span["stop"]] = True
        start, end = runs(hits, found.first)
        first = np.searchsorted(start, found.first)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        spans = pa.StructArray.from_arrays([pa.array(start - found.first[owner]), pa.array(end - found.first[owner])], ["start", "stop"])
        names = pa.array([sorted(i for i in own if i is not None) for own in items], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(np.diff(found.first)), lists(spans, first), names, pa.array(without_words(found, start, end), pa.string())], ["n_words", "spans", "items", "rest"])

    return text_function(find, FOUND_TYPE, shard_bytes)


def benchmark_blocks(items: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of at most ``limit`` bytes (one item at least)."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).toLocalIterator():
        more = len((row.t or "").encode())
        if block and size + more > limit:
            yield block
            block, size = [], 0
        block.append((row.i, row.t))
        size += more
    yield block


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    result: str = "leaks",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    The column ``result`` (replaced if it exists) holds the number of words,
    the merged spans of hit words, the sorted ids of the items found, and
    ``rest``: the text without those spans, null where nothing was hit.  Words
    are compared without regard to the case of A-Z.  Null and empty texts have
    no words, null and empty items no windows; an item without an id hits, but
    isn't listed.  Items with one id count once.  Every document row is kept.

    A benchmark above ``block_bytes`` is searched in several passes, each of
    which starts from the stored result of the one before.
    """
    found: Column = F.lit(None).cast(FOUND_TYPE)
    for number, block in enumerate(benchmark_blocks(benchmark, item_id, item_text, block_bytes)):
        if number:
            documents = stored(documents, "leaks")
            found = F.col(result)
        documents = documents.withColumn(result, leak_finder(phrases_of(block, window))(F.col(text), found))
    return documents


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Cut benchmark passages out of the documents; the other columns stay."""
    leaks = unused_name(documents, "leaks")
    found = find_leaks(documents, benchmark, text, result=leaks)
    return found.withColumn(text, F.coalesce(F.col(leaks)["rest"], F.col(text))).drop(leaks)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items found."""
    found = find_leaks(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    leaks = F.col("leaks")
    hit = F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        leaks["n_words"].alias("n_words"),
        hit.alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
        (F.size(leaks["spans"]) > 0).alias("contaminated"),
    )
