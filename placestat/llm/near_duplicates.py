"""Near duplicates: documents whose sets of word shingles overlap strongly.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least ``PERCENT`` in a hundred.  The join is size-aware:

* **light** sets, of few shingles, are joined on subsets of fixed sizes: two
  sets that are similar enough share a subset of the size that both must have
  in common;
* **heavy** sets are joined by scanning the inverted lists of their rarest
  shingles, of which two similar sets share at least one.

The boundary is the size from which enumerating subsets costs more than
scanning lists.  Sets on one list are first compared with a single set of it;
only pairs that this leaves in different groups are compared after that, so a
large group of copies never has its pairs written out.

Sets are named by a 64-bit hash of their shingles, as are the shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.llm.components import components
from placestat.llm.tables import stored, table
from placestat.llm.words import Words, lists, mix, pieces, ranges, split_words, text_function, whole_windows, window_hashes

#: Least similarity of linked documents, in a hundred.
PERCENT = 75
#: Words in a shingle.
SHINGLE = 5
#: Counters of shingle frequencies; their number doesn't depend on the data.
COUNTER_BITS = 21
#: Counters summed in one row.
COUNTER_BLOCK = 1 << 14
#: A list expected to be longer than this is dealt to several tasks.
LIST_ROWS = 20_000
#: No larger set is light, whatever its lists cost.
MOST_LIGHT = 16
#: Slots of the filter that keeps documents without candidates out of a shuffle.
FILTER_BITS = 20


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text of fewer words has its whole sequence as the only shingle.
    """
    found: Words = split_words(texts, lower=True)
    start = whole_windows(found.first, size)
    text, value = found.text_of()[start], window_hashes(found.hash, size)[start]
    counts = np.diff(found.first)
    for words in range(1, size):
        short = np.flatnonzero(counts == words)
        text = np.concatenate((text, short))
        value = np.concatenate((value, window_hashes(found.hash, words)[found.first[short]] if len(short) else value[:0]))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    text, value = text[new], value[new]
    return value, np.searchsorted(text, np.arange(len(texts) + 1))


def set_names(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)))
    size = np.diff(first).astype(np.uint64)
    return np.where(size > 0, mix(total[first[1:]] - total[first[:-1]] + size), 0).astype(np.uint64).view(np.int64)


def _named(texts: pa.Array) -> pa.Array:
    value, first = shingle_sets(texts)
    return pa.StructArray.from_arrays([pa.array(set_names(value, first)), pa.array(np.diff(first))], ["set", "size"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of this task have a shingle in each counter, 65,535 at most."""
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        for piece in pieces(batch.column(0)):
            value, _ = shingle_sets(batch.column(0)[piece])
            total += np.bincount((value >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
    blocks = np.minimum(total, 65_535).astype(np.uint16).reshape(-1, COUNTER_BLOCK)
    yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])], ["block", "counts"])


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "counts"])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """Frequencies of all shingles, summed in a fixed number of counters."""
    schema = "block int, counts binary"
    rows = texts.mapInArrow(_count_shingles, schema).repartition("block").mapInArrow(_sum_counts, schema).collect()
    total = np.zeros((1 << COUNTER_BITS) // COUNTER_BLOCK * COUNTER_BLOCK, np.int64).reshape(-1, COUNTER_BLOCK)
    for row in rows:
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return np.minimum(total.ravel(), 2**32 - 1).astype(np.uint32)


def least_overlap(size: int, other: int, percent: int = PERCENT) -> int:
    """Shingles that two sets of these sizes share at least when linked."""
    return -(-percent * (size + other) // (100 + percent))


def least_partner(size: int | np.ndarray, percent: int = PERCENT):
    """The smallest size a linked set can have, which is also the least overlap."""
    return -(-percent * size // 100)


def subset_sizes(size: int, boundary: int, percent: int = PERCENT) -> list[int]:
    """Sizes of the subsets that a light set is joined on."""
    partners = range(least_partner(size, percent), min(boundary, 100 * size // percent) + 1)
    return sorted({least_overlap(size, other, percent) for other in partners})


def light_boundary(counts: np.ndarray, percent: int = PERCENT) -> int:
    """The largest size of set for which enumerating subsets is the cheaper way.

    The frequencies tell how many other sets stand on an average inverted list:
    the chance that two shingles meet in a counter is taken off.
    """
    total = float(counts.sum())
    others = max(0.0, float((counts.astype(float) ** 2).sum()) - total - total**2 / len(counts)) / max(total, 1.0)
    boundary = 0
    for size in range(1, MOST_LIGHT + 1):
        subsets = sum(comb(size, k) for k in subset_sizes(size, size * 100 // percent, percent))
        if subsets > (size - least_partner(size, percent) + 1) * (1 + others):
            break
        boundary = size
    return boundary


def _list_entries(counts: np.ndarray, boundary: int):
    """For ``mapInArrow``: the lists that each set stands on.

    ``rest`` is how many of its shingles may be shared beyond the lists.  A
    list that is expected to be long is dealt in parts.
    """
    usual = 2 * float(counts.mean())

    def heavy_entries(value: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        size = np.diff(first)
        frequency = counts[(value >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        order = np.lexsort((value, frequency, np.repeat(np.arange(len(size)), size)))
        taken = size[chosen] - least_partner(size[chosen]) + 1
        at = order[ranges(first[chosen], taken)]
        parts = np.maximum(0.0, frequency[at] - usual) // LIST_ROWS
        rest = np.where(size[chosen] > boundary, size[chosen] - taken, size[chosen])
        return value[at], np.repeat(chosen, taken), np.repeat(rest, taken), parts.astype(np.int64)

    def light_entries(value: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number in chosen:
            own = value[first[number] : first[number + 1]]
            for length in subset_sizes(len(own), boundary):
                subsets = np.array(list(combinations(own, length)))
                key = np.full(len(subsets), length, np.uint64)
                for i in range(length):
                    key = mix(key + subsets[:, i])
                keys.append(key)
                owners.append(np.full(len(key), number))
        owner = np.concatenate(owners)
        return np.concatenate(keys), owner, np.diff(first)[owner], np.zeros(len(owner), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch.column(0)):
                value, first = shingle_sets(batch.column(0)[piece])
                name, size = set_names(value, first), np.diff(first)
                new = first_seen(name, seen)
                # A light set needs inverted lists only where a partner may be heavy.
                heavy = heavy_entries(value, first, np.flatnonzero(new & (100 * size // PERCENT > boundary)))
                light = light_entries(value, first, np.flatnonzero(new & (size <= boundary)))
                key, owner, rest, parts = (np.concatenate(pair) for pair in zip(heavy, light, strict=True))
                part = (name[owner] & 0xFFFFF) % (parts + 1)
                columns = [key.view(np.int64), part, name[owner], size[owner], rest, parts > 0]
                yield pa.record_batch([pa.array(c) for c in columns], ["key", "part", "set", "size", "rest", "parted"])

    return run


def first_seen(names: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which sets aren't empty and come for the first time in this task."""
    out = np.zeros(len(names), bool)
    for i, name in enumerate(names.tolist()):
        if name and name not in seen:
            seen.add(name)
            out[i] = True
    return out


def shared_lists(texts: DataFrame) -> DataFrame:
    """The entries of all lists with more than one set."""
    counts = shingle_counts(texts)
    schema = "key long, part long, set long, size long, rest long, parted boolean"
    entries = texts.mapInArrow(_list_entries(counts, light_boundary(counts)), schema)
    whole = Window.partitionBy("key", "part")
    entries = entries.withColumns({"least": F.min("set").over(whole), "most": F.max("set").over(whole)})
    return stored(entries.filter("parted or least < most").select("key", "set", "size", "rest"), "lists")


def similar_sizes(size, other):
    """Whether sets of these sizes can be linked at all."""
    return F.least(size, other) * 100 >= F.greatest(size, other) * PERCENT


def linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``(high, low)`` of sets whose similarity is high enough."""
    pairs = stored(pairs, "pairs")
    wanted = np.zeros(1 << FILTER_BITS, bool)
    slot = F.explode(F.array(*(F.col(c).bitwiseAND((1 << FILTER_BITS) - 1) for c in ("high", "low"))))
    wanted[pairs.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in pieces(batch.column(0)):
                value, first = shingle_sets(batch.column(0)[piece])
                name, size = set_names(value, first), np.diff(first)
                name = np.where(wanted[name & ((1 << FILTER_BITS) - 1)], name, 0)
                own = np.flatnonzero(first_seen(name, seen))
                shingles = value[ranges(first[own], size[own])].view(np.int64)
                ends = np.concatenate(([0], np.cumsum(size[own])))
                yield pa.record_batch([pa.array(name[own]), lists(pa.array(shingles), ends)], ["set", "shingles"])

    sets = texts.mapInArrow(members, "set long, shingles array<long>").groupBy("set").agg(F.first("shingles").alias("shingles"))
    sets = sets.persist(StorageLevel.MEMORY_AND_DISK)
    found = pairs.join(sets.withColumnsRenamed({"set": "high", "shingles": "a"}), "high")
    found = found.join(sets.withColumnsRenamed({"set": "low", "shingles": "b"}), "low")
    common = F.size(F.array_intersect("a", "b"))
    found = found.filter(common * (100 + PERCENT) >= (F.size("a") + F.size("b")) * PERCENT)
    found = stored(found.select("high", "low"), "linked")
    sets.unpersist()
    return found


def by_length(placed: DataFrame) -> DataFrame:
    """Add ``left``: on how many lists a set stands from this one on, the longest last."""
    longest = Window.partitionBy("set").orderBy(F.desc("length"), F.desc("key"))
    return placed.withColumn("left", F.row_number().over(longest)).drop("length")


def meetings(placed: DataFrame) -> DataFrame:
    """Pairs of sets in different groups, at the lists where they may first meet.

    ``needed`` is how many lists two sets must share for a link, as the rest of
    their shingles can't make up for fewer.  The shortest list that they share is
    followed by the others, so both have that many left there.  Sets that only have
    a common passage on long lists therefore don't meet.
    """
    other = placed.select("key", *(F.col(c).alias(f"{c}_") for c in placed.columns[1:]))
    needed = (F.col("size") + F.col("size_")) * PERCENT / (100 + PERCENT) - F.greatest("rest", "rest_") - 1e-6
    apart = (F.col("set") > F.col("set_")) & (F.col("root") != F.col("root_")) & similar_sizes(F.col("size"), F.col("size_"))
    pairs = placed.join(other, "key").filter(apart & (F.least("left", "left_") >= needed))
    return pairs.select(F.col("set").alias("high"), F.col("set_").alias("low"), needed.alias("needed"))


def sharing_enough(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs that share as many lists as they need, once each."""
    keys = placed.groupBy("set").agg(F.collect_list("key").alias("keys"))
    pairs = pairs.distinct().join(keys.withColumnsRenamed({"set": "high", "keys": "a"}), "high")
    pairs = pairs.join(keys.withColumnsRenamed({"set": "low", "keys": "b"}), "low")
    return pairs.filter(F.size(F.array_intersect("a", "b")) >= F.col("needed")).select("high", "low")


def grouped_sets(texts: DataFrame) -> DataFrame:
    """For each set that is linked with a smaller-named one: ``node`` and ``root``."""
    entries = shared_lists(texts)
    # The hub of a list is its set that stands on most shared lists: it has least of
    # its own, so others are closest to it.  Each set is compared with the hub of most
    # of its lists, and with the one that itself stands on most lists.
    weight = F.count("*").over(Window.partitionBy("set"))
    hubs = entries.withColumn("weight", weight).groupBy("key").agg(F.max(F.struct("weight", "set", "size")).alias("hub"))
    near = (F.col("set") != F.col("hub.set")) & similar_sizes(F.col("size"), F.col("hub.size"))
    hubs = entries.join(hubs, "key").filter(near).groupBy("set", F.col("hub.set").alias("hub")).agg(F.first("hub.weight").alias("weight"), F.count("*").alias("count"))
    hubs = hubs.groupBy("set").agg(*(F.max_by("hub", F.struct(by, "hub")).alias(by) for by in ("weight", "count")))
    hubs = hubs.select("set", F.explode(F.array_distinct(F.array("weight", "count"))).alias("hub"))
    pair = [F.greatest("set", "hub").alias("high"), F.least("set", "hub").alias("low")]
    tested = stored(hubs.select(*pair).distinct(), "hubs")
    groups = components(linked(texts, tested))

    # What lists still have in different groups is compared pair by pair.
    root = F.coalesce("root", "set").alias("root")
    placed = entries.distinct().join(groups, F.col("set") == F.col("node"), "left").select("key", "set", "size", "rest", root)
    mixed = placed.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("length")).filter("a < b")
    placed = stored(by_length(placed.join(mixed.select("key", "length"), "key")), "mixed")
    pairs = sharing_enough(placed, meetings(placed))
    more = linked(texts, pairs.join(tested, ["high", "low"], "left_anti"))
    return components(groups.select(F.col("node").alias("high"), F.col("root").alias("low")).union(more))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row.  Texts without words, and null ones,
    have no shingles and are groups of their own.  Rows that repeat an id are
    documents of their own; a null id never names a group that has another.
    """
    texts = documents.select(text)
    named = documents.select(F.col(doc_id).alias("doc_id"), text_function(_named, "struct<set:long,size:long>")(text).alias("s"))
    named = stored(named.select("doc_id", F.col("s.set").alias("set"), F.col("s.size").alias("n_shingles")), "sets")
    groups = grouped_sets(texts)
    placed = named.join(groups, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))
    least = placed.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles and the smallest id of its group."""
    return near_duplicates(table(spark, data_dir, "documents"))
