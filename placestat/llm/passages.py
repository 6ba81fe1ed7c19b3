"""Passages that an earlier document already has, found by looking up every window.

Each window of ``WINDOW`` words is looked up among those of all documents.
Windows in a row that a document with a smaller id has too make up a factor, and
factors are removed.  Texts aren't parsed greedily into longest matches: such a
match may come from a later document, or end inside a copied passage whose rest
is then too short to be found.

Reference text is dealt to blocks by content: each stretch goes to the block of
the least hash among its short word sequences, so that equal stretches of
``WINDOW`` words always meet, and a document is only compared with the
blocks that can hold a copy.  Stretches whose hash occurs once stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.slots import in_slots, repeated_slots
from placestat.llm.tables import table, unused_name
from placestat.llm.words import Words, covered, lists, pieces, ranges, runs, split_words, text_function, whole_windows, window_hashes, without_words

#: Words of the shortest passage that is removed.
WINDOW = 13
#: Words in the sequences whose hashes choose a block.
ANCHOR = 5
#: Stands for a missing id, which comes after all others.
LAST = np.iinfo(np.int64).max


def stretches(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping stretches of windows with one least anchor hash.

    Returns the hash, the first word and the number of words of each.
    """
    start = whole_windows(found.first, WINDOW)
    least = window_hashes(found.hash, ANCHOR)
    size, wanted = 1, WINDOW - ANCHOR + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    key = least[start]
    new = np.ones(len(start), bool)
    new[1:] = (key[1:] != key[:-1]) | (np.diff(start) != 1)
    at = np.flatnonzero(new)
    return key[at], start[at], np.diff(np.append(at, len(start))) + WINDOW - 1


def _keys(texts: pa.Array) -> np.ndarray:
    """Different stretch hashes of each text, one text after another."""
    out = [np.zeros(0, np.uint64)]
    for piece in pieces(texts):
        found = split_words(texts[piece])
        key, start, _ = stretches(found)
        text = np.searchsorted(found.first, start, "right")
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        out.append(key[new])
    return np.concatenate(out)


def _reference_stretches(bitmap: np.ndarray):
    """For ``mapInArrow`` over ``(row, id, text)``: the stretches that may occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                part = batch.slice(piece.start, piece.stop - piece.start)
                found = split_words(part.column(2))
                key, start, size = stretches(found)
                kept = in_slots(bitmap, key)
                key, start, size = key[kept], start[kept], size[kept]
                text = pa.array(np.searchsorted(found.first, start, "right") - 1)
                words = (found.hash >> np.uint64(32)).astype(np.uint32).view(np.int32)[ranges(start, size)]
                begin = pa.array(start - found.first[text.to_numpy()])
                ends = np.concatenate(([0], np.cumsum(size)))
                columns = [pa.array(key.view(np.int64)), part.column(0).take(text), part.column(1).take(text), begin, lists(pa.array(words), ends)]
                yield pa.record_batch(columns, ["key", "row", "id", "start", "words"])

    return run


def copied_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of the stretches of a block whose source has a smaller id.

    Stretches come ordered by key and id.  The index maps each window of the
    block to the first id that has it.  Windows are looked up one by one, also
    those across factor boundaries; windows in a row that are found make up a
    factor.  Of earlier batches only the windows of the last key are kept.
    """
    known, source, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, own = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        words = batch.column(4)
        first = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        at = whole_windows(first, WINDOW)
        window = window_hashes(words.flatten().to_numpy().view(np.uint32).astype(np.uint64), WINDOW)[at]
        stretch = np.searchsorted(first, at, "right") - 1
        if key[0] != last:
            known, source = known[:0], source[:0]
        every, ids = np.concatenate((known, window)), np.concatenate((source, own[stretch]))
        order = np.lexsort((ids, every))
        index, begin, number = np.unique(every[order], return_index=True, return_inverse=True)
        least = ids[order][begin]
        place = np.empty(len(every), np.int64)
        place[order] = number
        place = place[len(known) :]
        copied = np.zeros(int(first[-1]), bool)
        copied[at] = least[place] < own[stretch]
        open_ = np.unique(np.concatenate((np.searchsorted(index, known) if key[-1] == key[0] else place[:0], place[key[stretch] == key[-1]])))
        known, source, last = index[open_], least[open_], key[-1]
        start, end = runs(copied, first)
        owner = np.searchsorted(first, start, "right") - 1
        begin = batch.column(3).to_numpy()[owner] - first[owner]
        columns = [batch.column(1).take(pa.array(owner)), pa.array(start + begin), pa.array(end + begin + WINDOW - 1)]
        yield pa.record_batch(columns, ["row", "start", "stop"])


def _cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    found = split_words(texts)
    lengths = np.array([len(s) if s else 0 for s in starts.to_pylist()], np.int64)
    base = np.repeat(found.first[:-1], lengths)
    flat = [a.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + base for a in (starts, stops)]
    gone = covered(*flat, len(found.hash))
    total = np.concatenate(([0], np.cumsum(gone)))[found.first]
    rest = without_words(found, *runs(gone, found.first))
    return pa.StructArray.from_arrays([pa.array(np.diff(found.first)), pa.array(np.diff(total)), pa.array(rest, pa.string())], ["n_words", "n_removed", "rest"])


def remove_copied_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", result: str = "passages") -> DataFrame:
    """Cut every passage of ``WINDOW`` words or more that starts in a document with a smaller id.

    What is a copy is judged on the texts as they come.  ``text`` becomes the
    rest; ``result`` (replaced if it exists) tells ``n_words`` and ``n_removed``.
    Null and empty texts stay as they are.  A null id comes after all others, and
    rows with one id don't count as earlier than each other.
    """
    row, starts, stops = (unused_name(documents, name) for name in ("row", "starts", "stops"))
    named = documents.withColumn(row, F.xxhash64(F.col(doc_id), F.col(text)))
    bitmap = repeated_slots(documents.select(text), _keys)
    placed = named.select(row, F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST))), text)
    placed = placed.mapInArrow(_reference_stretches(bitmap), "key long, row long, id long, start long, words array<int>")
    blocks = placed.repartition("key").sortWithinPartitions("key", "id")
    factors = blocks.mapInArrow(copied_factors, "row long, start long, stop long").distinct()
    factors = factors.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "stop")).alias(starts))
    factors = factors.select(row, F.col(starts)["stop"].alias(stops), F.col(starts)["start"].alias(starts))
    cut = text_function(_cut, "struct<n_words:long,n_removed:long,rest:string>")
    found = named.join(factors, row, "left").withColumn(result, cut(text, starts, stops))
    found = found.withColumn(text, F.coalesce(F.col(result)["rest"], F.col(text)))
    return found.withColumn(result, F.col(result).dropFields("rest")).drop(row, starts, stops)


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in copied passages, and a digest of the rest."""
    found = remove_copied_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    counts = [F.col("passages")[name].alias(name) for name in ("n_words", "n_removed")]
    return found.select("doc_id", *counts, F.sha2(rest, 256).alias("kept_sha256"))
