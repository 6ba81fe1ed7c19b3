"""Which values occur more than once, told by a bitmap of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The bitmap has two to this power of slots, whatever the size of the data.
SLOT_BITS = 28
BLOCK = 1 << 16


def slots_of(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def repeated_slots(texts: DataFrame, values_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Bitmap of the slots that several values fall in.

    ``values_of`` gives the 64-bit values of an array of texts.  A value that
    occurs once may share its slot, one that occurs twice is never missed.
    """
    blocks = (1 << SLOT_BITS) // BLOCK

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.sort(slots_of(values_of(batch.column(0))))
            ends = np.searchsorted(slots, np.arange(1, blocks + 1) * BLOCK)
            places = (slots & (BLOCK - 1)).astype(np.uint16)
            parts = [part.tobytes() for part in np.split(places, ends[:-1])]
            yield pa.record_batch([pa.array(range(blocks), pa.int32()), pa.array(parts, pa.binary())], ["block", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts = np.bincount(np.frombuffer(places, np.uint16), minlength=BLOCK)
                once[block] = np.minimum(once.get(block, 0) + counts, 2).astype(np.uint8)
        bits = [np.packbits(counts == 2, bitorder="little").tobytes() for counts in once.values()]
        yield pa.record_batch([pa.array(list(once), pa.int32()), pa.array(bits, pa.binary())], ["block", "places"])

    schema = "block int, places binary"
    rows = texts.mapInArrow(spread, schema).repartition("block").mapInArrow(gather, schema)
    bitmap = np.zeros((blocks, BLOCK // 8), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.places, np.uint8)
    return bitmap.ravel()


def in_slots(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may occur more than once."""
    slot = slots_of(values)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
