"""Placing documents on a ring of shards, with no shard over its bound.

Every shard owns ``POINTS`` points of a hash ring, and a document goes to the
owner of the next point clockwise of its own hash.  A shard takes no more than
its bound; what comes after that continues clockwise to the next shard with
room.  With bounds that add up to the number of documents, all shards end up
full: their counts differ by one at most, and a document only leaves its first
choice where that is needed.

The ring is cut into arcs.  Only the number of documents on each arc reaches
the Spark driver, which is a fixed number of counts; they tell how many of an
arc's documents go to which shard.  Within an arc, documents are numbered by
position.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.llm.tables import table, unused_name

#: Points of each shard on the ring.
POINTS = 64
#: The ring has two to this power of arcs; each belongs to one shard.
ARC_BITS = 14


def ring(shards: int, points: int = POINTS, arcs: int = 1 << ARC_BITS) -> list[int]:
    """The shard that owns each arc: that of the next point clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:8], "big") % arcs, shard)
    places = sorted(at)
    return [at[places[bisect_left(places, arc) % len(places)]] for arc in range(arcs)]


def bounded_loads(counts: Sequence[int], owners: Sequence[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the documents of all arcs to shards that each take their bound.

    Returns ``(arc, start, stop, shard, slot)``: an arc's documents from number
    ``start`` to before ``stop`` go to ``shard`` and take its places from
    ``slot`` on.  First every shard takes what it owns, in ring order; what is
    left continues clockwise.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    out, left = [], []

    def take(arc: int, start: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            out.append((arc, start, start + taken, shard, used[shard]))
            used[shard] += taken
        return taken

    for arc, (count, owner) in enumerate(zip(counts, owners, strict=True)):
        taken = take(arc, 0, count, owner)
        if taken < count:
            left.append((arc, taken, count - taken))
    for arc, start, count in left:
        at = arc
        while count:
            at = (at + 1) % len(owners)
            taken = take(arc, start, count, owners[at])
            start, count = start + taken, count - taken
    return out


def place(rows: DataFrame, shards: int, keys: Sequence[str]) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` within it, gapless from 0.

    Both columns replace any of the same name.  A row's place on the ring is a
    hash of its key columns, nulls included, so rows should be told apart by
    them.  Counts per shard differ by one at most; an empty table stays empty.
    """
    arc, number = unused_name(rows, "arc"), unused_name(rows, "number")
    place_on_ring = F.xxhash64(*keys)
    rows = rows.drop("shard", "slot").withColumn(arc, F.shiftrightunsigned(place_on_ring, 64 - ARC_BITS).cast("int"))
    counts = [0] * (1 << ARC_BITS)
    for row in rows.groupBy(arc).count().collect():
        counts[row[0]] = row[1]
    deals = bounded_loads(counts, ring(shards), shards)
    schema = "_arc int, _start long, _stop long, shard int, _slot long"
    dealt = rows.sparkSession.createDataFrame(deals, schema)
    rows = rows.withColumn(number, F.row_number().over(Window.partitionBy(arc).orderBy(place_on_ring, *keys)) - 1)
    here = (F.col(arc) == F.col("_arc")) & (F.col(number) >= F.col("_start")) & (F.col(number) < F.col("_stop"))
    # There are hardly more deals than arcs, whatever the number of rows.
    placed = rows.join(F.broadcast(dealt), here)
    placed = placed.withColumn("slot", F.col("_slot") + F.col(number) - F.col("_start"))
    return placed.drop(arc, number, "_arc", "_start", "_stop", "_slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Per document: its size, checksum, shard and slot; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = place(rows, shards, ["doc_id", "text_crc32"])
    law = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return placed.select("doc_id", "size", "text_crc32", *law)
