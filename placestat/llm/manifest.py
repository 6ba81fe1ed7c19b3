"""A Merkle manifest of a table: one digest that vouches for every row.

Every row is a leaf.  The leaves of a group, in order, are digested ``FANOUT`` at a
time until one digest is left, the group's subroot; subroots are digested in the
same way into the root.  With its siblings on the way up, a single row can be
checked against the root without any other row.

A level is a pivot by slot: conditional aggregates spread the children of a parent
into one column for each slot.  All columns together give the parent's digest;
without a child's own column they are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.llm.tables import stored, table

#: Children of a parent.
FANOUT = 16
SLOTS = [f"slot{s}" for s in range(FANOUT)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of some columns; a null differs from any text, and so do other cuts."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, order: str) -> DataFrame:
    """Number the nodes of each tree from 0 (``at``) and count them (``n``).

    Nodes are sorted over all tasks, so a large tree takes many of them; a node's
    number is its place in its part of the table, after what other parts hold of
    the same tree.
    """
    placed = nodes.orderBy("tree", order, "hash").withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "manifest-nodes").withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("here").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def levels(nodes: DataFrame) -> list[DataFrame]:
    """The parents of all nodes that aren't alone in their tree, theirs, and so on."""
    most, found = nodes.agg(F.max("n")).first()[0] or 0, []
    while most > 1:
        children = [F.expr(f"max(if(at % {FANOUT} = {s}, hash, null)) as {name}") for s, name in enumerate(SLOTS)]
        parents = nodes.filter("n > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"))
        parents = parents.agg(*children, F.ceil(F.first("n") / FANOUT).alias("n"))
        nodes = stored(parents.withColumn("hash", F.sha2(F.concat_ws("", *SLOTS), 256)), "manifest-level")
        found.append(nodes)
        most = -(-most // FANOUT)
    return found


def subroots(nodes: DataFrame, above: list[DataFrame]) -> DataFrame:
    """The last digest of each tree."""
    found = nodes.filter("n = 1").select("tree", "hash")
    for level in above:
        found = found.union(level.filter("n = 1").select("tree", "hash"))
    return found


def with_siblings(nodes: DataFrame, above: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Add ``siblings``, and the other columns that ``ends`` has for each tree.

    ``siblings`` has two texts for every level: the digests left and right of the
    way up.  What ``ends`` has as siblings of a subroot comes after them.
    """
    more = [c for c in ends.columns if c not in ("tree", "siblings")]
    known = None
    for level in [*reversed(above), nodes]:
        own = [c for c in level.columns if c not in SLOTS]
        found = level.filter("n = 1").join(ends, "tree").select(*level.columns, "siblings", *more)
        if known is not None:
            parent = known.select("tree", F.col("at").alias("parent"), *SLOTS, F.col("siblings").alias("rest"), *more)
            child = level.filter("n > 1").select("tree", F.floor(F.col("at") / FANOUT).alias("parent"), (F.col("at") % FANOUT).alias("slot"), F.struct(*level.columns).alias("child"))
            left, right = (F.expr(f"concat_ws('', {', '.join(f'if(slot {side} {s}, {name}, null)' for s, name in enumerate(SLOTS))})") for side in "><")
            child = child.join(parent, ["tree", "parent"])
            found = found.union(child.select("child.*", F.concat(F.array(left, right), "rest").alias("siblings"), *more))
        known = found
    return known.select(*own, "siblings", *more)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    steps = F.slice(F.sequence(F.lit(0), F.size(siblings)), 1, (F.size(siblings) / 2).cast("int"))
    return F.aggregate(steps, leaf, lambda h, i: F.sha2(F.concat(F.get(siblings, 2 * i), h, F.get(siblings, 2 * i + 1)), 256))


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> tuple[DataFrame, str | None]:
    """Add ``subroot`` and ``siblings`` to all rows, and return the root beside them.

    ``leaf`` names the column of digests.  Groups come in order of their text, the
    missing one first, and so do the rows of a group by ``order``; equal ones are
    ordered by their digests.  Both new columns replace any of that name.  An empty
    table has no root.
    """
    rows = rows.drop("subroot", "siblings")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    others = F.struct(*(c for c in rows.columns if c != leaf)).alias("row")
    leaves = stored(rows.select(name.alias("tree"), F.col(leaf).alias("hash"), others), "manifest-leaves")
    leaves = numbered(leaves, f"row.`{order}`")
    above = levels(leaves)

    tops = numbered(subroots(leaves, above).select(F.lit("").alias("tree"), "hash", F.col("tree").alias("of")), "of")
    over = levels(tops)
    root = subroots(tops, over).first()
    end = tops.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast("array<string>").alias("siblings"))
    ends = with_siblings(tops, over, end).select(F.col("of").alias("tree"), "siblings", F.col("hash").alias("subroot"))
    found = with_siblings(leaves, above, stored(ends, "manifest-subroots"))
    return found.select("row.*", F.col("hash").alias(leaf), "subroot", "siblings"), root and root.hash


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its leaf, the digests above it, and whether a changed text is found out.

    The change lower-cases the text of every fifth document, chosen by checksum;
    ``folded_root`` is what the text then leads to, and ``verified`` compares it
    with the root.
    """
    documents = table(spark, data_dir, "documents")
    others = ["doc_id", "source", "lang", "n_chars"]
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    changed = F.when(chosen, leaf_digest(*others, F.translate("text", UPPER, LOWER)))
    leaves = documents.select("doc_id", "source", leaf_digest(*others, "text").alias("leaf"), changed.alias("changed"))
    found, root = manifest(leaves, "leaf", "source", "doc_id")
    folded = fold(F.coalesce("changed", "leaf"), F.col("siblings"))
    found = found.withColumns({"root": F.lit(root).cast("string"), "folded_root": folded})
    proof = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
