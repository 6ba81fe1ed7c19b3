"""Short codes for embedding vectors, from codebooks fitted part by part.

A vector's components become whole numbers and the vector is cut into equal
parts.  Every part position has a codebook, and a code names the nearest entry
for each part.  Codebooks are fitted by rounds of assigning all parts to entries
and moving the entries to the mean of their parts.

Parts lie in metric trees.  A tree is built from the middle out: points are dealt
to anchors, the anchors' balls are joined pairwise up to a single one, and a ball
that still has many points is divided in the same way.  Balls keep the sum and the
number of their points.  An assignment goes down the tree with a list of entries
that may be nearest to a point of the ball; when one is left, the ball is its own,
and its sum and number are added without a look at its points.

Trees are built once, for blocks of rows of bounded size, and stored; every round
reads them and sends no more than its sums to the Spark driver.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestat.llm.tables import stored, table, unused_name

#: Parts of a vector, entries of a codebook (256 at most) and rounds of fitting.
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps of a component between two whole numbers.
SCALE = 256
#: Rows whose parts share a tree.
BLOCK_ROWS = 4096
#: A ball of fewer points isn't divided.
LEAF_POINTS = 48
#: Whole numbers stay below this, so that squared distances fit 64 bits.
LIMIT = 1 << 28


# -- trees -----------------------------------------------------------------
@dataclass
class Tree:
    """Balls over points; ball ``i`` has the points ``start[i]:stop[i]``, ball 0 all."""

    order: np.ndarray  # row of each point
    points: np.ndarray  # int64, in the tree's order
    start: np.ndarray
    stop: np.ndarray
    children: np.ndarray  # two balls, or -1
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray  # sum of the points

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()


def unpacked(data: bytes) -> Tree:
    with np.load(io.BytesIO(data)) as arrays:
        return Tree(**arrays)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Deal points to at most ``count`` anchors, each point to the nearest.

    The next anchor is the point furthest from its own.  It can only win points
    that are further from their anchor than half the way to the new one.
    """
    chosen, owner = points[:1], np.zeros(len(points), np.int64)
    distance = lengths(points - points[0])
    while len(chosen) < count and distance[far := int(distance.argmax())] > 0:
        gap = lengths(chosen - points[far])
        open_ = np.flatnonzero(distance > gap[owner] / 2)
        own = lengths(points[open_] - points[far])
        won = own < distance[open_]
        distance[open_[won]], owner[open_[won]] = own[won], len(chosen)
        chosen = np.concatenate((chosen, points[far : far + 1]))
    by_owner = np.argsort(owner, kind="stable")
    return np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1)


def joined(points: np.ndarray, groups: list[np.ndarray]) -> list:
    """Join the two balls that make the smallest one, until a single one is left.

    A ball is a pair of balls or an array of point numbers.
    """
    balls: list = [divided(points, group) for group in groups]
    centre = np.array([points[group].mean(0) for group in groups])
    radius = np.array([lengths(points[group] - c).max() for group, c in zip(groups, centre, strict=True)])
    size = np.array([len(group) for group in groups], float)
    across = lengths(centre[:, None] - centre) + radius[:, None] + radius
    np.fill_diagonal(across, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(across.argmin()), len(groups))
        balls[a] = [balls[a], balls[b]]
        radius[a] = max(across[a, b] / 2, radius[a], radius[b])
        centre[a] = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        across[b], across[:, b] = np.inf, np.inf
        left = np.isfinite(across[a])
        across[a, left] = across[left, a] = lengths(centre[left] - centre[a]) + radius[left] + radius[a]
        last = balls[a]
    return last


def divided(points: np.ndarray, group: np.ndarray):
    """A ball over some of the points, itself built from the middle out."""
    if len(group) < LEAF_POINTS:
        return group
    parts = anchors(points[group], int(len(group) ** 0.5))
    return joined(points, [group[part] for part in parts]) if len(parts) > 1 else group


def build_tree(points: np.ndarray) -> Tree:
    """The metric tree of one or more points, given as whole numbers."""
    rows, start, stop, children, filled = [], [], [], [], 0
    waiting: list = [(divided(points.astype(float), np.arange(len(points))), None)]
    while waiting:
        ball, parent = waiting.pop()
        number = len(start)
        start.append(filled)
        children.append([])
        if parent is not None:
            children[parent].append(number)
        if isinstance(ball, list):
            waiting += [(ball[1], number), (ball[0], number)]
        else:
            rows.append(ball)
            filled += len(ball)
        stop.append(filled)
    for number in reversed(range(len(start))):
        if children[number]:
            stop[number] = stop[children[number][1]]
        else:
            children[number] = [-1, -1]
    rows = np.concatenate(rows)
    points = points[rows]
    first, last = np.array(start), np.array(stop)
    sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)))
    total = sums[last] - sums[first]
    centre = total / (last - first)[:, None]
    radius = np.array([lengths(points[a:b] - c).max() for a, b, c in zip(first, last, centre, strict=True)])
    return Tree(rows, points, first, last, np.array(children), centre, radius, total)


def nearest(points: np.ndarray, codebook: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The nearest allowed entry of each point; of equally near ones the first."""
    distance = np.full(allowed.shape, np.iinfo(np.int64).max)
    point, entry = np.nonzero(allowed)
    distance[point, entry] = ((points[point] - codebook[entry]) ** 2).sum(-1)
    return distance.argmin(1)


def assign(tree: Tree, codebook: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Deal all points of a tree to the entries of a codebook.

    Yields balls with the entry that owns them whole, and points (the third value)
    of divided leaves with theirs.
    """
    _, first = np.unique(codebook, axis=0, return_index=True)
    listed = np.zeros((1, len(codebook)), bool)
    listed[:, first] = True  # an entry that repeats an earlier one owns nothing
    between = lengths((codebook[:, None] - codebook).astype(float))
    balls = np.zeros(1, np.int64)
    while len(balls):
        squared = ((tree.centre[balls][:, None] - codebook) ** 2).sum(-1)
        best = np.where(listed, squared, np.inf).argmin(1)
        behind = squared - squared[np.arange(len(balls)), best][:, None]
        # An entry is out when the whole ball lies on the best one's side of the
        # plane between the two; the margin covers rounding.
        listed = listed & (behind <= 2 * tree.radius[balls][:, None] * between[best] + 1e-9 * (1 + squared))
        whole = listed.sum(1) == 1
        yield balls[whole], best[whole], None
        leaf = ~whole & (tree.children[balls, 0] < 0)
        if leaf.any():
            size = (tree.stop - tree.start)[balls[leaf]]
            begin = np.repeat(tree.start[balls[leaf]] - (np.cumsum(size) - size), size)
            points = np.arange(len(begin)) + begin
            yield balls[:0], nearest(tree.points[points], codebook, np.repeat(listed[leaf], size, 0)), points
        inner = ~whole & ~leaf
        balls, listed = tree.children[balls[inner]].ravel(), np.repeat(listed[inner], 2, 0)


def totals(tree: Tree, codebook: np.ndarray) -> np.ndarray:
    """Per entry: the sum of its points and, last, their number."""
    out = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
    for balls, entry, points in assign(tree, codebook):
        if points is None:
            np.add.at(out, entry, np.column_stack((tree.total[balls], (tree.stop - tree.start)[balls])))
        else:
            np.add.at(out, entry, np.column_stack((tree.points[points], np.ones(len(points), np.int64))))
    return out


def codes(tree: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: its entry, and the squared distance to it."""
    found = np.zeros(len(tree.order), np.int64)
    for balls, entry, points in assign(tree, codebook):
        if points is None:
            for a, b, e in zip(tree.start[balls], tree.stop[balls], entry, strict=True):
                found[a:b] = e
        else:
            found[points] = entry
    error = ((tree.points - codebook[found]) ** 2).sum(-1)
    back = np.argsort(tree.order)
    return found[back], error[back]


# -- Spark -----------------------------------------------------------------
def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    out = np.floor(vectors.astype(float) * SCALE)
    if (np.abs(out) >= LIMIT).any():
        raise ValueError(f"vector components must lie between -{LIMIT // SCALE} and {LIMIT // SCALE}")
    return out.astype(np.int64)


def vector_trees(vectors: DataFrame, vector: str, size: int, parts: int) -> DataFrame:
    """Stored blocks of rows: their other columns as ``rows``, and one tree a part."""
    others = [c for c in vectors.columns if c != vector]
    schema = T.StructType([T.StructField("rows", T.ArrayType(vectors.select(*others).schema)), T.StructField("trees", T.ArrayType(T.BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                points = whole_numbers(block.column(0).flatten().to_numpy().reshape(-1, parts, size // parts))
                trees = [build_tree(points[:, part]).packed() for part in range(parts)]
                rows = pa.StructArray.from_arrays([block.column(i + 1) for i in range(len(others))], others)
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(block)], rows), pa.array([trees])], ["rows", "trees"])

    return stored(vectors.select(vector, *others).mapInArrow(run, schema), "vector-trees")


def fit_codebooks(trees: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move the entries to the mean of their parts, rounded down, in each round.

    An entry without parts stays where it is.
    """
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            out = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                for block in batch.column(0):
                    for part, tree in enumerate(block.as_py()):
                        out[part] += totals(unpacked(tree), codebooks[part])
            yield pa.record_batch([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["place", "total"])

        found = trees.select("trees").mapInArrow(sums, "place long, total long")
        out = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for place, total in found.groupBy("place").agg(F.sum("total")).collect():
            out.flat[place] = total
        count = out[..., -1:]
        codebooks = np.where(count > 0, out[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def first_entries(vectors: DataFrame, vec_id: str, vector: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; a missing id comes last."""
    first = vectors.orderBy(F.col(vec_id).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    return whole_numbers(np.array([row[0] for row in first])).reshape(len(first), parts, -1).transpose(1, 0, 2)


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors, and put a code in the place of each vector.

    Returns the other columns with ``code`` (two hex digits a part) and ``error``,
    the squared distance between the vector and what the code stands for, and the
    codebooks by part, entry and component.  Both columns replace any of that name.

    Rows drop out whose vector is null or has a component that is null or not
    finite.  All others need as many components as the one with the smallest id;
    a vector of another length keeps its row, with null in both columns.  Fewer
    rows than entries make smaller codebooks, and an empty table stays empty.
    """
    vectors = vectors.drop("code", "error").filter(usable(F.col(vector)))
    first = vectors.orderBy(F.col(vec_id).asc_nulls_last(), vector).select(F.size(vector)).first()
    size = first[0] if first else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    fitting = vectors.filter(F.size(vector) == size)
    books = first_entries(fitting, vec_id, vector, parts, entries) if first else np.zeros((parts, 0, 1), np.int64)
    trees = vector_trees(fitting, vector, size, parts)
    books = fit_codebooks(trees, books, rounds) if first else books

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column(0), batch.column(1), strict=True):
                found, errors = zip(*(codes(unpacked(tree), books[part]) for part, tree in enumerate(block.as_py())), strict=True)
                text = np.stack(found, 1).astype(np.uint8).tobytes().hex()
                each = [text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)]
                yield pa.record_batch([*rows.values.flatten(), pa.array(each), pa.array(sum(errors))], [*others, "code", "error"])

    others = [c for c in vectors.columns if c != vector]
    schema = T.StructType([*vectors.select(*others).schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = trees.mapInArrow(encode, schema)
    odd = vectors.filter(F.size(vector) != size).drop(vector)
    nothing = {"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}
    return coded.unionByName(odd.withColumns(nothing)), books


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its code and error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, books = compress(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "vector-codes")
    name = unused_name(coded, "label_")
    by_label = coded.groupBy(F.col("label").alias(name)).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = coded.join(by_label, F.col("label").eqNullSafe(F.col(name)), "left")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
