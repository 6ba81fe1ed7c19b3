"""Boundary simplification and GeoJSON serialisation.

Simplification thins every ring with the Douglas-Peucker method (Douglas and
Peucker, 1973) at a tolerance in coordinate units.  Spark has no geometry
simplifier, so each polygon becomes one row and the rings are thinned with
NumPy inside ``mapInArrow``; the work spreads over all polygons of all
features, and the polygons are regrouped per feature afterwards.

Laws kept for every ring: the output is an in-order subsequence of the
input that keeps the first vertex and stays closed; each removed vertex lies
within the tolerance of the output segment that replaced it; a ring that
would drop below four positions is kept unchanged.  A polygon whose thinned
rings cross themselves or each other, or whose holes leave the shell, is
kept unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestat.sources.boundaries import POLYGON

DEFAULT_TOLERANCE = 0.05

_RINGS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_POLYGON_ROW = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("poly_idx", T.IntegerType()),
        T.StructField("rings", _RINGS_TYPE),
    ]
)


# --------------------------------------------------------------------------
# Pure NumPy helpers (also used directly by tests)
# --------------------------------------------------------------------------
def _segment_distance(pts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point to the segment a-b."""
    d = b - a
    len2 = float(d @ d)
    rel = pts - a
    if len2 == 0.0:
        return np.hypot(rel[:, 0], rel[:, 1])
    t = np.clip((rel @ d) / len2, 0.0, 1.0)
    proj = a + t[:, None] * d
    diff = pts - proj
    return np.hypot(diff[:, 0], diff[:, 1])


def simplify_ring(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Douglas-Peucker on a closed ring of shape (n, 2)."""
    n = len(ring)
    if n < 4:
        return ring
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    # A closed ring starts and ends on one vertex; split it at the vertex
    # farthest from that start so both halves have a proper base segment.
    inner = ring[1:-1] - ring[0]
    far = 1 + int(np.argmax(np.hypot(inner[:, 0], inner[:, 1])))
    keep[far] = True
    stack = [(0, far), (far, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        dist = _segment_distance(ring[i + 1 : j], ring[i], ring[j])
        k = int(np.argmax(dist))
        if dist[k] > tolerance:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    out = ring[keep]
    if len(out) < 4:
        return ring
    return out


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(ax, ay, bx, by, cx, cy):
    """c lies within the bounding box of a-b (used when collinear)."""
    return (
        (np.minimum(ax, bx) <= cx)
        & (cx <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= cy)
        & (cy <= np.maximum(ay, by))
    )


def rings_cross(rings: list[np.ndarray], pairs_at_once: int = 1 << 18) -> bool:
    """True when any two non-adjacent ring segments touch or cross.

    Segments are swept from left to right: each is compared with those that begin
    before it ends, which are few for an outline of short segments.
    """
    closed = [ring for ring in rings if len(ring) > 1]
    if not closed:
        return False
    size = np.array([len(ring) - 1 for ring in closed])
    segment = np.vstack([np.hstack([ring[:-1], ring[1:]]) for ring in closed])
    ring_id, size_of = np.repeat(np.arange(len(size)), size), np.repeat(size, size)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(size) - size, size)

    left, right = np.minimum(segment[:, 0], segment[:, 2]), np.maximum(segment[:, 0], segment[:, 2])
    low, high = np.minimum(segment[:, 1], segment[:, 3]), np.maximum(segment[:, 1], segment[:, 3])
    order = np.argsort(left, kind="stable")
    met = np.searchsorted(left[order], right[order], "right") - np.arange(len(order)) - 1
    total = np.cumsum(met)
    start = 0
    while start < len(order):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + pairs_at_once, "right")))
        first = np.repeat(np.arange(start, stop), met[start:stop])
        nth = np.arange(len(first)) - np.repeat(total[start:stop] - met[start:stop] - before, met[start:stop])
        i, j = order[first], order[first + 1 + nth]
        gap = np.abs(place[i] - place[j])
        adjacent = (ring_id[i] == ring_id[j]) & ((gap == 1) | (gap == size_of[i] - 1))
        near = ~adjacent & (low[i] <= high[j]) & (low[j] <= high[i])
        if _segments_meet(segment[i[near]], segment[j[near]]).any():
            return True
        start = stop
    return False


def _segments_meet(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each segment of ``one`` touches or crosses its counterpart."""
    a, b = one[:, :2].T, one[:, 2:].T
    c, d = other[:, :2].T, other[:, 2:].T
    sides = [_orient(*a, *b, *c), _orient(*a, *b, *d), _orient(*c, *d, *a), _orient(*c, *d, *b)]
    meet = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
    for side, base, point in zip(sides, ((a, b), (a, b), (c, d), (c, d)), (c, d, a, b), strict=True):
        meet |= (side == 0) & _on_segment(*base[0], *base[1], *point)
    return meet


def point_in_ring(pt: np.ndarray, ring: np.ndarray) -> bool:
    """Even-odd ray casting test."""
    x, y = pt
    xi, yi = ring[:-1, 0], ring[:-1, 1]
    xj, yj = ring[1:, 0], ring[1:, 1]
    straddle = (yi > y) != (yj > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        x_cross = (xj - xi) * (y - yi) / (yj - yi) + xi
    return bool(np.count_nonzero(straddle & (x < x_cross)) % 2 == 1)


def simplify_polygon(rings: list[np.ndarray], tolerance: float) -> list[np.ndarray]:
    """Thin every ring of one polygon; keep the polygon if thinning breaks it."""
    thinned = [simplify_ring(r, tolerance) for r in rings]
    if all(len(a) == len(b) for a, b in zip(thinned, rings)):
        return rings
    if rings_cross(thinned):
        return rings
    shell = thinned[0]
    for hole in thinned[1:]:
        if len(hole) and not point_in_ring(hole[0], shell):
            return rings
    return thinned


# --------------------------------------------------------------------------
# Spark jobs
# --------------------------------------------------------------------------
def _simplify_batches(tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("feature_id").to_pylist()
            idx = batch.column("poly_idx").to_pylist()
            polys = batch.column("rings").to_pylist()
            out = []
            for rings in polys:
                if rings is None:
                    out.append(None)
                    continue
                # A position may have an altitude after its two coordinates.
                arrays = [np.array([p[:2] for p in r], dtype=np.float64).reshape(-1, 2) for r in rings]
                simplified = simplify_polygon(arrays, tolerance)
                out.append([a.tolist() for a in simplified])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(idx, pa.int32()),
                    pa.array(out, pa.list_(pa.list_(pa.list_(pa.float64())))),
                ],
                names=["feature_id", "poly_idx", "rings"],
            )

    return run


def simplify_boundaries(scanned: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Simplified polygons of every feature with geometry, also of one without polygons.

    ``scanned`` has the columns of ``sources.boundaries.geojson_scan``.
    """
    polygons = scanned.filter(F.col("polygons").isNotNull()).select(
        "feature_id", F.posexplode("polygons").alias("poly_idx", "rings")
    )
    thinned = polygons.select(
        "feature_id", F.col("poly_idx").cast("int").alias("poly_idx"), "rings"
    ).mapInArrow(_simplify_batches(tolerance), _POLYGON_ROW)
    regrouped = thinned.groupBy("feature_id").agg(
        F.array_sort(F.collect_list(F.struct("poly_idx", "rings"))).alias("parts")
    )
    simplified = regrouped.select(
        "feature_id", F.transform("parts", lambda p: p.getField("rings")).alias("polygons")
    )
    return simplified.union(scanned.filter(F.size("polygons") == 0).select("feature_id", "polygons"))


def feature_json(iso3_code, geometry_type, polygons):
    """GeoJSON Feature text with only the code as property."""
    props = F.to_json(F.struct(iso3_code.alias("iso3_code")), {"ignoreNullFields": "false"})
    as_polygon = F.to_json(
        F.struct(F.lit(POLYGON).alias("type"), F.element_at(polygons, 1).alias("coordinates"))
    )
    as_multi = F.to_json(F.struct(geometry_type.alias("type"), polygons.alias("coordinates")))
    geom = (
        F.when(polygons.isNull(), F.lit("null"))
        .when(geometry_type == F.lit(POLYGON), as_polygon)
        .otherwise(as_multi)
    )
    return F.concat(
        F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'), geom, F.lit("}")
    )


def geojson_export(scanned: DataFrame) -> DataFrame:
    """One GeoJSON Feature per row of ``geojson_scan``."""
    return scanned.select(
        "feature_id",
        feature_json(F.col("iso3_code"), F.col("geometry_type"), F.col("polygons")).alias(
            "feature_json"
        ),
    )


def write_feature_lines(features_json: DataFrame, path: str) -> None:
    """Write features one per line (line-delimited GeoJSON)."""
    features_json.select(F.col("feature_json").alias("value")).write.mode("errorifexists").text(
        path
    )
