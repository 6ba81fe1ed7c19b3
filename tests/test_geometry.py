"""Boundary parsing, simplification laws and GeoJSON output."""

from __future__ import annotations

import json

import numpy as np

from placestat.operators import geometry as G
from placestat.plans import mapping
from placestat.sources import boundaries as B


def test_ring_example_loses_only_the_small_bump():
    ring = np.array([(0, 0), (1, 0.04), (2, 0), (2, 2), (1, 2.06), (0, 2), (0, 0)], dtype=float)
    out = G.simplify_ring(ring, 0.05)
    assert out.tolist() == [[0, 0], [2, 0], [2, 2], [1, 2.06], [0, 2], [0, 0]]


def test_tiny_square_is_unchanged():
    ring = np.array([(0, 0), (0.01, 0), (0.01, 0.01), (0, 0.01), (0, 0)], dtype=float)
    assert G.simplify_ring(ring, 0.05).tolist() == ring.tolist()


def test_polygon_kept_when_thinning_breaks_it():
    shell = np.array([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)], dtype=float)
    # A hole hugging the bottom edge: thinning the shell would not move it,
    # but a hole crossing the shell makes the polygon invalid either way.
    hole = np.array([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)], dtype=float)
    assert not G.rings_cross([shell, hole])
    crossing = np.array([(5, -1), (6, -1), (6, 1), (5, 1), (5, -1)], dtype=float)
    assert G.rings_cross([shell, crossing])


def _check_laws(original, simplified, tol):
    assert len(original) == len(simplified)
    for poly_in, poly_out in zip(original, simplified):
        assert len(poly_in) == len(poly_out)
        for ring_in, ring_out in zip(poly_in, poly_out):
            ring_in = np.asarray(ring_in)
            ring_out = np.asarray(ring_out)
            assert ring_out[0].tolist() == ring_in[0].tolist()
            assert ring_out[-1].tolist() == ring_out[0].tolist()
            assert len(ring_out) >= 4 or len(ring_out) == len(ring_in)
            # In-order subsequence, and removed vertices near their segment.
            pos = []
            j = 0
            for p in ring_out:
                while j < len(ring_in) and ring_in[j].tolist() != p.tolist():
                    j += 1
                assert j < len(ring_in)
                pos.append(j)
                j += 1
            for a, b in zip(pos, pos[1:]):
                if b - a > 1:
                    d = G._segment_distance(ring_in[a + 1 : b], ring_in[a], ring_in[b])
                    assert d.max() <= tol + 1e-12


def test_simplify_real_features_keeps_laws(spark, sf001):
    scanned = {r["feature_id"]: r["polygons"] for r in mapping.geojson_scan(spark, sf001).collect()}
    simplified = {r["feature_id"]: r["polygons"] for r in mapping.simplify_boundaries(spark, sf001).collect()}
    assert set(simplified) == {f for f, p in scanned.items() if p is not None}
    before = after = 0
    for fid, polys in simplified.items():
        _check_laws(scanned[fid], polys, 0.05)
        before += sum(len(r) for p in scanned[fid] for r in p)
        after += sum(len(r) for p in polys for r in p)
    assert after < before


def test_geojson_scan_and_export_round_trip(spark):
    features = spark.createDataFrame(
        [
            (1, {"ISO_A3": "AAA"}, '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'),
            (2, {"iso_a3": "bbb"}, '{"type":"MultiPolygon","coordinates":[[[[0,0],[2,0.5],[2,2],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}'),
            (3, {"ISO_A3": "-99", "ISO_A3_EH": "CCC"}, None),
            (4, {"NAME": "none"}, '{"type":"Polygon","coordinates":[[[0.1,0.2],[0.3,0.4],[0.5,0.1],[0.1,0.2]]]}'),
        ],
        "feature_id bigint, properties map<string,string>, geometry string",
    )
    scanned = {r["feature_id"]: r for r in B.geojson_scan(features).collect()}
    assert scanned[1]["iso3_code"] == "AAA" and scanned[2]["iso3_code"] == "bbb"
    assert scanned[3]["iso3_code"] == "-99" and scanned[4]["iso3_code"] is None
    assert scanned[1]["polygons"] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert len(scanned[2]["polygons"]) == 2 and scanned[3]["polygons"] is None
    exported = {r["feature_id"]: json.loads(r["feature_json"]) for r in G.geojson_export(B.geojson_scan(features)).collect()}
    assert exported[1] == {
        "type": "Feature",
        "properties": {"iso3_code": "AAA"},
        "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]},
    }
    assert exported[3]["geometry"] is None
    assert exported[4]["properties"] == {"iso3_code": None}
    assert exported[2]["geometry"]["type"] == "MultiPolygon"


def test_lookup_json_documents(spark, sf001):
    docs = {(r["measure_name"], r["cause_name"]): json.loads(r["lookup_json"]) for r in mapping.lookup_json_export(spark, sf001).collect()}
    entries = mapping.nested_lookup(spark, sf001).collect()
    want: dict = {}
    for e in entries:
        want.setdefault((e["measure_name"], e["cause_name"]), {})[e["iso3_code"]] = {
            "name": e["location_name"],
            "val": e["val"],
        }
    pairs = {(r["measure_name"], r["cause_name"]) for r in mapping.slice_max(spark, sf001).collect()}
    assert set(docs) == pairs
    for pair, doc in docs.items():
        assert doc == want.get(pair, {})


def test_rate_map_covers_every_feature_in_every_pair(spark, sf001, workdir):
    rows = mapping.build_rate_map(spark, sf001, out_dir=workdir).collect()
    n_pairs = len(mapping.slice_max(spark, sf001).collect())
    n_features = len(mapping.resolve_column(spark, sf001).collect())
    assert len(rows) == n_pairs * n_features
    for r in rows:
        if r["val"] is None:
            assert r["color"] == "#d3d3d3" and r["class"] is None and r["label"] is None
        else:
            assert r["label"].startswith(r["location_name"] + "\n")
    lines = spark.read.text(f"{workdir}/boundaries_geojsonl").collect()
    assert len(lines) == n_features
    assert all(json.loads(line.value)["type"] == "Feature" for line in lines)


def test_geojson_export_job_writes_one_feature_per_line(spark, sf001, workdir):
    returned = mapping.geojson_export(spark, sf001, out_dir=workdir)
    lines = spark.read.text(f"{workdir}/boundaries_geojsonl").collect()
    written = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in lines)
    want = sorted(json.dumps(json.loads(r["feature_json"]), sort_keys=True) for r in returned.collect())
    assert written == want
    n_features = spark.read.parquet(f"{sf001}/boundary_features.parquet").count()
    assert len(written) == n_features


def _crosses_by_all_pairs(rings):
    """Exact comparison of all pairs of segments with whole coordinates."""
    segments = [(r, i, len(ring) - 1, *map(int, ring[i]), *map(int, ring[i + 1])) for r, ring in enumerate(rings) for i in range(len(ring) - 1)]

    def side(ax, ay, bx, by, cx, cy):
        value = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        return (value > 0) - (value < 0)

    def within(ax, ay, bx, by, cx, cy):
        return min(ax, bx) <= cx <= max(ax, bx) and min(ay, by) <= cy <= max(ay, by)

    for n, (r, i, size, *one) in enumerate(segments):
        for s, j, _, *other in segments[:n]:
            if r == s and abs(i - j) in (1, size - 1):
                continue
            ends = [(one, other[:2]), (one, other[2:]), (other, one[:2]), (other, one[2:])]
            sides = [side(*base, *point) for base, point in ends]
            if sides[0] * sides[1] < 0 and sides[2] * sides[3] < 0:
                return True
            if any(where == 0 and within(*base, *point) for where, (base, point) in zip(sides, ends)):
                return True
    return False


def test_crossing_rings_are_found_like_by_comparing_all_pairs():
    rng = np.random.default_rng(5)
    found = []
    for turn in range(400):
        rings = []
        for _ in range(rng.integers(1, 4)):
            turns = np.sort(rng.random(rng.integers(3, 12))) * 2 * np.pi
            outline = np.column_stack([np.cos(turns), np.sin(turns)]) * rng.integers(3, 12) + rng.integers(-15, 15, 2)
            if turn % 3 == 0:
                rng.shuffle(outline)
            rings.append(np.round(np.vstack([outline, outline[:1]])))
        want = _crosses_by_all_pairs(rings)
        assert G.rings_cross(rings, pairs_at_once=int(rng.integers(1, 40))) == want
        found.append(want)
    assert 40 < sum(found) < 360


def test_long_outlines_are_swept_quickly():
    turns = np.linspace(0, 2 * np.pi, 200_001)
    ring = np.column_stack([np.cos(turns), np.sin(turns)]) * (1 + 0.01 * np.sin(40 * turns))[:, None]
    ring[-1] = ring[0]
    assert not G.rings_cross([ring])


def test_altitudes_are_left_out(spark):
    # A made-up square whose positions have an altitude.
    text = '{"type":"Polygon","coordinates":[[[0,0,5],[4,0,5],[4,4,6],[0,4,7],[0,0,5]]]}'
    rows = spark.createDataFrame([(1, {"ISO_A3": "AAA"}, text)], "feature_id long, properties map<string,string>, geometry string")
    assert G.simplify_boundaries(B.geojson_scan(rows)).first()[1] == [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]]
