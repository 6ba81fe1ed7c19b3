"""Reading GeoJSON FeatureCollection files."""

from __future__ import annotations

import json

import pytest

from placestat.sources.boundaries import boundary_rows, read_feature_collection

RING = [[0, 0], [4.25, 0], [4.25, -3.125], [0, 0]]
FEATURES = [
    {"type": "Feature", "id": 7, "properties": {"ISO_A3": "AAA", "continent": "Océanie"}, "geometry": {"type": "Polygon", "coordinates": [RING]}},
    {"geometry": {"coordinates": [[RING], [RING, RING]], "type": "MultiPolygon"}, "properties": {"iso_a3": "BBB", "CONTINENT": None, "continent": "x", "n": 5}, "id": 8},
    {"type": "Feature", "properties": None, "geometry": None},
]


@pytest.mark.parametrize("indent", [None, 2])
def test_layout_and_further_members_do_not_matter(spark, workdir, indent):
    document = {"crs": {"type": "name", "properties": {"name": "x"}}, "features": FEATURES, "type": "FeatureCollection"}
    with open(f"{workdir}/map.geojson", "w", encoding="utf-8") as file:
        json.dump(document, file, indent=indent, ensure_ascii=False)
    rows = {r.feature_id: tuple(r)[1:] for r in boundary_rows(read_feature_collection(spark, workdir)).collect()}
    assert rows == {
        7: ("AAA", "Océanie", "Polygon", [[RING]]),
        8: ("BBB", None, "MultiPolygon", [[RING], [RING, RING]]),
        None: (None, None, None, None),
    }


def test_a_damaged_file_fails(spark, workdir):
    # Deliberately cut off in the middle.
    with open(f"{workdir}/map.geojson", "w", encoding="utf-8") as file:
        file.write(json.dumps({"features": FEATURES})[:200])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_feature_collection(spark, workdir).collect()
