"""Jobs that keep numbers, regions and run figures in stored tables."""

from __future__ import annotations

import shutil

import pytest

from placestat.plans import clustering, load, reports, resolution
from placestat.sources.tables import EXPORT_SCHEMA, read_table
from placestat.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    ("shared", "new", "old", "want"),
    [
        ([(0, 3, 5), (0, 1, 4), (1, 3, 4), (1, 1, 2)], [0, 1], [1, 3], {0: 3, 1: 1}),
        ([(1, 0, 5), (0, 0, 5), (0, 2, 1)], [0, 1], [0, 2], {0: 0, 1: 1}),  # a tie; 1 is free, 2 isn't
        ([], [0, 1, 2], [0, 2], {0: 1, 1: 3, 2: 4}),
        ([(2, 7, 1)], [0, 1, 2], [7], {2: 7, 0: 0, 1: 1}),
        ([], [], [1], {}),
    ],
)
def test_clusters_take_the_numbers_they_share_most_with(shared, new, old, want):
    assert clustering.matched_numbers(shared, new, old) == want


def test_a_second_clustering_moves_no_place(spark, sf001, workdir):
    first = {r.location_id: r for r in clustering.refresh_clusters_keep_numbers(spark, sf001, workdir).collect()}
    before = {r.location_id: r.cluster_id for r in read_table(spark, sf001, "stored_clusters").collect()}
    plain = {r.location_id: r.cluster_id for r in clustering.cluster_locations(spark, sf001).collect()}
    assert set(first) == set(plain)
    for place, row in first.items():
        assert row.previous_cluster_id == before.get(place)
        assert row.moved == (place in before and before[place] != row.cluster_id)
    assert len({(plain[p], r.cluster_id) for p, r in first.items()}) == len(set(plain.values()))
    again = clustering.refresh_clusters_keep_numbers(spark, sf001, workdir).collect()
    assert {r.location_id: r.cluster_id for r in again} == {p: r.cluster_id for p, r in first.items()}
    assert not any(r.moved for r in again)


def test_stored_numbers_survive_a_failed_clustering(spark, sf001, workdir):
    for name in ("stored_clusters", "location_registry"):
        shutil.copy(f"{sf001}/{name}.parquet", workdir)
    spark.createDataFrame([], EXPORT_SCHEMA).write.parquet(f"{workdir}/burden_rows.parquet")
    with pytest.raises(ValueError, match="distinct points"):
        clustering.refresh_clusters_keep_numbers(spark, workdir, f"{workdir}/store")
    stored = Warehouse(spark, f"{workdir}/store").read(clustering.ASSIGNMENT_TABLE)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, read_table(spark, workdir, "stored_clusters").collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_regions_come_from_the_first_feature_of_a_code(spark, request, folder, workdir):
    data_dir = request.getfixturevalue(folder)
    regions = {}
    for row in read_table(spark, data_dir, "boundary_features").orderBy("feature_id").collect():
        code = row.properties.get("ISO_A3") if "ISO_A3" in row.properties else row.properties.get("iso_a3")
        region = row.properties.get("CONTINENT") if "CONTINENT" in row.properties else row.properties.get("continent")
        if region is not None:
            regions.setdefault(code, region)
    codes = {r.location_id: r.iso3_code for r in resolution.resolve_codes(spark, data_dir).collect()}
    want = []
    for row in read_table(spark, data_dir, "location_registry").collect():
        found = regions.get(codes[row.location_id]) if codes[row.location_id] else None
        source = "stored" if row.region is not None else "boundary" if found else None
        want.append((row.location_id, row.location_name, row.region if row.region is not None else found, source))
    for turn in range(2):
        got = [tuple(r) for r in resolution.fill_location_regions(spark, data_dir, workdir).collect()]
        keep = slice(0, 3 if turn else 4)
        assert sorted(r[keep] for r in got) == sorted((r[keep] for r in want), key=lambda r: r[0])
    store = Warehouse(spark, workdir)
    assert store.read("places_without_region").count() == sum(r[2] is None for r in want)
    assert store.read(resolution.DIM_LOCATION).count() == len(want)


def test_run_figures_of_a_blocked_load(spark, sf001, workdir):
    got = {(r.job, r.figure): r.value for r in reports.refresh_run_report(spark, sf001, workdir).collect()}
    assert len(got) == 13
    for row in load.row_counts_job(spark, sf001).collect():
        assert got["load", row.table_name] == row.n_rows
    store = Warehouse(spark, workdir)
    assert got["codes", "unmatched"] == resolution.unmatched_names(spark, sf001).count() == store.read(resolution.UNMATCHED).count()
    places = clustering.complete_cases(spark, sf001)
    assert got["clustering", "places_used"] == places.filter("complete").count()
    assert got["clustering", "places_dropped"] == places.filter("not complete").count() == store.read("dropped_places").count()
    scores = [r.silhouette for r in clustering.silhouette(spark, sf001).collect()]
    assert got["clustering", "mean_silhouette"] == pytest.approx(sum(scores) / len(scores))


def test_run_figures_without_rows(spark, sf001, workdir):
    for name in ("name_overrides", "place_aliases"):
        shutil.copy(f"{sf001}/{name}.parquet", workdir)
    spark.createDataFrame([], EXPORT_SCHEMA).write.parquet(f"{workdir}/burden_rows.parquet")
    read_table(spark, sf001, "location_registry").limit(0).write.parquet(f"{workdir}/location_registry.parquet")
    got = {(r.job, r.figure): r.value for r in reports.refresh_run_report(spark, workdir, f"{workdir}/store").collect()}
    assert len(got) == 13 and got.pop(("clustering", "mean_silhouette")) is None
    assert set(got.values()) == {0.0}
