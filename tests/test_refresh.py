"""Refreshing all tables of one store: clean and dirty exports, reruns, stored reports."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from placestat.functions.rules import DIMENSIONS
from placestat.operators.geometry import simplify_boundaries
from placestat.plans import clustering, load, reports, resolution
from placestat.sources.boundaries import geojson_scan
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import EXPORT_SCHEMA, read_export


@pytest.fixture(scope="module")
def clean(spark, sf0001, tmp_path_factory) -> str:
    """The smallest tables, with one name for each id of the export."""
    folder = str(tmp_path_factory.mktemp("clean"))
    for name in os.listdir(sf0001):
        if name.split(".")[0] in ("name_overrides", "place_aliases", "boundary_features", "location_registry", "stored_clusters"):
            shutil.copy(os.path.join(sf0001, name), folder)
    export = read_export(spark, sf0001).filter("length(location_name) <= 200")
    names = {name: F.max(name).over(Window.partitionBy(key)) for _, key, name in DIMENSIONS}
    export.withColumns(names).write.parquet(os.path.join(folder, "burden_rows.parquet"))
    return folder


def _statuses(steps) -> dict[str, str]:
    return {r["name"]: r["status"] for r in steps.collect()}


def test_full_refresh_runs_again_on_a_clean_export(spark, clean, workdir):
    for _ in range(2):
        steps = _statuses(reports.full_refresh(spark, clean, workdir))
        assert steps["load_star_schema"] == "written"
        assert steps["build_rate_map"] == steps["cluster_locations"] == steps["report_refresh"] == "done"
    store = Warehouse(spark, f"{workdir}/warehouse")
    places = store.read("dim_location")
    assert set(places.columns) == {"location_id", "location_name", "region", "iso3_code"}
    assert places.filter("iso3_code is not null").count() > 0
    counts = {r["table_name"]: r["n_rows"] for r in store.read(load.LOAD_COUNTS).collect()}
    assert counts["export"] == read_export(spark, clean).count()
    assert counts[load.FACT_TABLE] == store.read(load.FACT_TABLE).count() > 0
    assert counts[load.QUARANTINE] + counts[load.FACT_TABLE] == counts["export"]


def test_full_refresh_reports_a_blocked_load(spark, sf0001, workdir):
    steps = _statuses(reports.full_refresh(spark, sf0001, workdir))
    assert steps["load_star_schema"] == "blocked" and steps["report_refresh"] == "done"
    assert not Warehouse(spark, f"{workdir}/warehouse").exists(load.FACT_TABLE)


def test_reports_and_merged_facts_share_a_store(spark, sf0001, workdir):
    for n, jobs in enumerate([(reports.report_refresh, load.upsert_revised_estimates), (load.upsert_revised_estimates, reports.report_refresh)]):
        for job in jobs:
            job(spark, sf0001, f"{workdir}/{n}")
    merged = [Warehouse(spark, f"{workdir}/{n}").read(load.CURRENT).count() for n in range(2)]
    assert merged[0] == merged[1] == load.R.current_rows(read_export(spark, sf0001)).count()


def test_clustering_and_code_resolution_store_their_reports(spark, sf0001, workdir):
    clustering.cluster_locations(spark, sf0001, workdir)
    figures = Warehouse(spark, workdir).read(clustering.REPORT_TABLE).first()
    dropped = clustering.complete_cases(spark, sf0001).filter("not complete").count()
    mean = clustering.silhouette(spark, sf0001).agg(F.avg("silhouette")).first()[0]
    assert figures["n_incomplete"] == dropped and figures["mean_silhouette"] == pytest.approx(mean)
    resolution.resolve_location_codes(spark, sf0001, f"{workdir}/codes")
    listed = Warehouse(spark, f"{workdir}/codes").read(resolution.UNMATCHED).collect()
    assert sorted(map(tuple, listed)) == sorted(map(tuple, resolution.unmatched_names(spark, sf0001).collect()))


def test_k_sweep_of_an_empty_export_has_no_rows(spark, sf0001, workdir):
    spark.createDataFrame([], EXPORT_SCHEMA).write.parquet(f"{workdir}/burden_rows.parquet")
    shutil.copy(os.path.join(sf0001, "location_registry.parquet"), workdir)
    assert clustering.k_sweep(spark, workdir).count() == 0


def test_a_feature_without_polygons_is_kept(spark):
    # A made-up feature with an empty geometry.
    features = spark.createDataFrame([(7, {"ISO_A3": "AAA"}, '{"type":"MultiPolygon","coordinates":[]}')], "feature_id long, properties map<string,string>, geometry string")
    assert [tuple(r) for r in simplify_boundaries(geojson_scan(features)).collect()] == [(7, [])]
