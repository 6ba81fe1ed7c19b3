"""Code resolution jobs for the stored location dimension.

``run_code_resolution`` resolves every stored location and updates the
dimension only when no location is left without a code; otherwise the
dimension stays exactly as it was and the unmatched names are reported
for a person to add to the overrides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.operators import resolve as R
from placestat.session import new_work_dir
from placestat.sources import boundaries as B
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import (
    ALIASES,
    BOUNDARIES,
    OVERRIDES,
    read_export,
    read_registry,
    read_table,
)

DIM_LOCATION = "dim_location"
UNMATCHED = "unmatched_names"
RESOLVED = "resolved_codes"
REGION_SOURCES = "region_sources"
DIM_COLUMNS = ["location_id", "location_name", "region", "iso3_code"]


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_registry(spark, data_dir),
        read_table(spark, data_dir, OVERRIDES),
        read_table(spark, data_dir, ALIASES),
    )


def stored_dimension(spark: SparkSession, data_dir: str, store_root: str | None, label: str) -> Warehouse:
    """A warehouse whose location dimension starts as the given registry table."""
    store = Warehouse(spark, store_root or new_work_dir(spark, label))
    if not store.exists(DIM_LOCATION):
        store.replace(DIM_LOCATION, read_registry(spark, data_dir).select(*DIM_COLUMNS))
    return store


@dataclass
class Resolution:
    resolved: DataFrame
    unmatched: DataFrame
    updated: bool
    dimension: DataFrame


def run_code_resolution(store: Warehouse, overrides: DataFrame, aliases: DataFrame) -> Resolution:
    """Resolve all stored locations; the names without a code are stored as ``unmatched_names``."""
    dim = store.read(DIM_LOCATION)
    # Stored, so that the gazetteer is searched once.
    store.replace(RESOLVED, R.resolve_codes(dim, overrides, aliases))
    resolved = store.read(RESOLVED)
    store.replace(UNMATCHED, R.unmatched_names(resolved))
    unmatched = store.read(UNMATCHED)
    if not unmatched.isEmpty():
        return Resolution(resolved, unmatched, False, dim)
    codes = resolved.select("location_id", F.col("iso3_code").alias("code"))
    updated = R.keyed_update(dim, codes).select(*DIM_COLUMNS)
    store.replace(DIM_LOCATION, updated)
    return Resolution(resolved, unmatched, True, store.read(DIM_LOCATION))


# -- queries -------------------------------------------------------------------
def override_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_export(spark, data_dir).select("location_name").distinct()
    return R.override_lookup(names, read_table(spark, data_dir, OVERRIDES))


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_export(spark, data_dir).select("location_name")
    return R.fuzzy_name_match(names, read_table(spark, data_dir, ALIASES))


def resolve_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_codes(*_inputs(spark, data_dir))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unmatched_names(R.resolve_codes(*_inputs(spark, data_dir)))


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shared_codes(R.resolve_codes(*_inputs(spark, data_dir)))


def registry_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, overrides, aliases = _inputs(spark, data_dir)
    return R.registry_code_changes(registry, R.resolve_codes(registry, overrides, aliases))


def resolve_location_codes(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    store = stored_dimension(spark, data_dir, store_root, "codes")
    _, overrides, aliases = _inputs(spark, data_dir)
    return run_code_resolution(store, overrides, aliases).dimension.select(*DIM_COLUMNS)


def keyed_update(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = stored_dimension(spark, data_dir, store_root, "keyed-update")
    dim = store.read(DIM_LOCATION)
    codes = R.override_codes(dim, read_table(spark, data_dir, OVERRIDES))
    store.replace(DIM_LOCATION, R.keyed_update(dim, codes).select(*DIM_COLUMNS))
    return store.read(DIM_LOCATION)


def regions_by_code(features: DataFrame) -> DataFrame:
    """The region of each place code: that of its first feature which has one."""
    found = features.select(
        "feature_id", B.feature_code(F.col("properties")).alias("code"), B.feature_code(F.col("properties"), B.REGION_KEYS).alias("found")
    )
    found = found.filter("code is not null and found is not null")
    return found.groupBy("code").agg(F.min_by("found", "feature_id").alias("found"))


def location_regions(spark: SparkSession, data_dir: str, dim: DataFrame) -> DataFrame:
    """The location dimension with empty regions filled, and the ``source`` of each region.

    A place takes the region of the features that have its resolved code.
    """
    _, overrides, aliases = _inputs(spark, data_dir)
    codes = R.resolve_codes(dim, overrides, aliases).select("location_id", F.col("iso3_code").alias("code"))
    found = regions_by_code(read_table(spark, data_dir, BOUNDARIES))
    filled = dim.join(codes, "location_id", "left").join(found, "code", "left")
    source = F.when(F.col("region").isNotNull(), "stored").when(F.col("found").isNotNull(), "boundary").alias("source")
    return filled.select("location_id", "location_name", F.coalesce("region", "found").alias("region"), "iso3_code", source)


def fill_location_regions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Fill empty regions of the stored location dimension from the boundary features.

    Stored regions stay.  Places left without a region are stored as ``places_without_region``.
    """
    store = stored_dimension(spark, data_dir, store_root, "regions")
    store.replace(REGION_SOURCES, location_regions(spark, data_dir, store.read(DIM_LOCATION)))
    filled = store.read(REGION_SOURCES)
    store.replace(DIM_LOCATION, filled.select(*DIM_COLUMNS))
    store.replace("places_without_region", filled.filter("region is null").select("location_id", "location_name"))
    return filled.select("location_id", "location_name", "region", "source")


def add_column_if_absent(dim: DataFrame) -> DataFrame:
    return R.add_column_if_absent(dim, "iso3_code", "string").select(*DIM_COLUMNS)


def add_column_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_column_if_absent(read_registry(spark, data_dir))


def append_new_locations(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    store = stored_dimension(spark, data_dir, store_root, "append-locations")
    dim = store.read(DIM_LOCATION)
    store.append(DIM_LOCATION, R.new_locations(read_export(spark, data_dir), dim))
    return store.read(DIM_LOCATION).select(*DIM_COLUMNS)


# SQL stating the result (DuckDB) over tables registered as views under their names.
OVERRIDE_LOOKUP_SQL = """
SELECT n.location_name, o.code
FROM (SELECT DISTINCT location_name FROM burden_rows) n
LEFT JOIN name_overrides o ON o.name = n.location_name
"""

KEYED_UPDATE_SQL = """
SELECT r.location_id, r.location_name, r.region, coalesce(o.code, r.iso3_code) AS iso3_code
FROM location_registry r LEFT JOIN name_overrides o ON o.name = r.location_name
"""

APPEND_NEW_LOCATIONS_SQL = """
SELECT location_id, location_name, region, iso3_code FROM location_registry
UNION ALL
SELECT location_id, location_name, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM (SELECT location_id, location_name, row_number() OVER (
        PARTITION BY location_id ORDER BY exported_at DESC, location_name DESC) AS rn
      FROM burden_rows
      WHERE location_id NOT IN (SELECT location_id FROM location_registry))
WHERE rn = 1
"""
