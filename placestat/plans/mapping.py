"""Choropleth jobs: death and DALY rates per place, classified per slice.

The map shows, for each measure and cause, one rounded rate per place code,
coloured by its share of the slice maximum.  Boundaries come from raw
features, are simplified, and are exported as line-delimited GeoJSON next to
the lookup documents and legend rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from placestat.operators import choropleth as C
from placestat.operators import geometry as G
from placestat.plans.star import GOOD_ROWS_SQL
from placestat.session import new_work_dir
from placestat.sources import boundaries as B
from placestat.sources.tables import BOUNDARIES, read_export, read_registry, read_table


@dataclass
class MapInputs:
    pairs: DataFrame
    entries: DataFrame
    maxima: DataFrame


def map_inputs(spark: SparkSession, data_dir: str) -> MapInputs:
    rows = C.map_slice_rows(read_export(spark, data_dir), read_registry(spark, data_dir))
    # Small (pairs x place codes) and read by pairs, entries and maxima alike:
    # kept so that the export is scanned once.
    groups = C.slice_groups(rows).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = C.pairs_of_groups(groups)
    entries = C.nested_lookup_entries(groups, grouped=True)
    return MapInputs(pairs, entries, C.slice_max(pairs, entries))


def boundary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOUNDARIES)


# -- queries ---------------------------------------------------------------
def nested_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_inputs(spark, data_dir).entries


def slice_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_inputs(spark, data_dir).maxima


def classify_share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    m = map_inputs(spark, data_dir)
    return C.classify_share_of_max(m.entries, m.maxima)


def legend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.legend_breaks(map_inputs(spark, data_dir).maxima)


def value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.value_labels(map_inputs(spark, data_dir).entries)


def map_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = map_inputs(spark, data_dir)
    return C.map_class_counts(C.classify_share_of_max(m.entries, m.maxima))


def lookup_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    m = map_inputs(spark, data_dir)
    return C.lookup_json(m.pairs, m.entries)


def map_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    m = map_inputs(spark, data_dir)
    codes = B.resolve_column(boundary_features(spark, data_dir))
    return C.map_coverage_gaps(m.entries, codes)


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.resolve_column(boundary_features(spark, data_dir))


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.geojson_scan(boundary_features(spark, data_dir))


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.simplify_boundaries(B.geojson_scan(boundary_features(spark, data_dir)))


def geojson_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON Feature per boundary, also written one per line below
    ``out_dir`` (a fresh folder below the shared checkpoint folder when not
    given)."""
    features = G.geojson_export(B.geojson_scan(boundary_features(spark, data_dir)))
    target = out_dir or new_work_dir(spark, "geojson")
    G.write_feature_lines(features, f"{target}/boundaries_geojsonl")
    return features


def write_map_files(
    spark: SparkSession, data_dir: str, out_dir: str, tolerance: float = G.DEFAULT_TOLERANCE
) -> dict[str, str]:
    """Write the map's files: simplified boundaries as line-delimited GeoJSON,
    one lookup document per slice, and the legend rows."""
    m = map_inputs(spark, data_dir)
    scanned = B.geojson_scan(boundary_features(spark, data_dir))
    simplified = G.simplify_boundaries(scanned, tolerance)
    shapes = scanned.select("feature_id", "iso3_code", "geometry_type").join(
        simplified, "feature_id", "left"
    )
    paths = {
        "boundaries": f"{out_dir}/boundaries_geojsonl",
        "lookup": f"{out_dir}/lookup_json",
        "legend": f"{out_dir}/legend",
    }
    G.write_feature_lines(G.geojson_export(shapes), paths["boundaries"])
    C.lookup_json(m.pairs, m.entries).write.mode("errorifexists").json(paths["lookup"])
    C.legend_breaks(m.maxima).write.mode("errorifexists").parquet(paths["legend"])
    return paths


def build_rate_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every boundary feature coloured for every slice, after writing the
    map files to ``out_dir`` (a fresh folder below the shared checkpoint
    folder when not given)."""
    target = out_dir or new_work_dir(spark, "rate-map")
    write_map_files(spark, data_dir, target)
    m = map_inputs(spark, data_dir)
    features = B.resolve_column(boundary_features(spark, data_dir))
    return C.rate_map_rows(m.pairs, m.entries, m.maxima, features)


# SQL stating the result (DuckDB) over tables registered as views under their names.
_MAP_SLICE_SQL = f"""
SELECT g.measure_name, g.cause_name, g.location_id, g.val, g.exported_at,
       r.location_name, r.iso3_code
FROM ({GOOD_ROWS_SQL}) g JOIN location_registry r ON g.location_id = r.location_id
WHERE g.metric_name = 'Rate'
  AND g.measure_name IN ('Deaths', 'DALYs (Disability-Adjusted Life Years)')
  AND g.year = 2023 AND g.age_name = 'Age-standardized' AND g.sex_name = 'Both'
"""

MAP_PAIRS_SQL = f"""
SELECT m.measure_name, c.cause_name
FROM (SELECT DISTINCT measure_name FROM ({_MAP_SLICE_SQL})) m
CROSS JOIN (SELECT DISTINCT cause_name FROM ({_MAP_SLICE_SQL})) c
"""

NESTED_LOOKUP_SQL = f"""
SELECT measure_name, cause_name, iso3_code, location_name,
       round_even(val * 100.0, 0) / 100.0 AS val
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY measure_name, cause_name, iso3_code
    ORDER BY exported_at DESC, val DESC, location_id ASC) AS rn
  FROM ({_MAP_SLICE_SQL}) WHERE iso3_code IS NOT NULL
) WHERE rn = 1
"""

SLICE_MAX_SQL = f"""
SELECT p.measure_name, p.cause_name, e.max_val, CAST(coalesce(e.n, 0) AS BIGINT) AS n_entries
FROM ({MAP_PAIRS_SQL}) p
LEFT JOIN (SELECT measure_name, cause_name, max(val) AS max_val, count(*) AS n
           FROM ({NESTED_LOOKUP_SQL}) GROUP BY measure_name, cause_name) e
  USING (measure_name, cause_name)
"""

_PALETTE_SQL = "['#ffffb2', '#fed976', '#feb24c', '#fd8d3c', '#f03b20', '#bd0026']"

CLASSIFY_SHARE_OF_MAX_SQL = f"""
SELECT measure_name, cause_name, iso3_code, cls AS class, list_extract({_PALETTE_SQL}, cls + 1) AS color
FROM (
  SELECT e.measure_name, e.cause_name, e.iso3_code,
         CAST(CASE WHEN m.max_val = 0 OR m.max_val IS NULL THEN 0 ELSE
           (e.val / m.max_val > 0.16::DOUBLE)::INTEGER + (e.val / m.max_val > 0.33::DOUBLE)::INTEGER
           + (e.val / m.max_val > 0.5::DOUBLE)::INTEGER + (e.val / m.max_val > 0.66::DOUBLE)::INTEGER
           + (e.val / m.max_val > 0.83::DOUBLE)::INTEGER END AS INTEGER) AS cls
  FROM ({NESTED_LOOKUP_SQL}) e JOIN ({SLICE_MAX_SQL}) m USING (measure_name, cause_name)
)
"""

LEGEND_BREAKS_SQL = f"""
SELECT m.measure_name, m.cause_name, s.cls AS class,
       CAST(floor(s.step * m.max_val + 0.5) AS BIGINT) AS range_from,
       CAST(CASE WHEN s.cls < 5 THEN floor(s.next_step * m.max_val + 0.5) END AS BIGINT) AS range_to,
       CASE WHEN s.cls = 5 THEN CAST(CAST(floor(s.step * m.max_val + 0.5) AS BIGINT) AS VARCHAR) || '+'
            ELSE CAST(CAST(floor(s.step * m.max_val + 0.5) AS BIGINT) AS VARCHAR) || '–'
                 || CAST(CAST(floor(s.next_step * m.max_val + 0.5) AS BIGINT) AS VARCHAR) END AS label,
       list_extract({_PALETTE_SQL}, s.cls + 1) AS color
FROM ({SLICE_MAX_SQL}) m
CROSS JOIN (VALUES (0, 0.0::DOUBLE, 0.16::DOUBLE), (1, 0.16::DOUBLE, 0.33::DOUBLE),
                   (2, 0.33::DOUBLE, 0.5::DOUBLE), (3, 0.5::DOUBLE, 0.66::DOUBLE),
                   (4, 0.66::DOUBLE, 0.83::DOUBLE), (5, 0.83::DOUBLE, NULL)) AS s(cls, step, next_step)
WHERE m.max_val IS NOT NULL
"""

VALUE_LABELS_SQL = f"""
SELECT measure_name, cause_name, iso3_code,
       location_name || chr(10) || measure_name || ' rate per 100k: ' ||
       CASE WHEN val = floor(val) THEN CAST(CAST(val AS BIGINT) AS VARCHAR)
            ELSE CAST(val AS VARCHAR) END AS label
FROM ({NESTED_LOOKUP_SQL})
"""

MAP_CLASS_COUNTS_SQL = f"""
SELECT measure_name, cause_name, class, count(*) AS n_entries
FROM ({CLASSIFY_SHARE_OF_MAX_SQL}) GROUP BY measure_name, cause_name, class
"""

RESOLVE_COLUMN_SQL = """
SELECT feature_id,
       CASE WHEN map_contains(properties, 'ISO_A3') THEN properties['ISO_A3']
            WHEN map_contains(properties, 'iso_a3') THEN properties['iso_a3'] END AS iso3_code
FROM boundary_features
"""

MAP_COVERAGE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT iso3_code FROM ({NESTED_LOOKUP_SQL})),
f AS (SELECT DISTINCT iso3_code FROM ({RESOLVE_COLUMN_SQL}) WHERE iso3_code IS NOT NULL)
SELECT iso3_code, 'no_boundary' AS side FROM d WHERE iso3_code NOT IN (SELECT iso3_code FROM f)
UNION ALL
SELECT iso3_code, 'no_data' FROM f WHERE iso3_code NOT IN (SELECT iso3_code FROM d)
"""
