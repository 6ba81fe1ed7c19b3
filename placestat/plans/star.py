"""Warehouse star queries: the joined star, the map's source slice, a
preview and the map's sorted choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestat.operators import star as S
from placestat.sources.tables import read_export, read_registry


def joined_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.star_join(read_export(spark, data_dir), read_registry(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined_star(spark, data_dir)


def star_slice_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.star_slice_query(joined_star(spark, data_dir))


def star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.star_preview(joined_star(spark, data_dir))


def sorted_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sorted_domain(S.star_slice_query(joined_star(spark, data_dir)))


# SQL stating the result (DuckDB) for the star queries, over tables registered as
# views under their own names.
GOOD_CONDITION_SQL = """
  val IS NOT NULL AND NOT isnan(val)
  AND upper IS NOT NULL AND NOT isnan(upper)
  AND lower IS NOT NULL AND NOT isnan(lower)
  AND year BETWEEN -32768 AND 32767
  AND length(cause_name) <= 200 AND length(location_name) <= 200
  AND length(measure_name) <= 100 AND length(metric_name) <= 50
  AND length(age_name) <= 50 AND length(sex_name) <= 20
"""

GOOD_ROWS_SQL = f"SELECT * FROM burden_rows WHERE {GOOD_CONDITION_SQL}"

STAR_JOIN_SQL = f"""
WITH good AS ({GOOD_ROWS_SQL})
SELECT g.cause_id, g.cause_name, g.location_id, r.location_name, r.iso3_code,
       g.measure_id, g.measure_name, g.metric_id, g.metric_name, g.age_id, g.sex_id,
       CAST(g.year AS INTEGER) AS year, g.val
FROM good g JOIN location_registry r ON g.location_id = r.location_id
"""

STAR_SLICE_SQL = f"""
SELECT iso3_code, location_name, cause_name, measure_name, val
FROM ({STAR_JOIN_SQL})
WHERE metric_name = 'Rate'
  AND measure_name IN ('Deaths', 'DALYs (Disability-Adjusted Life Years)')
"""

STAR_PREVIEW_SQL = f"""
SELECT cause_name, location_name, measure_name, metric_name, val
FROM ({STAR_JOIN_SQL})
ORDER BY cause_name, location_name, measure_name, metric_name, val
LIMIT 10
"""

SORTED_DOMAIN_SQL = f"""
WITH s AS ({STAR_SLICE_SQL}),
vals AS (
  SELECT DISTINCT 'measure' AS domain, measure_name AS value FROM s
  UNION
  SELECT DISTINCT 'cause' AS domain, cause_name AS value FROM s
)
SELECT domain, value,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY value) AS INTEGER) AS position
FROM vals
"""
