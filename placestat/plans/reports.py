"""Report jobs and the end-to-end refresh.

``store_report_rows`` stores the current rows of the report year once (which
also cuts the lineage every report table would otherwise repeat), and
``refresh_reports`` derives all report tables from them.

``run_full_refresh`` runs the whole pipeline in order -- schema creation,
star load, code resolution, map build, clustering and reports -- and the
steps share state only through tables of one warehouse.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placestat.operators import choropleth as C
from placestat.operators import geometry as G
from placestat.operators import reports as RP
from placestat.operators import revisions as RV
from placestat.plans import clustering as CL
from placestat.plans import load as LD
from placestat.plans import mapping as MP
from placestat.plans import resolution as RS
from placestat.plans.load import CURRENT_ROWS_SQL
from placestat.session import new_work_dir
from placestat.sources import boundaries as B
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import (
    ALIASES,
    OVERRIDES,
    STORED_CLUSTERS,
    YEARLY_EXPORT,
    read_export,
    read_registry,
    read_table,
)


#: The year that the report pages show.
REPORT_YEAR = 2023


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the report year; the filter reaches the parquet scan.

    The year belongs to the grain, so no row of another year can replace one.
    """
    return RV.current_rows(read_export(spark, data_dir).filter(F.col("year") == REPORT_YEAR))


# -- single report queries ---------------------------------------------------------
def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.kpi_totals(current(spark, data_dir))


def ranked_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.ranked_causes(current(spark, data_dir))


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.location_totals(current(spark, data_dir), read_registry(spark, data_dir))


def cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.cluster_lookup(read_registry(spark, data_dir), read_table(spark, data_dir, STORED_CLUSTERS))


def cluster_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.cluster_matrix(current(spark, data_dir), read_table(spark, data_dir, STORED_CLUSTERS))


def all_locations_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.all_locations_vs_average(current(spark, data_dir))


def location_vs_average(
    spark: SparkSession, data_dir: str, location_id: int | None = None
) -> DataFrame:
    """Detail page of one place; by default the place with the smallest id
    among the detail rows (evaluated as a scalar subquery, not collected)."""
    cur = current(spark, data_dir)
    target = (
        location_id
        if location_id is not None
        else RP.detail_rows(cur).select(F.min("location_id")).scalar()
    )
    return RP.location_vs_average(cur, target)


def location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rates per place and cause over both exports, with year-on-year change."""
    exports = read_export(spark, data_dir).unionByName(read_table(spark, data_dir, YEARLY_EXPORT), allowMissingColumns=True)
    return RP.yearly_trend(RV.current_rows(exports))


def burden_identity_check(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Current estimates where DALYs are not YLDs plus YLLs."""
    return RP.identity_gaps(RV.current_rows(read_export(spark, data_dir)), tolerance)


# -- refreshes ---------------------------------------------------------------------
REPORT_TABLES = (
    "kpi_totals",
    "ranked_causes",
    "location_totals",
    "cluster_lookup",
    "cluster_matrix",
    "location_detail",
)


def _table_counts(store: Warehouse, names) -> DataFrame:
    parts = [store.read(n).agg(F.count("*").alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Current rows of the report year, with their names.  The merged facts of
#: all years are a table of their own.
REPORT_ROWS = "report_rows"


def store_report_rows(export: DataFrame, store: Warehouse) -> DataFrame:
    store.replace(REPORT_ROWS, RV.current_rows(export.filter(F.col("year") == REPORT_YEAR)))
    return store.read(REPORT_ROWS)


def refresh_reports(cur: DataFrame, registry: DataFrame, clusters: DataFrame, store: Warehouse) -> DataFrame:
    """Write all report tables of the current rows.

    Returns (table_name, n_rows) of the refreshed tables.
    """
    store.replace("kpi_totals", RP.kpi_totals(cur))
    store.replace("ranked_causes", RP.ranked_causes(cur))
    store.replace("location_totals", RP.location_totals(cur, registry))
    store.replace("cluster_lookup", RP.cluster_lookup(registry, clusters))
    store.replace("cluster_matrix", RP.cluster_matrix(cur, clusters))
    store.replace("location_detail", RP.all_locations_vs_average(cur))
    return _table_counts(store, REPORT_TABLES)


def report_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = Warehouse(spark, store_root or new_work_dir(spark, "reports"))
    return refresh_reports(
        store_report_rows(read_export(spark, data_dir), store),
        read_registry(spark, data_dir),
        read_table(spark, data_dir, STORED_CLUSTERS),
        store,
    )


RUN_REPORT = "refresh_report"


def run_figures(spark: SparkSession, data_dir: str, store: Warehouse) -> DataFrame:
    """Store what a refresh of these tables does, as (job, figure, value).

    Figures of the load and of the codes don't depend on whether either is blocked.
    The names without a code and the places dropped from clustering are stored too,
    and counted while they are written.
    """
    export, registry = read_export(spark, data_dir), read_registry(spark, data_dir)
    figures = [("load", row["table_name"], float(row["n_rows"])) for row in LD.row_counts(export).collect()]

    codes = RS.R.resolve_codes(registry, read_table(spark, data_dir, OVERRIDES), read_table(spark, data_dir, ALIASES))
    figures.append(("codes", "unmatched", float(store.replace_counted(RS.UNMATCHED, RS.R.unmatched_names(codes)))))

    profiles = CL.profiles_of(export, registry)
    places = CL.P.complete_cases(profiles.cells)
    dropped = store.replace_counted("dropped_places", places.filter("not complete"))
    figures += [("clustering", "places_used", float(profiles.n_points)), ("clustering", "places_dropped", float(dropped))]
    try:
        scores = CL.silhouettes(profiles, CL.fit(profiles, [CL.DEFAULT_K]), [CL.DEFAULT_K])
        quality = scores.agg(F.avg("silhouette")).first()[0]
    except ValueError:  # too few different places
        quality = None
    figures.append(("clustering", "mean_silhouette", quality))
    for kept in (profiles.cells, profiles.points):
        kept.unpersist()
    store.replace(RUN_REPORT, spark.createDataFrame(figures, "job string, figure string, value double"))
    return store.read(RUN_REPORT)


def refresh_run_report(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    return run_figures(spark, data_dir, Warehouse(spark, store_root or new_work_dir(spark, "run-report")))


STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


def run_full_refresh(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run every stage in order against one warehouse below ``root``.

    1. create the warehouse with the stored location dimension;
    2. load the star schema (blocked, leaving it as it was, on key violations);
    3. resolve location codes (left unchanged while a name is unmatched);
    4. store the current rows of the report year and build the rate map from
       them and the location dimension, its files in a new folder;
    5. cluster places and replace the stored assignment table;
    6. refresh the report tables.

    Steps 4 to 6 read the stored current rows, which need no unique names, so
    they also run after a blocked load.  Returns one status row per step; run
    again, all tables are replaced.
    """
    steps: list[tuple[int, str, str, str]] = []
    store = RS.stored_dimension(spark, data_dir, f"{root}/warehouse", "refresh")
    steps.append((1, "create_schema", "done", store.root))

    export = read_export(spark, data_dir)
    load = LD.run_star_load(export, store)
    n_violations = load.key_violations.count()
    counts = ", ".join(f"{r['table_name']} {r['n_rows']}" for r in load.row_counts.collect())
    steps.append(
        (
            2,
            "load_star_schema",
            "written" if load.written else "blocked",
            f"{n_violations} key violations; rows: {counts}",
        )
    )

    res = RS.run_code_resolution(
        store, read_table(spark, data_dir, OVERRIDES), read_table(spark, data_dir, ALIASES)
    )
    steps.append(
        (3, "resolve_codes", "updated" if res.updated else "unchanged", f"{res.unmatched.count()} unmatched")
    )

    dim, cur = store.read(RS.DIM_LOCATION), store_report_rows(export, store)
    map_dir = f"{root}/map/{uuid.uuid4().hex}"
    groups = C.slice_groups(C.map_slice_rows(cur, dim)).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = C.pairs_of_groups(groups)
    entries = C.nested_lookup_entries(groups, grouped=True)
    maxima = C.slice_max(pairs, entries)
    scanned = B.geojson_scan(MP.boundary_features(spark, data_dir))
    shapes = scanned.select("feature_id", "iso3_code", "geometry_type").join(
        G.simplify_boundaries(scanned), "feature_id", "left"
    )
    G.write_feature_lines(G.geojson_export(shapes), f"{map_dir}/boundaries_geojsonl")
    C.lookup_json(pairs, entries).write.json(f"{map_dir}/lookup_json")
    store.replace("map_rows", C.rate_map_rows(pairs, entries, maxima, B.resolve_column(MP.boundary_features(spark, data_dir))))
    store.replace("map_legend", C.legend_breaks(maxima))
    groups.unpersist()
    steps.append((4, "build_rate_map", "done", map_dir))

    try:
        report = CL.run_clustering(cur, dim, store)
        detail = f"silhouette {report.mean_silhouette:.6f}; {report.n_incomplete} incomplete places dropped"
        steps.append((5, "cluster_locations", "done", detail))
    except ValueError as err:
        steps.append((5, "cluster_locations", "failed", str(err)))

    clusters = store.read(CL.ASSIGNMENT_TABLE) if store.exists(CL.ASSIGNMENT_TABLE) else read_table(
        spark, data_dir, STORED_CLUSTERS
    )
    counts = refresh_reports(cur, dim, clusters, store)
    steps.append((6, "report_refresh", "done", f"{counts.count()} tables"))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return run_full_refresh(spark, data_dir, root or new_work_dir(spark, "full-refresh"))


# SQL stating the result (DuckDB) over tables registered as views under their names.
_KPI_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_ROWS_SQL})
WHERE metric_name = 'Number' AND year = 2023 AND age_name = 'All ages' AND sex_name = 'Both'
  AND cause_name <> 'All causes'
"""

KPI_TOTALS_SQL = f"""
SELECT measure_name, CAST(sum(CAST(val AS DECIMAL(38, 12))) AS DOUBLE) AS total, count(*) AS n_rows
FROM ({_KPI_ROWS_SQL}) GROUP BY measure_name
"""

RANKED_CAUSES_SQL = f"""
SELECT measure_name, cause_name, total,
       CAST(rank() OVER (PARTITION BY measure_name ORDER BY total DESC) AS INTEGER) AS rank
FROM (SELECT measure_name, cause_name, CAST(sum(CAST(val AS DECIMAL(38, 12))) AS DOUBLE) AS total
      FROM ({_KPI_ROWS_SQL}) GROUP BY measure_name, cause_name)
"""

_DETAIL_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_ROWS_SQL})
WHERE metric_name = 'Rate' AND measure_name = 'DALYs (Disability-Adjusted Life Years)'
  AND year = 2023 AND age_name = 'Age-standardized' AND sex_name = 'Both'
"""

LOCATION_TOTALS_SQL = f"""
SELECT t.location_id, r.iso3_code, t.total, t.n_causes
FROM (SELECT location_id, CAST(sum(CAST(val AS DECIMAL(38, 12))) AS DOUBLE) AS total,
             count(*) AS n_causes
      FROM ({_DETAIL_ROWS_SQL}) WHERE cause_name <> 'All causes' GROUP BY location_id) t
LEFT JOIN location_registry r USING (location_id)
"""

CLUSTER_LOOKUP_SQL = """
SELECT r.location_id, r.location_name, r.iso3_code, c.cluster_id
FROM location_registry r LEFT JOIN stored_clusters c USING (location_id)
"""

CLUSTER_MATRIX_SQL = f"""
SELECT cause_id, cluster_id, avg(val) AS mean_val, count(*) AS n_locations
FROM (SELECT d.cause_id, c.cluster_id, d.location_id, avg(d.val) AS val
      FROM ({_DETAIL_ROWS_SQL}) d JOIN stored_clusters c USING (location_id)
      GROUP BY d.cause_id, c.cluster_id, d.location_id)
GROUP BY cause_id, cluster_id
"""

ALL_LOCATIONS_VS_AVERAGE_SQL = f"""
SELECT location_id, cause_id, val, avg_val, val - avg_val AS diff
FROM (SELECT location_id, cause_id, val, avg(val) OVER (PARTITION BY cause_id) AS avg_val
      FROM ({_DETAIL_ROWS_SQL}))
"""

LOCATION_VS_AVERAGE_SQL = f"""
SELECT cause_id, val, avg_val, diff FROM ({ALL_LOCATIONS_VS_AVERAGE_SQL})
WHERE location_id = (SELECT min(location_id) FROM ({_DETAIL_ROWS_SQL}))
"""

_BOTH_EXPORTS_SQL = CURRENT_ROWS_SQL.replace(
    "FROM burden_rows", "FROM (SELECT * FROM burden_rows UNION ALL BY NAME SELECT * FROM burden_yearly)"
)

LOCATION_TREND_SQL = f"""
WITH series AS (
  SELECT location_id, cause_id, CAST(year AS INTEGER) AS year, val FROM ({_BOTH_EXPORTS_SQL})
  WHERE metric_name = 'Rate' AND measure_name = 'DALYs (Disability-Adjusted Life Years)'
    AND age_name = 'Age-standardized' AND sex_name = 'Both')
SELECT s.location_id, s.cause_id, s.year, s.val, s.val - e.val AS change,
       CASE WHEN e.val <> 0 THEN (s.val - e.val) / abs(e.val) END AS rel_change
FROM series s LEFT JOIN series e
  ON e.location_id = s.location_id AND e.cause_id = s.cause_id AND e.year = s.year - 1
"""

_MEASURE_SQL = "(SELECT * FROM current_facts WHERE metric_id IN (1, 3) AND measure_id = {})"

BURDEN_IDENTITY_CHECK_SQL = f"""
WITH current_facts AS ({CURRENT_ROWS_SQL})
SELECT cause_id, location_id, metric_id, age_id, sex_id, CAST(year AS INTEGER) AS year,
       d.val AS dalys, n.val AS ylds, l.val AS ylls, d.val - (n.val + l.val) AS gap
FROM {_MEASURE_SQL.format(2)} d
JOIN {_MEASURE_SQL.format(3)} n USING (cause_id, location_id, metric_id, age_id, sex_id, year)
JOIN {_MEASURE_SQL.format(4)} l USING (cause_id, location_id, metric_id, age_id, sex_id, year)
WHERE abs(d.val - (n.val + l.val)) > 0.01 * abs(d.val)
"""
