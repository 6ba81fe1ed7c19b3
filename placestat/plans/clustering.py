"""Clustering places by their standardised DALY rate profiles.

``run_clustering`` fits k-means (reproducible Lloyd mode), replaces the
stored assignment table with the result, and returns the reports a person
uses to describe the clusters: places dropped as incomplete, mean
silhouette, cluster sizes, mean profiles and example members.
``k_sweep`` fits k = 2..10 together and reports inertia and silhouette per
k; nothing picks k automatically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.operators import kmeans as K
from placestat.operators import profiles as P
from placestat.operators import silhouette as S
from placestat.plans.star import GOOD_ROWS_SQL
from placestat.session import new_work_dir
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import STORED_CLUSTERS, read_export, read_registry, read_table

ASSIGNMENT_TABLE = "country_cluster"
REPORT_TABLE = "cluster_report"
REPORT_SCHEMA = "k int, n_places long, n_incomplete long, mean_silhouette double"
DEFAULT_K = 4
SWEEP_KS = list(range(2, 11))
EXACT_SILHOUETTE_LIMIT = 20000
SAMPLE_POINTS = 10000
MEMBER_EXAMPLES = 10


@dataclass
class Profiles:
    cells: DataFrame
    points: DataFrame
    n_points: int


def profiles(spark: SparkSession, data_dir: str) -> Profiles:
    return profiles_of(read_export(spark, data_dir), read_registry(spark, data_dir))


def profiles_of(export: DataFrame, registry: DataFrame) -> Profiles:
    cells = P.profile_cells(export, registry).persist(StorageLevel.MEMORY_AND_DISK)
    points = P.feature_points(P.standardize(cells)).persist(StorageLevel.MEMORY_AND_DISK)
    return Profiles(cells, points, points.count())


def fit(prof: Profiles, ks: list[int]) -> DataFrame:
    assignment, _ = K.lloyd_kmeans(prof.points, ks)
    return assignment.persist(StorageLevel.MEMORY_AND_DISK)


def silhouettes(prof: Profiles, assignment: DataFrame, ks: list[int]) -> DataFrame:
    labelled = S.labels_by_k(prof.points, assignment, ks)
    return S.silhouette_per_point(labelled, prof.n_points, ks)


def first_n_per_group(df: DataFrame, group: str, order: str, n: int, buckets: int = 16) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, in two window stages so
    that a very large group is first cut down within hash buckets."""
    bucket = F.pmod(F.xxhash64(F.col(order)), F.lit(buckets))
    stage1 = df.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(order))
    ).filter(F.col("_r") <= n)
    stage2 = stage1.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group).orderBy(order))
    ).filter(F.col("_r") <= n)
    return stage2.drop("_b", "_r")


def matched_numbers(shared: list[tuple[int, int, int]], new: list[int], old: list[int]) -> dict[int, int]:
    """The number that each new cluster takes.

    ``shared`` has (new cluster, old cluster, places in both).  The pair that shares
    most is matched first, ties to the smaller numbers; a matched cluster takes its
    old number, the others the smallest that no old cluster has.
    """
    taken: dict[int, int] = {}
    for number, before, _ in sorted(shared, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if number not in taken and before not in taken.values():
            taken[number] = before
    free = (number for number in range(len(new) + len(old)) if number not in old)
    return taken | {number: next(free) for number in sorted(new) if number not in taken}


def keep_numbers(assignment: DataFrame, previous: DataFrame) -> DataFrame:
    """Give new clusters the numbers of the previous clusters they continue.

    Only counts per pair of clusters reach the Spark driver.
    """
    before = previous.select("location_id", F.col("cluster_id").alias("before"))
    shared = assignment.join(before, "location_id").groupBy("cluster_id", "before").count().collect()
    new, old = ([row[0] for row in of.select("cluster_id").distinct().collect()] for of in (assignment, previous))
    numbers = matched_numbers([tuple(row) for row in shared], new, old)
    renamed = assignment.sparkSession.createDataFrame(list(numbers.items()), "cluster_id int, number int")
    return assignment.join(renamed, "cluster_id").select("location_id", F.col("number").alias("cluster_id"))


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    return assignment.groupBy("cluster_id").agg(F.count("*").alias("n_members"))


def cluster_members(assignment: DataFrame, registry: DataFrame) -> DataFrame:
    named = assignment.join(registry.select("location_id", "location_name"), "location_id", "left")
    firsts = first_n_per_group(named, "cluster_id", "location_id", MEMBER_EXAMPLES)
    listed = firsts.groupBy("cluster_id").agg(
        F.concat_ws(
            ", ",
            F.transform(
                F.array_sort(F.collect_list(F.struct("location_id", "location_name"))),
                lambda s: s.getField("location_name"),
            ),
        ).alias("names")
    )
    sizes = cluster_sizes(assignment)
    joined = sizes.join(listed, "cluster_id", "inner")
    more = F.col("n_members") > MEMBER_EXAMPLES
    return joined.select(
        "cluster_id",
        "n_members",
        F.when(more, F.concat(F.col("names"), F.lit(" ..."))).otherwise(F.col("names")).alias(
            "members"
        ),
    )


def cluster_profile(cells: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean unscaled value per cluster and cause, rounded half to even."""
    joined = cells.join(assignment.select("location_id", "cluster_id"), "location_id", "inner")
    return joined.groupBy("cluster_id", "cause_id").agg(
        F.bround(F.avg("val"), 0).alias("mean_val")
    )


@dataclass
class ClusterReport:
    assignment: DataFrame
    n_incomplete: int
    mean_silhouette: float
    sizes: DataFrame
    profile: DataFrame
    members: DataFrame


def run_clustering(
    export: DataFrame, registry: DataFrame, store: Warehouse, k: int = DEFAULT_K, previous: DataFrame | None = None
) -> ClusterReport:
    """Fit k-means, replace the stored assignment table and report on it.

    With a ``previous`` assignment, clusters that continue one keep its number.

    The number of clustered places, of those dropped as incomplete and the mean
    silhouette are stored as ``cluster_report``.  Fails, writing nothing, when
    there are fewer distinct points than k.
    """
    prof = profiles_of(export, registry)
    fitted = fit(prof, [k])
    assignment = fitted.select("location_id", "cluster_id")
    if previous is not None:
        assignment = keep_numbers(assignment, previous)
    n_incomplete = P.complete_cases(prof.cells).filter(~F.col("complete")).count()
    sil = silhouettes(prof, fitted, [k])
    mean_sil = sil.agg(F.avg("silhouette")).first()[0]
    sizes = cluster_sizes(assignment)
    figures = store.spark.createDataFrame([(k, prof.n_points, n_incomplete, mean_sil)], REPORT_SCHEMA)
    profile = cluster_profile(prof.cells, assignment)
    members = cluster_members(assignment, registry)
    store.replace(ASSIGNMENT_TABLE, assignment)
    store.replace("cluster_sizes", sizes)
    store.replace("cluster_profile", profile)
    store.replace("cluster_members", members)
    store.replace(REPORT_TABLE, figures)
    for kept in (prof.cells, prof.points, fitted):
        kept.unpersist()
    sizes, profile, members = (store.read(f"cluster_{name}") for name in ("sizes", "profile", "members"))
    return ClusterReport(store.read(ASSIGNMENT_TABLE), n_incomplete, mean_sil, sizes, profile, members)


# -- queries -----------------------------------------------------------------
def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_cells(read_export(spark, data_dir), read_registry(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.complete_cases(pivot_mean(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.standardize(pivot_mean(spark, data_dir))


def cluster_locations(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    store = Warehouse(spark, store_root or new_work_dir(spark, "clusters"))
    return run_clustering(read_export(spark, data_dir), read_registry(spark, data_dir), store).assignment


def refresh_clusters_keep_numbers(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Recluster all places under the stored cluster numbers, and show which places moved.

    The stored assignment starts as the given one and is replaced by the result; it
    stays as it is when the clustering fails.
    """
    store = Warehouse(spark, store_root or new_work_dir(spark, "clusters"))
    if not store.exists(ASSIGNMENT_TABLE):
        store.replace(ASSIGNMENT_TABLE, read_table(spark, data_dir, STORED_CLUSTERS).select("location_id", "cluster_id"))
    previous = store.read(ASSIGNMENT_TABLE)
    report = run_clustering(read_export(spark, data_dir), read_registry(spark, data_dir), store, previous=previous)
    before = previous.select("location_id", F.col("cluster_id").alias("previous_cluster_id"))
    moved = F.coalesce(F.col("cluster_id") != F.col("previous_cluster_id"), F.lit(False)).alias("moved")
    return report.assignment.join(before, "location_id", "left").select("location_id", "cluster_id", "previous_cluster_id", moved)


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    n_distinct = K.check_enough_points(prof.points, [])
    ks = [k for k in SWEEP_KS if k < prof.n_points and k <= n_distinct]
    if not ks:
        return spark.createDataFrame([], "k int, inertia double, silhouette double")
    assignment = fit(prof, ks)
    inert = K.inertia(prof.points, assignment)
    sil = silhouettes(prof, assignment, ks).groupBy("k").agg(F.avg("silhouette").alias("silhouette"))
    return inert.join(sil, "k", "inner").select(
        F.col("k").cast("int").alias("k"), "inertia", "silhouette"
    )


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    return K.inertia(prof.points, fit(prof, [DEFAULT_K])).select(
        F.col("k").cast("int").alias("k"), "inertia"
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    return silhouettes(prof, fit(prof, [DEFAULT_K]), [DEFAULT_K]).select(
        "location_id", "cluster_id", "silhouette"
    )


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    assignment = fit(prof, [DEFAULT_K])
    labelled = S.labels_by_k(prof.points, assignment, [DEFAULT_K])
    scored = None
    if prof.n_points > EXACT_SILHOUETTE_LIMIT:
        scored = labelled.filter(S.sample_condition(SAMPLE_POINTS / prof.n_points))
    per_point = S.silhouette_per_point(labelled, prof.n_points, [DEFAULT_K], scored=scored)
    return per_point.groupBy("k").agg(
        F.avg("silhouette").alias("mean_silhouette"),
        F.lit(prof.n_points).cast("bigint").alias("n_points"),
        F.count("*").alias("n_scored"),
    ).select(
        "k",
        "mean_silhouette",
        "n_points",
        "n_scored",
        (F.col("n_scored") < F.col("n_points")).alias("sampled"),
    )


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    return K.best_of_seeds(prof.points, DEFAULT_K)


def cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    assignment = fit(prof, [DEFAULT_K])
    return cluster_profile(prof.cells, assignment)


def cluster_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    return cluster_sizes(fit(prof, [DEFAULT_K]))


def cluster_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = profiles(spark, data_dir)
    return cluster_members(fit(prof, [DEFAULT_K]), read_registry(spark, data_dir))


# SQL stating the result (DuckDB) over tables registered as views under their names.
PIVOT_MEAN_SQL = f"""
SELECT location_id, cause_id, avg(val) AS val, count(*) AS n_rows
FROM ({GOOD_ROWS_SQL})
WHERE metric_name = 'Rate' AND measure_name = 'DALYs (Disability-Adjusted Life Years)'
  AND year = 2023 AND age_name = 'Age-standardized' AND sex_name = 'Both'
  AND location_id IN (SELECT location_id FROM location_registry WHERE iso3_code IS NOT NULL)
GROUP BY location_id, cause_id
"""

COMPLETE_CASES_SQL = f"""
SELECT location_id, CAST(count(*) AS INTEGER) AS n_causes,
       count(*) = (SELECT count(DISTINCT cause_id) FROM ({PIVOT_MEAN_SQL})) AS complete
FROM ({PIVOT_MEAN_SQL}) GROUP BY location_id
"""

STANDARDIZE_SQL = f"""
WITH cells AS ({PIVOT_MEAN_SQL}),
full_cells AS (
  SELECT * FROM cells WHERE location_id IN (SELECT location_id FROM ({COMPLETE_CASES_SQL}) WHERE complete)
),
stats AS (
  SELECT cause_id, avg(val) AS mean, stddev_pop(val) AS sd, min(val) AS lo, max(val) AS hi
  FROM full_cells GROUP BY cause_id
)
SELECT c.location_id, c.cause_id,
       CASE WHEN s.hi = s.lo OR s.sd = 0 THEN 0.0 ELSE (c.val - s.mean) / s.sd END AS z
FROM full_cells c JOIN stats s USING (cause_id)
"""
