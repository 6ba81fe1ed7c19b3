"""Yearly series: years that are missing, and the way of places through clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestat.functions.rules import good_rows

SERIES = ("location_id", "cause_id", "measure_id")


def runs(years: Column) -> Column:
    """Unbroken runs of an array of different years, as (first_year, last_year)."""
    firsts = F.filter(years, lambda y: ~F.array_contains(years, y - 1))
    lasts = F.filter(years, lambda y: ~F.array_contains(years, y + 1))
    pairs = F.arrays_zip(F.array_sort(firsts).alias("first_year"), F.array_sort(lasts).alias("last_year"))
    return pairs.cast("array<struct<first_year:int,last_year:int>>")


def missing_years(export: DataFrame, measures: tuple[int, ...], stratum: dict[str, int], first: int, last: int) -> DataFrame:
    """Runs of years without a good row, per place, cause and measure.

    A series is expected for every place and every cause that any row names, so
    the result may list each of these pairs.  The causes, a vocabulary of some
    hundred ids, are one array that every place unfolds; no rows are paired.
    """
    causes = export.select(F.array_sort(F.collect_set("cause_id"))).scalar()
    places = export.select("location_id").filter("location_id is not null").distinct()
    expected = places.select("location_id", F.explode(causes).alias("cause_id"))
    expected = expected.select("*", F.explode(F.array(*map(F.lit, measures))).alias("measure_id"))
    wanted = F.col("measure_id").isin(*measures) & F.col("year").between(first, last)
    for column, value in stratum.items():
        wanted &= F.col(column) == value
    present = good_rows(export).filter(wanted).groupBy(*SERIES).agg(F.collect_set(F.col("year").cast("int")).alias("present"))
    years = F.sequence(F.lit(first), F.lit(last))
    missing = F.when(F.col("present").isNull(), years).otherwise(F.array_except(years, F.col("present")))
    gaps = expected.join(present, list(SERIES), "left").select(*SERIES, missing.alias("missing"))
    return gaps.select(*SERIES, F.inline(runs(F.col("missing"))))


def cluster_centres(z: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean z per cause of every cluster, as one array of clusters per cause."""
    means = z.join(assignment, "location_id").groupBy("cluster_id", "cause_id").agg(F.avg("z").alias("centre"))
    return means.groupBy("cause_id").agg(F.collect_list(F.struct("cluster_id", "centre")).alias("centres"))


def transitions(yearly: DataFrame, scales: DataFrame, centres: DataFrame) -> DataFrame:
    """The nearest cluster of every place and year, and whether it changed.

    ``yearly`` has (location_id, cause_id, year, val), ``scales`` the mean and the
    deviation of each cause that the clusters were built on.  Years that lack one
    of these causes are left out.
    """
    n_causes = scales.select(F.count("*")).scalar()
    scaled = F.when(F.col("sd") == 0, 0.0).otherwise((F.col("val") - F.col("mean")) / F.col("sd"))
    rows = yearly.join(scales, "cause_id").join(centres, "cause_id").select("location_id", "year", scaled.alias("z"), F.inline("centres"))
    square = (F.col("z") - F.col("centre")) * (F.col("z") - F.col("centre"))
    near = rows.groupBy("location_id", "year", "cluster_id").agg(F.sum(square).alias("distance"), F.count("*").alias("n"))
    near = near.filter(F.col("n") == n_causes).groupBy("location_id", "year")
    near = near.agg(F.min_by("cluster_id", F.struct("distance", "cluster_id")).alias("cluster_id"))
    before = F.lag("cluster_id").over(Window.partitionBy("location_id").orderBy("year"))
    near = near.withColumn("previous_cluster_id", before)
    moved = F.coalesce(F.col("cluster_id") != F.col("previous_cluster_id"), F.lit(False)).alias("moved")
    return near.select("location_id", "year", "cluster_id", "previous_cluster_id", moved)
