"""Data-quality reports over the flat export.

Each report is one aggregation pass.  Reports that count per rule unfold
the per-row flags into rows with ``inline`` rather than running one job
per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.rules import GRAIN, good_rows, is_good, rule_conditions
from placestat.sources.tables import EXPORT_SCHEMA


def check_column_rules(export: DataFrame) -> DataFrame:
    """Rows breaking each column rule; one row per rule, zero counts kept."""
    rules = rule_conditions()
    counts = export.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(f"r{i}") for i, (_, cond) in enumerate(rules)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("n_rows"),
                    )
                    for i, (name, _) in enumerate(rules)
                ]
            )
        )
    )


def exact_repeat_rows(export: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column.

    Spark's grouping treats null as equal to null and NaN as equal to NaN,
    which is the copy rule.  Missing optional columns are compared as null.  Most
    rows have no copy, so rows are first counted by their hash, and whole rows are
    grouped only where a hash comes twice.
    """
    cols = [f.name for f in EXPORT_SCHEMA.fields]
    present = set(export.columns)
    keyed = export.select(
        *[F.col(c) if c in present else F.lit(None).cast(EXPORT_SCHEMA[c].dataType).alias(c) for c in cols]
    )
    hashed = keyed.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).filter("_n >= 2").select("_hash")
    candidates = hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    groups = candidates.groupBy(*cols).agg(F.count("*").alias("n_copies"))
    return groups.filter(F.col("n_copies") >= 2).select(
        "source_file", *GRAIN, "val", "n_copies"
    )


def interval_consistency(export: DataFrame) -> DataFrame:
    """Inverted bounds and estimates outside their bounds, per measure and metric."""
    good = good_rows(export)
    lo = F.least("lower", "upper")
    hi = F.greatest("lower", "upper")
    return good.groupBy("measure_id", "metric_id").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.col("lower") > F.col("upper"), 1).otherwise(0)).cast("bigint").alias(
            "n_inverted"
        ),
        F.sum(F.when((F.col("val") < lo) | (F.col("val") > hi), 1).otherwise(0))
        .cast("bigint")
        .alias("n_outside"),
    )


def export_file_summary(export: DataFrame) -> DataFrame:
    """Rows, bad rows, places and export times per delivered file."""
    has_group = (
        F.max(F.col("population_group_id").isNotNull())
        if "population_group_id" in export.columns
        else F.lit(False)
    )
    return export.groupBy("source_file").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.count("*").alias("n_rows"),
        F.sum(F.when(is_good(), 0).otherwise(1)).cast("bigint").alias("n_bad"),
        F.countDistinct("location_id").alias("n_locations"),
        has_group.alias("has_population_group"),
    )


def approx_distinct_grains(export: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct grains per place, with exact row counts.

    Sketches merge across partitions, so a place holding a large share of
    the rows is still combined map-side.
    """
    grain = F.struct("cause_id", "measure_id", "metric_id", "age_id", "sex_id", "year")
    return export.groupBy("location_id").agg(
        F.approx_count_distinct(grain, rsd).cast("bigint").alias("approx_grains"),
        F.count("*").alias("n_rows"),
    )


def approx_val_quantiles(export: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the estimates per
    measure, metric and cause (Greenwald-Khanna sketches, rank error
    about 1 / accuracy of the group size)."""
    q = F.percentile_approx("val", [0.1, 0.5, 0.9], accuracy)
    agg = good_rows(export).groupBy("measure_id", "metric_id", "cause_id").agg(
        F.count("*").alias("n_rows"), q.alias("q")
    )
    return agg.select(
        "measure_id",
        "metric_id",
        "cause_id",
        "n_rows",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )
