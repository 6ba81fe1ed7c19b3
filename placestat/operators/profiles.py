"""Place profiles for clustering: one value per place and cause.

The profile of a place is its DALY rate per cause in one stratum.  Cells
are keyed by cause id (two spellings of one cause are one cell) and
average all slice rows of the cell.  Only places with a value for every
cause can be clustered; their values are z-scored per cause with the
population standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.operators.star import DALYS, RATE, STANDARDISED, Stratum, stratum_slice


def profile_cells(
    export: DataFrame,
    registry: DataFrame,
    measure: str = DALYS,
    metric: str = RATE,
    stratum: Stratum = STANDARDISED,
) -> DataFrame:
    """(location_id, cause_id, val, n_rows): mean of the slice rows per cell.

    Places whose stored code is null are dropped, as the clustering keys
    places by code.
    """
    rows = stratum_slice(export, metric, (measure,), stratum).select(
        "location_id", "cause_id", "val"
    )
    coded = registry.filter(F.col("iso3_code").isNotNull()).select("location_id")
    return (
        rows.join(coded, "location_id", "left_semi")
        .groupBy("location_id", "cause_id")
        .agg(F.avg("val").alias("val"), F.count("*").alias("n_rows"))
    )


def complete_cases(cells: DataFrame) -> DataFrame:
    """Cells per place and whether the place has every cause."""
    n_features = cells.select(F.countDistinct("cause_id")).scalar()
    per_place = cells.groupBy("location_id").agg(F.count("*").cast("int").alias("n_causes"))
    return per_place.withColumn("complete", F.col("n_causes") == n_features)


def complete_cells(cells: DataFrame) -> DataFrame:
    keep = complete_cases(cells).filter("complete").select("location_id")
    return cells.join(keep, "location_id", "left_semi")


def cause_scales(full: DataFrame) -> DataFrame:
    """Mean and population deviation per cause over complete places; the deviation
    is 0 where all have one value."""
    flat = (F.max("val") == F.min("val")) | (F.stddev_pop("val") == 0)
    sd = F.when(flat, 0.0).otherwise(F.stddev_pop("val"))
    return full.groupBy("cause_id").agg(F.avg("val").alias("mean"), sd.alias("sd"))


def standardize(cells: DataFrame) -> DataFrame:
    """z = (val - mean) / population sd per cause over complete places.

    A cause with one value across places (max equals min) gives zeros.
    The per-cause statistics are one small aggregate joined back.
    """
    full = complete_cells(cells)
    joined = full.join(cause_scales(full), "cause_id", "inner")
    z = F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("val") - F.col("mean")) / F.col("sd"))
    return joined.select("location_id", "cause_id", z.alias("z"))


def feature_points(z: DataFrame) -> DataFrame:
    """One row per place: its z values as an array in cause_id order."""
    return z.groupBy("location_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("cause_id", "z"))), lambda s: s.getField("z")
        ).alias("features")
    )
