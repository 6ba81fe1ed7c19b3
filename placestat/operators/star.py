"""The joined star and the slices the map and the clustering read.

All name filters compare binary strings: case and blanks count, exactly as
the export spells them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestat.functions.rules import good_rows

DEATHS = "Deaths"
DALYS = "DALYs (Disability-Adjusted Life Years)"
RATE = "Rate"
NUMBER = "Number"
ALL_CAUSES = "All causes"
MAP_MEASURES = (DEATHS, DALYS)


@dataclass(frozen=True)
class Stratum:
    """One age group, sex and year of the export."""

    year: int = 2023
    age_name: str = "Age-standardized"
    sex_name: str = "Both"

    def condition(self):
        return (
            (F.col("year") == F.lit(self.year))
            & (F.col("age_name") == F.lit(self.age_name))
            & (F.col("sex_name") == F.lit(self.sex_name))
        )


STANDARDISED = Stratum()
ALL_AGES = Stratum(age_name="All ages")


def star_join(export: DataFrame, registry: DataFrame) -> DataFrame:
    """Good export rows joined to the stored location dimension.

    Location name and code come from the dimension; other names come from
    the export row.  Rows of places missing from the dimension are dropped
    (inner join).  The dimension side is small and Spark broadcasts it when
    its size estimate is below the broadcast threshold; adaptive execution
    switches to a broadcast at run time otherwise.
    """
    facts = good_rows(export).select(
        "cause_id",
        "cause_name",
        "location_id",
        "measure_id",
        "measure_name",
        "metric_id",
        "metric_name",
        "age_id",
        "sex_id",
        "year",
        "val",
    )
    dims = registry.select("location_id", "location_name", "iso3_code")
    return facts.join(dims, "location_id", "inner").select(
        "cause_id",
        "cause_name",
        "location_id",
        "location_name",
        "iso3_code",
        "measure_id",
        "measure_name",
        "metric_id",
        "metric_name",
        "age_id",
        "sex_id",
        "year",
        "val",
    )


def stored_star(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Stored facts with the names that their stored dimensions give.

    ``dimensions`` maps each dimension word to its table.  Facts whose id is
    missing from a dimension are dropped.
    """
    for word, table in dimensions.items():
        facts = facts.join(table.select(f"{word}_id", f"{word}_name"), f"{word}_id")
    return facts.select(*(f"{word}_name" for word in dimensions), "year", "val", "upper", "lower")


def star_slice_query(
    star: DataFrame, metric: str = RATE, measures: tuple[str, ...] = MAP_MEASURES
) -> DataFrame:
    """The map's source rows: one metric and a set of measures, any stratum."""
    return star.filter(
        (F.col("metric_name") == F.lit(metric)) & F.col("measure_name").isin(*measures)
    ).select("iso3_code", "location_name", "cause_name", "measure_name", "val")


def star_preview(star: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` joined rows in name order, for a visual check."""
    cols = ["cause_name", "location_name", "measure_name", "metric_name", "val"]
    return star.select(*cols).orderBy(*cols).limit(n)


def sorted_domain(slice_rows: DataFrame) -> DataFrame:
    """Sorted distinct measures and causes the map offers as choices."""
    values = slice_rows.select(
        F.inline(
            F.array(
                F.struct(F.lit("measure").alias("domain"), F.col("measure_name").alias("value")),
                F.struct(F.lit("cause").alias("domain"), F.col("cause_name").alias("value")),
            )
        )
    ).distinct()
    # One window partition per domain; each holds only distinct names.
    w = Window.partitionBy("domain").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def stratum_slice(
    export: DataFrame,
    metric: str,
    measures: tuple[str, ...],
    stratum: Stratum,
) -> DataFrame:
    """Good export rows of one metric, some measures and one stratum."""
    return good_rows(export).filter(
        (F.col("metric_name") == F.lit(metric))
        & F.col("measure_name").isin(*measures)
        & stratum.condition()
    )
