"""Row rules of the warehouse schema, as column expressions.

A row of the flat export is *bad* when it cannot be stored in the star
schema: an estimate or bound is null or NaN, the year does not fit a
smallint, an id, a name or the year is missing, or a name is longer than its
column allows.  Lengths count code
points without trimming.  Everything else is a *good* row.  Bounds are not
checked against the estimate here (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longest allowed name, in code points, per name column of the schema.
NAME_LIMITS = {
    "cause_name": 200,
    "location_name": 200,
    "measure_name": 100,
    "metric_name": 50,
    "age_name": 50,
    "sex_name": 20,
}

# Range of the smallint year column.
YEAR_MIN, YEAR_MAX = -32768, 32767

VALUE_COLUMNS = ("val", "upper", "lower")

# The six dimensions of the star schema: (dimension word, id column, name column).
DIMENSIONS = (
    ("cause", "cause_id", "cause_name"),
    ("location", "location_id", "location_name"),
    ("measure", "measure_id", "measure_name"),
    ("metric", "metric_id", "metric_name"),
    ("age", "age_id", "age_name"),
    ("sex", "sex_id", "sex_name"),
)

# Grain of one estimate.
GRAIN = ("cause_id", "location_id", "measure_id", "metric_id", "age_id", "sex_id", "year")


def rule_conditions() -> list[tuple[str, Column]]:
    """Every column rule as (rule name, condition true when the row breaks it)."""
    rules: list[tuple[str, Column]] = []
    for c in VALUE_COLUMNS:
        rules.append((f"{c}_null", F.col(c).isNull()))
    for c in VALUE_COLUMNS:
        rules.append((f"{c}_nan", F.coalesce(F.isnan(c), F.lit(False))))
    rules.append(
        (
            "year_range",
            F.coalesce(~F.col("year").between(YEAR_MIN, YEAR_MAX), F.lit(False)),
        )
    )
    for c, limit in NAME_LIMITS.items():
        rules.append((f"{c}_length", F.coalesce(F.char_length(c) > limit, F.lit(False))))
    return rules


def is_good() -> Column:
    """True for rows that pass every rule.

    Written as a plain conjunction so that the null checks reach the parquet
    scan as pushed filters.
    """
    cond = F.lit(True)
    for c in VALUE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    for _, id_column, _ in DIMENSIONS:
        cond = cond & F.col(id_column).isNotNull()
    cond = cond & F.col("year").between(YEAR_MIN, YEAR_MAX)
    for c, limit in NAME_LIMITS.items():
        cond = cond & (F.char_length(c) <= limit)
    return cond


def broken_rules() -> Column:
    """Array of the names of the rules a row breaks (empty for good rows)."""
    needed = ["year", *(column for _, *pair in DIMENSIONS for column in pair)]
    rules = rule_conditions() + [(f"{column}_missing", F.col(column).isNull()) for column in needed]
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def good_rows(export: DataFrame) -> DataFrame:
    return export.filter(is_good())


def bad_rows(export: DataFrame) -> DataFrame:
    """Bad rows with the rules they broke, for the quarantine table."""
    return export.filter(~F.coalesce(is_good(), F.lit(False))).withColumn("broken_rules", broken_rules())
