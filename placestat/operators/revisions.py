"""Revised estimates: one current row per grain.

Later exports re-issue the same grain with revised estimates.  The current
row of a grain is the one with the latest ``exported_at``; ties go to the
larger val, upper and lower, then to the smaller source file (and, for a
stable result, the smaller names).

Two aggregation levels: per grain and export time, then per grain.  The
first combines rows map-side before its shuffle, so repeated copies of one
row -- even a third of the export -- collapse inside their own tasks and
never meet in one; the second shuffles only one row per grain version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.functions.rules import GRAIN, good_rows

NAME_COLUMNS = (
    "cause_name",
    "location_name",
    "measure_name",
    "metric_name",
    "age_name",
    "sex_name",
)
PAYLOAD = ("val", "upper", "lower", "exported_at", "source_file") + NAME_COLUMNS

CURRENT_COLUMNS = list(GRAIN) + [
    "val",
    "upper",
    "lower",
    "exported_at",
    "source_file",
    "n_versions",
]


def _tie_order(with_time: bool = False, names: tuple[str, ...] = NAME_COLUMNS) -> Column:
    """Ordering key whose minimum is the preferred row.

    Without ``with_time`` it orders rows of one export time; with it, the
    latest export time comes first.
    """
    keys = []
    if with_time:
        keys.append((-F.unix_micros("exported_at")).alias("k_time"))
    keys += [
        (-F.col("val")).alias("k_val"),
        (-F.col("upper")).alias("k_upper"),
        (-F.col("lower")).alias("k_lower"),
        F.col("source_file").alias("k_file"),
    ]
    keys += [F.col(c).alias(f"k_{c}") for c in names]
    return F.struct(*keys)


def _payload(columns: tuple[str, ...] = PAYLOAD) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _unpack(df: DataFrame, extra: list[str], columns: tuple[str, ...] = PAYLOAD) -> DataFrame:
    return df.select(*GRAIN, *[F.col(f"w.{c}").alias(c) for c in columns], *extra)


def prepared_good_rows(export: DataFrame) -> DataFrame:
    return good_rows(export).withColumn("year", F.col("year").cast("smallint"))


def versions(good: DataFrame) -> DataFrame:
    """One preferred row per (grain, exported_at), plus the smallest val."""
    return good.groupBy(*GRAIN, "exported_at").agg(
        F.min_by(_payload(), _tie_order()).alias("w"), F.min("val").alias("min_val")
    )


def current_rows(export: DataFrame) -> DataFrame:
    """Current row of every grain among good rows, with ``n_versions``."""
    per_version = versions(prepared_good_rows(export))
    per_grain = per_version.groupBy(*GRAIN).agg(
        F.max_by(F.col("w"), F.col("exported_at")).alias("w"),
        F.count("*").cast("int").alias("n_versions"),
    )
    return _unpack(per_grain, ["n_versions"])


VERSION_COLUMNS = [*GRAIN, "exported_at", "val", "upper", "lower", "source_file"]


def version_rows(export: DataFrame) -> DataFrame:
    """The preferred row of every grain and export time among good rows."""
    return _unpack(versions(prepared_good_rows(export)), []).select(*VERSION_COLUMNS)


def file_versions(export: DataFrame) -> DataFrame:
    """The preferred row of every grain, export time and file among good rows.

    Unlike ``version_rows`` this keeps what other files of the same time replace, so
    that a file can be taken back.
    """
    best = prepared_good_rows(export).groupBy(*GRAIN, "exported_at", "source_file")
    best = best.agg(F.max(F.struct("val", "upper", "lower")).alias("best"))
    return best.select("*", "best.*").select(*VERSION_COLUMNS)


_VERSION_PAYLOAD = ("val", "upper", "lower", "exported_at", "source_file")


def versions_of(rows: DataFrame) -> DataFrame:
    """One row per grain and export time among stored versions.

    Versions may come from several exports, which can each have a row for one
    export time; the same preference decides between them.
    """
    best = rows.groupBy(*GRAIN, "exported_at").agg(F.min_by(_payload(_VERSION_PAYLOAD), _tie_order(names=())).alias("w"))
    return _unpack(best, [], _VERSION_PAYLOAD)


def latest_versions(rows: DataFrame) -> DataFrame:
    """The current row of every grain among stored versions, with ``n_versions``.

    Stored versions hold few copies, so the rows are dealt by grain once, as they
    are; both groupings then work on what a task has.
    """
    columns = _VERSION_PAYLOAD
    per_version = versions_of(rows.repartition(*GRAIN)).select(*GRAIN, "exported_at", _payload(columns).alias("w"))
    latest = per_version.groupBy(*GRAIN).agg(F.max_by("w", "exported_at").alias("w"), F.count("*").cast("int").alias("n_versions"))
    return _unpack(latest, ["n_versions"], columns)


def withdrawn_estimates(rows: DataFrame) -> DataFrame:
    """Every grain's current row before and after taking the ``withdrawn`` versions out.

    ``old`` is the current row of all versions, ``new`` that of the others, null
    without any, and ``n_versions`` counts the others.
    """
    order, kept = _tie_order(names=()), ~F.col("withdrawn")
    per_version = rows.repartition(*GRAIN).groupBy(*GRAIN, "exported_at").agg(
        F.min_by(_payload(("withdrawn", *_VERSION_PAYLOAD)), order).alias("old"),
        F.min_by(_payload(_VERSION_PAYLOAD), F.when(kept, order)).alias("new"),
    )
    new_time = F.when(F.col("new").isNotNull(), F.col("exported_at"))
    return per_version.groupBy(*GRAIN).agg(
        F.max_by("old", "exported_at").alias("old"),
        F.max_by("new", new_time).alias("new"),
        F.count("new").cast("int").alias("n_versions"),
    )


def remaining_estimates(found: DataFrame) -> DataFrame:
    """The current rows that ``withdrawn_estimates`` leaves, as ``latest_versions`` gives them."""
    return _unpack(found.filter("n_versions > 0").withColumnRenamed("new", "w"), ["n_versions"], _VERSION_PAYLOAD)


def revision_changes(export: DataFrame) -> DataFrame:
    """Grains exported at two or more times: first and current estimates.

    The first estimate is the val of the earliest export time (ties to the
    smaller val); the current one is chosen as in ``current_rows``.
    """
    per_version = versions(prepared_good_rows(export))
    per_grain = per_version.groupBy(*GRAIN).agg(
        F.count("*").alias("n_times"),
        F.min_by(F.col("min_val"), F.col("exported_at")).alias("first_val"),
        F.min("exported_at").alias("first_exported_at"),
        F.max_by(F.col("w.val"), F.col("exported_at")).alias("current_val"),
        F.max("exported_at").alias("current_exported_at"),
    )
    rel = F.when(
        F.col("first_val") != 0,
        (F.col("current_val") - F.col("first_val")) / F.abs(F.col("first_val")),
    )
    return per_grain.filter(F.col("n_times") >= 2).select(
        *[F.col(c).cast("int").alias(c) if c == "year" else F.col(c) for c in GRAIN],
        "first_val",
        "current_val",
        "first_exported_at",
        "current_exported_at",
        rel.alias("rel_change"),
    )
