"""Choropleth preparation: the nested lookup, slice maxima, colour classes,
legend ranges, hover labels and the per-feature map rows.

A *pair* is one (measure_name, cause_name) slice the map can show.  An
*entry* is the one value a pair shows for a place code.  Everything is
computed for all pairs in one pass; there is no per-slice loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.functions.numbers import plain_decimal_text, round2_half_even, round_half_up_int
from placestat.operators.star import MAP_MEASURES, RATE, STANDARDISED, Stratum, stratum_slice

# Share-of-maximum thresholds separating the six colour classes.
CLASS_THRESHOLDS = (0.16, 0.33, 0.5, 0.66, 0.83)
# Legend start of each class, as a share of the slice maximum.
LEGEND_STEPS = (0.0, 0.16, 0.33, 0.5, 0.66, 0.83)
# Colour of classes 0 to 5, light to dark.
PALETTE = ("#ffffb2", "#fed976", "#feb24c", "#fd8d3c", "#f03b20", "#bd0026")
# Colour of a boundary without data.
NO_DATA_COLOR = "#d3d3d3"
EN_DASH = "–"

PAIR = ["measure_name", "cause_name"]


def map_slice_rows(
    export: DataFrame,
    registry: DataFrame,
    measures: tuple[str, ...] = MAP_MEASURES,
    metric: str = RATE,
    stratum: Stratum = STANDARDISED,
) -> DataFrame:
    """Good rows of the map's slices joined to the location dimension."""
    rows = stratum_slice(export, metric, measures, stratum).select(
        "measure_name", "cause_name", "location_id", "val", "exported_at"
    )
    dims = registry.select("location_id", "location_name", "iso3_code")
    return rows.join(dims, "location_id", "inner")


def map_pairs(slice_rows: DataFrame, measures: tuple[str, ...] = MAP_MEASURES) -> DataFrame:
    """Every measure x cause combination of names present in the slice rows.

    The grid is built without a cross join: each distinct cause is expanded
    over the fixed list of measures the map asks for, then kept only where
    that measure occurs in the slice at all.
    """
    causes = slice_rows.select("cause_name").distinct()
    present = slice_rows.select("measure_name").distinct()
    grid = causes.select(
        F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure_name"), "cause_name"
    )
    return grid.join(present, "measure_name", "left_semi").select(*PAIR)


def slice_groups(slice_rows: DataFrame) -> DataFrame:
    """The chosen row of every (pair, place code), codeless rows included.

    The chosen row is the latest export, then the larger value, then the
    smaller location id.  Pairs, entries and maxima all derive from this
    one aggregate, so a plan that needs several of them scans and shuffles
    the export once and reuses the exchange.
    """
    return slice_rows.groupBy(*PAIR, "iso3_code").agg(
        F.max_by(
            F.struct("val", "location_name"),
            F.struct("exported_at", "val", (-F.col("location_id")).alias("neg_id")),
        ).alias("e")
    )


def pairs_of_groups(groups: DataFrame, measures: tuple[str, ...] = MAP_MEASURES) -> DataFrame:
    """``map_pairs`` computed from ``slice_groups`` (the same names occur)."""
    return map_pairs(groups.select(*PAIR), measures)


def nested_lookup_entries(slice_rows: DataFrame, grouped: bool = False) -> DataFrame:
    """One rounded value and name per pair and place code.

    The chosen row is the latest export, then the larger value, then the
    smaller location id.  Rows without a code make no entry.  With
    ``grouped`` the input is already ``slice_groups``.
    """
    groups = slice_rows if grouped else slice_groups(slice_rows)
    chosen = groups.filter(F.col("iso3_code").isNotNull())
    return chosen.select(
        *PAIR,
        "iso3_code",
        F.col("e.location_name").alias("location_name"),
        round2_half_even(F.col("e.val")).alias("val"),
    )


def slice_max(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Largest rounded value and entry count per pair (null max when empty)."""
    per_pair = entries.groupBy(*PAIR).agg(
        F.max("val").alias("max_val"), F.count("*").alias("n_entries")
    )
    return pairs.join(per_pair, PAIR, "left").select(
        *PAIR,
        "max_val",
        F.coalesce(F.col("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
    )


def share_class(val: Column, max_val: Column) -> Column:
    """Number of thresholds the share val / max_val strictly exceeds.

    A zero maximum gives class 0 instead of a division error.
    """
    share = F.try_divide(val, max_val)
    cls = F.lit(0)
    for t in CLASS_THRESHOLDS:
        cls = cls + F.when(share > F.lit(t), 1).otherwise(0)
    return F.when(share.isNull(), F.lit(0)).otherwise(cls).cast("int")


def class_color(cls: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in PALETTE]), cls + 1)


def classify_share_of_max(entries: DataFrame, maxima: DataFrame) -> DataFrame:
    """Colour class and colour of every entry."""
    joined = entries.join(maxima.select(*PAIR, "max_val"), PAIR, "inner")
    cls = share_class(F.col("val"), F.col("max_val"))
    return joined.select(*PAIR, "iso3_code", cls.alias("class")).withColumn(
        "color", class_color(F.col("class"))
    )


def legend_breaks(maxima: DataFrame) -> DataFrame:
    """Six legend ranges per pair with a maximum, rounded half up."""
    steps = F.array(*[F.lit(s) for s in LEGEND_STEPS])
    with_max = maxima.filter(F.col("max_val").isNotNull())
    exploded = with_max.select(*PAIR, "max_val", F.posexplode(steps).alias("class", "step"))
    n = len(LEGEND_STEPS)
    nxt = F.element_at(steps, F.least(F.col("class") + 2, F.lit(n)))
    range_from = round_half_up_int(F.col("step") * F.col("max_val"))
    range_to = F.when(
        F.col("class") < n - 1, round_half_up_int(nxt * F.col("max_val"))
    ).cast("bigint")
    out = exploded.select(
        *PAIR,
        F.col("class").cast("int").alias("class"),
        range_from.alias("range_from"),
        range_to.alias("range_to"),
    )
    label = F.when(
        F.col("range_to").isNull(), F.concat(F.col("range_from").cast("string"), F.lit("+"))
    ).otherwise(
        F.concat(
            F.col("range_from").cast("string"), F.lit(EN_DASH), F.col("range_to").cast("string")
        )
    )
    return out.withColumn("label", label).withColumn("color", class_color(F.col("class")))


def value_label(name: Column, measure: Column, val: Column) -> Column:
    return F.concat(name, F.lit("\n"), measure, F.lit(" rate per 100k: "), plain_decimal_text(val))


def value_labels(entries: DataFrame) -> DataFrame:
    """Hover text for every entry."""
    return entries.select(
        *PAIR,
        "iso3_code",
        value_label(F.col("location_name"), F.col("measure_name"), F.col("val")).alias("label"),
    )


def map_class_counts(classes: DataFrame) -> DataFrame:
    return classes.groupBy(*PAIR, "class").agg(F.count("*").alias("n_entries"))


def lookup_json(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """One JSON object per pair: code -> {name, val}; an empty pair gives {}."""
    members = entries.groupBy(*PAIR).agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.col("iso3_code"),
                    F.struct(F.col("location_name").alias("name"), F.col("val").alias("val")),
                )
            )
        ).alias("m")
    )
    joined = pairs.join(members, PAIR, "left")
    doc = F.coalesce(
        F.to_json(F.col("m"), {"ignoreNullFields": "false"}), F.lit("{}")
    )
    return joined.select(*PAIR, doc.alias("lookup_json"))


def map_coverage_gaps(entries: DataFrame, feature_codes: DataFrame) -> DataFrame:
    """Codes with data but no boundary, and boundary codes never with data."""
    data_codes = entries.select("iso3_code").distinct().withColumn("has_data", F.lit(True))
    shape_codes = (
        feature_codes.filter(F.col("iso3_code").isNotNull())
        .select("iso3_code")
        .distinct()
        .withColumn("has_shape", F.lit(True))
    )
    both = data_codes.join(shape_codes, "iso3_code", "full_outer")
    side = (
        F.when(F.col("has_shape").isNull(), F.lit("no_boundary"))
        .when(F.col("has_data").isNull(), F.lit("no_data"))
    )
    return both.select("iso3_code", side.alias("side")).filter(F.col("side").isNotNull())


def rate_map_rows(
    pairs: DataFrame,
    entries: DataFrame,
    maxima: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """One row per (pair, feature): every boundary in every slice.

    The pair list is bounded by the measures asked for times the cause
    vocabulary; it is evaluated once as a scalar subquery and expanded on
    each feature row, so no cross join is planned.  Features then look up
    their entry with an equi-join on (pair, code).
    """
    pair_list = pairs.select(F.collect_list(F.struct(*PAIR)).alias("p")).scalar()
    grid = features.select("feature_id", "iso3_code", F.explode(pair_list).alias("p")).select(
        F.col("p.measure_name").alias("measure_name"),
        F.col("p.cause_name").alias("cause_name"),
        "feature_id",
        "iso3_code",
    )
    scored = entries.join(maxima.select(*PAIR, "max_val"), PAIR, "inner").select(
        *PAIR,
        "iso3_code",
        "location_name",
        "val",
        share_class(F.col("val"), F.col("max_val")).alias("class"),
        F.lit(True).alias("matched"),
    )
    rows = grid.join(scored, PAIR + ["iso3_code"], "left")
    has = F.col("matched").isNotNull()
    return rows.select(
        *PAIR,
        "feature_id",
        "iso3_code",
        "location_name",
        "val",
        F.when(has, F.col("class")).cast("int").alias("class"),
        F.when(has, class_color(F.col("class"))).otherwise(F.lit(NO_DATA_COLOR)).alias("color"),
        F.when(
            has, value_label(F.col("location_name"), F.col("measure_name"), F.col("val"))
        ).alias("label"),
    )
