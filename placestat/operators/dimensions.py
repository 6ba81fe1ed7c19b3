"""Dimensions of the star schema and their key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.names import clean_name
from placestat.functions.rules import DIMENSIONS


def dimension_pairs(export: DataFrame) -> DataFrame:
    """Distinct (dimension, id, name) over all six dimensions in one pass.

    Each row is unfolded into its six pairs and deduplicated with a hash
    aggregate, so map-side partial aggregation removes repeats before the
    shuffle.  Names compare exactly.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(word).alias("dimension"),
                F.col(id_col).cast("bigint").alias("id"),
                F.col(name_col).alias("name"),
            )
            for word, id_col, name_col in DIMENSIONS
        ]
    )
    return export.select(F.inline(pairs)).distinct()


def dimension_table(pairs: DataFrame, word: str) -> DataFrame:
    """The ``dim_<word>`` table, with the export's column names and id type."""
    id_col, name_col = next((i, n) for w, i, n in DIMENSIONS if w == word)
    id_type = "bigint" if id_col == "location_id" else "int"
    return pairs.filter(F.col("dimension") == F.lit(word)).select(
        F.col("id").cast(id_type).alias(id_col), F.col("name").alias(name_col)
    )


def check_primary_key(pairs: DataFrame) -> DataFrame:
    """Dimension ids with two or more names, with the names sorted by code point."""
    return (
        pairs.groupBy("dimension", "id")
        .agg(F.count("*").cast("int").alias("n_names"), F.collect_list("name").alias("names"))
        .filter(F.col("n_names") > 1)
        .select("dimension", "id", "n_names", F.array_sort("names").alias("names"))
    )


def check_foreign_keys(export: DataFrame, locations: DataFrame) -> DataFrame:
    """Export location ids missing from the stored location dimension.

    Rows are counted per id before the anti-join, so only one row per
    place reaches the join.
    """
    per_place = export.groupBy("location_id").agg(F.count("*").alias("n_rows"))
    known = locations.select("location_id")
    return per_place.join(known, "location_id", "left_anti")


def conformed_names(good: DataFrame) -> DataFrame:
    """One correctly spelled name for every dimension id.

    Returns (dimension, id, name, n_spellings).  The name is the cleaned one of
    the id's latest export, ties to the greatest; ``n_spellings`` counts the
    different names before cleaning.  Rows are first combined by exact name, so
    cleaning and choosing touch only the vocabulary.
    """
    named = [
        F.struct(F.lit(word).alias("dimension"), F.col(key).cast("bigint").alias("id"), F.col(name).alias("spelling"), "exported_at")
        for word, key, name in DIMENSIONS
    ]
    spellings = good.select(F.inline(F.array(*named))).groupBy("dimension", "id", "spelling").agg(F.max("exported_at").alias("last"))
    best = F.max(F.struct("last", clean_name(F.col("spelling")).alias("name")))["name"]
    return spellings.groupBy("dimension", "id").agg(best.alias("name"), F.count("*").cast("int").alias("n_spellings"))
