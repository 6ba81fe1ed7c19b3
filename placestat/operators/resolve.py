"""Resolving place names to three-letter codes.

Order of preference for a stored location: the hand-kept override whose
name equals the location name exactly (binary), else the best gazetteer
alias, else no code.

Gazetteer matching folds both strings (NFKD, combining marks removed,
lower case, trimmed) and accepts an alias when the folded forms are equal
('exact') or one contains the other ('contains').  The best candidate is:
exact before contains, then lower alias priority, then the smaller offset
of the shorter string in the longer, then the shorter folded alias, then
the smaller code, then the smaller raw alias.

Containment is found with an equi-join, not by comparing every name with
every alias: each longer string is indexed by its 3-grams with their
offsets, each shorter string is looked up by its rarest 3-gram, and every
hit is verified with an exact substring test.  Strings shorter than three
code points are looked up whole.  Only distinct names are folded and
matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.functions.text import fold_name_udf

GRAM = 3
METHOD_OVERRIDE = "override"
METHOD_EXACT = "exact"
METHOD_CONTAINS = "contains"


# -- overrides -----------------------------------------------------------------
def override_lookup(names: DataFrame, overrides: DataFrame, name_col: str = "location_name") -> DataFrame:
    """Code of the override whose name equals each name exactly, else null."""
    o = overrides.select(F.col("name").alias(name_col), F.col("code"))
    return names.join(o, name_col, "left")


# -- folding ---------------------------------------------------------------------
def _folded_names(names: DataFrame) -> DataFrame:
    distinct = names.select("location_name").distinct()
    return distinct.withColumn("norm", fold_name_udf("location_name"))


def _folded_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.select("code", "alias", "priority").withColumn("norm", fold_name_udf("alias"))


# -- containment by gram index ---------------------------------------------------------
def _grams(text: Column, size: int) -> Column:
    """Array of struct(gram, pos) of all substrings of ``size`` code points."""
    n = F.char_length(text)
    positions = F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        positions,
        lambda p: F.struct(F.substring(text, p + 1, size).alias("gram"), p.alias("pos")),
    )


def containments(shorts: DataFrame, longs: DataFrame) -> DataFrame:
    """Pairs (short_id, long_id, position) where the string ``t`` of ``shorts``
    occurs in the longer string ``s`` of ``longs``; position is the first
    0-based code-point offset.  Only pairs with len(t) < len(s) are returned.

    ``shorts`` has columns (short_id, t); ``longs`` has (long_id, s).
    """
    long_index = longs.select(
        "long_id",
        "s",
        F.inline(
            F.concat(*[_grams(F.col("s"), size) for size in range(1, GRAM + 1)])
        ),
    )
    freq = long_index.groupBy("gram").agg(F.count("*").alias("freq"))
    t_len = F.char_length("t")
    # Short strings of at least GRAM code points: choose their rarest gram.
    long_t = shorts.filter(t_len >= GRAM).select(
        "short_id", "t", F.inline(_grams(F.col("t"), GRAM)).alias("gram", "k")
    )
    chosen = (
        long_t.join(freq, "gram", "inner")
        .groupBy("short_id", "t")
        .agg(F.min_by(F.struct("gram", "k"), F.struct("freq", "k")).alias("g"))
        .select("short_id", "t", F.col("g.gram").alias("gram"), F.col("g.k").alias("k"))
    )
    # Shorter strings are looked up whole.
    tiny_t = shorts.filter((t_len > 0) & (t_len < GRAM)).select(
        "short_id", "t", F.col("t").alias("gram"), F.lit(0).alias("k")
    )
    probes = chosen.unionByName(tiny_t)
    hits = probes.join(long_index, "gram", "inner")
    start = F.col("pos") - F.col("k")
    verified = hits.filter(
        (start >= 0)
        & (F.char_length("t") < F.char_length("s"))
        & (F.substring(F.col("s"), start + 1, F.char_length("t")) == F.col("t"))
    )
    return verified.groupBy("short_id", "long_id").agg(F.min(start).alias("position"))


def fuzzy_name_match(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Best gazetteer alias per distinct ``location_name``: code, method, alias."""
    folded = _folded_names(names)
    gaz = _folded_aliases(aliases).filter(F.col("norm") != "")
    usable = folded.filter(F.col("norm") != "")

    exact = usable.join(gaz, "norm", "inner").select(
        "location_name",
        "code",
        "alias",
        "priority",
        F.lit(0).alias("method_rank"),
        F.lit(0).alias("position"),
        F.char_length("norm").alias("alias_len"),
    )

    name_side = usable.select(
        F.col("location_name").alias("name_key"), F.col("norm").alias("name_norm")
    ).distinct()
    alias_side = gaz.select(
        F.struct("code", "alias", "priority").alias("alias_key"), F.col("norm").alias("alias_norm")
    ).distinct()
    # Alias inside the name, and name inside the alias.
    alias_in_name = containments(
        alias_side.select(F.col("alias_key").alias("short_id"), F.col("alias_norm").alias("t")),
        name_side.select(F.col("name_key").alias("long_id"), F.col("name_norm").alias("s")),
    ).select(F.col("long_id").alias("name_key"), F.col("short_id").alias("alias_key"), "position")
    name_in_alias = containments(
        name_side.select(F.col("name_key").alias("short_id"), F.col("name_norm").alias("t")),
        alias_side.select(F.col("alias_key").alias("long_id"), F.col("alias_norm").alias("s")),
    ).select(F.col("short_id").alias("name_key"), F.col("long_id").alias("alias_key"), "position")
    partial = (
        alias_in_name.unionByName(name_in_alias)
        .join(alias_side, "alias_key", "inner")
        .select(
            F.col("name_key").alias("location_name"),
            F.col("alias_key.code").alias("code"),
            F.col("alias_key.alias").alias("alias"),
            F.col("alias_key.priority").alias("priority"),
            F.lit(1).alias("method_rank"),
            "position",
            F.char_length("alias_norm").alias("alias_len"),
        )
    )
    candidates = exact.unionByName(partial)
    best = candidates.groupBy("location_name").agg(
        F.min_by(
            F.struct("code", "method_rank", "alias"),
            F.struct("method_rank", "priority", "position", "alias_len", "code", "alias"),
        ).alias("b")
    )
    method = F.when(F.col("b.method_rank") == 0, F.lit(METHOD_EXACT)).when(
        F.col("b.method_rank") == 1, F.lit(METHOD_CONTAINS)
    )
    return folded.select("location_name").join(best, "location_name", "left").select(
        "location_name",
        F.col("b.code").alias("code"),
        method.alias("method"),
        F.col("b.alias").alias("alias"),
    )


def resolve_codes(registry: DataFrame, overrides: DataFrame, aliases: DataFrame) -> DataFrame:
    """Code and method per stored location: override, gazetteer, or none.

    Names with an override skip the gazetteer search entirely.
    """
    regs = registry.select("location_id", "location_name")
    with_override = override_lookup(regs, overrides).withColumnRenamed("code", "override_code")
    need_search = with_override.filter(F.col("override_code").isNull()).select("location_name")
    fuzzy = fuzzy_name_match(need_search, aliases).select(
        "location_name", F.col("code").alias("fuzzy_code"), F.col("method").alias("fuzzy_method")
    )
    joined = with_override.join(fuzzy, "location_name", "left")
    has_override = F.col("override_code").isNotNull()
    return joined.select(
        "location_id",
        "location_name",
        F.when(has_override, F.col("override_code")).otherwise(F.col("fuzzy_code")).alias(
            "iso3_code"
        ),
        F.when(has_override, F.lit(METHOD_OVERRIDE))
        .otherwise(F.col("fuzzy_method"))
        .alias("method"),
    )


def unmatched_names(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("iso3_code").isNull()).select("location_id", "location_name")


def shared_codes(resolved: DataFrame) -> DataFrame:
    """Codes given to two or more stored locations."""
    return (
        resolved.filter(F.col("iso3_code").isNotNull())
        .groupBy("iso3_code")
        .agg(
            F.count("*").cast("int").alias("n_locations"),
            F.array_sort(F.collect_list("location_id")).alias("location_ids"),
        )
        .filter(F.col("n_locations") >= 2)
    )


def registry_code_changes(registry: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored codes a resolution run would change (null-safe comparison)."""
    stored = registry.select("location_id", F.col("iso3_code").alias("stored_code"))
    new = resolved.select("location_id", F.col("iso3_code").alias("resolved_code"), "method")
    joined = stored.join(new, "location_id", "inner")
    return joined.filter(~F.col("stored_code").eqNullSafe(F.col("resolved_code"))).select(
        "location_id", "stored_code", "resolved_code", "method"
    )


# -- changes to the location dimension -----------------------------------------------
def add_column_if_absent(dim: DataFrame, name: str = "iso3_code", dtype: str = "string") -> DataFrame:
    """Add a nullable column unless it exists; an existing column is kept as is."""
    if name in dim.columns:
        return dim
    return dim.withColumn(name, F.lit(None).cast(dtype))


def keyed_update(dim: DataFrame, codes: DataFrame) -> DataFrame:
    """Set ``iso3_code`` by ``location_id`` from ``codes`` (location_id, code);
    rows without a code keep their stored value.  Never inserts or deletes."""
    base = add_column_if_absent(dim)
    joined = base.join(codes.select("location_id", F.col("code").alias("_new")), "location_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("_new"), F.col("iso3_code")).alias("iso3_code") if c == "iso3_code" else F.col(c)
            for c in base.columns
        ]
    )


def override_codes(dim: DataFrame, overrides: DataFrame) -> DataFrame:
    """(location_id, code) for dimension rows whose name has an override."""
    return override_lookup(dim.select("location_id", "location_name"), overrides).filter(
        F.col("code").isNotNull()
    ).select("location_id", "code")


def new_locations(export: DataFrame, dim: DataFrame) -> DataFrame:
    """Export locations missing from the dimension, named by their latest
    export (ties to the greatest name); region and code are null."""
    latest = export.groupBy("location_id").agg(
        F.max(F.struct("exported_at", "location_name")).getField("location_name").alias(
            "location_name"
        )
    )
    missing = latest.join(dim.select("location_id"), "location_id", "left_anti")
    return missing.select(
        "location_id",
        "location_name",
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("iso3_code"),
    )
