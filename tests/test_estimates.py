"""Sketch-based estimates against exact counts and ranks computed by DuckDB,
and the resolution reports against brute force over the resolved rows."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from placestat.operators.quality import exact_repeat_rows
from placestat.plans import load, resolution
from placestat.plans.star import GOOD_ROWS_SQL
from placestat.sources.tables import EXPORT_SCHEMA


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_grains_within_five_percent(spark, folder):
    _, exact = duckdb_rows(
        folder,
        """
        SELECT location_id,
               count(DISTINCT (cause_id, measure_id, metric_id, age_id, sex_id, year)) AS n_grains,
               count(*) AS n_rows
        FROM burden_rows GROUP BY location_id
        """,
    )
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["location_id"]: r for r in load.approx_distinct_grains(spark, folder).collect()}
    assert set(got) == set(want)
    for loc, (n_grains, n_rows) in want.items():
        assert got[loc]["n_rows"] == n_rows
        assert abs(got[loc]["approx_grains"] - n_grains) <= 0.05 * n_grains, loc


def _exact_rank(values: list[float], q: float) -> int:
    """1-based rank of the smallest value with at least q * n values at or below it."""
    return max(1, math.ceil(q * len(values) - 1e-9))


def test_val_quantiles_within_one_percent_of_rank(spark, folder):
    _, rows = duckdb_rows(
        folder,
        f"""
        SELECT measure_id, metric_id, cause_id, list(val ORDER BY val) AS vals
        FROM ({GOOD_ROWS_SQL}) GROUP BY measure_id, metric_id, cause_id
        """,
    )
    want = {(r[0], r[1], r[2]): r[3] for r in rows}
    got = {
        (r["measure_id"], r["metric_id"], r["cause_id"]): r
        for r in load.approx_val_quantiles(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, vals in want.items():
        row = got[key]
        assert row["n_rows"] == len(vals)
        slack = max(1, math.floor(0.01 * len(vals)))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = row[col]
            lo = bisect.bisect_left(vals, value) + 1
            hi = bisect.bisect_right(vals, value)
            assert lo <= hi, (key, col, value)  # the value is one of the group's vals
            target = _exact_rank(vals, q)
            # Some rank held by the returned value lies within the slack.
            assert lo - slack <= target <= hi + slack, (key, col, value)


def _resolved(spark, folder):
    return resolution.resolve_codes(spark, folder).collect()


def test_unmatched_names_are_the_null_codes(spark, folder):
    resolved = _resolved(spark, folder)
    want = sorted((r["location_id"], r["location_name"]) for r in resolved if r["iso3_code"] is None)
    got = sorted(tuple(r) for r in resolution.unmatched_names(spark, folder).collect())
    assert got == want


def test_shared_codes_brute_force(spark, folder):
    by_code: dict[str, list[int]] = {}
    for r in _resolved(spark, folder):
        if r["iso3_code"] is not None:
            by_code.setdefault(r["iso3_code"], []).append(r["location_id"])
    want = sorted((c, len(ids), sorted(ids)) for c, ids in by_code.items() if len(ids) >= 2)
    got = sorted(
        (r["iso3_code"], r["n_locations"], list(r["location_ids"]))
        for r in resolution.shared_codes(spark, folder).collect()
    )
    assert got == want


def test_registry_code_changes_brute_force(spark, folder):
    _, registry = duckdb_rows(folder, "SELECT location_id, iso3_code FROM location_registry")
    resolved = {r["location_id"]: r for r in _resolved(spark, folder)}
    want = sorted(
        (loc, stored, resolved[loc]["iso3_code"], resolved[loc]["method"])
        for loc, stored in registry
        if loc in resolved and stored != resolved[loc]["iso3_code"]
    )
    got = sorted(
        tuple(r) for r in resolution.registry_code_changes(spark, folder).collect()
    )
    assert got == want


def test_copies_are_grouped_only_where_a_hash_repeats(spark, capsys):
    # Made-up rows: a NaN and a null equal their like, and nulls in other places do not.
    rows = [(1, None, float("nan"))] * 3 + [(None, 1, 2.0), (1, None, 2.0), (2, 2, -0.0), (2, 2, 0.0)]
    export = spark.createDataFrame(rows, "cause_id int, sex_id int, val double")
    for field in EXPORT_SCHEMA.fields:
        if field.name not in export.columns:
            export = export.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = exact_repeat_rows(export)
    assert sorted((r.cause_id, r.sex_id, r.n_copies) for r in found.collect()) == [(1, None, 3), (2, 2, 2)]
    found.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
