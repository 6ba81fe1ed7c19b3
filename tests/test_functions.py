"""Column expressions: rounding, number text, classes, legends, row rules."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from placestat.functions.rules import broken_rules, is_good
from placestat.functions.text import fold_name
from placestat.operators.choropleth import legend_breaks, share_class


def _python_plain(v: float) -> str:
    text = repr(v)
    if "e" in text or "E" in text:
        from decimal import Decimal

        text = format(Decimal(text), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_share_class_examples(spark):
    rows = [(float(v), 100.0) for v in (16, 16.01, 33, 50, 66, 83, 83.01)] + [(0.0, 0.0)]
    df = spark.createDataFrame(rows, "val double, max_val double")
    got = [r[0] for r in df.select(share_class(F.col("val"), F.col("max_val"))).collect()]
    assert got == [0, 1, 1, 2, 3, 4, 5, 0]


def test_legend_breaks_example(spark):
    maxima = spark.createDataFrame(
        [("Deaths", "c1", 50.0, 3), ("Deaths", "empty", None, 0)],
        "measure_name string, cause_name string, max_val double, n_entries bigint",
    )
    rows = legend_breaks(maxima).orderBy("class").collect()
    assert [r["range_from"] for r in rows] == [0, 8, 17, 25, 33, 42]
    assert rows[0]["label"] == "0–8"
    assert rows[5]["label"] == "42+" and rows[5]["range_to"] is None
    assert all(r["cause_name"] == "c1" for r in rows)


def test_row_rules(spark):
    base = dict(
        cause_name="c", location_name="l", measure_name="m", metric_name="x",
        age_name="a", sex_name="s", year=2023, val=1.0, upper=2.0, lower=0.5,
        cause_id=1, location_id=2, measure_id=3, metric_id=4, age_id=5, sex_id=6,
    )
    cases = [
        dict(base),
        dict(base, val=None),
        dict(base, upper=float("nan")),
        dict(base, year=40000),
        dict(base, sex_name="x" * 21),
        dict(base, location_name="é" * 200),
    ]
    schema = (
        "cause_name string, location_name string, measure_name string, metric_name string, "
        "age_name string, sex_name string, year int, val double, upper double, lower double, "
        "cause_id int, location_id long, measure_id int, metric_id int, age_id int, sex_id int"
    )
    df = spark.createDataFrame([tuple(c[k] for k in base) for c in cases], schema)
    got = df.select(is_good().alias("good"), broken_rules().alias("rules")).collect()
    assert [r["good"] for r in got] == [True, False, False, False, False, True]
    assert got[1]["rules"] == ["val_null"]
    assert got[2]["rules"] == ["upper_nan"]
    assert got[3]["rules"] == ["year_range"]
    assert got[4]["rules"] == ["sex_name_length"]


def test_fold_name():
    assert fold_name("  Côte d'Ivoire ") == "cote d'ivoire"
    assert fold_name("TÜLOBRAVIA") == "tulobravia"
    assert fold_name("") == ""
    assert fold_name(None) is None
    assert math.isclose(len(fold_name("ﬁ")), 2)
