"""Regions, peers and yearly clusters of places against plain Python."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F
from placestat.operators import series


def test_runs_of_years(spark):
    years = spark.createDataFrame([([2003, 2001, 2002, 1999, 2005],), ([],)], "years array<int>")
    found = years.select(F.inline(series.runs(F.col("years")))).collect()
    assert [tuple(r) for r in found] == [(1999, 1999), (2001, 2003), (2005, 2005)]
