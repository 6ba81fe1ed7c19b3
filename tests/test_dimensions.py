"""Clean names, and the star query over tables loaded under them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from placestat.functions.names import clean_name
from placestat.functions.rules import DIMENSIONS, good_rows
from placestat.plans import load
from placestat.sources.tables import read_export
from placestat.sources.warehouse import Warehouse

# The first of each pair is made-up damage: UTF-8 read as one-byte text, or padding.
NAMES = {
    "CÃ´te": "Côte",
    "  Niger ": "Niger",
    "Ã\u0083Â´": "Ã´",  # damaged twice, repaired once
    "Â x": " x",
    "Côte": "Côte",  # valid as it is: its bytes aren't UTF-8
    "Ã´ – €": "Ã´ – €",  # a wide character
    "\tTab\t": "\tTab\t",
    "": "",
    "Ã": "Ã",
    "a  b": "a  b",
}


def meant(name: str) -> str:
    try:
        name = name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return name.strip(" ")


def test_names_are_repaired(spark):
    rows = spark.createDataFrame([(n,) for n in [*NAMES, None]], "name string").select("name", clean_name(F.col("name"))).collect()
    assert {r[0]: r[1] for r in rows} == NAMES | {None: None}
    assert all(meant(damaged) == name for damaged, name in NAMES.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_id_gets_the_clean_name_of_its_latest_export(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    spellings, latest = {}, {}
    columns = [c for _, *pair in DIMENSIONS for c in pair]
    for row in good_rows(read_export(spark, data_dir)).select(*columns, "exported_at").distinct().collect():
        for word, key, name in DIMENSIONS:
            of = (word, row[key])
            spellings.setdefault(of, set()).add(row[name])
            latest[of] = max(latest.get(of, (row.exported_at, "")), (row.exported_at, meant(row[name])))
    want = sorted((*of, latest[of][1], len(names)) for of, names in spellings.items())
    got = sorted(tuple(r) for r in load.conform_dimensions(spark, data_dir).collect())
    assert got == want and any(n > 1 for *_, n in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_star_query_answers_from_stored_tables_and_again(spark, request, folder, workdir):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_same_rows(load.stored_star_query(spark, data_dir, workdir), data_dir, load.STORED_STAR_QUERY_SQL)
    store = Warehouse(spark, workdir)
    assert {name: ", ".join(f"{c} {t}" for c, t in store.read(name).dtypes) for name in load.STAR_TABLES} == load.STAR_TABLES
    registry = spark.read.parquet(f"{data_dir}/location_registry.parquet")
    retired = registry.join(good_rows(read_export(spark, data_dir)), "location_id", "left_anti")
    stored = store.read("dim_location")
    assert retired.select(stored.columns).exceptAll(stored).isEmpty()
    counts = {r["table_name"]: r["n_rows"] for r in store.read(load.LOAD_COUNTS).collect()}
    assert counts["export"] == counts[load.QUARANTINE] + counts[load.FACT_TABLE]
