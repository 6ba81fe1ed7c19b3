"""Star load, dense ids, incremental loads with stops, and the upsert merge."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placestat.functions.rules import good_rows
from placestat.operators.numbering import with_dense_id
from placestat.plans import load as L
from placestat.sources.warehouse import Warehouse
from placestat.sources.tables import EXPORT_SCHEMA, read_export


def _row(**over):
    base = dict(
        population_group_id=None, population_group_name=None,
        measure_id=1, measure_name="Deaths", location_id=10, location_name="Alpha",
        sex_id=3, sex_name="Both", age_id=22, age_name="All ages",
        cause_id=5, cause_name="Cause five", metric_id=1, metric_name="Number",
        year=2023, val=1.0, upper=2.0, lower=0.5,
        source_file="f1.csv", exported_at=dt.datetime(2024, 5, 1, 9, 0),
    )
    base.update(over)
    return tuple(base[f.name] for f in EXPORT_SCHEMA.fields)


def test_dense_ids_over_many_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7)
    ids = [r["fid"] for r in with_dense_id(df, "fid", 100).collect()]
    assert sorted(ids) == list(range(101, 1104))


def test_dense_ids_after_a_skewed_shuffle(spark):
    # A third of the rows share one key; adaptive execution coalesces the
    # 200 shuffle partitions, and both reads of the input must agree.
    df = spark.range(0, 60000, numPartitions=13).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    )
    shuffled = df.repartition(200, "k").filter(F.col("id") % 7 != 0)
    n = shuffled.count()
    stats = with_dense_id(shuffled, "fid").agg(
        F.count("*"), F.countDistinct("fid"), F.min("fid"), F.max("fid")
    ).first()
    assert tuple(stats) == (n, n, 1, n)


def test_clean_load_writes_all_tables(spark, workdir):
    rows = [_row(), _row(val=3.0), _row(val=3.0), _row(location_id=11, location_name="Beta"), _row(val=None)]
    export = spark.createDataFrame(rows, EXPORT_SCHEMA)
    store = Warehouse(spark, workdir)
    result = L.run_star_load(export, store)
    assert result.written
    facts = store.read(L.FACT_TABLE).collect()
    assert sorted(r["fact_id"] for r in facts) == [1, 2, 3, 4]
    assert store.read(L.QUARANTINE).count() == 1
    assert store.read("dim_location").count() == 2
    assert dict(store.read("dim_cause").first().asDict()) == {"cause_id": 5, "cause_name": "Cause five"}
    counts = {r["table_name"]: r["n_rows"] for r in result.row_counts.collect()}
    assert counts["export"] == 5 and counts[L.FACT_TABLE] == 4 and counts[L.QUARANTINE] == 1
    assert counts["dim_location"] == 2 and len(counts) == 9


def test_stored_tables_answer_sql(spark, workdir):
    rows = [_row(), _row(val=3.0), _row(location_id=11, location_name="Beta")]
    store = Warehouse(spark, workdir)
    L.run_star_load(spark.createDataFrame(rows, EXPORT_SCHEMA), store)
    got = spark.sql(
        f"""
        SELECT l.location_name, count(*) AS n
        FROM {store.database}.fact_disease_burden f JOIN {store.database}.dim_location l USING (location_id)
        GROUP BY l.location_name
        """
    ).collect()
    assert sorted(tuple(r) for r in got) == [("Alpha", 2), ("Beta", 1)]


def test_key_violation_writes_nothing(spark, workdir):
    rows = [_row(), _row(cause_name="Cause five ")]
    export = spark.createDataFrame(rows, EXPORT_SCHEMA)
    store = Warehouse(spark, workdir)
    result = L.run_star_load(export, store)
    assert not result.written
    assert not any(store.exists(name) for name in (*L.STAR_TABLES, L.QUARANTINE))
    v = result.key_violations.collect()
    assert [(r["dimension"], r["id"], r["names"]) for r in v] == [("cause", 5, ["Cause five", "Cause five "])]
    assert result.facts.count() == 2


def test_drop_optional_columns_with_or_without(spark):
    export = spark.createDataFrame([_row()], EXPORT_SCHEMA)
    a = L.drop_optional_columns(export)
    b = L.drop_optional_columns(export.drop("population_group_id", "population_group_name"))
    c = L.drop_optional_columns(export.drop("population_group_name"))
    assert a.schema == b.schema == c.schema
    assert len(a.columns) == 18


def _fact_multiset(df):
    return Counter(tuple(r) for r in df.select(*L.FACT_COLUMNS).collect())


def test_incremental_load_with_stops_loads_each_file_once(spark, sf0001, workdir):
    export = read_export(spark, sf0001)
    store = Warehouse(spark, workdir)
    runs = 0
    # Stop the second run before its commit, as a crash would.
    while True:
        runs += 1
        if runs == 2:
            with pytest.raises(RuntimeError):
                L.run_incremental_load(export, store, max_files=4, fail_before_commit=True)
            continue
        if not L.run_incremental_load(export, store, max_files=4):
            break
    assert L.run_incremental_load(export, store) == 0
    facts = L.loaded_facts(store)
    ids = [r["fact_id"] for r in facts.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert _fact_multiset(facts) == _fact_multiset(L.fact_rows(good_rows(export)))
    ledger = {r["source_file"]: r for r in L.loaded_files(store).collect()}
    per_file = export.groupBy("source_file").count().collect()
    assert {r["source_file"]: r["count"] for r in per_file} == {k: v["rows_read"] for k, v in ledger.items()}
    dims = store.read("dim_location").groupBy("location_id").count().filter("count > 1")
    assert dims.count() == 0


def test_upsert_merge_is_order_free_and_idempotent(spark, workdir):
    early = dt.datetime(2024, 5, 1)
    late = dt.datetime(2025, 1, 1)
    rows_a = [_row(val=1.0, exported_at=late, source_file="b.csv"), _row(cause_id=6, val=7.0)]
    rows_b = [_row(val=9.0, exported_at=early, source_file="a.csv"), _row(val=2.0, exported_at=late, source_file="c.csv")]
    a = spark.createDataFrame(rows_a, EXPORT_SCHEMA)
    b = spark.createDataFrame(rows_b, EXPORT_SCHEMA)
    s1 = Warehouse(spark, workdir + "/one")
    L.run_upsert(a, s1)
    L.run_upsert(b, s1)
    L.run_upsert(b, s1)
    s2 = Warehouse(spark, workdir + "/two")
    L.run_upsert(b, s2)
    L.run_upsert(a, s2)
    whole = L.R.current_rows(a.unionByName(b)).select(*L.R.CURRENT_COLUMNS)

    def rows(df):
        return sorted(tuple(r) for r in df.select(*L.R.CURRENT_COLUMNS).collect())

    assert rows(s1.read(L.CURRENT)) == rows(s2.read(L.CURRENT)) == rows(whole)
    cur = {r["cause_id"]: r for r in whole.collect()}
    assert cur[5]["val"] == 2.0 and cur[5]["n_versions"] == 2 and cur[5]["source_file"] == "c.csv"


def test_row_counts_cover_nine_tables(spark, sf001):
    got = {r["table_name"]: r["n_rows"] for r in L.row_counts_job(spark, sf001).collect()}
    assert len(got) == 9
    assert got["export"] == got["quarantine"] + got["fact_disease_burden"]
    assert got["dim_sex"] >= 3


def test_star_load_on_tables_numbers_every_good_row(spark, sf001, workdir):
    facts = L.load_star_schema(spark, sf001, store_root=workdir)
    n_good = good_rows(read_export(spark, sf001)).count()
    stats = facts.agg(F.count("*"), F.countDistinct("fact_id"), F.min("fact_id"), F.max("fact_id")).first()
    assert tuple(stats) == (n_good, n_good, 1, n_good)


def test_a_failed_replacement_leaves_the_table_as_it_was(spark, workdir):
    store = Warehouse(spark, workdir)
    store.replace("t", spark.range(3))
    broken = spark.range(2).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace("t", broken)
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 2]


def test_a_table_can_be_replaced_by_its_own_rows(spark, workdir):
    store = Warehouse(spark, workdir)
    store.replace("t", spark.range(3))
    before = store.read("t")
    store.replace("t", before.filter("id > 0"))
    store.append("t", spark.range(7, 8))
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2, 7]
    store.replace("t", store.read("t").withColumn("more", F.lit("x")))
    assert store.read("t").columns == ["id", "more"]


def test_files_loaded_by_two_runs_at_once_count_once(spark, workdir):
    export = spark.createDataFrame([_row(), _row(val=3.0), _row(source_file="f2.csv")], EXPORT_SCHEMA)
    store = Warehouse(spark, workdir)
    L.run_incremental_load(export, store)
    # A made-up second run that read the ledger before the first had listed its files.
    facts = store.read(L.LOADED_FACTS).withColumn("load", F.lit("other"))
    store.append(L.LOADED_FACTS, facts)
    store.append(L.LEDGER, store.read(L.LEDGER).withColumns({"load": F.lit("other"), "listed_at": F.current_timestamp()}))
    assert L.loaded_facts(store).count() == 3 and L.loaded_files(store).count() == 2


def test_stored_places_missing_from_the_export_stay(spark, workdir):
    store = Warehouse(spark, workdir)
    store.replace("dim_location", spark.createDataFrame([(10, "Old Alpha", "R", "ALP"), (99, "Retired", None, "RET")], L.STAR_TABLES["dim_location"]))
    L.run_star_load(spark.createDataFrame([_row(), _row(location_id=11, location_name="Beta")], EXPORT_SCHEMA), store)
    rows = sorted(tuple(r) for r in store.read("dim_location").collect())
    assert rows == [(10, "Alpha", "R", "ALP"), (11, "Beta", None, None), (99, "Retired", None, "RET")]


def test_loads_after_shuffles_lose_no_row(spark, sf0001, workdir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        store = Warehouse(spark, f"{workdir}/store")
        export = spark.read.parquet(f"{sf0001}/burden_rows.parquet")
        for _ in range(3):
            L.run_incremental_load(export, store, max_files=5)
        facts = L.loaded_facts(store).agg(F.count("*"), F.countDistinct("fact_id"), F.min("fact_id"), F.max("fact_id")).first()
        loaded = L.loaded_files(store).agg(F.sum("rows_loaded")).first()[0]
        assert tuple(facts) == (loaded, loaded, 1, loaded)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _aggregates(df, capsys):
    """The aggregates of a plan, from the last to the one next to the table."""
    df.explain()
    return re.findall(r"\w*Aggregate\b", capsys.readouterr().out)


def test_new_dimension_names_need_no_sorted_export(spark, sf0001, capsys):
    found = L._new_dimension_rows(good_rows(read_export(spark, sf0001)))
    assert _aggregates(found, capsys)[-2:] == ["HashAggregate", "HashAggregate"]


def test_the_name_of_the_latest_export_is_stored(spark):
    late = dt.datetime(2025, 1, 1)
    rows = [_row(cause_name="z"), _row(cause_name="a", exported_at=late), _row(cause_name="b", exported_at=late), _row(cause_name="a", exported_at=late)]
    found = L._new_dimension_rows(spark.createDataFrame(rows, EXPORT_SCHEMA))
    assert {(r.dimension, r.id): r.name for r in found.collect()}["cause", 5] == "b"


def test_loading_and_numbering_deal_no_rows_by_file(spark, workdir, capsys):
    store = Warehouse(spark, workdir)
    export = spark.createDataFrame([_row(), _row(val=3.0), _row(source_file="f2.csv")], EXPORT_SCHEMA)
    L.run_incremental_load(export, store)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for rows in (L.loaded_facts(store), with_dense_id(export, "fid")):
            rows.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            assert rows.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
