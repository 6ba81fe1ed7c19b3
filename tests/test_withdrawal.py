"""Taking recalled export files out of the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import canonical
from placestat.operators import revisions as R
from placestat.plans import load as L
from placestat.sources.tables import read_export
from placestat.sources.warehouse import Warehouse


def _state(store):
    facts = L.loaded_facts(store).drop("fact_id")
    return [canonical(rows.collect()) for rows in (facts, store.read(L.CURRENT), L.loaded_files(store))]


def test_tables_are_as_if_the_files_had_never_come(spark, odd, workdir):
    export = read_export(spark, odd)
    recalled = export.filter("exported_at >= '2025-04-01'").select("source_file").distinct()
    clean = Warehouse(spark, f"{workdir}/clean")
    kept = export.join(recalled, "source_file", "left_anti").select(*export.columns)
    L.run_incremental_load(kept, clean)
    L.run_upsert(kept, clean)

    first = canonical(L.withdraw_export_files(spark, odd, f"{workdir}/store").collect())
    store = Warehouse(spark, f"{workdir}/store")
    assert first and _state(store) == _state(clean)
    stored = store.read(L.LOADED_FACTS)
    assert stored.join(recalled, "source_file", "left_semi").isEmpty()

    # A second run loads the whole export again and withdraws the same files.
    assert canonical(L.withdraw_export_files(spark, odd, f"{workdir}/store").collect()) == first
    assert _state(store) == _state(clean)


def test_a_version_hidden_by_another_file_of_the_same_time_comes_back(spark, odd, workdir):
    row = L.good_rows(read_export(spark, odd)).limit(1)
    files = [row.withColumns({"source_file": F.lit(name), "val": F.lit(val)}) for name, val in (("a", 1.0), ("b", 2.0))]
    store = Warehouse(spark, workdir)
    L.run_upsert(files[0].unionByName(files[1]), store)
    assert store.read(L.CURRENT).first().val == 2.0
    changed = L.run_withdrawal(spark.createDataFrame([("b",)], "source_file string"), store).first()
    assert (changed.withdrawn_val, changed.restored_val, changed.restored_file) == (2.0, 1.0, "a")
    gone = L.run_withdrawal(spark.createDataFrame([("a",)], "source_file string"), store).collect()
    assert [r.restored_val for r in gone] == [None] and store.read(L.CURRENT).isEmpty()


def test_versions_are_dealt_once(spark, odd, capsys):
    versions = R.file_versions(read_export(spark, odd)).withColumn("withdrawn", F.lit(False)).localCheckpoint()
    for found in (R.latest_versions(versions), R.withdrawn_estimates(versions)):
        found.explain()
        assert capsys.readouterr().out.count("Exchange ") == 1
