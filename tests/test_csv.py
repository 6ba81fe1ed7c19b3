"""Reading the export from CSV: names bind by header, values round-trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from placestat.functions.rules import bad_rows, good_rows
from placestat.sources.export_csv import read_export_csv
from placestat.sources.tables import EXPORT_SCHEMA


def _rows():
    # Made-up export rows with awkward text: commas, quotes, a line break,
    # padding, accents and a mis-decoded spelling.
    names = ['a "b", c', "Côte", "CÃ´te", "  padded  ", "line\nbreak", "plain"]
    out = []
    for i, name in enumerate(names):
        out.append(
            (
                1 if i % 2 else None, "All Population" if i % 2 else None,
                2, "DALYs (Disability-Adjusted Life Years)", 100 + i, name,
                3, "Both", 27, "Age-standardized", 441, "Coronary artery disorder ",
                3, "Rate", 2023, float("nan") if i == 2 else 1.5 + i, None if i == 3 else 2.0, 0.25,
                f"file_{i % 2}.csv", dt.datetime(2024, 5, 14, 9, 0, 0, 123456),
            )
        )
    return out


def test_csv_round_trip_binds_by_name(spark, workdir):
    df = spark.createDataFrame(_rows(), EXPORT_SCHEMA)
    path = os.path.join(workdir, "csv")
    (
        df.select(*reversed(df.columns))
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    back = read_export_csv(spark, path)
    assert back.schema == EXPORT_SCHEMA

    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_missing_optional_columns_read_as_null(spark, workdir):
    df = spark.createDataFrame(_rows(), EXPORT_SCHEMA).drop("population_group_id", "population_group_name")
    path = os.path.join(workdir, "csv2")
    df.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)
    back = read_export_csv(spark, path)
    assert back.filter("population_group_id is not null").count() == 0
    assert back.count() == 6


def _write(df, path):
    df.write.mode("append").option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)


def test_one_folder_may_mix_column_orders_and_layouts(spark, workdir):
    df = spark.createDataFrame(_rows(), EXPORT_SCHEMA)
    path = os.path.join(workdir, "mixed files")
    _write(df, path)
    _write(df.select(*reversed(df.columns)), path)
    _write(df.drop("population_group_id", "population_group_name"), path)
    back = read_export_csv(spark, path)
    places = back.groupBy("location_id", "location_name").count().collect()
    assert sorted((r[0], r[1], r[2]) for r in places) == sorted((r[4], r[5], 3) for r in _rows())
    assert back.filter("population_group_id = 1").count() == 6


def test_malformed_ids_are_bad_rows(spark, workdir):
    # A made-up id that isn't a number.
    df = spark.createDataFrame(_rows()[-1:], EXPORT_SCHEMA)
    path = os.path.join(workdir, "malformed")
    _write(df.withColumn("cause_id", F.lit("4x1")), path)
    _write(df.withColumn("sex_name", F.lit(None).cast("string")), path)
    back = read_export_csv(spark, path)
    assert good_rows(back).count() == 0
    assert sorted(r["broken_rules"] for r in bad_rows(back).collect()) == [["cause_id_missing"], ["sex_name_missing"]]


@pytest.fixture()
def small_parts(spark):
    """Files are read in parts of 1,000 bytes."""
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("break_length", [0, 1, 700])
def test_one_large_file_is_read_in_parts(spark, workdir, small_parts, line_end, break_length):
    # Made-up names: some with line breaks (up to more than a part holds),
    # lines that look like records, and quotes that don't enclose a field.
    names = [f"plain {i}" for i in range(200)]
    if break_length:
        names[::7] = [f'{i} "x", y' + "\n1,2\n" * break_length + "end" for i in range(len(names[::7]))]
    names[3] = 'a 5" pipe'
    path = os.path.join(workdir, "large.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(f"location_id,location_name,year{line_end}")
        for i, name in enumerate(names):
            quoted = name if i == 3 else '"' + name.replace('"', '""').replace("\n", line_end) + '"'
            out.write(f"{i},{quoted},2023{line_end}")
    back = read_export_csv(spark, path)
    assert back.rdd.getNumPartitions() >= os.path.getsize(path) // 2000
    rows = back.select("location_id", "location_name", "year").collect()
    assert sorted(map(tuple, rows)) == [(i, name, 2023) for i, name in enumerate(names)]


def test_files_with_lone_carriage_returns_as_line_ends(spark, workdir):
    path = os.path.join(workdir, "returns.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('location_id,location_name\r1,"a, b"\r2,c\r')
    back = read_export_csv(spark, path).select("location_id", "location_name")
    assert sorted(map(tuple, back.collect())) == [(1, "a, b"), (2, "c")]
