"""Stored tables: plain Parquet tables in the session's catalog.

A warehouse is one database of the catalog with its files below a folder.
Its tables answer ``spark.sql`` under their names, as long as the catalog
lasts: with a metastore, beyond the session.

* ``replace`` writes new files and then points the table at them, so a job
  that fails while writing leaves the table as it was, and a table can be
  replaced by something derived from itself.
* ``append`` adds rows.  Jobs that must add each row exactly once give their
  rows a ``load`` and list the load last, in a table of loads; ``listed``
  reads only what is listed, so a job that stops part-way leaves no rows
  behind and can run again.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column that names the run which added a row.
LOAD = "load"


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that a stream keeps in its checkpoint folder.

    It stays the same over restarts; a new checkpoint has a new one, also in a
    folder that held another before.
    """
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


class Warehouse:
    """The tables of one folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"placestat_{hashlib.md5(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        """The table's name for ``spark.sql``."""
        return f"{self.database}.{table}"

    def declare(self, tables: dict[str, str]) -> None:
        """Create empty tables with these columns (DDL) where they don't exist."""
        for table, columns in tables.items():
            if not self.exists(table):
                schema = T.StructType.fromDDL(columns)
                self.spark.catalog.createTable(self.name(table), self._folder(table), "parquet", schema)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        """A stored table; with a schema, a missing one is empty."""
        if schema is not None and not self.exists(table):
            return self.spark.createDataFrame([], schema)
        # Streams write from a session of their own, whose new files this one doesn't know.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make these rows the table's only ones.

        Earlier files stay where they are, for readers that still use them.
        """
        folder = self._folder(table)
        rows.write.parquet(folder)
        if self.exists(table) and self._columns(self.read(table)) == self._columns(rows):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")  # of the catalog; files stay
        self.spark.catalog.createTable(self.name(table), folder, "parquet", rows.schema)

    def replace_counted(self, table: str, rows: DataFrame) -> int:
        """Replace a table and return its number of rows, counted as they are written."""
        counted = Observation()
        self.replace(table, rows.observe(counted, F.count(F.lit(1)).alias("n")))
        return counted.get["n"]

    def append(self, table: str, rows: DataFrame) -> None:
        if self.exists(table):
            rows.select(*self.read(table).columns).write.insertInto(self.name(table))
        else:
            self.replace(table, rows)

    def listed(self, table: str, loads: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Rows of the loads that the table ``loads`` lists."""
        if not self.exists(loads) or not self.exists(table):
            return self.spark.createDataFrame([], schema) if schema else self.read(table).limit(0).drop(LOAD)
        done = self.read(loads).select(LOAD).distinct()
        return self.read(table).join(done, LOAD, "left_semi").drop(LOAD)

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    @staticmethod
    def _columns(rows: DataFrame) -> list[tuple[str, str]]:
        return rows.dtypes


def new_load() -> str:
    return uuid.uuid4().hex


def of_load(rows: DataFrame, load: str) -> DataFrame:
    return rows.withColumn(LOAD, F.lit(load))
