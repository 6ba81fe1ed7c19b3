"""Reading input tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestat.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder below the shared checkpoint folder and read it.

    Later reads start from these files, so they neither compute the frame
    again nor depend on the executors that wrote it.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, wanted: str) -> str:
    """A column name like ``wanted`` that the frame doesn't have, in any case."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
