"""Dense row numbering without a single-partition window.

A global ``row_number()`` moves every row to one task.  Here the rows are written
once to a folder below the shared checkpoint folder and numbered from these files:
each file starts where the ones before it end, and a row adds its place in the
file.  Counting and numbering read the same files, so no row is lost or numbered
twice however the input was shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestat.session import new_work_dir


def with_dense_id(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    """Add column ``name`` numbering the rows ``start + 1 .. start + n``."""
    path = new_work_dir(df.sparkSession, "numbering")
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    rows = rows.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    # One row per file.
    counts = rows.groupBy("_file").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = (start_col + F.col("_offset") + F.col("_place") + 1).cast("bigint")
    return rows.join(F.broadcast(offsets), "_file").withColumn(name, number).drop("_file", "_place", "_offset")
