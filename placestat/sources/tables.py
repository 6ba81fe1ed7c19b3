"""Input tables and their declared schemas.

Tables are parquet, one dataset per name below a data folder.  Readers keep
Spark's lazy scan so that filters and column selections reach the parquet
reader (``PushedFilters`` / ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of the flat export, in the export's own order.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("population_group_id", T.IntegerType()),
        T.StructField("population_group_name", T.StringType()),
        T.StructField("measure_id", T.IntegerType()),
        T.StructField("measure_name", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("sex_id", T.IntegerType()),
        T.StructField("sex_name", T.StringType()),
        T.StructField("age_id", T.IntegerType()),
        T.StructField("age_name", T.StringType()),
        T.StructField("cause_id", T.IntegerType()),
        T.StructField("cause_name", T.StringType()),
        T.StructField("metric_id", T.IntegerType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

OPTIONAL_EXPORT_COLUMNS = ("population_group_id", "population_group_name")

LOCATION_DIM_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("iso3_code", T.StringType()),
    ]
)

EXPORT = "burden_rows"
YEARLY_EXPORT = "burden_yearly"
OVERRIDES = "name_overrides"
ALIASES = "place_aliases"
BOUNDARIES = "boundary_features"
REGISTRY = "location_registry"
STORED_CLUSTERS = "stored_clusters"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)
