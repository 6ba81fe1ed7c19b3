"""Boundary features: the place code of each feature and its polygons.

Raw features carry a ``map<string,string>`` of properties and the GeoJSON
geometry as text.  The geometry is parsed JVM-side with ``from_json``:
the ``coordinates`` member is first kept as raw JSON text, then parsed with
the nesting depth its ``type`` implies, so polygons and multipolygons end
up in one column of type ``array<array<array<array<double>>>>``
(polygon, ring, position, [x, y]).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Property keys holding the place code, in order of preference.
CODE_KEYS = ("ISO_A3", "iso_a3")

# Property keys holding the region, in order of preference.
REGION_KEYS = ("CONTINENT", "continent")

POLYGON = "Polygon"
MULTIPOLYGON = "MultiPolygon"

RING_TYPE = "array<array<double>>"
POLYGON_TYPE = f"array<{RING_TYPE}>"
MULTIPOLYGON_TYPE = f"array<{POLYGON_TYPE}>"


def feature_code(properties: Column, keys: tuple[str, ...] = CODE_KEYS) -> Column:
    """The value of the first key present in ``properties`` (whatever it is).

    Keys match exactly, case included; a present key with a null value
    still wins over later keys.
    """
    out = F.lit(None).cast("string")
    for key in reversed(keys):
        out = F.when(
            F.map_contains_key(properties, F.lit(key)),
            F.try_element_at(properties, F.lit(key)),
        ).otherwise(out)
    return out


def feature_region(properties: Column) -> Column:
    return feature_code(properties, REGION_KEYS)


def resolve_column(features: DataFrame) -> DataFrame:
    return features.select("feature_id", feature_code(F.col("properties")).alias("iso3_code"))


def parse_geometry(geometry: Column) -> tuple[Column, Column]:
    """(geometry_type, polygons) of a GeoJSON geometry text column."""
    head = F.from_json(geometry, "type string, coordinates string")
    gtype = head.getField("type")
    coords = head.getField("coordinates")
    polygons = (
        F.when(gtype == F.lit(POLYGON), F.array(F.from_json(coords, POLYGON_TYPE)))
        .when(gtype == F.lit(MULTIPOLYGON), F.from_json(coords, MULTIPOLYGON_TYPE))
    )
    return gtype, polygons


def geojson_scan(features: DataFrame) -> DataFrame:
    """One row per feature: code, geometry type and nested polygons."""
    gtype, polygons = parse_geometry(F.col("geometry"))
    return features.select(
        "feature_id",
        feature_code(F.col("properties")).alias("iso3_code"),
        gtype.alias("geometry_type"),
        polygons.alias("polygons"),
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON features stored one per line (as ``geojson_export`` writes
    them) back into the raw feature layout.  Line-delimited files split across
    tasks, unlike one large FeatureCollection document."""
    lines = spark.read.text(path)
    parsed = F.from_json(
        F.col("value"),
        "id bigint, properties map<string,string>, geometry string",
    )
    return lines.select(parsed.alias("f")).select(
        F.col("f.id").alias("feature_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


FEATURE_COLLECTION = "features array<struct<id:string,properties:map<string,string>,geometry:string>>"


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files that each hold one FeatureCollection into the raw feature layout.

    Layout, order of members and members other than the features don't matter.  A
    file is one JSON document, so one task parses it; the features are then dealt
    out for the work on their geometries.  Ids that are missing or no whole numbers
    are null, and a damaged file fails the job.
    """
    documents = spark.read.schema(FEATURE_COLLECTION).options(multiLine=True, mode="FAILFAST", encoding="UTF-8").json(path)
    features = documents.select(F.inline("features")).repartition(spark.sparkContext.defaultParallelism)
    return features.select(F.col("id").try_cast("bigint").alias("feature_id"), "properties", "geometry")


def boundary_rows(features: DataFrame) -> DataFrame:
    """One row per feature: code, region, geometry type and nested polygons."""
    kind, polygons = parse_geometry(F.col("geometry"))
    code, region = feature_code(F.col("properties")), feature_region(F.col("properties"))
    return features.select("feature_id", code.alias("iso3_code"), region.alias("region"), kind.alias("geometry_type"), polygons.alias("polygons"))
