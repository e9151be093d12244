"""Read and write newline-delimited GeoJSON, which supports mapping tools and parallel writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from stakemap.functions.places import point_geometry
from stakemap.schemas import COORDINATE_COLUMNS
from stakemap.sources.store import VersionedStore


def export_points(points: DataFrame, folder: str) -> str:
    """Publish one feature per row, superseding the previous export, and return the version's path.

    ``lat`` and ``lon`` become the geometry, and all other columns become properties.
    """
    features = points.select(
        lit("Feature").alias("type"),
        point_geometry().alias("geometry"),
        struct(*points.drop(*COORDINATE_COLUMNS).columns).alias("properties"),
    )
    version = VersionedStore(points.sparkSession, folder).draft()
    features.write.json(version.path, ignoreNullFields=False)
    return version.commit().path


def read_points(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read point features, flattened into their properties, ``x``, ``y`` and ``geometry_type``."""
    schema = (
        "geometry struct<type: string, coordinates: array<double>>, "
        f"properties {properties_schema.simpleString()}"
    )
    return spark.read.json(path, schema, mode="FAILFAST").selectExpr(
        "properties.*",
        "geometry.coordinates[0] AS x",
        "geometry.coordinates[1] AS y",
        "geometry.type AS geometry_type",
    )
