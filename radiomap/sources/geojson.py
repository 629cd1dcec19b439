"""GeoJSON sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_geojson(collection: DataFrame, path: str, column: str = "geojson") -> str:
    """Write a one-row FeatureCollection text as a GeoJSON document under ``path``."""
    collection.select(column).write.mode("errorifexists").text(path)
    return path


def read_geojson(spark: SparkSession, path: str, column: str = "geojson") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)


def write_feature_lines(features: DataFrame, path: str, column: str = "feature") -> str:
    """Write one GeoJSON Feature per line (newline-delimited GeoJSON), in parallel."""
    features.select(column).write.mode("errorifexists").text(path)
    return path


#: What a tile's features hold.
TILE_FEATURES = (
    "struct<features: array<struct<id: string, properties: struct<rssi: double, sample_size: bigint>, "
    "geometry: struct<coordinates: array<array<array<double>>>>>>>"
)


def write_tiles(tiles: DataFrame, path: str) -> str:
    """Write each map tile as a GeoJSON document of its own, in the folder ``tile_y=<y>/tile_x=<x>``."""
    tiles.select("tile_y", "tile_x", "geojson").write.mode("errorifexists").partitionBy("tile_y", "tile_x").text(path)
    return path


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """The features of all tiles under ``path``: ``tile_y, tile_x, iy, ix, rssi, sample_size, ring``."""
    tiles = spark.read.schema("value string, tile_y bigint, tile_x bigint").text(path)
    features = tiles.select("tile_y", "tile_x", F.explode(F.from_json("value", TILE_FEATURES)["features"]).alias("f"))
    cell = [F.split_part("f.id", F.lit(":"), F.lit(i)).cast("long").alias(axis) for i, axis in ((1, "iy"), (2, "ix"))]
    return features.select("tile_y", "tile_x", *cell, "f.properties.*", F.get("f.geometry.coordinates", F.lit(0)).alias("ring"))
