"""Map layers: cell polygons, markers, choropleth tables and GeoJSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.operators.grid import LAT_RATIO, STEP


def cell_polygons(cells: DataFrame, step: float = STEP, lat_ratio: float = LAT_RATIO, close_ring: bool = True) -> DataFrame:
    """One rectangle per cell: centre plus and minus half a step, as ``[lon, lat]`` pairs.

    The ring runs NE, NW, SW, SE and, as GeoJSON requires, back to NE.
    """
    return cells.select(F.col("geo_id").alias("id"), "gateway_id", cell_ring(step, lat_ratio, close_ring).alias("coordinates"))


def cell_ring(step: float = STEP, lat_ratio: float = LAT_RATIO, close_ring: bool = True) -> Column:
    """The corners of a cell around its centre ``lon_mod, lat_mod``."""
    hx, hy = step / 2, step * lat_ratio / 2
    lon, lat = F.col("lon_mod"), F.col("lat_mod")
    ne = F.array(lon + F.lit(hx), lat + F.lit(hy))
    nw = F.array(lon - F.lit(hx), lat + F.lit(hy))
    sw = F.array(lon - F.lit(hx), lat - F.lit(hy))
    se = F.array(lon + F.lit(hx), lat - F.lit(hy))
    return F.array(ne, nw, sw, se, ne) if close_ring else F.array(ne, nw, sw, se)


def cell_feature_json(polygons: DataFrame) -> Column:
    """A GeoJSON Feature text for each cell polygon row."""
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("id").alias("id"),
            F.struct(F.col("gateway_id").alias("gateway_id")).alias("properties"),
            F.struct(F.lit("Polygon").alias("type"), F.array(F.col("coordinates")).alias("coordinates")).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )


def feature_collection(features: DataFrame, feature: str = "feature", order: str = "id") -> DataFrame:
    """One row, ``geojson``: the features, in ``order``, wrapped in a FeatureCollection.

    Feature texts are built where the rows live; only the finished texts meet
    in the single collection row.  For layers too large for one document use
    :func:`radiomap.sources.geojson.write_feature_lines`.
    """
    body = features.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), F.col(feature).alias("f")))), lambda s: s["f"]),
            ",",
        ).alias("body")
    )
    return body.select(
        F.concat(F.lit('{"type":"FeatureCollection","features":['), F.coalesce(F.col("body"), F.lit("")), F.lit("]}")).alias("geojson")
    )


#: Cells along each side of a map tile.
TILE = 50


def map_tiles(cells: DataFrame, step: float, lat_ratio: float = LAT_RATIO, side: int = TILE) -> DataFrame:
    """One GeoJSON document per block of ``side`` by ``side`` grid cells that holds any: ``tile_y, tile_x, geojson``.

    A document has at most ``side * side`` features, ordered by cell, so a browser can load it and no task has to hold more, however
    large the map is.
    """
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.concat_ws(":", "iy", "ix").alias("id"), F.struct("rssi", "sample_size").alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), F.array(cell_ring(step, lat_ratio)).alias("coordinates")).alias("geometry"),
    ), {"ignoreNullFields": "false"})
    tile = [F.floor(F.col(axis) / side).alias(f"tile_{axis[1]}") for axis in ("iy", "ix")]
    features = F.array_sort(F.collect_list(F.struct("iy", "ix", feature.alias("feature"))))
    body = F.array_join(F.transform(features, lambda f: f["feature"]), ",")
    document = F.concat(F.lit('{"type":"FeatureCollection","features":['), body, F.lit("]}"))
    return cells.groupBy(*tile).agg(document.alias("geojson"))


def capped_color(value: Column, cmax: float) -> Column:
    """The value, capped from above at ``cmax``; NULL stays NULL."""
    return F.when(value > F.lit(cmax), F.lit(cmax)).otherwise(value)


def reading_markers(readings: DataFrame, cmax: int = -60) -> DataFrame:
    """Point-map table: each reading's position, rssi and a colour capped at ``cmax``."""
    return readings.select(
        "file_name", "line_no", "latitude", "longitude", "rssi",
        capped_color(F.col("rssi"), cmax).cast("int").alias("color"),
    )


def cell_markers(cells: DataFrame, cmax: float = -80.0) -> DataFrame:
    """Grid-marker table: each cell's centre, mean rssi and a colour capped at ``cmax``."""
    return cells.select(
        "geo_id", "lat_mod", "lon_mod", "rssi", capped_color(F.col("rssi"), float(cmax)).cast("double").alias("color")
    )


def choropleth(features: DataFrame, values: DataFrame, on: str = "id") -> DataFrame:
    """Each polygon matched with its value by feature id (an inner equi-join)."""
    return features.join(values, on, "inner")
