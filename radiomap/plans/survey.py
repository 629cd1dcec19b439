"""Jobs over the CSV survey exports.

Each job takes a Spark session and the folder that holds the survey tables,
reads ``export_lines`` and returns a DataFrame.  They share one chain:
export lines -> typed readings -> study-area readings -> grid indexes ->
per-cell statistics -> layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators import gateways as gw
from radiomap.operators import grid, layers
from radiomap.session import run_folder
from radiomap.sources.export_csv import load_export_readings as parse_export_lines
from radiomap.sources.geojson import read_geojson, read_tiles, write_geojson, write_tiles
from radiomap.sources.tables import read_table


# Row order of an export: files by name, lines by number.
EXPORT_ORDER = ("file_name", "line_no")


def load_export_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings, one per data line of every CSV export file."""
    return parse_export_lines(read_table(spark, data_dir, "export_lines"))


def filter_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export readings strictly inside the study area."""
    return grid.filter_bbox(load_export_readings(spark, data_dir))


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study-area reading with its grid cell and the cell's centre."""
    return grid.snap_to_grid(filter_study_area(spark, data_dir)).select(
        "file_name", "line_no", "iy", "ix", "lat_mod", "lon_mod"
    )


def coverage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rssi, first gateway and sample size per study-area cell, numbered."""
    return grid.coverage_grid(load_export_readings(spark, data_dir), EXPORT_ORDER)


def gateway_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway, the study-area cells it was first to hear and their mean signal strength."""
    return gw.gateway_reach(grid.coverage_grid(load_export_readings(spark, data_dir), EXPORT_ORDER, default_gateway=None))


def dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage cells with more than three samples, numbered again."""
    return grid.renumber_dense(coverage_cells(spark, data_dir), more_than=3)


def cell_signal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study-area cell, the mean rssi, snr, frequency and data rate."""
    indexed = grid.with_grid_index(filter_study_area(spark, data_dir))
    return grid.cell_means(indexed).withColumns(grid.cell_centre()).select(
        "iy", "ix", "lat_mod", "lon_mod", "rssi", "snr", "frequency", "datarate", "n_rows"
    )


def cell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude-by-longitude matrix of mean rssi over the observed grid lines."""
    return grid.cell_matrix(grid.with_grid_index(filter_study_area(spark, data_dir)))


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the coverage cells, the frame of the interpolation mesh."""
    return grid.grid_extent(coverage_cells(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the readings, the study-area readings and the cells."""
    readings = load_export_readings(spark, data_dir)
    area = grid.filter_bbox(readings)
    cells = grid.coverage_grid(readings, EXPORT_ORDER)

    def shape(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("name"), "n_rows", F.lit(8).alias("n_columns")
        )

    return shape("readings", readings).unionByName(shape("study_area", area)).unionByName(shape("cells", cells))


def fine_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A grid ten times finer, over every positioned reading, for large surveys."""
    return grid.fine_grid(load_export_readings(spark, data_dir))


def coverage_map_tiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the fine grid as map tiles, one GeoJSON document each; return the features of the written documents."""
    tiles = layers.map_tiles(fine_coverage_grid(spark, data_dir), grid.STEP / 10)
    return read_tiles(spark, write_tiles(tiles, output or f"{run_folder(spark, 'map')}/tiles"))


def gateway_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of study-area readings per gateway."""
    return gw.gateway_counts(filter_study_area(spark, data_dir))


def top_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten gateways that carried the most study-area readings."""
    return gw.top_gateways(gateway_counts(spark, data_dir), 10)


def approx_top_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten busiest gateways of the study area."""
    return gw.approx_top_gateways(filter_study_area(spark, data_dir), 10)


def reading_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-map table of the study-area readings, colour capped at -60 dBm."""
    return layers.reading_markers(filter_study_area(spark, data_dir), -60)


def cell_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-marker table of the coverage cells, colour capped at -80 dBm."""
    return layers.cell_markers(coverage_cells(spark, data_dir), -80.0)


def cell_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closed rectangle ring per coverage cell."""
    return layers.cell_polygons(coverage_cells(spark, data_dir))


def cell_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell polygons matched with their mean rssi by feature id."""
    cells = coverage_cells(spark, data_dir).cache()
    polys = layers.cell_polygons(cells)
    values = cells.select(F.col("geo_id").alias("id"), "rssi")
    return layers.choropleth(polys, values).select("id", "gateway_id", "coordinates", "rssi")


def cell_collection(cells: DataFrame) -> DataFrame:
    """The cells as one GeoJSON FeatureCollection row."""
    polys = layers.cell_polygons(cells)
    return layers.feature_collection(polys.select("id", layers.cell_feature_json(polys).alias("feature")))


def cell_feature_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cell layer as a GeoJSON file and return the document written."""
    path = write_geojson(cell_collection(coverage_cells(spark, data_dir)), run_folder(spark, "cells-geojson"))
    return read_geojson(spark, path)
