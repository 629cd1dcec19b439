"""Jobs that build the interpolated surface and its contour bands from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators import contours as ct
from radiomap.operators import gateways as gw
from radiomap.operators import grid, layers
from radiomap.operators.surface import interpolate, regular_mesh as mesh_over
from radiomap.plans.survey import EXPORT_ORDER, cell_collection, coverage_cells, filter_study_area
from radiomap.session import run_folder
from radiomap.sources.geojson import write_geojson

LEVELS = 30
MESH = 20


def regular_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 x 20 mesh of nodes over the extent of the coverage cells."""
    return mesh_over(grid.grid_extent(coverage_cells(spark, data_dir)), MESH, MESH)


def surface_of(cells: DataFrame) -> DataFrame:
    """The interpolated surface over the mesh of these cells, computed once."""
    return interpolate(cells, mesh_over(grid.grid_extent(cells), MESH, MESH))


def interpolate_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation of the cell means at the mesh nodes."""
    return surface_of(coverage_cells(spark, data_dir).cache())


def band_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-numbered band edges over the surface's value range."""
    surface = interpolate_surface(spark, data_dir)
    return ct.band_table(spark, ct.band_scheme(surface, LEVELS))


def _surface_and_bands(spark: SparkSession, data_dir: str):
    surface = interpolate_surface(spark, data_dir)
    return surface, ct.band_scheme(surface, LEVELS)


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valued mesh node with the band holding its value."""
    surface, bands = _surface_and_bands(spark, data_dir)
    if bands is None:
        return spark.createDataFrame([], "j int, i int, z double, band int, lower double, upper double")
    return ct.assign_bands(surface, bands)


def band_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and value table of the filled contour bands."""
    surface, bands = _surface_and_bands(spark, data_dir)
    if bands is None:
        return spark.createDataFrame([], "id int, rssi double, lower double, upper double, title string")
    return ct.band_values(ct.present_bands(surface, bands))


def surface_area_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of the filled surface within each band."""
    surface, bands = _surface_and_bands(spark, data_dir)
    if bands is None:
        return spark.createDataFrame([], "band int, lower double, upper double, area double")
    return ct.area_by_band(surface, bands)


def _band_features(raster: DataFrame, levels: int = LEVELS) -> DataFrame | None:
    bands = ct.band_scheme(raster, levels)
    if bands is None:
        return None
    present = ct.present_bands(raster, bands)
    return ct.band_features(ct.band_pieces(raster, bands), present, bands)


EMPTY_FEATURES = "id int, title string, fill string, lower double, upper double, coordinates array<array<array<array<double>>>>"


def contour_surface_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled contour MultiPolygons of the interpolated surface, one per present band."""
    features = _band_features(interpolate_surface(spark, data_dir))
    return features if features is not None else spark.createDataFrame([], EMPTY_FEATURES)


def contour_cell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled contours of the cell matrix itself, empty cells left blank."""
    matrix = grid.cell_matrix(grid.with_grid_index(filter_study_area(spark, data_dir)))
    raster = matrix.select(
        F.col("row_index").alias("j"), F.col("col_index").alias("i"),
        F.col("lat_mod").alias("y"), F.col("lon_mod").alias("x"), F.col("rssi").alias("z"),
    ).cache()
    features = _band_features(raster)
    return features if features is not None else spark.createDataFrame([], EMPTY_FEATURES)


def band_collection(features: DataFrame) -> DataFrame:
    return layers.feature_collection(features.select("id", ct.band_feature_json(features).alias("feature")))


def band_feature_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contour bands as one GeoJSON FeatureCollection and return it."""
    features = contour_surface_bands(spark, data_dir)
    path = write_geojson(band_collection(features), run_folder(spark, "bands-geojson"))
    return spark.read.text(path).withColumnRenamed("value", "geojson")


def band_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contour band polygon matched with its band value by feature id."""
    surface, bands = _surface_and_bands(spark, data_dir)
    if bands is None:
        return spark.createDataFrame([], "id int, title string, coordinates array<array<array<array<double>>>>, rssi double")
    present = ct.present_bands(surface, bands).cache()
    features = ct.band_features(ct.band_pieces(surface, bands), present, bands)
    values = ct.band_values(present).select("id", "rssi")
    return layers.choropleth(features.select("id", "title", "coordinates"), values)


def export_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis over the exports; writes every map layer and returns the cells."""
    folder = run_folder(spark, "coverage-map")
    area = filter_study_area(spark, data_dir).cache()
    cells = grid.coverage_grid(area, EXPORT_ORDER).cache()
    gw.top_gateways(gw.gateway_counts(area), 10).write.parquet(f"{folder}/top_gateways")
    write_geojson(cell_collection(cells), f"{folder}/cells_geojson")
    surface = surface_of(cells)
    surface.write.parquet(f"{folder}/surface")
    bands = ct.band_scheme(surface, LEVELS)
    if bands is not None:
        present = ct.present_bands(surface, bands).cache()
        features = ct.band_features(ct.band_pieces(surface, bands), present, bands)
        write_geojson(band_collection(features), f"{folder}/bands_geojson")
        ct.band_values(present).write.parquet(f"{folder}/band_values")
    return cells
