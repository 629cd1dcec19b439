"""Jobs over the time-series store's records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators import gateways as gw
from radiomap.operators import grid, timeseries
from radiomap.plans.survey import cell_collection
from radiomap.session import run_folder
from radiomap.sources.geojson import write_geojson
from radiomap.sources.store import read_store, replace_dates, utc_date, with_date
from radiomap.sources.tables import read_table

# End of the survey's store window and the analysis look-back.
STORE_NOW = dt.datetime(2026, 5, 18, 0, 0, 0, tzinfo=dt.timezone.utc)
LOOKBACK = dt.timedelta(hours=10)

# The survey's two weeks, each from its first instant to the first of the next.
WEEKS = [dt.datetime(2026, 5, day, tzinfo=dt.timezone.utc) for day in (4, 11, 18)]


def scan_recent_points(spark: SparkSession, data_dir: str, now: dt.datetime = STORE_NOW,
                       lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Distinct store records of every measurement written in the look-back window."""
    records = read_table(spark, data_dir, "store_records")
    return timeseries.distinct_records(timeseries.scan_range(records, now, lookback))


def points_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading row per stored point, fields aligned by point key."""
    wide = timeseries.to_wide(read_table(spark, data_dir, "store_records"))
    return wide.select("measurement", F.col("point_time").alias("time"), *timeseries.WIDE_COLUMNS)


def points_to_wide_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields aligned by position within each field's series."""
    wide = timeseries.to_wide_by_position(read_table(spark, data_dir, "store_records"))
    return wide.select("pos", *timeseries.WIDE_COLUMNS)


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the store's last hours, aligned by point key."""
    recent = scan_recent_points(spark, data_dir)
    return timeseries.to_wide(recent).withColumnRenamed("point_time", "time")


def recent_coverage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage grid of the store's last hours; writes the top-10 table and the cell layer."""
    readings = recent_readings(spark, data_dir)
    cells = grid.coverage_grid(readings, {"time": "time", "ties": ["measurement"]}).cache()
    folder = run_folder(spark, "recent")
    gw.top_gateways(gw.gateway_counts(grid.filter_bbox(readings)), 10).write.parquet(f"{folder}/top_gateways")
    write_geojson(cell_collection(cells), f"{folder}/cells_geojson")
    return cells


def recent_top_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest gateways of the study area in the store's last hours."""
    return gw.top_gateways(gw.gateway_counts(grid.filter_bbox(recent_readings(spark, data_dir))), 10)


def rollup_store_hourly(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write hourly statistics of every field to a store of their own; return what it holds.

    A rerun on the same ``output`` replaces the dates that the records cover.
    """
    records = read_table(spark, data_dir, "store_records")
    output = output or run_folder(spark, "hourly")
    dates = records.select(utc_date("point_time").alias("date")).distinct()
    replace_dates(with_date(timeseries.hourly_stats(records), "hour"), output, dates)
    schema = "measurement string, field string, hour timestamp, n bigint, mean_value double, min_value double, max_value double, date date"
    stored = read_store(spark, output, schema)
    return (spark.createDataFrame([], schema) if stored is None else stored).drop("date")


def coverage_change(spark: SparkSession, data_dir: str, before=(WEEKS[0], WEEKS[1]), after=(WEEKS[1], WEEKS[2])) -> DataFrame:
    """Per study-area cell, how the mean signal strength changed between two periods of the store."""
    return grid.period_change(points_to_wide(spark, data_dir), before, after).select(
        "iy", "ix", "lat_mod", "lon_mod", "rssi_before", "rssi_after", "rssi_change", "n_before", "n_after"
    )
