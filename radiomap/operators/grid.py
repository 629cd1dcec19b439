"""The coverage grid: study-area filter, snapping, per-cell statistics.

Readings are snapped to a regular grid of ``step`` degrees of longitude by
``step * lat_ratio`` degrees of latitude.  Cells are keyed by the integer
indexes ``(iy, ix)``; every aggregation groups on those integers, never on
rounded doubles, and the rounded centres ``lat_mod, lon_mod`` are derived
from the indexes after the shuffle.  Per-cell aggregation uses map-side
partial aggregation, so a hot cell costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.session import cut_lineage, saved

# Study area of the survey: latitude and longitude bounds, both exclusive.
STUDY_LAT = (46.75, 46.81)
STUDY_LON = (6.50, 6.71)
# Default grid: 0.015 degrees of longitude, half that of latitude, centres at 4 decimals.
STEP = 0.015
LAT_RATIO = 0.5
DIGITS = 4


def filter_bbox(df: DataFrame, lat=STUDY_LAT, lon=STUDY_LON) -> DataFrame:
    """Rows strictly inside the box; points on an edge and NULL positions fall out."""
    la, lo = F.col("latitude"), F.col("longitude")
    return df.where((la > F.lit(lat[0])) & (la < F.lit(lat[1])) & (lo > F.lit(lon[0])) & (lo < F.lit(lon[1])))


def with_grid_index(df: DataFrame, step: float = STEP, lat_ratio: float = LAT_RATIO) -> DataFrame:
    """Add ``iy, ix``: the nearest grid line on each axis, ties to even."""
    return df.withColumns(
        {
            "iy": F.rint(F.col("latitude") / F.lit(step * lat_ratio)).cast("long"),
            "ix": F.rint(F.col("longitude") / F.lit(step)).cast("long"),
        }
    )


def cell_centre(step: float = STEP, lat_ratio: float = LAT_RATIO, digits: int = DIGITS) -> dict[str, Column]:
    """Expressions for ``lat_mod, lon_mod`` from ``iy, ix``, rounded half to even."""
    return {
        "lat_mod": F.bround(F.col("iy") * F.lit(step * lat_ratio), digits),
        "lon_mod": F.bround(F.col("ix") * F.lit(step), digits),
    }


def snap_to_grid(df: DataFrame, step: float = STEP, lat_ratio: float = LAT_RATIO, digits: int = DIGITS) -> DataFrame:
    """Each row with its cell indexes and the cell's snapped centre."""
    return with_grid_index(df, step, lat_ratio).withColumns(cell_centre(step, lat_ratio, digits))


def first_non_null(value: str, order: Column) -> Column:
    """The ``value`` of the earliest row by ``order`` among rows where it is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def number_cells(cells: DataFrame, name: str = "geo_id") -> DataFrame:
    """Add a 0-based position in ``(iy, ix)`` order.

    Each grid row is numbered in its own task; a small table of row sizes,
    turned into running offsets, places the rows one after another.  No task
    ever holds more than one grid row of cells.
    """
    # The cell table is an aggregate, small next to its input; it is
    # checkpointed so the row sizes and the numbering read it once.
    cells = cut_lineage(cells)
    sizes = cells.groupBy("iy").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "iy",
        (F.sum("_n").over(Window.orderBy("iy").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("iy").orderBy("ix")) - 1
    return (
        cells.withColumn("_local", local)
        .join(offsets, "iy")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_local", "_off")
    )


def cell_stats(
    indexed: DataFrame,
    order: Column,
    value: str = "rssi",
    default_gateway: str | None = "Other",
) -> DataFrame:
    """Per occupied cell: mean ``value``, first gateway in ``order``, sample size."""
    gateway = first_non_null("gateway_id", order)
    if default_gateway is not None:
        gateway = F.coalesce(gateway, F.lit(default_gateway))
    return indexed.groupBy("iy", "ix").agg(
        F.avg(value).alias(value),
        gateway.alias("gateway_id"),
        F.count("id").alias("sample_size"),
    )


def cell_stats_by_parts(
    indexed: DataFrame, part: str, position: str, value: str = "rssi", default_gateway: str | None = "Other"
) -> DataFrame:
    """:func:`cell_stats` for a row order ``(part, position)`` such as (file, line).

    The rows are first reduced to one row per cell, part and gateway with
    fixed-width sums, counts and the smallest position: a hash aggregation
    with a map-side partial step, which sorts nothing.  The first gateway of
    a cell is then chosen among those few rows.
    """
    parts = indexed.groupBy("iy", "ix", part, "gateway_id").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n"), F.count("id").alias("_ids"),
        F.min(position).alias("_first"),
    )
    gateway = F.min_by(F.col("gateway_id"), F.when(F.col("gateway_id").isNotNull(), F.struct(part, "_first")))
    if default_gateway is not None:
        gateway = F.coalesce(gateway, F.lit(default_gateway))
    return parts.groupBy("iy", "ix").agg(
        (F.sum("_sum") / F.sum("_n")).cast("double").alias(value),
        gateway.alias("gateway_id"),
        F.sum("_ids").cast("long").alias("sample_size"),
    )


def cell_stats_by_time(
    indexed: DataFrame, time: str, ties: tuple[str, ...], value: str = "rssi", default_gateway: str | None = "Other"
) -> DataFrame:
    """:func:`cell_stats` for a row order ``(time, *ties)``, without sorting the readings.

    One hash aggregation reduces the readings to a row per cell and gateway
    (sums, counts, earliest time).  A cell's first gateway is the one with
    the earliest time; only when two gateways share that time are the tied
    readings read again, joined to the few tied cells, and
    ordered by ``ties``.
    """
    per_gateway = indexed.groupBy("iy", "ix", "gateway_id").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n"), F.count("id").alias("_ids"),
        F.min(time).alias("_t"),
    )
    per_gateway = cut_lineage(per_gateway)
    totals = per_gateway.groupBy("iy", "ix").agg(
        (F.sum("_sum") / F.sum("_n")).cast("double").alias(value), F.sum("_ids").cast("long").alias("sample_size")
    )
    cell = Window.partitionBy("iy", "ix")
    firsts = (
        per_gateway.where(F.col("gateway_id").isNotNull())
        .withColumn("_tmin", F.min("_t").over(cell))
        .where(F.col("_t") == F.col("_tmin"))
        .withColumn("_k", F.count(F.lit(1)).over(cell))
        .select("iy", "ix", "gateway_id", "_t", "_k")
    )
    chosen = firsts.where(F.col("_k") == 1).select("iy", "ix", "gateway_id")
    tied = firsts.where(F.col("_k") > 1).select("iy", "ix", "gateway_id", F.col("_t").alias(time))
    if tied.limit(1).count() > 0:
        rows = indexed.join(saved(tied, "tied-cells"), ["iy", "ix", "gateway_id", time])
        broken = rows.groupBy("iy", "ix").agg(
            F.min_by("gateway_id", F.struct(*ties)).alias("gateway_id")
        )
        chosen = chosen.unionByName(broken)
    gateway = F.col("gateway_id")
    if default_gateway is not None:
        gateway = F.coalesce(gateway, F.lit(default_gateway))
    return totals.join(chosen, ["iy", "ix"], "left").select("iy", "ix", value, gateway.alias("gateway_id"), "sample_size")


def coverage_grid(
    readings: DataFrame,
    order: Column | tuple[str, str] | dict,
    lat=STUDY_LAT,
    lon=STUDY_LON,
    step: float = STEP,
    lat_ratio: float = LAT_RATIO,
    digits: int = DIGITS,
    more_than: int | None = None,
    default_gateway: str | None = "Other",
) -> DataFrame:
    """The coverage table: one row per occupied cell of the study area.

    ``order`` gives the row order that decides a cell's first gateway: a
    column; a pair ``(part, position)`` of column names, which uses the
    sort-free :func:`cell_stats_by_parts`; or ``{"time": ..., "ties": [...]}``,
    which uses the sort-free :func:`cell_stats_by_time`.  With ``more_than`` set, cells
    with that many samples or fewer are dropped before numbering.  Cells whose
    readings name no gateway get ``default_gateway``.
    """
    indexed = with_grid_index(filter_bbox(readings, lat, lon), step, lat_ratio)
    if isinstance(order, dict):
        cells = cell_stats_by_time(indexed, order["time"], tuple(order["ties"]), default_gateway=default_gateway)
    elif isinstance(order, tuple):
        cells = cell_stats_by_parts(indexed, *order, default_gateway=default_gateway)
    else:
        cells = cell_stats(indexed, order, default_gateway=default_gateway)
    if more_than is not None:
        cells = cells.where(F.col("sample_size") > more_than)
    cells = cells.withColumns(cell_centre(step, lat_ratio, digits))
    return number_cells(cells).select(
        "geo_id", "iy", "ix", "lat_mod", "lon_mod", "rssi", "gateway_id", "sample_size"
    )


def renumber_dense(cells: DataFrame, more_than: int = 3) -> DataFrame:
    """Cells with more than ``more_than`` samples, numbered again from 0."""
    kept = cells.where(F.col("sample_size") > more_than).drop("geo_id")
    return number_cells(kept).select(
        "geo_id", "iy", "ix", "lat_mod", "lon_mod", "rssi", "gateway_id", "sample_size"
    )


def cell_means(indexed: DataFrame, values=("rssi", "snr", "frequency", "datarate")) -> DataFrame:
    """Per occupied cell, the mean of each signal measure and the row count."""
    return indexed.groupBy("iy", "ix").agg(
        *[F.avg(v).cast("double").alias(v) for v in values], F.count(F.lit(1)).alias("n_rows")
    )


def fine_grid(readings: DataFrame, step: float = STEP / 10, lat_ratio: float = LAT_RATIO, digits: int = 6) -> DataFrame:
    """Grid statistics over every positioned reading, without the study-area box."""
    positioned = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = with_grid_index(positioned, step, lat_ratio).groupBy("iy", "ix").agg(
        F.avg("rssi").alias("rssi"),
        F.count("id").alias("sample_size"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return cells.withColumns(cell_centre(step, lat_ratio, digits)).select(
        "iy", "ix", "lat_mod", "lon_mod", "rssi", "sample_size", "n_rows"
    )


def grid_extent(cells: DataFrame) -> DataFrame:
    """One row: smallest and largest cell centre on each axis, and the cell count."""
    return cells.agg(
        F.min("lat_mod").alias("lat_min"),
        F.max("lat_mod").alias("lat_max"),
        F.min("lon_mod").alias("lon_min"),
        F.max("lon_mod").alias("lon_max"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def cell_matrix(indexed: DataFrame, value: str = "rssi") -> DataFrame:
    """Dense latitude-by-longitude matrix of cell means over the observed grid lines.

    The axes are the grid lines on which some reading has a value.  The
    longitude axis is one row that holds an array; every latitude line takes it
    along and generates its matrix row locally, and the cell means arrive by
    an equi-join on ``(iy, ix)``.
    """
    valued = indexed.where(F.col(value).isNotNull())
    # The cell means are small next to the readings; they are kept for the
    # axis and for the matrix itself.
    means = cut_lineage(valued.groupBy("iy", "ix").agg(F.avg(value).alias(value)))
    lon_axis = means.agg(F.array_sort(F.collect_set("ix")).alias("columns"))
    # One row per observed grid line; bounded by the grid's height.
    lat_axis = means.select("iy").distinct().withColumn(
        "row_index", (F.row_number().over(Window.orderBy("iy")) - 1).cast("int")
    )
    grid = lat_axis.crossJoin(lon_axis).select("iy", "row_index", F.posexplode("columns").alias("col_index", "ix"))
    centre = cell_centre()
    return (
        grid.join(means, ["iy", "ix"], "left")
        .select(
            "row_index",
            F.col("col_index").cast("int").alias("col_index"),
            centre["lat_mod"].alias("lat_mod"),
            centre["lon_mod"].alias("lon_mod"),
            F.col(value).cast("double").alias(value),
        )
    )



def period_change(readings: DataFrame, before: tuple, after: tuple, time: str = "time") -> DataFrame:
    """Per study-area cell, how the mean signal strength changed from one period to another.

    Each period is a pair of instants, the first included and the second not.  Both are summed up in one pass; the bounds reach
    the scan.  Cells without a reading in either period give no row.
    """
    during = {name: (F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)) for name, (start, end) in {"before": before, "after": after}.items()}
    cells = with_grid_index(filter_bbox(readings.where(during["before"] | during["after"]))).groupBy("iy", "ix").agg(
        *[F.avg(F.when(inside, F.col("rssi"))).alias(f"rssi_{name}") for name, inside in during.items()],
        *[F.count(F.when(inside, F.col("rssi"))).alias(f"n_{name}") for name, inside in during.items()],
    )
    return cells.withColumns(cell_centre() | {"rssi_change": F.col("rssi_after") - F.col("rssi_before")})
