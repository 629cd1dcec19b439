"""Time-series store records: time-window scans and long-to-wide alignment.

The store holds one record per point field: ``(record_id, point_time,
measurement, field, value_num, value_str)``.  A point is identified by
``(measurement, point_time)``.  Copies of a record share its ``record_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.session import cut_lineage

# The eight analysis fields of a stored reading and their reading columns.
FIELD_COLUMNS = {
    "id": ("id", "bigint"),
    "gateway_id": ("gateway_id", "string"),
    "data_rate": ("datarate", "int"),
    "frequency": ("frequency", "double"),
    "rssi": ("rssi", "int"),
    "snr": ("snr", "int"),
    "latitude": ("latitude", "double"),
    "longitude": ("longitude", "double"),
}
WIDE_COLUMNS = ("id", "gateway_id", "datarate", "frequency", "rssi", "snr", "latitude", "longitude")


def scan_range(records: DataFrame, now: dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=10),
               time: str = "point_time") -> DataFrame:
    """Records with ``now - lookback <= time < now``; the bounds reach the Parquet scan."""
    start = now - lookback
    return records.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(now)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies are identical rows, so ``distinct`` hashes them away."""
    return records.distinct()


def select_fields(records: DataFrame) -> DataFrame:
    """Only the eight analysis fields; other fields are dropped."""
    return records.where(F.col("field").isin(list(FIELD_COLUMNS)))


def _typed(field: str, value: Column) -> Column:
    name, kind = FIELD_COLUMNS[field]
    if kind in ("int", "bigint"):
        return value.try_cast(kind).alias(name)
    return value.cast(kind).alias(name)


def to_wide(records: DataFrame, keys=("measurement", "point_time")) -> DataFrame:
    """One row per point key; each field's latest record (by ``record_id``) wins.

    A hash aggregation on the point key; exact copies of a record do not
    change the winner, so no separate deduplication shuffle is needed.
    """
    kept = select_fields(records)
    aggs = []
    for field in FIELD_COLUMNS:
        is_field = F.col("field") == field
        source = F.col("value_str") if field == "gateway_id" else F.col("value_num")
        aggs.append(_typed(field, F.max_by(source, F.when(is_field, F.col("record_id")))))
    return kept.groupBy(*keys).agg(*aggs)


def to_wide_by_position(records: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Fields aligned by their position in each field's series, ordered by ``record_id``.

    Positions are computed without sending a series to one task: records are
    range-partitioned on ``(field, record_id)``, each partition numbers its
    own rows, and a small table of per-partition counts turns the local
    numbers into global positions.
    """
    kept = select_fields(distinct_records(records)).select("field", "record_id", "value_num", "value_str")
    ranged = kept.repartitionByRange("field", "record_id").withColumn("_part", F.spark_partition_id())
    if checkpoint:
        ranged = cut_lineage(ranged)
    counts = ranged.groupBy("field", "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "field", "_part",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("field").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("field", "_part").orderBy("record_id")) - 1
    positioned = ranged.withColumn("_local", local).join(F.broadcast(offsets), ["field", "_part"])
    positioned = positioned.withColumn("pos", (F.col("_off") + F.col("_local")).cast("long"))
    aggs = []
    for field in FIELD_COLUMNS:
        source = F.col("value_str") if field == "gateway_id" else F.col("value_num")
        aggs.append(_typed(field, F.max(F.when(F.col("field") == field, source))))
    return positioned.groupBy("pos").agg(*aggs)


HOUR = 3_600_000_000


def hourly_stats(records: DataFrame) -> DataFrame:
    """Per measurement, field and UTC hour: number, mean, least and greatest of the values.

    Of several records of a field at one time only the latest (by ``record_id``) counts, which also settles copies.  Text fields and
    hours without numbers give no row.
    """
    values = records.groupBy("measurement", "field", "point_time").agg(F.max_by("value_num", "record_id").alias("value"))
    values = values.where("value is not null and not isnan(value)")
    micros = F.unix_micros("point_time")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))
    return values.groupBy("measurement", "field", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
