"""Tracker frames: decode the GPS tracker's binary payload into telemetry.

A frame starts with a status byte whose bits say which fields follow, in a
fixed order.  Decoding carries a running byte offset through the fields as
named columns: a field is read only when its bit is set and enough bytes
remain, and otherwise leaves the offset where it was.  Everything is a
column expression, so decoding runs inside whole-stage code generation for
tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.functions.bytes import byte_at, flag, nibble_at, signed_byte
from radiomap.operators.grid import coverage_grid

TELEMETRY = ("temperature", "trigger", "latitude", "longitude", "altitude", "sats",
             "uplink", "downlink", "battery", "rssi", "snr")


def _digits(block: Column, nibbles: list[int]) -> Column:
    """The decimal number whose digits are the given nibbles of an 8-digit hex block.

    Nibbles above 9 keep their value, as the tracker does not validate BCD.
    """
    value = F.lit(0)
    for k in nibbles:
        value = value * 10 + F.conv(F.substring(block, k + 1, 1), 16, 10).cast("int")
    return value


def _coordinate(block: Column, deg: list[int], minutes: list[int], frac: list[int], scale: float) -> Column:
    """Degrees and decimal minutes from BCD nibbles; an odd last nibble means south or west."""
    sign = F.lit(1) - F.conv(F.substring(block, 8, 1), 16, 10).cast("int") % 2 * 2
    value = _digits(block, deg) + (_digits(block, minutes) + _digits(block, frac) / F.lit(scale)) / F.lit(60.0)
    return (value * sign).cast("double")


# Bytes a frame can use: status, temperature, GPS block, two counters,
# battery, signal.  Longer frames decode exactly like frames of this length.
MAX_FRAME = 1 + 1 + 9 + 1 + 1 + 2 + 2


def frame_layout(spark) -> DataFrame:
    """Where each field starts, for every status byte and frame length.

    A field's offset depends only on the status bits and on the frame's
    length (capped at :data:`MAX_FRAME`), so the running offset is worked out
    once, over this fixed table of 256 x 18 rows, and joined to the frames by
    broadcast.  Field values then read their bytes at a known offset, which
    keeps every decoding expression small.
    """
    st, n = F.col("_status"), F.col("_nc")
    grid = spark.range(256 * (MAX_FRAME + 1)).select(
        (F.col("id") / (MAX_FRAME + 1)).cast("int").alias("_status"),
        (F.col("id") % (MAX_FRAME + 1)).cast("int").alias("_nc"),
    )
    rows = grid.withColumn("_has_t", flag(st, 0x80) & (F.lit(2) < n))
    rows = rows.withColumn("_o2", F.when(F.col("_has_t"), F.lit(2)).otherwise(F.lit(1)))
    steps = [("_has_g", 0x10, 9, "_o2", "_o3"), ("_has_u", 0x08, 1, "_o3", "_o4"),
             ("_has_d", 0x04, 1, "_o4", "_o5"), ("_has_b", 0x02, 2, "_o5", "_o6"),
             ("_has_s", 0x01, 2, "_o6", "_o7")]
    for has, mask, size, before, after in steps:
        rows = rows.withColumn(has, flag(st, mask) & (F.col(before) + size <= n))
        rows = rows.withColumn(after, F.when(F.col(has), F.col(before) + size).otherwise(F.col(before)))
    return rows.drop("_o7")


def decode_frames(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the eleven telemetry columns decoded from ``payload``.

    An empty or NULL payload gives NULL in every field.
    """
    spark = frames.sparkSession
    h = F.col("_hex")
    df = frames.withColumns(
        {"_hex": F.hex(F.col(payload)), "_nc": F.least(F.length(F.col(payload)), F.lit(MAX_FRAME))}
    ).withColumn("_status", F.when(F.col("_nc") > 0, byte_at(F.col("_hex"), 0)))
    df = df.join(F.broadcast(frame_layout(spark)), ["_status", "_nc"], "left")
    st = F.col("_status")
    o2, o3, o4, o5, o6 = (F.col(f"_o{k}") for k in range(2, 7))
    lat_block = F.substring(h, o2 * 2 + 1, F.lit(8))
    lon_block = F.substring(h, o2 * 2 + 9, F.lit(8))
    has_g = F.col("_has_g")
    fields = {
        "temperature": F.when(F.col("_has_t"), signed_byte(byte_at(h, 1))).cast("int"),
        "trigger": F.when(flag(st, 0x20), F.lit("pushbutton")).when(flag(st, 0x40), F.lit("accelerometer")),
        "latitude": F.when(has_g, _coordinate(lat_block, [0, 1], [2, 3], [4, 5, 6], 1000.0)),
        "longitude": F.when(has_g, _coordinate(lon_block, [0, 1, 2], [3, 4], [5, 6], 100.0)),
        "altitude": F.when(has_g, F.lit(0)).cast("int"),
        "sats": F.when(has_g, nibble_at(h, o2 + 8, 1)).cast("int"),
        "uplink": F.when(F.col("_has_u"), byte_at(h, o3)).cast("int"),
        "downlink": F.when(F.col("_has_d"), byte_at(h, o4)).cast("int"),
        "battery": F.when(F.col("_has_b"), byte_at(h, o5) * 256 + byte_at(h, o5 + 1)).cast("int"),
        "rssi": F.when(F.col("_has_s"), -byte_at(h, o6)).cast("int"),
        "snr": F.when(F.col("_has_s"), signed_byte(byte_at(h, o6 + 1))).cast("int"),
    }
    helpers = ["_hex", "_nc", "_status", "_has_t", "_has_g", "_has_u", "_has_d", "_has_b", "_has_s",
               "_o2", "_o3", "_o4", "_o5", "_o6"]
    return df.withColumns(fields).drop(*helpers)


def frames_to_readings(frames: DataFrame) -> DataFrame:
    """Canonical signal readings from frames whose radio metadata and telemetry are complete.

    The gateway, spreading factor and frequency come from the frame's own
    row, so no join is needed; a frame heard by two gateways yields two
    readings.
    """
    decoded = decode_frames(frames)
    complete = decoded.where(
        F.col("gateway_id").isNotNull() & F.col("uplink").isNotNull() & F.col("rssi").isNotNull()
        & F.col("snr").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return complete.select(
        "frame_id",
        F.col("received_at").alias("time"),
        F.col("uplink").cast("long").alias("id"),
        "gateway_id",
        F.col("spreading_factor").cast("int").alias("datarate"),
        (F.col("frequency_hz") / F.lit(1e6)).alias("frequency"),
        "rssi", "snr", "latitude", "longitude",
    )


def frame_coverage(readings: DataFrame) -> DataFrame:
    """Coverage grid of frame readings; the first gateway in (time, frame_id) order."""
    return coverage_grid(readings, {"time": "time", "ties": ["frame_id"]})
