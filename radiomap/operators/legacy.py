"""Older record formats still found on the broker: flat points and signal records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiomap.functions.values import to_double, to_integral, utf8_text
from radiomap.operators.uplinks import with_json_object

POINT_FIELDS = (
    ("id", "string"), ("gateway_id", "string"), ("dataRate", "double"), ("frequency", "double"),
    ("rssi", "int"), ("snr", "int"), ("latitude", "double"), ("longitude", "double"), ("time", "timestamp"),
)
SIGNAL_FIELDS = (
    ("gatewayID", "string"), ("uplinkID", "string"), ("latitude", "string"), ("longitude", "string"),
    ("spreadingFactor", "int"), ("codeRate", "string"), ("_latitude", "string"), ("_longitude", "string"),
    ("timestamp", "timestamp"), ("_rssi", "int"), ("_snr", "int"),
)
# Signal records carry local time in Indian Standard Time.
SIGNAL_ZONE = "+05:30"
# A plain cast would also take ``12:30`` (today) and ``2026``.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"
SIGNAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _text_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n, _ in fields])


def _convert(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "double":
        return to_double(raw)
    if kind == "int":
        return to_integral(raw, "int")
    if kind == "timestamp":
        return F.when(raw.rlike(INSTANT), raw.try_cast("timestamp"))
    raise ValueError(kind)


def _parsed(messages: DataFrame, fields, payload: str) -> DataFrame:
    df = messages.withColumn("_text", utf8_text(F.col(payload)))
    return with_json_object(df, F.col("_text"), _text_schema(fields), "_rec", "_ok")


def parse_points(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Flat JSON points as nine typed fields; all NULL when any present value is unreadable."""
    df = _parsed(messages, POINT_FIELDS, payload)
    values = {n: _convert(F.col("_rec")[n], k) for n, k in POINT_FIELDS}
    df = df.withColumns({f"_v_{n}": v for n, v in values.items()})
    readable = F.lit(True)
    for n, _ in POINT_FIELDS:
        readable = readable & (F.col("_rec")[n].isNull() | F.col(f"_v_{n}").isNotNull())
    keep = F.col("_ok") & readable
    out = df.withColumns({n: F.when(keep, F.col(f"_v_{n}")) for n, _ in POINT_FIELDS})
    return out.drop("_text", "_rec", "_ok", *[f"_v_{n}" for n, _ in POINT_FIELDS])


def parse_signal_records(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Signal records as typed columns; the local timestamp becomes a UTC instant."""
    df = _parsed(messages, SIGNAL_FIELDS, payload)
    rec = F.col("_rec")

    def value(name: str, kind: str) -> Column:
        if kind == "timestamp":
            # The zone is appended to the text, so the instant does not depend
            # on the session's time zone.
            zoned = F.concat(rec[name], F.lit(" " + SIGNAL_ZONE))
            return F.try_to_timestamp(zoned, F.lit(SIGNAL_TIME_FORMAT + " XXX"))
        return _convert(rec[name], kind)

    out = df.withColumns({n: F.when(F.col("_ok"), value(n, k)) for n, k in SIGNAL_FIELDS})
    return out.drop("_text", "_rec", "_ok")
