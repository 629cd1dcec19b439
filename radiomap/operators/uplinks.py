"""Uplink envelopes: parse, validate and flatten into signal readings.

An uplink message carries a JSON envelope: a list of receivers, the transmit
parameters, and the decoded telemetry as a JSON object inside a string.  The
envelope is parsed once with a declared schema whose numeric leaves are read
as text, so numbers written as JSON strings convert the same way as numbers.
Every message either becomes a reading or a reject with the first reason it
fails; the two outputs together are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiomap.functions.values import to_double, to_integral, utf8_text

# The parts of the envelope the readings need; numeric leaves are text.
ENVELOPE_SCHEMA = T.StructType(
    [
        # Receivers stay JSON text: only the first one is read, whatever the others hold.
        T.StructField("rxInfo", T.ArrayType(T.StringType())),
        T.StructField(
            "txInfo",
            T.StructType(
                [
                    T.StructField("frequency", T.StringType()),
                    T.StructField(
                        "loRaModulationInfo", T.StructType([T.StructField("spreadingFactor", T.StringType())])
                    ),
                ]
            ),
        ),
        T.StructField("objectJSON", T.StringType()),
    ]
)

# Telemetry keys: the underscore spelling wins, the plain one is the fallback.
TELEMETRY_KEYS = ("rssi", "snr", "latitude", "longitude")
TELEMETRY_SCHEMA = T.StructType(
    [T.StructField(f"_{k}", T.StringType()) for k in TELEMETRY_KEYS]
    + [T.StructField(k, T.StringType()) for k in TELEMETRY_KEYS]
    + [T.StructField("uplink", T.StringType())]
)

# Reject reasons, in the order the checks apply.
REASONS = ("bad_envelope", "missing_gateway", "missing_radio_params", "bad_telemetry", "missing_telemetry")

READING_COLUMNS = ("time", "id", "gateway_id", "datarate", "frequency", "rssi", "snr", "latitude", "longitude")
READING_TYPES = (
    "time timestamp, id bigint, gateway_id string, datarate int, frequency double, rssi int, snr int, "
    "latitude double, longitude double"
)

# Only standard JSON counts: no single quotes, no bare NaN.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, value: str, ok: str) -> DataFrame:
    """Add ``value``, the text read as one JSON object, and ``ok``, whether it is one and nothing more.

    The parser ignores what follows a complete document, so the text is read as the only element of a list in a list.  The
    one-row generator keeps Spark from repeating the parse wherever its result is used.

    A second, schema-free parse runs only for rows flagged as corrupt, to tell a type mismatch inside a valid object from
    text that is not one, and for texts that could close both lists themselves.  It also reads the text as the value of a
    key: what can follow an object in a list cannot follow one after a key, so only a text that ends with its object passes both.
    """
    whole = F.concat(F.lit('{"v":[['), text, F.lit("]]}"))
    listed = T.StructType([T.StructField("v", T.ArrayType(T.ArrayType(schema))), T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(whole, listed, JSON_OPTIONS)
    df = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    only = F.get("_parsed.v", F.lit(0))
    plain = F.col("_parsed._corrupt").isNull() & ~text.rlike(r"\}\s*\]\s*\]")
    keyed = F.concat(F.lit('{"v":'), text, F.lit("}"))
    both = F.try_parse_json(whole).isNotNull() & F.try_parse_json(keyed).isNotNull()
    sound = F.when(plain, (F.size("_parsed.v") == 1) & (F.size(only) == 1)).otherwise(both)
    is_object = F.coalesce(text.rlike(r"^\s*\{") & sound, F.lit(False))
    return df.withColumns({value: F.get(only, F.lit(0)), ok: is_object}).drop("_parsed")


def parse_uplinks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_env`` (the parsed envelope) and ``_obj`` (the parsed telemetry)."""
    df = messages.withColumn("_text", utf8_text(F.col(value)) if _is_binary(messages, value) else F.col(value))
    df = with_json_object(df, F.col("_text"), ENVELOPE_SCHEMA, "_env", "_env_ok")
    return with_json_object(df, F.col("_env.objectJSON"), TELEMETRY_SCHEMA, "_obj", "_obj_ok")


def _is_binary(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.BinaryType)


def with_reading_fields(parsed: DataFrame) -> DataFrame:
    """Typed reading fields taken from the parsed envelope and telemetry."""
    obj = F.col("_obj")

    def tele(key: str) -> Column:
        return F.coalesce(obj[f"_{key}"], obj[key])

    return parsed.withColumns(
        {
            "gateway_id": F.get_json_object(F.get(F.col("_env.rxInfo"), F.lit(0)), "$.gatewayID"),
            "datarate": to_integral(F.col("_env.txInfo.loRaModulationInfo.spreadingFactor"), "int"),
            "frequency": to_double(F.col("_env.txInfo.frequency")) / F.lit(1e6),
            "rssi": to_integral(tele("rssi"), "int"),
            "snr": to_integral(tele("snr"), "int"),
            "latitude": to_double(tele("latitude")),
            "longitude": to_double(tele("longitude")),
            "id": to_integral(obj["uplink"], "bigint"),
        }
    )


def reject_reason() -> Column:
    """The first failing check of a parsed message, or NULL when it passes."""
    telemetry_ok = (
        F.col("rssi").isNotNull() & F.col("snr").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & F.col("id").isNotNull()
    )
    return (
        F.when(~F.col("_env_ok"), F.lit("bad_envelope"))
        .when(F.col("gateway_id").isNull(), F.lit("missing_gateway"))
        .when(F.col("frequency").isNull() | F.col("datarate").isNull(), F.lit("missing_radio_params"))
        .when(~F.col("_obj_ok"), F.lit("bad_telemetry"))
        .when(~telemetry_ok, F.lit("missing_telemetry"))
    )


def classify_uplinks(messages: DataFrame, time: Column, value: str = "value", receivers: bool = False) -> DataFrame:
    """Every message with its reading fields, ``time`` and ``reject_reason``.

    Accepted messages have a NULL ``reject_reason``.  Other input columns are
    kept, so callers choose the key that identifies a message.  ``receivers``
    adds a column of that name: each gateway's report as JSON text.
    """
    parsed = with_reading_fields(parse_uplinks(messages, value))
    out = parsed.withColumn("time", time).withColumn("reject_reason", reject_reason())
    if receivers:
        out = out.withColumn("receivers", F.col("_env.rxInfo"))
    return out.drop("_text", "_env", "_env_ok", "_obj", "_obj_ok")


def accepted(classified: DataFrame, keys: list[str]) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()).select(*keys, *READING_COLUMNS)


def rejected(classified: DataFrame, keys: list[str], extra=("timestamp",)) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(*keys, *extra, "reject_reason")


def to_long(readings: DataFrame, keys: list[str], measurement: str = "mem") -> DataFrame:
    """One record per field of each reading, as a time-series store holds points.

    Numeric fields go to ``value_num``, the gateway id to ``value_str``; the
    reading's ``datarate`` is written as the store's ``data_rate`` field.
    """
    numeric = {"data_rate": "datarate", "frequency": "frequency", "id": "id", "latitude": "latitude",
               "longitude": "longitude", "rssi": "rssi", "snr": "snr"}
    entries = [
        F.struct(F.lit(name).alias("field"), F.col(src).cast("double").alias("value_num"),
                 F.lit(None).cast("string").alias("value_str"))
        for name, src in numeric.items()
    ]
    entries.insert(
        2,
        F.struct(F.lit("gateway_id").alias("field"), F.lit(None).cast("double").alias("value_num"),
                 F.col("gateway_id").alias("value_str")),
    )
    return readings.select(
        *keys, "time", F.lit(measurement).alias("measurement"), F.inline(F.array(*entries))
    )
