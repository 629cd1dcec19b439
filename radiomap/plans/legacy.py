"""Jobs over older record formats found in the MQTT inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators import legacy
from radiomap.sources.tables import read_table

POINT_TOPIC = "legacy/mem"
SIGNAL_TOPIC = "legacy/signal"


def parse_legacy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON points of the older format, as typed nine-field rows."""
    inbox = read_table(spark, data_dir, "mqtt_inbox").where(F.col("topic") == POINT_TOPIC)
    parsed = legacy.parse_points(inbox.select("msg_id", "payload"))
    return parsed.select("msg_id", *[n for n, _ in legacy.POINT_FIELDS])


def parse_signal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal records of the older format, as typed columns with a UTC timestamp."""
    inbox = read_table(spark, data_dir, "mqtt_inbox").where(F.col("topic") == SIGNAL_TOPIC)
    parsed = legacy.parse_signal_records(inbox.select("msg_id", "payload"))
    return parsed.select("msg_id", *[n for n, _ in legacy.SIGNAL_FIELDS])
