"""Jobs of the MQTT-to-Kafka router and the CSV publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators import routing
from radiomap.operators.uplinks import READING_COLUMNS, READING_TYPES, accepted, classify_uplinks, rejected
from radiomap.session import run_folder
from radiomap.sources.messages import write_messages
from radiomap.sources.store import append_new, with_date
from radiomap.sources.tables import read_table, table_path
from radiomap.streaming.ingest import UPLINK_TOPIC

ROUTED_KEY = ["msg_id", "rule_no"]
# Declared, so that a topic such as 007 stays text, and a run that routes nothing gives no rows.
ROUTED = "msg_id bigint, arrived_at timestamp, rule_no int, key binary, value string, topic string"
CSV_TOPIC = "coverage.csv"


def route_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router's rules as a source/target table; fails on a malformed rule."""
    return routing.checked_rules(read_table(spark, data_dir, "route_rules"))


def _route_stream(spark: SparkSession, data_dir: str, folder: str) -> str:
    rules = routing.checked_rules(read_table(spark, data_dir, "route_rules"))
    schema = read_table(spark, data_dir, "mqtt_inbox").schema
    inbox = spark.readStream.schema(schema).parquet(table_path(data_dir, "mqtt_inbo[x]"))
    routed = routing.route(inbox.select("msg_id", "topic", "payload", "arrived_at"), rules)
    sink = f"{folder}/topics"
    query = (
        routed.writeStream.format("parquet").partitionBy("topic")
        .option("path", sink).option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sink


def route_mqtt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox through the rules into per-topic folders; return what was forwarded."""
    sink = _route_stream(spark, data_dir, run_folder(spark, "route"))
    return spark.read.schema(ROUTED).parquet(sink).select("msg_id", "rule_no", "topic", "key", "value")


def route_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the inbox, then ingest what reached the uplink topic into readings and rejects."""
    folder = run_folder(spark, "route-ingest")
    sink = _route_stream(spark, data_dir, folder)
    routed = spark.read.schema(ROUTED).parquet(sink).where(F.col("topic") == UPLINK_TOPIC)
    classified = classify_uplinks(routed, F.col("arrived_at")).cache()
    append_new(with_date(accepted(classified, ROUTED_KEY)), f"{folder}/readings", ROUTED_KEY)
    append_new(with_date(rejected(classified, ROUTED_KEY, ("arrived_at",)), "arrived_at"), f"{folder}/rejects", ROUTED_KEY)
    return spark.read.schema(f"msg_id bigint, rule_no int, {READING_TYPES}").parquet(f"{folder}/readings").select(*ROUTED_KEY, *READING_COLUMNS)


def publish_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as a message on the CSV topic, with a fresh random key."""
    lines = read_table(spark, data_dir, "export_lines")
    messages = lines.select(
        "line_id",
        F.lit(CSV_TOPIC).alias("topic"),
        F.uuid().alias("key"),
        F.regexp_replace(F.col("line"), "\r\\z", "").alias("value"),
    )
    sink = write_messages(messages, run_folder(spark, "publish"))
    return spark.read.parquet(sink).select("line_id", "topic", "key", "value")
