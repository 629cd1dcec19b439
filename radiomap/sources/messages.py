"""Message logs and topics: Kafka, or files laid out in Kafka's record schema.

A message table or stream has Kafka's source columns ``topic, partition,
offset, key, value, timestamp``.  On a cluster with the Kafka connector the
source and sink are Kafka itself; elsewhere the same jobs run on Parquet
files of that schema, written with one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_message_stream(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages, from the earliest available offset.

    ``fmt="kafka"`` subscribes to ``topic`` on the brokers named by
    ``source``; any file format reads the files under the folder ``source``
    (with the schema of the data already there; ``options`` such as
    ``pathGlobFilter`` or ``maxFilesPerTrigger`` apply) and keeps only
    ``topic``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    batch_reader = spark.read.format(fmt)
    for k, v in options.items():
        batch_reader = batch_reader.option(k, v)
    schema = batch_reader.load(source).schema
    reader = spark.readStream.format(fmt).schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    stream = reader.load(source)
    return stream.where(F.col("topic") == F.lit(topic)) if topic is not None else stream


def read_messages(spark: SparkSession, source: str, topic: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The same messages as a bounded table."""
    df = spark.read.format(fmt).load(source)
    return df.where(F.col("topic") == F.lit(topic)) if topic is not None else df


def write_messages(messages: DataFrame, sink: str, fmt: str = "parquet", mode: str = "append") -> str:
    """Write each message to the topic named in its ``topic`` column.

    For Kafka, ``sink`` names the brokers; for files, each topic gets its own
    folder ``topic=<name>`` under ``sink``.
    """
    if fmt == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", sink
        ).save()
    else:
        messages.write.mode(mode).partitionBy("topic").format(fmt).save(sink)
    return sink


def publish_lines(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Text files under ``path`` as messages: one per line, header included, random UUID keys.

    The result has ``topic, key, value`` and can go straight to :func:`write_messages`.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.uuid().alias("key"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("value"),
    )
