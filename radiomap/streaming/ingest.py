"""Uplink ingest: a Structured Streaming job from the message log to the store.

Each micro-batch is deduplicated on the message key, classified into
readings and rejects, and appended to two date-partitioned tables with
insert-if-absent semantics.  Source progress lives in the checkpoint, so a
stopped job resumes where it left off; a batch that is retried after a
failure finds its rows already stored and adds nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from radiomap.functions.values import utf8_text
from radiomap.operators.uplinks import READING_TYPES, accepted, classify_uplinks, rejected
from radiomap.sources.store import append_new, read_store, with_date
from radiomap.streaming import live

UPLINK_TOPIC = "coverage.uplinks"
MESSAGE_KEY = ["topic", "partition", "offset"]
STORE_KEY = ["partition", "offset"]
TRIGGER = "5 seconds"

# Declared, since a store that no message has reached yet has no files to take them from.
STORED_READINGS = f"partition int, offset bigint, {READING_TYPES}, date date, batch_id bigint"
STORED_REJECTS = "partition int, offset bigint, timestamp timestamp, reject_reason string, date date"
STORED_STATS = "batch_id bigint, records bigint, partitions bigint"

# A stopped query's last batch callback may still be running in this process
# when the query is restarted; commits to one store take turns.
_COMMIT_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _commit_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _COMMIT_LOCKS.setdefault(path, threading.Lock())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message key ``(topic, partition, offset)``, and how often it occurred as ``copies``."""
    others = [c for c in messages.columns if c not in MESSAGE_KEY]
    rows = messages.groupBy(*MESSAGE_KEY).agg(F.any_value(F.struct(*others)).alias("_row"), F.count("*").alias("copies"))
    return rows.select(*MESSAGE_KEY, "_row.*", "copies")


def classify_log(messages: DataFrame, receivers: bool = False) -> DataFrame:
    """Distinct messages of the log, each with its reading fields or reject reason.

    Time comes from the message's own timestamp, so a replay stamps the
    same time again.  Messages are parsed where they are read; only the
    parsed fields are shuffled to find copies.
    """
    rows = messages.select(*MESSAGE_KEY, "timestamp", "value")
    return distinct_messages(classify_uplinks(rows, F.col("timestamp"), receivers=receivers).drop("value"))


def ingest_batch(batch: DataFrame, epoch_id: int, store: str, rejects: str, stats: str | None = None,
                 views: dict[str, str] | None = None) -> None:
    """Commit one micro-batch: readings and rejects, each written once."""
    with _commit_lock(store):
        _commit(batch, epoch_id, store, rejects, stats, views or {})


def _commit(batch: DataFrame, epoch_id: int, store: str, rejects: str, stats: str | None, views: dict[str, str]) -> None:
    classified = classify_log(batch).persist()
    try:
        readings = with_date(accepted(classified, STORE_KEY)).withColumn("batch_id", F.lit(epoch_id).cast("long"))
        append_new(readings, store, STORE_KEY)
        append_new(with_date(rejected(classified, STORE_KEY), "timestamp"), rejects, STORE_KEY)
        if stats is not None:
            # A repeated batch adds an equal row, which readers drop.
            summary = classified.agg(F.sum("copies").alias("records"), F.count_distinct("partition").alias("partitions"))
            summary = summary.where("records > 0").withColumn("batch_id", F.lit(epoch_id).cast("long"))
            summary.write.mode("append").parquet(stats)
        if views:
            dates = [row.date for row in readings.select("date").distinct().collect()]
            added = read_store(batch.sparkSession, store, STORED_READINGS).where(F.col("date").isin(dates) & (F.col("batch_id") == epoch_id))
            for name, path in views.items():
                live.VIEWS[name].parts(added).withColumn("batch_id", F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)
    finally:
        classified.unpersist()


def usable_checkpoint(spark: SparkSession, checkpoint: str) -> str:
    """Where a stream saves its progress: ``checkpoint``, or the first free name after it.

    A stop while the very first progress is being written leaves a folder on which Spark refuses to start.  As nothing was
    committed there, the stream can begin anew beside it.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    path, attempt = checkpoint, 1
    while True:
        offsets = hadoop(f"{path}/offsets")
        files = offsets.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(offsets) or any(f.getPath().getName().isdigit() for f in files.listStatus(offsets)):
            return path
        path, attempt = f"{checkpoint}-{attempt}", attempt + 1


def run_ingest(
    messages: DataFrame,
    store: str,
    rejects: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    stats: str | None = None,
    available_now: bool = False,
    views: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the ingest stream; ``messages`` is a streaming message DataFrame.

    ``views`` names live views (see :mod:`radiomap.streaming.live`) and the folders in which each micro-batch updates them.
    """
    writer = messages.writeStream.foreachBatch(
        lambda df, epoch_id: ingest_batch(df, epoch_id, store, rejects, stats, views)
    ).option("checkpointLocation", usable_checkpoint(messages.sparkSession, checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_archive(messages: DataFrame, path: str, checkpoint: str, trigger: str = TRIGGER,
                available_now: bool = False) -> StreamingQuery:
    """Append the raw text of every record, one per line, to text files under ``path``.

    The file sink commits each micro-batch exactly once through its own log,
    so a restart on the same checkpoint writes nothing twice.  Copies of a record are
    written once, however late they come; for this the stream keeps the keys of all records.
    """
    records = messages.where(F.col("value").isNotNull()).dropDuplicates(MESSAGE_KEY)
    lines = records.select(utf8_text(F.col("value")).alias("value"))
    writer = lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
