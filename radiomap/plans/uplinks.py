"""Jobs over the uplink message log: ingest, rejects, exports and live views."""

from __future__ import annotations

import time as clock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.functions.values import utf8_text
from radiomap.operators import gateways as gw
from radiomap.operators.grid import cell_centre, number_cells
from radiomap.operators.uplinks import READING_COLUMNS, accepted, rejected, to_long
from radiomap.session import run_folder, saved
from radiomap.sources.messages import read_message_stream, read_messages
from radiomap.sources.store import append_new, files_by_date, line_protocol, merge_files, read_store, with_date
from radiomap.sources.tables import table_path
from radiomap.streaming import live
from radiomap.streaming.ingest import (
    STORE_KEY, STORED_READINGS, STORED_REJECTS, STORED_STATS, UPLINK_TOPIC, classify_log, run_ingest,
)

READING_KEYED = ["partition", "offset", *READING_COLUMNS]


def log_source(data_dir: str) -> str:
    """The log as a stream's source. Spark follows a path only if it is a folder; written as a pattern, it can be a single file too."""
    return table_path(data_dir, "uplink_lo[g]")


def follow_log(spark: SparkSession, source: str, folder: str, stop_early: bool = False, stats: bool = False,
               views: tuple[str, ...] = (), options: dict[str, str] | None = None) -> dict[str, str]:
    """Run the ingest over the log's files until it has caught up; return where it wrote what.

    ``options`` are those of the file stream, such as ``maxFilesPerTrigger``.
    """
    paths = {k: f"{folder}/{k}" for k in ("readings", "rejects", "checkpoint", "stats")}
    live_paths = {name: f"{folder}/{name}" for name in views}
    def start():
        stream = read_message_stream(spark, source, UPLINK_TOPIC, options=options)
        return run_ingest(stream, paths["readings"], paths["rejects"], paths["checkpoint"],
                          stats=paths["stats"] if stats else None, views=live_paths)

    if stop_early:
        query = start()
        deadline = clock.time() + 30
        while query.isActive and not query.status.get("isTriggerActive") and clock.time() < deadline:
            clock.sleep(0.05)
        query.stop()
    query = start()
    query.processAllAvailable()
    query.stop()
    return paths | live_paths


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """What the readings store holds; no rows if no message was accepted."""
    found = read_store(spark, path, STORED_READINGS)
    return (spark.createDataFrame([], STORED_READINGS) if found is None else found).select(*READING_KEYED)


def ingest_uplinks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the uplink log into the readings store; return what the store holds.

    ``output`` names the folder for the store, the rejects and the saved progress; a fresh one is taken if it is left out.
    """
    return stored_readings(spark, follow_log(spark, log_source(data_dir), output or run_folder(spark, "ingest"))["readings"])


def ingest_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The rejects table the uplink ingest writes beside the readings."""
    paths = follow_log(spark, log_source(data_dir), output or run_folder(spark, "ingest"))
    return spark.read.schema(STORED_REJECTS).parquet(paths["rejects"]).select("partition", "offset", "timestamp", "reject_reason")


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest as soon as its first batch runs, restart it, return the store."""
    return stored_readings(spark, follow_log(spark, log_source(data_dir), run_folder(spark, "ingest-resume"), stop_early=True)["readings"])


def ingest_batch_stats(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Records and source partitions of each non-empty micro-batch of the ingest."""
    paths = follow_log(spark, log_source(data_dir), output or run_folder(spark, "ingest-stats"), stats=True)
    return spark.read.schema(STORED_STATS).parquet(paths["stats"]).distinct()


def merged_store(spark: SparkSession, store: str) -> DataFrame:
    """Merge the small files of a readings store; return each date's readings and its files before and after."""
    before = saved(files_by_date(spark, store).select("date", F.col("n_files").alias("files_before")), "files-before")
    merge_files(spark, store, STORE_KEY)
    after = files_by_date(spark, store).select("date", F.col("n_rows").alias("n_readings"), F.col("n_files").alias("files_after"))
    return after.join(before, "date").select("date", "n_readings", "files_before", "files_after")


def uplink_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest's readings, computed as one batch over the whole log."""
    log = read_messages(spark, table_path(data_dir, "uplink_log"), UPLINK_TOPIC)
    return accepted(classify_log(log), STORE_KEY)


def uplink_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same readings, each with the reports of all gateways that received it."""
    log = read_messages(spark, table_path(data_dir, "uplink_log"), UPLINK_TOPIC)
    return classify_log(log, receivers=True).where("reject_reason is null").select(*STORE_KEY, *READING_COLUMNS, "receivers")


def uplink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_messages(spark, table_path(data_dir, "uplink_log"), UPLINK_TOPIC)
    return rejected(classify_log(log), STORE_KEY)


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as line-protocol text files; return the lines."""
    path = run_folder(spark, "line-protocol")
    line_protocol(uplink_readings(spark, data_dir), STORE_KEY).write.parquet(f"{path}/_lines")
    lines = spark.read.parquet(f"{path}/_lines")
    lines.select("line").write.text(f"{path}/text")
    return lines


def archive_uplink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every distinct uplink record's raw text to the master text data set."""
    log = read_messages(spark, table_path(data_dir, "uplink_log"), UPLINK_TOPIC)
    records = (
        log.where(F.col("value").isNotNull())
        .dropDuplicates(["topic", "partition", "offset"])
        .select("partition", "offset", utf8_text(F.col("value")).alias("line"))
    )
    path = run_folder(spark, "archive")
    records.write.mode("overwrite").parquet(f"{path}/_records")
    staged = spark.read.parquet(f"{path}/_records")
    staged.select("line").write.mode("append").text(f"{path}/master")
    return staged


def readings_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings as one record per field."""
    return to_long(uplink_readings(spark, data_dir), STORE_KEY)


def write_readings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings to a date-partitioned store; return what it holds."""
    path = run_folder(spark, "store")
    append_new(with_date(uplink_readings(spark, data_dir)), path, STORE_KEY)
    return read_store(spark, path, STORED_READINGS).select("partition", "offset", "date", *READING_COLUMNS)


def streaming_coverage_cells(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the log while every micro-batch updates the coverage grid; return the grid's final state."""
    paths = follow_log(spark, log_source(data_dir), output or run_folder(spark, "live-cells"), views=("cells",))
    cells = live.read_view(spark, "cells", paths["cells"])
    cells = cells.withColumn("gateway_id", F.coalesce("gateway_id", F.lit("Other"))).withColumns(cell_centre())
    return number_cells(cells).select("geo_id", "iy", "ix", "lat_mod", "lon_mod", "rssi", "gateway_id", "sample_size")


def streaming_top_gateways(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the log while every micro-batch updates the gateways' counts; return the final top ten."""
    paths = follow_log(spark, log_source(data_dir), output or run_folder(spark, "live-gateways"), views=("gateways",))
    return gw.top_gateways(live.read_view(spark, "gateways", paths["gateways"]), 10)
