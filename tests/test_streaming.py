"""Ingest stream: equals the batch result, survives a stop, and retries add nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiomap.operators.gateways import gateway_counts, top_gateways
from radiomap.operators.grid import coverage_grid, filter_bbox
from radiomap.operators.uplinks import accepted
from radiomap.plans import uplinks
from radiomap.sources.messages import read_message_stream
from radiomap.sources.store import append_new, with_date
from radiomap.streaming.ingest import STORE_KEY, UPLINK_TOPIC, classify_log, ingest_batch, run_ingest
from radiomap.streaming.live import read_view


def split_log(sf001, folder, parts=4):
    """Lay the log out as several files, so the stream sees several micro-batches."""
    table = pq.read_table(os.path.join(sf001, "uplink_log.parquet"))
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k}.parquet"))
    return folder


def run(spark, source, out, stop_after_first=False):
    def start():
        stream = read_message_stream(spark, source, UPLINK_TOPIC, options={"maxFilesPerTrigger": "1"})
        return run_ingest(stream, f"{out}/readings", f"{out}/rejects", f"{out}/checkpoint", stats=f"{out}/stats")

    if stop_after_first:
        q = start()
        while q.lastProgress is None:
            q.awaitTermination(0.2)
        q.stop()
    q = start()
    q.processAllAvailable()
    q.stop()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_after_restart(spark, sf001, scratch):
    source = split_log(sf001, f"{scratch}/log")
    run(spark, source, f"{scratch}/out", stop_after_first=True)
    got = spark.read.parquet(f"{scratch}/out/readings").select("partition", "offset", "time", "id", "rssi")
    want = uplinks.uplink_readings(spark, sf001).select("partition", "offset", "time", "id", "rssi")
    assert rows(got) == rows(want)
    rejects = spark.read.parquet(f"{scratch}/out/rejects").select("partition", "offset", "reject_reason")
    assert rows(rejects) == rows(uplinks.uplink_rejects(spark, sf001).select("partition", "offset", "reject_reason"))
    stats = spark.read.parquet(f"{scratch}/out/stats")
    assert sorted(r["batch_id"] for r in stats.collect()) == [0, 1, 2, 3], stats.collect()
    assert stats.agg(F.sum("records")).first()[0] == spark.read.parquet(source).where(f"topic = '{UPLINK_TOPIC}'").count()


def test_retried_batch_adds_nothing(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/uplink_log.parquet").where(f"topic = '{UPLINK_TOPIC}'")
    out = f"{scratch}/retry"
    ingest_batch(log, 0, f"{out}/readings", f"{out}/rejects")
    first = spark.read.parquet(f"{out}/readings").count()
    ingest_batch(log, 0, f"{out}/readings", f"{out}/rejects")
    assert spark.read.parquet(f"{out}/readings").count() == first
    assert spark.read.parquet(f"{out}/readings").select("partition", "offset").distinct().count() == first


def test_store_rerun_is_idempotent(spark, sf001, scratch):
    readings = with_date(uplinks.uplink_readings(spark, sf001))
    path = f"{scratch}/store"
    append_new(readings, path, ["partition", "offset"])
    append_new(readings, path, ["partition", "offset"])
    assert spark.read.parquet(path).count() == readings.count()


def test_live_views_match_batch(spark, sf001):
    live = rows(uplinks.streaming_coverage_cells(spark, sf001))
    batch = coverage_grid(uplinks.uplink_readings(spark, sf001), F.struct("time", "partition", "offset"))
    assert live == rows(batch)


def test_live_top_gateways_match_batch(spark, sf001):
    counts = gateway_counts(filter_bbox(uplinks.uplink_readings(spark, sf001)))
    assert rows(uplinks.streaming_top_gateways(spark, sf001)) == rows(top_gateways(counts, 10))


def test_views_change_from_batch_to_batch(spark, sf001, scratch):
    """After each file the grid holds just the files so far; a repeated batch changes nothing."""
    source = split_log(sf001, f"{scratch}/log")
    state = lambda: rows(read_view(spark, "cells", f"{scratch}/cells"))
    assert state() == []
    seen = []
    for n in range(4):
        part = spark.read.parquet(f"{source}/part-{n}.parquet").where(F.col("topic") == UPLINK_TOPIC)
        for _ in range(2 if n == 2 else 1):
            ingest_batch(part, n, f"{scratch}/readings", f"{scratch}/rejects", views={"cells": f"{scratch}/cells"})
        so_far = spark.read.parquet(*[f"{source}/part-{i}.parquet" for i in range(n + 1)]).where(F.col("topic") == UPLINK_TOPIC)
        cells = coverage_grid(accepted(classify_log(so_far), STORE_KEY), F.struct("time", "partition", "offset"), default_gateway=None)
        assert state() == rows(cells.select("iy", "ix", "rssi", "gateway_id", "sample_size"))
        seen.append(sum(r[4] for r in state()))
    assert seen == sorted(set(seen))


def test_views_run_beside_the_ingest(spark, sf001, scratch):
    source = split_log(sf001, f"{scratch}/log")
    paths = uplinks.follow_log(spark, source, scratch, views=("gateways",), options={"maxFilesPerTrigger": "1"})
    assert spark.read.parquet(paths["gateways"]).select("batch_id").distinct().count() == 4


@pytest.mark.parametrize("left", [[], [".0.5f1c.tmp"], ["0.5f1c.tmp"]])
def test_restart_after_a_stop_during_the_first_progress_write(spark, sf001, scratch, left):
    """The offsets folder exists, with an unfinished file or with none, and no offset was ever committed."""
    os.makedirs(f"{scratch}/checkpoint/offsets")
    for name in left:
        open(f"{scratch}/checkpoint/offsets/{name}", "w").close()
    for _ in range(2):
        got = uplinks.ingest_uplinks(spark, sf001, scratch).select("partition", "offset", "time", "id")
        assert rows(got) == rows(uplinks.uplink_readings(spark, sf001).select("partition", "offset", "time", "id"))
    assert sorted(n for n in os.listdir(scratch) if n.startswith("checkpoint")) == ["checkpoint", "checkpoint-1"]


def test_ingest_resumed_after_merging(spark, sf001, scratch):
    source = split_log(sf001, f"{scratch}/log")
    options = {"pathGlobFilter": "part-[01].parquet", "maxFilesPerTrigger": "1"}
    store = uplinks.follow_log(spark, source, scratch, options=options)["readings"]
    report = uplinks.merged_store(spark, store).collect()
    assert any(r.files_before > 1 for r in report) and all(r.files_after == 1 for r in report)
    uplinks.follow_log(spark, source, scratch, options={"maxFilesPerTrigger": "1"})
    assert rows(uplinks.stored_readings(spark, store)) == rows(uplinks.uplink_readings(spark, sf001))


def test_no_accepted_message(spark, scratch):
    """All jobs on the log give no rows if no message can become a reading."""
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    spark.createDataFrame([(UPLINK_TOPIC, 0, 1, None, b"junk", None)], schema).write.parquet(f"{scratch}/uplink_log.parquet")
    for job in (uplinks.ingest_uplinks, uplinks.streaming_coverage_cells, uplinks.streaming_top_gateways, uplinks.write_readings_store):
        assert job(spark, scratch).collect() == [], job
