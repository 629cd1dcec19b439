"""Live views, kept up to date by the ingest itself.

Each micro-batch adds its own small part to a view: sums and counts by grid cell or gateway, over the readings that it
added to the store. Parts can be merged in any order. A batch that is repeated after a failure adds equal rows, which count once, so
a view always agrees with the store. Readers see the view change from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.operators.gateways import gateway_counts
from radiomap.operators.grid import filter_bbox, with_grid_index
from radiomap.sources.store import parquet_or_none


class View(NamedTuple):
    """``parts`` reduces readings to rows that ``merged`` can add up; ``keys`` tell a batch's rows apart."""

    parts: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    schema: str


def cell_parts(readings: DataFrame) -> DataFrame:
    first = F.min(F.when(F.col("gateway_id").isNotNull(), F.struct("time", "partition", "offset", "gateway_id")))
    return with_grid_index(filter_bbox(readings)).groupBy("iy", "ix").agg(
        F.sum("rssi").alias("rssi_sum"), F.count("rssi").alias("rssi_count"), F.count("id").alias("sample_size"), first.alias("first"),
    )


def merged_cells(parts: DataFrame) -> DataFrame:
    """Mean signal strength, first gateway (NULL if none) and sample size of every cell."""
    return parts.groupBy("iy", "ix").agg(
        (F.sum("rssi_sum") / F.sum("rssi_count")).alias("rssi"), F.min("first")["gateway_id"].alias("gateway_id"),
        F.sum("sample_size").alias("sample_size"),
    )


def gateway_parts(readings: DataFrame) -> DataFrame:
    return gateway_counts(filter_bbox(readings))


def merged_gateways(parts: DataFrame) -> DataFrame:
    """Study-area readings of every gateway."""
    return parts.groupBy("gateway_id").agg(F.sum("n").alias("n"))


VIEWS = {
    "cells": View(
        cell_parts, merged_cells, ("iy", "ix"),
        "iy bigint, ix bigint, rssi_sum bigint, rssi_count bigint, sample_size bigint, "
        "first struct<time: timestamp, partition: int, offset: bigint, gateway_id: string>, batch_id bigint",
    ),
    "gateways": View(gateway_parts, merged_gateways, ("gateway_id",), "gateway_id string, n bigint, batch_id bigint"),
}


def read_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The state of a view after the last finished micro-batch; no rows before the first one."""
    view = VIEWS[name]
    parts = parquet_or_none(spark, path, view.schema)
    if parts is None:
        parts = spark.createDataFrame([], view.schema)
    return view.merged(parts.dropDuplicates(["batch_id", *view.keys]))
