"""Gateway rankings: how many readings each gateway carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gateway_counts(readings: DataFrame) -> DataFrame:
    """Per non-NULL gateway id (exact text), the number of its readings with an id.

    Counting is a hash aggregation with a map-side partial step, so a
    gateway that hears a third of all traffic still costs one partial row
    per task before the shuffle.
    """
    return (
        readings.where(F.col("gateway_id").isNotNull())
        .groupBy("gateway_id")
        .agg(F.count("id").alias("n"))
    )


def top_gateways(counts: DataFrame, k: int = 10, value: str = "n") -> DataFrame:
    """The ``k`` gateways with the largest count, ties by gateway id, ranked from 1.

    The ordering and limit plan as a single top-k step (each task keeps its
    own best ``k``); only those ``k`` rows are ranked.
    """
    best = counts.orderBy(F.desc(value), F.asc("gateway_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc("gateway_id"))).cast("int")
    return best.select(rank.alias("rank"), "gateway_id", value)


#: Gateways that the estimate keeps counters for; with no more than three quarters of it, counts are exact.
TRACKED = 10_000


def approx_top_gateways(readings: DataFrame, k: int = 10) -> DataFrame:
    """Estimated ``k`` busiest gateways, as ``rank, gateway_id, n_est``.

    A frequent-items sketch of fixed size replaces the shuffle by gateway, so memory does not grow with their number.
    """
    heard = readings.where(F.col("gateway_id").isNotNull() & F.col("id").isNotNull())
    items = heard.agg(F.expr(f"approx_top_k(gateway_id, {k}, {TRACKED})").alias("items")).select(F.inline("items"))
    return top_gateways(items.select(F.col("item").alias("gateway_id"), F.col("count").cast("double").alias("n_est")), k, "n_est")


def gateway_reach(cells: DataFrame) -> DataFrame:
    """Per gateway, the cells it was first to hear and the mean of their signal strengths, each cell counting once.

    ``cells`` is a coverage table in which cells without a gateway have NULL.  A gateway's list is bounded by the grid.
    """
    return cells.where("gateway_id is not null").groupBy("gateway_id").agg(
        F.count("*").alias("n_cells"), F.array_sort(F.collect_list("geo_id")).alias("geo_ids"), F.avg("rssi").alias("rssi"),
    )
