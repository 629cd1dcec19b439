"""Which gateways heard an uplink, how strongly, and from how far away.

A message lists every gateway that received it.  A reading keeps only the first; the operators here look at all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.functions.values import to_double
from radiomap.operators.grid import filter_bbox, with_grid_index
from radiomap.session import cut_lineage

#: One gateway's report. Numbers are read as text, since some arrive as JSON strings.
RECEIVER = "gatewayID string, rssi string, location struct<latitude: string, longitude: string>"

EARTH_RADIUS_KM = 6371.0


def with_gateways(readings: DataFrame, receivers: str = "receivers") -> DataFrame:
    """Replace the receivers' JSON texts by ``gateways``, the distinct ids among them. Reports without an id are ignored."""
    ids = F.transform(receivers, lambda r: F.from_json(r, RECEIVER)["gatewayID"])
    return readings.withColumn("gateways", F.array_distinct(F.array_compact(ids))).drop(receivers)


def receptions(readings: DataFrame, receivers: str = "receivers") -> DataFrame:
    """One row per reading and gateway report that has an id and a signal strength.

    ``receiver_rssi``, ``receiver_latitude`` and ``receiver_longitude`` are the gateway's own; ``gateway_id`` is the receiver's.
    A gateway listed twice gives two rows.
    """
    others = [c for c in readings.columns if c not in (receivers, "gateway_id")]
    heard = readings.select(*others, F.explode(receivers).alias("_report")).withColumn("_report", F.from_json("_report", RECEIVER))
    return heard.select(
        *others, F.col("_report.gatewayID").alias("gateway_id"), to_double(F.col("_report.rssi")).alias("receiver_rssi"),
        to_double(F.col("_report.location.latitude")).alias("receiver_latitude"),
        to_double(F.col("_report.location.longitude")).alias("receiver_longitude"),
    ).where("gateway_id is not null and receiver_rssi is not null")


def is_position(latitude: Column, longitude: Column) -> Column:
    """Whether a position can be one: on the globe, and not the 0, 0 that devices send while they know none."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ((latitude != 0) | (longitude != 0))


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance between two positions in degrees, on a sphere."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def range_profile(heard: DataFrame) -> DataFrame:
    """Per gateway and full kilometre of distance: receptions and their mean signal strength."""
    here, there = (F.col("latitude"), F.col("longitude")), (F.col("receiver_latitude"), F.col("receiver_longitude"))
    placed = heard.where(is_position(*here) & is_position(*there))
    km = F.floor(great_circle_km(*here, *there)).cast("int")
    return placed.groupBy("gateway_id", km.alias("km")).agg(F.count("*").alias("n"), F.avg("receiver_rssi").alias("rssi"))


def gateway_diversity(readings: DataFrame) -> DataFrame:
    """Per study-area cell, how many gateways hear its readings.

    ``readings`` has the distinct ``gateways`` of each.  Rows are first counted by cell and gateway, so a cell's readings
    never meet in one task; a reading is counted at the first of its gateways.
    """
    cells = with_grid_index(filter_bbox(readings))
    size = F.size("gateways")
    each = cells.select("iy", "ix", size.alias("_heard_by"), F.posexplode("gateways").alias("_place", "_gateway"))
    first = F.col("_place") == 0
    parts = each.groupBy("iy", "ix", "_gateway").agg(
        F.count_if(first).alias("_readings"), F.count_if(first & (F.col("_heard_by") == 1)).alias("_single"), F.count("*").alias("_heard"),
    )
    return parts.groupBy("iy", "ix").agg(
        F.sum("_readings").alias("n_readings"), F.sum("_single").alias("n_single"),
        (F.sum("_heard") / F.sum("_readings")).alias("mean_gateways"), F.count("*").alias("n_gateways"),
    )


def serving_gateways(readings: DataFrame, receivers: str = "receivers") -> DataFrame:
    """Per study-area cell, the gateway that is strongest for most readings, and the runner-up.

    All ties go to the smaller id.  ``n_served`` counts the cell's readings that any gateway served, ``n`` and ``next_n`` those
    of the two gateways, and ``rssi`` is the mean strength at which the first one received its ``n``.
    """
    reports = F.transform(receivers, lambda r: F.from_json(r, RECEIVER))
    # The least of these pairs is the strongest report, and among equals the one with the smaller id.
    pairs = F.transform(reports, lambda r: F.struct((-to_double(r["rssi"])).alias("weakness"), r["gatewayID"].alias("id")))
    best = F.array_min(F.filter(pairs, lambda p: p["weakness"].isNotNull() & p["id"].isNotNull()))
    served = with_grid_index(filter_bbox(readings)).select("iy", "ix", best.alias("best")).where("best is not null")
    counts = served.groupBy("iy", "ix", "best.id").agg(F.count("*").alias("n"), (-F.avg("best.weakness")).alias("rssi"))
    order = F.struct((-F.col("n")).alias("fewer"), "id", "rssi")
    cells = counts.groupBy("iy", "ix").agg(F.sum("n").alias("n_served"), F.array_sort(F.collect_list(order)).alias("ranked"))
    first, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    return cells.select(
        "iy", "ix", "n_served", first["id"].alias("gateway_id"), (-first["fewer"]).alias("n"), first["rssi"].alias("rssi"),
        second["id"].alias("next_gateway_id"), (-second["fewer"]).alias("next_n"),
    )


def gaps_between(heard: DataFrame) -> DataFrame:
    """For each of a gateway's distinct times the next one, as ``gateway_id, silent_from, silent_until``.

    Times are ordered within each hour; a small table of the hours' first times leads from one hour to the next.  A busy gateway is
    therefore spread over many tasks.
    """
    heard = heard.distinct().withColumn("hour", F.floor(F.unix_seconds("time") / 3600))
    firsts = heard.groupBy("gateway_id", "hour").agg(F.min("time").alias("first"))
    later = F.lead("first").over(Window.partitionBy("gateway_id").orderBy("hour"))
    inside = F.lead("time").over(Window.partitionBy("gateway_id", "hour").orderBy("time"))
    gaps = heard.withColumn("next", inside).join(firsts.select("gateway_id", "hour", later.alias("later")), ["gateway_id", "hour"])
    return gaps.select("gateway_id", F.col("time").alias("silent_from"), F.coalesce("next", "later").alias("silent_until"))


def outages(readings: DataFrame, factor: float = 10.0) -> DataFrame:
    """The periods in which a gateway heard nothing for more than ``factor`` times its usual gap, which is the median.

    ``readings`` has a ``time`` and the distinct ``gateways`` of each.  The span up to the latest reading of all is tested too and has no
    end yet; it doesn't count towards the median.
    """
    latest = readings.agg(F.max("time").alias("latest"))
    length = lambda end: F.unix_micros(end) - F.unix_micros("silent_from")
    gaps = gaps_between(readings.select(F.explode("gateways").alias("gateway_id"), "time"))
    gaps = gaps.withColumn("gap", length(F.col("silent_until")))
    # The median counts equal gaps together. Since all gaps of a gateway add up to the time span, few of them can differ:
    # at most 1.6 million in two weeks, however many readings there are.
    usual = gaps.groupBy("gateway_id").agg(F.median("gap").alias("usual")).where("usual is not null")
    found = gaps.join(usual, "gateway_id").crossJoin(F.broadcast(latest)).withColumn("gap", F.coalesce("gap", length(F.col("latest"))))
    found = found.where(F.col("gap") > factor * F.col("usual"))
    return found.select("gateway_id", "silent_from", "silent_until", (F.col("gap") / 1e6).alias("seconds"))


def essential_gateways(readings: DataFrame) -> DataFrame:
    """The gateways in the order in which each adds the most readings to those that earlier ones hear.

    ``readings`` has the distinct ``gateways`` of each.  Readings that the same gateways hear are counted together once; each rank
    is then a sum over that small table, of which one row comes to the driver.  Ties go to the smaller id.  Gateways that
    would add nothing have no row.
    """
    heard = readings.where(F.size("gateways") > 0).groupBy(F.array_sort("gateways").alias("gateways")).agg(F.count("*").alias("n"))
    heard = cut_lineage(heard)
    total = heard.agg(F.sum("n")).first()[0]
    ranks, covered = [], 0
    while covered < (total or 0):
        left = heard.where(~F.arrays_overlap("gateways", F.array(*[F.lit(r[1]) for r in ranks]))) if ranks else heard
        added = left.select(F.explode("gateways").alias("gateway_id"), "n").groupBy("gateway_id").agg(F.sum("n").alias("added"))
        best = added.orderBy(F.desc("added"), "gateway_id").first()
        covered += best.added
        ranks.append((len(ranks) + 1, best.gateway_id, best.added, covered, covered / total))
    return readings.sparkSession.createDataFrame(ranks, "rank int, gateway_id string, added long, covered long, share double")
