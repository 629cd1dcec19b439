"""Reports of all gateways: distances by hand, and jobs against plain Python. All messages are made up."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from radiomap.operators import receptions
from radiomap.operators.receptions import great_circle_km
from radiomap.plans import gateways

START = datetime(2026, 5, 4, tzinfo=timezone.utc)
GATEWAYS = {"a": (46.75, 6.5), "A": (46.8, 6.6), "b": (0.0, 0.0), "c": (47.5, 7.9), "d": (91.0, 6.0)}


@pytest.mark.parametrize("here, there, km", [
    ((0.0, 0.0), (0.0, 1.0), 111.1949), ((0.0, 0.0), (0.0, 180.0), 20015.0868), ((90.0, 5.0), (-90.0, 77.0), 20015.0868),
    ((60.0, 0.0), (60.0, 180.0), 6671.6956), ((46.5, 6.5), (46.5, 6.5), 0.0),
])
def test_distances(spark, here, there, km):
    row = spark.range(1).select(great_circle_km(*map(F.lit, (*here, *there)))).first()
    assert row[0] == pytest.approx(km, abs=1e-3)


@pytest.fixture(scope="module")
def log():
    """Readings as ``(time, latitude, longitude, reports)`` and the messages they come from."""
    rng = random.Random(8)
    readings, rows = [], []
    for offset in range(300):
        time = START + timedelta(seconds=60 * offset + (40_000 if offset > 200 else 0))
        position = rng.choice([(46.76, 6.55), (46.7601, 6.5501), (46.79, 6.7), (46.9, 6.6), (0.0, 0.0)])
        names = rng.choices(list(GATEWAYS), k=rng.randint(1, 4)) if offset < 250 else ["a"]
        reports = [(name, rng.choice([-90, -95, "-95", -100.5, "weak", None])) for name in names]
        telemetry = {"_rssi": -90, "_snr": 1, "_latitude": position[0], "_longitude": position[1], "uplink": 1}
        rx = [{"gatewayID": n, "rssi": r, "location": dict(zip(("latitude", "longitude"), GATEWAYS[n]))} for n, r in reports]
        rx += rng.choice([[], [5], [{"rssi": -3}], [{"gatewayID": None, "rssi": -3}]])
        value = {"rxInfo": rx, "txInfo": {"frequency": 1e6, "loRaModulationInfo": {"spreadingFactor": 7}}, "objectJSON": json.dumps(telemetry)}
        readings.append((time, *position, reports))
        rows += [("coverage.uplinks", 0, offset, None, json.dumps(value).encode(), time)] * rng.choice([1, 1, 2])
    return readings, rows


@pytest.fixture(scope="module")
def folder(spark, log, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("log"))
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    spark.createDataFrame(log[1], schema).repartition(3).write.parquet(f"{path}/uplink_log.parquet")
    return path


def number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def cell(latitude, longitude):
    if 46.75 < latitude < 46.81 and 6.5 < longitude < 6.71:
        return round(latitude / 0.0075), round(longitude / 0.015)


def test_range_profile(spark, log, folder):
    heard = defaultdict(list)
    for _, latitude, longitude, reports in log[0]:
        for name, rssi in reports:
            if (latitude, longitude) != (0, 0) and name not in ("b", "d") and number(rssi) is not None:
                a, b, c, d = map(math.radians, (latitude, longitude, *GATEWAYS[name]))
                angle = math.acos(min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))
                heard[name, int(6371 * angle)].append(number(rssi))
    got = {(r.gateway_id, r.km): (r.n, r.rssi) for r in gateways.gateway_range_profile(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in heard.items()}


def test_diversity(spark, log, folder):
    cells = defaultdict(list)
    for _, latitude, longitude, reports in log[0]:
        cells[cell(latitude, longitude)].append({name for name, _ in reports})
    cells.pop(None)
    want = {k: (len(v), sum(len(s) == 1 for s in v), pytest.approx(sum(map(len, v)) / len(v)), len(set.union(*v))) for k, v in cells.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in gateways.gateway_diversity(spark, folder).collect()} == want


def test_best_gateway(spark, log, folder):
    served = defaultdict(lambda: defaultdict(list))
    for _, latitude, longitude, reports in log[0]:
        good = [(-number(rssi), name) for name, rssi in reports if number(rssi) is not None]
        if good and cell(latitude, longitude):
            served[cell(latitude, longitude)][min(good)[1]].append(-min(good)[0])
    want = {}
    for k, by_name in served.items():
        ranked = sorted((-len(v), name) for name, v in by_name.items()) + [(None, None)]
        (n, first), (m, second) = ranked[:2]
        mean = sum(by_name[first]) / -n
        want[k] = (sum(map(len, by_name.values())), first, -n, pytest.approx(mean), second, m and -m)
    assert {(r[0], r[1]): tuple(r)[2:] for r in gateways.best_gateway_map(spark, folder).collect()} == want


def test_outages(spark, log, folder):
    times = defaultdict(set)
    for time, _, _, reports in log[0]:
        for name, _ in reports:
            times[name].add(time)
    want, latest = set(), max(r[0] for r in log[0])
    for name, heard in times.items():
        heard = sorted(heard)
        gaps = [(b - a).total_seconds() for a, b in zip(heard, heard[1:])]
        spans = [*zip(heard, heard[1:]), (heard[-1], None)]
        want |= {(name, a, b, ((b or latest) - a).total_seconds()) for a, b in spans if ((b or latest) - a).total_seconds() > 10 * median(gaps)}
    got = gateways.gateway_outages(spark, folder).withColumns({c: F.unix_seconds(c) for c in ("silent_from", "silent_until")}).collect()
    assert {tuple(r) for r in got} == {(n, int(a.timestamp()), b and int(b.timestamp()), s) for n, a, b, s in want}
    assert Counter(b is None for _, _, b, _ in want) and len(want) >= len(times)


def test_essential_gateways(spark, log, folder):
    left = [{name for name, _ in reports} for *_, reports in log[0]]
    total, covered, wanted = len(left), 0, []
    while left:
        counts = Counter(name for names in left for name in names)
        added, name = min((-n, name) for name, n in counts.items())
        covered -= added
        wanted.append((len(wanted) + 1, name, -added, covered, covered / total))
        left = [names for names in left if name not in names]
    found = gateways.essential_gateways(spark, folder)
    assert sorted(tuple(r) for r in found.collect()) == wanted and len(wanted) > 1


def test_essential_gateways_without_readings(spark):
    for rows in ([], [([],), (None,)]):
        assert receptions.essential_gateways(spark.createDataFrame(rows, "gateways array<string>")).count() == 0
