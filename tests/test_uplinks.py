"""Uplink envelopes: hand-made messages, partition laws and export formats."""

import json

import pytest

from pyspark.sql import functions as F

from radiomap.operators.timeseries import to_wide
from radiomap.operators.uplinks import READING_COLUMNS, classify_uplinks, to_long
from radiomap.plans import uplinks
from radiomap.sources.store import line_protocol

# A made-up envelope in the network server's shape, used as the base case.
BASE = {
    "rxInfo": [{"gatewayID": "gw-01", "rssi": -110}, {"gatewayID": "gw-02", "rssi": -50}],
    "txInfo": {"frequency": 868100000, "loRaModulationInfo": {"spreadingFactor": 7}},
    "objectJSON": json.dumps({"_rssi": -95, "_snr": -10, "_latitude": 46.785, "_longitude": 6.63, "uplink": 42}),
}


def variant(**changes):
    env = json.loads(json.dumps(BASE))
    tele = json.loads(env["objectJSON"])
    for k, v in changes.items():
        if k.startswith("t_"):
            if v is None:
                tele.pop(k[2:], None)
            else:
                tele[k[2:]] = v
        elif v is None:
            env.pop(k, None)
        else:
            env[k] = v
    env["objectJSON"] = json.dumps(tele)
    return json.dumps(env)


def classify(spark, values):
    df = spark.createDataFrame(
        [(i, v.encode() if isinstance(v, str) else v) for i, v in enumerate(values)], "k int, value binary"
    )
    return {r["k"]: r for r in classify_uplinks(df, F.lit(None).cast("timestamp")).collect()}


def test_base_message(spark):
    r = classify(spark, [variant()])[0]
    assert r["reject_reason"] is None
    assert (r["id"], r["gateway_id"], r["datarate"], r["frequency"], r["rssi"], r["snr"]) == (42, "gw-01", 7, 868.1, -95, -10)
    assert (r["latitude"], r["longitude"]) == (46.785, 6.63)


def test_lenient_numbers_and_spellings(spark):
    rows = classify(spark, [
        variant(t__snr=-7.8),
        variant(t__latitude="46.785"),
        json.dumps({**BASE, "objectJSON": json.dumps({"rssi": -95, "snr": -10, "latitude": 46.7, "longitude": 6.6, "uplink": 1})}),
        json.dumps({**BASE, "objectJSON": json.dumps({"_rssi": -90, "rssi": -95, "_snr": 1, "_latitude": 46.7,
                                                      "_longitude": 6.6, "uplink": 1})}),
    ])
    assert rows[0]["snr"] == -7 and rows[0]["reject_reason"] is None
    assert rows[1]["latitude"] == 46.785
    assert rows[2]["rssi"] == -95 and rows[2]["reject_reason"] is None
    assert rows[3]["rssi"] == -90


def test_reject_reasons_in_order(spark):
    values = [
        "not json at all",
        None,
        variant(rxInfo=[]),
        variant(txInfo={"frequency": 868100000}),
        json.dumps({**BASE, "objectJSON": "{broken"}),
        variant(t__latitude=None, t__longitude=None),
        json.dumps({"rxInfo": [], "objectJSON": "{broken"}),
        '{"rxInfo": [{"gatewayID": "gw-01"}], "txInfo": {"frequency": 86',
    ]
    got = classify(spark, values)
    assert [got[i]["reject_reason"] for i in range(len(values))] == [
        "bad_envelope", "bad_envelope", "missing_gateway", "missing_radio_params", "bad_telemetry",
        "missing_telemetry", "missing_gateway", "bad_envelope",
    ]


def test_readings_and_rejects_partition_the_log(spark, sf001):
    readings = uplinks.uplink_readings(spark, sf001).select("partition", "offset")
    rejects = uplinks.uplink_rejects(spark, sf001).select("partition", "offset")
    log = spark.read.parquet(f"{sf001}/uplink_log.parquet").where("topic = 'coverage.uplinks'")
    distinct = log.select("partition", "offset").distinct()
    both = readings.unionByName(rejects)
    assert both.count() == distinct.count()
    assert both.distinct().count() == both.count()
    assert both.exceptAll(distinct).count() == 0


def test_line_protocol_example(spark):
    df = spark.createDataFrame(
        [(0, 1, "2024-01-01 00:00:00", 42, "gw-01", 7, 868.1, -95, -10, 46.785, 6.63)],
        "partition int, offset long, t string, id long, gateway_id string, datarate int, frequency double,"
        " rssi int, snr int, latitude double, longitude double",
    ).withColumn("time", F.to_timestamp("t"))
    line = line_protocol(df, ["partition", "offset"]).first()["line"]
    assert line == ('mem data_rate=7i,frequency=868.1,gateway_id="gw-01",id=42i,latitude=46.785,'
                    'longitude=6.63,rssi=-95i,snr=-10i 1704067200000000000')


def test_line_protocol_escapes_and_plain_numbers(spark):
    df = spark.createDataFrame(
        [(0, 1, 'a"b\\c', 0.0, 0.00001, -33.5)],
        "partition int, offset long, gateway_id string, frequency double, latitude double, longitude double",
    ).select("*", F.lit(1).alias("datarate"), F.lit(2).cast("long").alias("id"), F.lit(3).alias("rssi"),
             F.lit(4).alias("snr"), F.to_timestamp(F.lit("1970-01-01 00:00:01")).alias("time"))
    line = line_protocol(df, ["partition", "offset"]).first()["line"]
    assert 'gateway_id="a\\"b\\\\c"' in line
    assert "frequency=0.0," in line and "latitude=0.00001," in line and "longitude=-33.5," in line
    assert line.endswith(" 1000000000")


def test_long_form_round_trips(spark, sf001):
    readings = uplinks.uplink_readings(spark, sf001)
    long = to_long(readings, ["partition", "offset"]).withColumn("record_id", F.monotonically_increasing_id())
    back = to_wide(long, keys=("partition", "offset")).select("partition", "offset", *READING_COLUMNS[1:])
    original = readings.select("partition", "offset", *READING_COLUMNS[1:])
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


SQL_CASES = {
    "uplink_readings": ("INGEST_UPLINKS", ["partition", "offset"]),
    "uplink_rejects": ("INGEST_REJECTS", ["partition", "offset"]),
    "export_line_protocol": ("EXPORT_LINE_PROTOCOL", ["partition", "offset"]),
    "readings_to_long": ("READINGS_TO_LONG", ["partition", "offset", "field"]),
    "write_readings_store": ("WRITE_READINGS_STORE", ["partition", "offset"]),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    from radiomap.plans import uplinks_sql
    from tests.compare import assert_same_rows, rows_of_sql

    data_dir = request.getfixturevalue(folder)
    const, key = SQL_CASES[name]
    got = [r.asDict() for r in getattr(uplinks, name)(spark, data_dir).collect()]
    assert_same_rows(got, rows_of_sql(data_dir, getattr(uplinks_sql, const)), key)
