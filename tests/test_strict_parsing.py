"""Text that only resembles JSON, numbers or times is not accepted. All messages are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from radiomap.operators.gateways import approx_top_gateways
from radiomap.operators.legacy import parse_points
from radiomap.operators.uplinks import classify_uplinks
from radiomap.plans import uplinks

TELEMETRY = {"_rssi": -95, "_snr": 7, "_latitude": 46.78, "_longitude": 6.6, "uplink": 3}


def envelope(receivers=({"gatewayID": "g"},), telemetry=None, **changed):
    tx = {"frequency": 868100000, "loRaModulationInfo": {"spreadingFactor": 7}}
    return json.dumps({"rxInfo": list(receivers), "txInfo": tx, "objectJSON": telemetry or json.dumps(TELEMETRY)} | changed)


CASES = [
    (envelope(), None), ("\n " + envelope() + " \n", None), (envelope() + " xyz", "bad_envelope"), (envelope() * 2, "bad_envelope"),
    (envelope() + "]} xyz", "bad_envelope"), (envelope() + "]]} xyz", "bad_envelope"), (envelope() + "]],\"v\":[[" + envelope(), "bad_envelope"),
    (envelope() + ",\"a\":1", "bad_envelope"), (envelope(nested=[[{}]]), None), (envelope(nested=[[{}]]) + "]]} x", "bad_envelope"),
    (envelope() + "}", "bad_envelope"), (envelope() + "," + envelope(), "bad_envelope"), ("NaN", "bad_envelope"), ("", "bad_envelope"),
    (None, "bad_envelope"), ("[]", "bad_envelope"), (envelope([{"gatewayID": "g"}, 5]), None), (envelope([5, {"gatewayID": "g"}]), "missing_gateway"),
    (envelope([]), "missing_gateway"), (envelope(rxInfo=5), "missing_gateway"), (envelope(txInfo=5), "missing_radio_params"),
    (envelope(telemetry=str(TELEMETRY)), "bad_telemetry"), (envelope(telemetry=json.dumps(TELEMETRY) + " x"), "bad_telemetry"),
    (envelope(telemetry=json.dumps(TELEMETRY | {"_rssi": "-95d"})), "missing_telemetry"),
]


def test_reject_reasons(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "n int, value string")
    got = {r.n: r.reject_reason for r in classify_uplinks(df, F.current_timestamp()).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_each_message_is_parsed_twice_at_most(spark):
    df = spark.createDataFrame([("x",)], "value string")
    plan = classify_uplinks(df, F.current_timestamp()).where("reject_reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2


@pytest.mark.parametrize("time, found", [("2026-05-04T10:00:00Z", True), ("12:30", False), ("2026", False)])
def test_point_times_are_instants(spark, time, found):
    text = json.dumps({"id": "a", "time": time})
    rows = parse_points(spark.createDataFrame([(text,), (text + " more",)], "payload string")).collect()
    assert [(r.id == "a", r.time is not None) for r in rows] == [(found, found), (False, False)]


def test_estimated_gateways_equal_exact_counts_when_few(spark):
    df = spark.range(1000).select("id", F.concat(F.lit("g"), F.floor(F.sqrt("id")).cast("string")).alias("gateway_id"))
    got = approx_top_gateways(df, 3).collect()
    assert [(r["rank"], r.gateway_id, r.n_est) for r in got] == [(1, "g30", 61.0), (2, "g29", 59.0), (3, "g28", 57.0)]


def test_log_without_accepted_messages_gives_no_readings(spark, tmp_path):
    row = "'coverage.uplinks' topic, 0 partition, 1L offset, binary('k') key, binary('x') value, timestamp'2026-05-04 10:00:00' timestamp"
    spark.sql(f"select {row}").write.parquet(str(tmp_path / "uplink_log.parquet"))
    assert uplinks.write_readings_store(spark, str(tmp_path)).count() == 0
    assert uplinks.uplink_rejects(spark, str(tmp_path)).count() == 1
