"""Topic routing and the legacy record parsers, on hand-made messages."""

import datetime as dt
import json

import pytest

from radiomap.operators import legacy, routing
from radiomap.plans import routing as routing_jobs


def test_rule_table_and_exact_matching(spark):
    rules = routing.checked_rules(
        routing.rules_from_text(spark, "d/1/up>>>raw;d/1/up>>>audit;d/2/up>>>raw;d/2/up>>>raw;d/+/up>>>all")
    )
    msgs = spark.createDataFrame(
        [(1, "d/1/up", b"a"), (2, "d/2/up", b"b"), (3, "d/3/up", b"c"), (4, "D/1/up", b"d"), (5, "d/1/up ", b"e")],
        "msg_id long, topic string, payload binary",
    )
    out = sorted((r["msg_id"], r["topic"]) for r in routing.route(msgs, rules).collect())
    assert out == [(1, "audit"), (1, "raw"), (2, "raw"), (2, "raw")]


def test_rules_are_split_untrimmed(spark):
    rules = routing.checked_rules(routing.rules_from_text(spark, " a>>>b>>>c;a>>> b"))
    got = sorted((r["source_topic"], r["target_topic"]) for r in rules.collect())
    assert got == [(" a", "b"), ("a", " b")]


@pytest.mark.parametrize("text", ["a>>>b;no separator", "a>>>"])
def test_malformed_rules_fail_first(spark, text):
    with pytest.raises(ValueError):
        routing.checked_rules(routing.rules_from_text(spark, text))


def test_rule_table_matches_reference_sql(spark, sf001):
    from radiomap.plans import routing_sql
    from tests.compare import assert_same_rows, rows_of_sql

    got = [r.asDict() for r in routing_jobs.route_rule_table(spark, sf001).collect()]
    assert_same_rows(got, rows_of_sql(sf001, routing_sql.ROUTE_RULE_TABLE), ["rule_no"])


def test_routed_uplinks_match_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    rules = [(r["rule_no"], r["rule"]) for r in pq.read_table(f"{sf001}/route_rules.parquet").to_pylist()]
    inbox = pq.read_table(f"{sf001}/mqtt_inbox.parquet").to_pylist()
    want = set()
    for m in inbox:
        for no, rule in rules:
            src, tgt = rule.split(">>>")[0], rule.split(">>>")[1]
            if m["topic"] == src:
                want.add((m["msg_id"], no, tgt))
    got = {(r["msg_id"], r["rule_no"], r["topic"]) for r in routing_jobs.route_mqtt_messages(spark, sf001).collect()}
    assert got == want


def test_published_lines_keep_every_line(spark, sf001):
    out = routing_jobs.publish_export_lines(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    assert out.count() == lines.count()
    assert out.select("key").distinct().count() == lines.count()
    assert all(len(r["key"]) == 36 for r in out.select("key").collect())


def parse(spark, fn, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id long, payload binary")
    return {r["msg_id"]: r for r in fn(df).collect()}


def test_legacy_points(spark):
    # Made-up flat point messages of the older format.
    good = json.dumps({"id": 12, "gateway_id": "gw-1", "dataRate": "7", "frequency": 868.1, "rssi": -80.7,
                       "snr": "5", "latitude": 46.78, "longitude": 6.6, "time": "2026-05-04T00:00:00Z"})
    partial = json.dumps({"id": "x1", "rssi": -80})
    bad_value = json.dumps({"id": "1", "rssi": "strong"})
    got = parse(spark, legacy.parse_points, [good.encode(), partial.encode(), bad_value.encode(), b'{"id": "1", "rs', b"\xff\xfe"])
    assert got[0]["id"] == "12" and got[0]["dataRate"] == 7.0 and got[0]["rssi"] == -80 and got[0]["snr"] == 5
    assert got[0]["time"] == dt.datetime(2026, 5, 4, 0, 0)
    assert got[1]["id"] == "x1" and got[1]["rssi"] == -80 and got[1]["gateway_id"] is None
    for k in (2, 3, 4):
        assert all(got[k][f] is None for f, _ in legacy.POINT_FIELDS)


def test_signal_records(spark):
    # A made-up signal record with local Indian Standard Time.
    rec = json.dumps({"gatewayID": "g", "uplinkID": "7", "latitude": "46.8", "longitude": "6.6", "spreadingFactor": "9",
                      "codeRate": "4/5", "_latitude": "46.7", "_longitude": "6.5", "timestamp": "2021-07-22 12:00:00",
                      "_rssi": -78.5, "_snr": "x"})
    iso = json.dumps({"timestamp": "2021-07-22T12:00:00"})
    got = parse(spark, legacy.parse_signal_records, [rec.encode(), iso.encode(), b"[1, 2]"])
    assert got[0]["timestamp"] == dt.datetime(2021, 7, 22, 6, 30)
    assert got[0]["spreadingFactor"] == 9 and got[0]["_rssi"] == -78 and got[0]["_snr"] is None
    assert got[0]["latitude"] == "46.8"
    assert got[1]["timestamp"] is None
    assert all(got[2][f] is None for f, _ in legacy.SIGNAL_FIELDS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,key", [("parse_legacy_points", ["msg_id"]), ("parse_signal_records", ["msg_id"]),
                                      ("route_then_ingest", ["msg_id", "rule_no"])])
def test_matches_reference_sql(spark, request, folder, name, key):
    from radiomap.plans import legacy as legacy_jobs
    from radiomap.plans import legacy_sql, uplinks_sql
    from tests.compare import assert_same_rows, rows_of_sql

    data_dir = request.getfixturevalue(folder)
    fn = getattr(routing_jobs, name, None) or getattr(legacy_jobs, name)
    sql = getattr(legacy_sql, name.upper(), None) or getattr(uplinks_sql, name.upper())
    assert_same_rows([r.asDict() for r in fn(spark, data_dir).collect()], rows_of_sql(data_dir, sql), key)


@pytest.fixture()
def inbox(spark, scratch):
    """A made-up inbox with one message, and rules to choose."""
    def written(*rules):
        schema = "msg_id long, topic string, payload binary, qos int, retained boolean, arrived_at timestamp"
        spark.createDataFrame([(1, "a", b"{}", 0, False, None)], schema).write.parquet(f"{scratch}/mqtt_inbox.parquet")
        spark.createDataFrame([(i + 1, rule) for i, rule in enumerate(rules)], "rule_no int, rule string").write.parquet(f"{scratch}/route_rules.parquet")
        return scratch
    return written


def test_topics_stay_text(spark, inbox):
    got = routing_jobs.route_mqtt_messages(spark, inbox("a>>>007", "a>>>12")).collect()
    assert {r.topic for r in got} == {"007", "12"}


def test_nothing_routed_gives_no_rows(spark, inbox):
    folder = inbox("b>>>c")
    assert routing_jobs.route_mqtt_messages(spark, folder).collect() == []
    assert routing_jobs.route_then_ingest(spark, folder).collect() == []


def test_nothing_accepted_gives_no_rows(spark, inbox):
    assert routing_jobs.route_then_ingest(spark, inbox("a>>>coverage.uplinks")).collect() == []
