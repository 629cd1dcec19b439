"""Tracker frame decoding: hand-made vectors and the reference SQL."""

import pytest

from radiomap.operators.frames import TELEMETRY, decode_frames
from radiomap.plans import frames, frames_sql
from tests.compare import assert_same_rows, rows_of_sql

# Payloads written by hand for the test, as hex, with the fields they carry.
VECTORS = [
    ("BF 19 46470890 00638260 17 2A 05 0FA0 5F F6",
     dict(temperature=25, trigger="pushbutton", latitude=46.784817, longitude=6.637667, altitude=0, sats=7,
          uplink=42, downlink=5, battery=4000, rssi=-95, snr=-10)),
    ("10 33300001 07045001 05", dict(latitude=-33.5, longitude=-70.75, altitude=0, sats=5)),
    ("88 F6 07", dict(temperature=-10, uplink=7)),
    ("80 19", {}),
    ("88 19", dict(uplink=25)),
    ("18 46 47", dict(uplink=70)),
    ("10 FFFFFFFF FFFFFFFF FF", dict(latitude=-167.77775, longitude=-1667.7775, altitude=0, sats=15)),
    ("40", dict(trigger="accelerometer")),
    ("60", dict(trigger="pushbutton")),
    ("01 00 80", dict(rssi=0, snr=-128)),
    ("03 0FA0 5F", dict(battery=4000)),
    ("00 AB CD", {}),
    ("", {}),
]


def test_hand_vectors(spark):
    rows = [(i, bytes.fromhex(h.replace(" ", ""))) for i, (h, _) in enumerate(VECTORS)] + [(len(VECTORS), None)]
    df = spark.createDataFrame(rows, "i int, payload binary")
    got = {r["i"]: r for r in decode_frames(df).collect()}
    for i, (_, want) in enumerate(VECTORS + [("", {})]):
        for field in TELEMETRY:
            value = got[i][field]
            if field in want:
                if isinstance(want[field], float):
                    assert abs(value - want[field]) < 1e-6, (i, field, value)
                else:
                    assert value == want[field], (i, field, value)
            else:
                assert value is None, (i, field, value)


def test_decoder_stays_in_generated_code(spark, sf001):
    plan = frames.decode_tracker_frames(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


CASES = {
    "decode_tracker_frames": (frames_sql.DECODE_TRACKER_FRAMES, ["frame_id"]),
    "frames_to_readings": (frames_sql.FRAMES_TO_READINGS, ["frame_id"]),
    "frame_coverage_cells": (frames_sql.FRAME_COVERAGE_CELLS, ["iy", "ix"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql, key = CASES[name]
    got = [r.asDict() for r in getattr(frames, name)(spark, data_dir).collect()]
    assert_same_rows(got, rows_of_sql(data_dir, sql), key)
