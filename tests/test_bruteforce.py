"""Frame decoding and CSV parsing checked against plain-Python versions."""

import csv
import io
import math
import random

from radiomap.operators.frames import TELEMETRY, decode_frames
from radiomap.plans import survey


def decode_python(b: bytes) -> dict:
    """The tracker's field rules, one byte at a time."""
    out = dict.fromkeys(TELEMETRY)
    n = len(b)
    if n == 0:
        return out
    st, o = b[0], 1
    if st & 0x80 and o + 1 < n:
        out["temperature"] = b[o] - 256 if b[o] > 127 else b[o]
        o += 1
    if st & 0x20:
        out["trigger"] = "pushbutton"
    elif st & 0x40:
        out["trigger"] = "accelerometer"
    if st & 0x10 and o + 9 <= n:
        nib = [x for k in range(8) for x in (b[o + k] >> 4, b[o + k] & 15)]
        lat = nib[0] * 10 + nib[1] + (nib[2] * 10 + nib[3] + (nib[4] * 100 + nib[5] * 10 + nib[6]) / 1000) / 60
        lon = nib[8] * 100 + nib[9] * 10 + nib[10] + (nib[11] * 10 + nib[12] + (nib[13] * 10 + nib[14]) / 100) / 60
        out["latitude"] = -lat if nib[7] % 2 else lat
        out["longitude"] = -lon if nib[15] % 2 else lon
        out["altitude"] = 0
        out["sats"] = b[o + 8] & 15
        o += 9
    if st & 0x08 and o + 1 <= n:
        out["uplink"] = b[o]
        o += 1
    if st & 0x04 and o + 1 <= n:
        out["downlink"] = b[o]
        o += 1
    if st & 0x02 and o + 2 <= n:
        out["battery"] = b[o] * 256 + b[o + 1]
        o += 2
    if st & 0x01 and o + 2 <= n:
        out["rssi"] = -b[o]
        out["snr"] = b[o + 1] - 256 if b[o + 1] > 127 else b[o + 1]
    return out


def test_decoder_matches_python_on_random_frames(spark):
    rng = random.Random(7)
    frames = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 22))) for _ in range(3000)]
    frames += [bytes([s]) + bytes(rng.randrange(256) for _ in range(k)) for s in range(256) for k in (0, 3, 9, 16)]
    df = spark.createDataFrame(list(enumerate(frames)), "i int, payload binary")
    for r in decode_frames(df).collect():
        want = decode_python(frames[r["i"]])
        for f in TELEMETRY:
            if isinstance(want[f], float):
                assert math.isclose(r[f], want[f], rel_tol=1e-12), (frames[r["i"]].hex(), f)
            else:
                assert r[f] == want[f], (frames[r["i"]].hex(), f, r[f], want[f])


def test_export_parse_matches_python_csv(spark, sf01):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{sf01}/export_lines.parquet").to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    want = {}
    for name, rows in by_file.items():
        rows.sort()
        text = [t[:-1] if t.endswith("\r") else t for _, t in rows]
        header = next(csv.reader(io.StringIO(text[0].lstrip("\ufeff"))))
        header = [h.strip() for h in header]
        for line_no, t in zip([n for n, _ in rows][1:], text[1:]):
            if t == "":
                continue
            fields = next(csv.reader(io.StringIO(t)))
            rec = {h: (fields[k].strip(" \t") if k < len(fields) else None) for k, h in enumerate(header)}
            want[(name, line_no)] = {k: (v or None) for k, v in rec.items() if k in ("gateway_id", "rssi", "latitude")}
    got = {(r["file_name"], r["line_no"]): r for r in survey.load_export_readings(spark, sf01).collect()}
    assert got.keys() == want.keys()

    def num(v):
        try:
            x = float(v)
        except (TypeError, ValueError):
            return None
        return None if math.isnan(x) else x

    for k, w in want.items():
        g = got[k]
        assert g["gateway_id"] == w["gateway_id"], k
        assert g["latitude"] == num(w["latitude"]), k
        r = num(w["rssi"])
        assert g["rssi"] == (None if r is None else int(r)), k
