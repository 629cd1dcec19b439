"""CSV export parsing and cell layers on a small hand-made export."""

import json

from pyspark.sql import functions as F

from radiomap.operators import gateways as gw
from radiomap.operators import grid, layers
from radiomap.plans.survey import cell_collection
from radiomap.sources.export_csv import load_export_readings

# A made-up export file; the notes say what each line tests.
EXPORT = [
    "\ufeffid,gateway_id,datarate,snr,rssi,freq,latitude,longitude,note",
    "1,,7,5,-80,868.1,46.7850,6.6300,first in its cell but no gateway",
    "2,gw-b,7,4,-90,868.3,46.7860,6.6310,first gateway in that cell\r",
    ',gw-a,8,3,-100,868.5,46.7840,6.6290,"no id, quoted ""note"""',
    "4,gw-a,8,2,,868.1,46.7855,6.6305,no rssi",
    "5,,12,-9,-110,867.1,46.7700,6.5175,longitude is a tie at 434.5 steps",
    "6,gw-b,7,9,-70,867.3,46.8000,6.6600,alone in its cell",
    "7,gw-c,7,9,-60,867.5,46.7500,6.6000,on the south edge",
    "8,gw-c,7,9,-60,867.7,46.7800,6.7100,on the east edge",
    "9,gw-c,7,9,-60,867.9,,6.6000,no latitude",
    "",
]


def export_lines(spark):
    rows = [(k, "f.csv", k + 1, line) for k, line in enumerate(EXPORT)]
    rows += [(100, "g.csv", 1, "time,longitude,latitude,rssi,snr,datarate,freq,gateway_id,id,battery"),
             (101, "g.csv", 2, "2026-05-04T00:00:00, 6.6300 , 46.7850 ,NaN,-7.8,SF9,868.1,GW-B,3.9,1")]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_parsing(spark):
    r = {(x["file_name"], x["line_no"]): x for x in load_export_readings(export_lines(spark)).collect()}
    assert len(r) == 10
    assert r[("f.csv", 2)]["gateway_id"] is None and r[("f.csv", 2)]["rssi"] == -80
    assert r[("f.csv", 4)]["id"] is None and r[("f.csv", 4)]["gateway_id"] == "gw-a"
    g = r[("g.csv", 2)]
    assert (g["longitude"], g["latitude"], g["rssi"], g["snr"], g["datarate"], g["gateway_id"], g["id"]) == (
        6.63, 46.785, None, -7, None, "GW-B", 3)


def test_cells_and_gateways(spark):
    readings = load_export_readings(export_lines(spark)).where(F.col("file_name") == "f.csv")
    area = grid.filter_bbox(readings)
    assert area.count() == 6
    top = [(x["gateway_id"], x["n"]) for x in gw.top_gateways(gw.gateway_counts(area)).collect()]
    assert top == [("gw-b", 2), ("gw-a", 1)]
    cells = grid.coverage_grid(readings, F.struct("file_name", "line_no"))
    got = [(c["geo_id"], c["lat_mod"], c["lon_mod"], c["rssi"], c["gateway_id"], c["sample_size"])
           for c in cells.orderBy("geo_id").collect()]
    assert got == [(0, 46.77, 6.51, -110.0, "Other", 1), (1, 46.785, 6.63, -90.0, "gw-b", 3), (2, 46.8, 6.66, -70.0, "gw-b", 1)]
    assert grid.renumber_dense(cells).count() == 0
    ring = layers.cell_polygons(cells).where("id = 1").first()["coordinates"]
    want = [[6.6375, 46.78875], [6.6225, 46.78875], [6.6225, 46.78125], [6.6375, 46.78125], [6.6375, 46.78875]]
    assert all(abs(a - b) < 1e-12 for p, q in zip(ring, want) for a, b in zip(p, q))
    matrix = grid.cell_matrix(grid.with_grid_index(area)).collect()
    assert len(matrix) == 9 and sum(m["rssi"] is not None for m in matrix) == 3
    doc = json.loads(cell_collection(cells).first()["geojson"])
    assert [f["id"] for f in doc["features"]] == [0, 1, 2]
    assert doc["features"][1]["properties"] == {"gateway_id": "gw-b"}
    assert doc["features"][1]["geometry"]["type"] == "Polygon"


def test_numbering_does_not_depend_on_partitioning(spark, sf001):
    from radiomap.plans import survey

    a = sorted(tuple(r) for r in survey.coverage_cells(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in survey.coverage_cells(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_csv_files_on_disk(spark, scratch):
    import os

    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(EXPORT))
    from radiomap.sources.export_csv import read_readings_csv

    got = {r["line_no"]: r for r in read_readings_csv(spark, folder).collect()}
    assert len(got) == 9 and got[3]["gateway_id"] == "gw-b" and got[4]["id"] is None


def test_archive_stream(spark, sf001, scratch):
    from radiomap.sources.messages import read_message_stream
    from radiomap.streaming.ingest import run_archive

    stream = read_message_stream(spark, sf001, "coverage.uplinks", options={"pathGlobFilter": "uplink_log.parquet"})
    q = run_archive(stream, f"{scratch}/archive", f"{scratch}/archive-cp", available_now=True)
    q.awaitTermination()
    log = spark.read.parquet(f"{sf001}/uplink_log.parquet").where("topic = 'coverage.uplinks' AND value IS NOT NULL")
    n = log.select("partition", "offset").distinct().count()
    assert n < log.count()
    assert spark.read.text(f"{scratch}/archive").count() == n


def test_every_line_meets_its_header_once(spark, sf001):
    from radiomap.sources.export_csv import header_positions, join_headers

    lines = spark.read.parquet(f"{sf001}/export_lines.parquet").where("line_no > 1").select("file_name", "line_no")
    pos = header_positions(spark.read.parquet(f"{sf001}/export_lines.parquet"))
    a = sorted(tuple(r) for r in join_headers(lines, pos).collect())
    b = sorted(tuple(r) for r in lines.join(pos, "file_name").collect())
    assert a == b and len(a) == lines.count()


def test_first_gateway_by_time_breaks_ties(spark):
    import datetime as dt

    from radiomap.operators.grid import coverage_grid

    t0, t1 = dt.datetime(2026, 5, 4, 0, 0), dt.datetime(2026, 5, 4, 0, 1)
    rows = [
        (5, t1, 1, "gw-late", -80, 46.785, 6.63),
        (7, t0, 2, "gw-b", -90, 46.785, 6.63),
        (3, t0, 3, "gw-c", -70, 46.785, 6.63),
        (9, t0, 4, None, -60, 46.785, 6.63),
        (1, t1, 5, "gw-x", -100, 46.77, 6.51),
        (2, t1, 6, None, None, 46.77, 6.51),
    ]
    df = spark.createDataFrame(rows, "frame_id long, time timestamp, id long, gateway_id string, rssi int, latitude double, longitude double")
    by_time = {(r["iy"], r["ix"]): (r["gateway_id"], r["rssi"], r["sample_size"])
               for r in coverage_grid(df, {"time": "time", "ties": ["frame_id"]}).collect()}
    by_struct = {(r["iy"], r["ix"]): (r["gateway_id"], r["rssi"], r["sample_size"])
                 for r in coverage_grid(df, F.struct("time", "frame_id")).collect()}
    assert by_time == by_struct
    assert sorted(v[0] for v in by_time.values()) == ["gw-c", "gw-x"]


def test_map_tiles_hold_every_cell_once(spark, odd, scratch):
    import json
    import os

    from radiomap.plans import survey

    got = {(r.iy, r.ix): r for r in survey.coverage_map_tiles(spark, odd, f"{scratch}/tiles").collect()}
    cells = survey.fine_coverage_grid(spark, odd).collect()
    assert len(got) == len(cells)
    for c in cells:
        r, x, y = got[c.iy, c.ix], (c.lon_mod - 0.00075, c.lon_mod + 0.00075), (c.lat_mod - 0.000375, c.lat_mod + 0.000375)
        assert (r.tile_y, r.tile_x, r.rssi, r.sample_size) == (c.iy // 50, c.ix // 50, c.rssi, c.sample_size)
        assert r.ring == [[x[1], y[1]], [x[0], y[1]], [x[0], y[0]], [x[1], y[0]], [x[1], y[1]]]
    folders = {(r.tile_y, r.tile_x) for r in got.values()}
    for y, x in folders:
        folder = f"{scratch}/tiles/tile_y={y}/tile_x={x}"
        (name,) = [n for n in os.listdir(folder) if n.startswith("part")]
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            document = json.load(file)
        order = [tuple(map(int, f["id"].split(":"))) for f in document["features"]]
        assert document["type"] == "FeatureCollection" and order == sorted(order) and len(order) <= 2500


def test_tiles_below_zero(spark):
    from radiomap.operators.layers import map_tiles

    cells = spark.createDataFrame([(-1, -50, 0.0, 0.0, None, 0), (0, -51, 0.0, 0.0, 1.0, 2)], "iy long, ix long, lat_mod double, lon_mod double, rssi double, sample_size long")
    assert {(r.tile_y, r.tile_x) for r in map_tiles(cells, 0.0015).collect()} == {(-1, -1), (0, -2)}


def test_large_csv_file_is_read_by_many_tasks(spark, scratch):
    """Two files that are cut into blocks; blank and long lines, and the last line without an end."""
    import os

    from radiomap.sources.export_csv import read_csv_lines

    os.makedirs(f"{scratch}/csv")
    lines = {name: [f"{name} {i} é" + "x" * (i % 97) if i % 11 else "" for i in range(n)] for name, n in (("big one.csv", 30_000), ("small.csv", 3))}
    for name, text in lines.items():
        with open(f"{scratch}/csv/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\r\n".join([*text, "end"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert spark.read.text(f"{scratch}/csv").rdd.getNumPartitions() > 10
        got = read_csv_lines(spark, f"{scratch}/csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i + 1): line for name, text in lines.items() for i, line in enumerate([*[t + "\r" for t in text], "end"])}
    assert {(r.file_name, r.line_no): r.line for r in got} == want and len(got) == len(want)
