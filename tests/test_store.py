"""Store jobs compared with their reference SQL, and the alignment laws."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from radiomap.plans import store, store_sql
from radiomap.sources import store as files
from tests.compare import assert_same_rows, rows_of_sql

CASES = {
    "scan_recent_points": (store_sql.SCAN_RECENT_POINTS, ["record_id"]),
    "points_to_wide": (store_sql.POINTS_TO_WIDE, ["measurement", "time"]),
    "points_to_wide_by_position": (store_sql.POINTS_TO_WIDE_BY_POSITION, ["pos"]),
    "recent_coverage_cells": (store_sql.RECENT_COVERAGE_CELLS, ["iy", "ix"]),
    "rollup_store_hourly": (store_sql.ROLLUP_STORE_HOURLY, ["measurement", "field", "hour"]),
    "coverage_change": (store_sql.COVERAGE_CHANGE, ["iy", "ix"]),
    "recent_top_gateways": (store_sql.RECENT_TOP_GATEWAYS, ["rank"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql, key = CASES[name]
    got = [r.asDict() for r in getattr(store, name)(spark, data_dir).collect()]
    assert_same_rows(got, rows_of_sql(data_dir, sql), key)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_rollup_rerun_changes_nothing(spark, sf001, scratch):
    first = rows(store.rollup_store_hourly(spark, sf001, scratch))
    assert rows(store.rollup_store_hourly(spark, sf001, scratch)) == first


def test_swapped_periods_mirror_the_change(spark, sf001):
    early, late = store.WEEKS[:2], store.WEEKS[1:]
    there, back = (store.coverage_change(spark, sf001, *periods) for periods in ((early, late), (late, early)))
    columns = ["iy", "ix", "rssi_before", "rssi_after", "n_before", "n_after"]
    swapped = ["iy", "ix", "rssi_after", "rssi_before", "n_after", "n_before"]
    assert {tuple(map(repr, r)) for r in there.select(*columns, "rssi_change").collect()} == {
        tuple(map(repr, r)) for r in back.select(*swapped, (0.0 - F.col("rssi_change"))).collect()}


@pytest.fixture()
def crowded(spark, scratch):
    """A store with three dates, two of them in several files."""
    for day, keys in ((1, range(0, 10)), (1, range(10, 15)), (2, range(20, 22)), (3, range(30, 40)), (1, range(50, 52)), (3, range(60, 61))):
        table = spark.createDataFrame([(k, f"row {k}", date(2026, 5, day)) for k in keys], "key long, text string, date date").coalesce(1)
        files.append_new(table, scratch, ["key"])
    return scratch


def layout(spark, path):
    return {r.date.day: (r.n_rows, r.n_files) for r in files.files_by_date(spark, path).collect()}


def test_merging_keeps_every_row(spark, crowded):
    before = rows(files.read_store(spark, crowded))
    assert layout(spark, crowded) == {1: (17, 3), 2: (2, 1), 3: (11, 2)}
    files.merge_files(spark, crowded, ["key"])
    assert layout(spark, crowded) == {1: (17, 1), 2: (2, 1), 3: (11, 1)}
    assert rows(files.read_store(spark, crowded)) == before
    files.merge_files(spark, crowded, ["key"])
    assert layout(spark, crowded) == {1: (17, 1), 2: (2, 1), 3: (11, 1)}

    # Rows that are already stored, also in merged files, aren't added again; merged files are merged with new ones.
    more = spark.createDataFrame([(3, "row 3", date(2026, 5, 1)), (99, "new", date(2026, 5, 1))], "key long, text string, date date")
    files.append_new(more, crowded, ["key"])
    files.merge_files(spark, crowded, ["key"])
    assert layout(spark, crowded) == {1: (18, 1), 2: (2, 1), 3: (11, 1)}
    assert rows(files.read_store(spark, crowded)) == sorted([*before, (99, "new", date(2026, 5, 1))])


def test_each_merged_file_has_its_own_task(spark, scratch, monkeypatch):
    days = spark.range(240).select(F.col("id").alias("key"), F.date_add(F.lit(date(2026, 5, 1)), (F.col("id") % 12).cast("int")).alias("date"))
    for part in (days.where("key < 120"), days.where("key >= 120")):
        part.coalesce(1).write.mode("append").partitionBy("date").parquet(f"{scratch}/store")
    merged, replace = [], files.replace_dates
    monkeypatch.setattr(files, "replace_dates", lambda df, *rest: merged.append(df) or replace(df, *rest))
    files.merge_files(spark, f"{scratch}/store", ["key"], rows_per_file=19)
    # 20 rows a date and at most 19 a file would make two files, no fewer than there are: nothing to gain.
    assert merged == []
    files.merge_files(spark, f"{scratch}/store", ["key"])
    tasks = merged[0].groupBy(F.spark_partition_id()).agg(F.count_distinct("date").alias("dates")).collect()
    assert [t.dates for t in tasks] == [1] * 12
    assert layout(spark, f"{scratch}/store") == {day: (20, 1) for day in range(1, 13)}


@pytest.mark.parametrize("step", ["commit", "replace_dates"])
def test_merging_stopped_midway(spark, crowded, monkeypatch, step):
    before = rows(files.read_store(spark, crowded))

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(files, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            files.merge_files(spark, crowded, ["key"])
    assert rows(files.read_store(spark, crowded)) == before
    assert layout(spark, crowded) == {1: (17, 3), 2: (2, 1), 3: (11, 2)}
    files.merge_files(spark, crowded, ["key"])
    assert layout(spark, crowded) == {1: (17, 1), 2: (2, 1), 3: (11, 1)}
    assert rows(files.read_store(spark, crowded)) == before


def test_replaced_dates(spark, crowded):
    dates = spark.createDataFrame([(date(2026, 5, 1),), (date(2026, 5, 3),)], "date date")
    files.replace_dates(spark.createDataFrame([(7, "only", date(2026, 5, 1))], "key long, text string, date date"), crowded, dates)
    assert rows(files.read_store(spark, crowded)) == [(7, "only", date(2026, 5, 1)), (20, "row 20", date(2026, 5, 2)), (21, "row 21", date(2026, 5, 2))]
