"""Hard negatives against brute force on made-up vectors, with odd rows; and what the tree's bounds save."""

import numpy as np
import pytest

from radiomap.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def by_hand(rows, every=10, positives=3, negatives=4):
    good = [(i, label, [int(np.floor(x * 256)) for x in v]) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    good = list(dict.fromkeys((i, label, tuple(v)) for i, label, v in good))
    out = []
    for i, label, v in sorted(r for r in good if r[0] % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good)
        for p, j in [(-s, j) for s, j, other in scores if other == label and j != i][:positives]:
            fits = [(-s, k) for s, k, other in scores if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(i, j, rank + 1, k, p, s) for rank, (s, k) in enumerate(fits)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=8)).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(301 + i, rows[i][1], 1, "copy") for i in range(40)] + rows[20:24]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [], [0.0] * 8, [0.5, 1.0], [3e9] + [0.0] * 7]
    return rows + [(400 + 5 * i, v, 1, "odd") for i, v in enumerate(odd)] + [(500, [1.0] * 8, None, "odd"), (None, [1.0] * 8, 1, "odd")]


def found(df):
    return sorted(map(tuple, hn.hard_negatives(df, every=10, positives=3, negatives=4).collect()))


def test_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 50)
    monkeypatch.setattr(hn, "ANCHORS", 7)
    rows = [r for r in rows if r[3] != "odd" or not r[1] or r[1][0] != 3e9]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == by_hand(rows)


def test_partitions_meet_where_anchors_are_not_sent_along(spark, rows):
    rows = [r for r in rows if r[3] != "odd"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert found(spark.createDataFrame(rows, SCHEMA).repartition(3)) == by_hand(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [3e5 * (1 + i), 7e5 + i / 256], i % 2, "x") for i in range(12)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == by_hand(rows)


def test_too_long_vectors_and_empty_tables_give_nothing(spark):
    rows = [(i, [3e9, 1.0], i % 2, "x") for i in range(12)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == []
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_bounds_save_scores():
    """Close anchors: once the first is scored, its bounds rule out most rows of the others."""
    rng = np.random.default_rng(2)
    anchors = np.floor(rng.normal(size=(1, 16)) * 256 + rng.normal(size=(30, 16)))
    order, parents, edges = hn.spanning_tree(anchors)
    assert sorted(order) == list(range(30)) and parents[0] == -1 and all(p < i for i, p in enumerate(parents))
    wanted = [np.array([[500_000, 2**62]])] * 30
    block = hn.AnchorBlock(np.arange(30), np.zeros(30, int), anchors[order], parents, edges, wanted)
    rows = np.floor(rng.normal(size=(5000, 16)) * 256)
    best = [hn.Best(w, 5) for w in wanted]
    scored, spared = hn.search(block, best, np.arange(5000), np.ones(5000, int), rows, same_label=False)
    assert spared > 0.9 * (scored + spared)
    for anchor, b in zip(anchors[order], best):
        scores = np.sort((rows @ anchor)[rows @ anchor >= 500_000])[::-1]
        assert b.score.tolist() == scores[:5].tolist()
