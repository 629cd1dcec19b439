"""Hard negatives for contrastive training: rows of another label that score high at an anchor, yet clearly below its positives.

Anchors lie in blocks, each with a minimum spanning tree over its vectors. Along an edge of the tree, the score of a row changes
by at most the edge's length times the row's norm. Going from parent to child, these bounds say which rows can still be among those
wanted at the child, and only they are scored there. All scores are exact whole numbers.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiomap.session import saved

#: Rows that are scored at a time, and anchors that share a tree.
ROWS, ANCHORS = 4096, 512

#: Below this product of norms, sums of doubles are exact.
EXACT = 2.0**53


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def scores(rows: np.ndarray, norms: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products. Components that one side lacks count as zero."""
    width = min(rows.shape[1], len(anchor))
    rows, anchor = rows[:, :width], anchor[:width]
    if norms.max(initial=0) * np.linalg.norm(anchor) < EXACT:
        return (rows @ anchor).astype(np.int64)
    return rows.astype(np.int64) @ anchor.astype(np.int64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors in an order in which each follows its parent; the parents' places in that order (the root has none: -1); edge lengths."""
    n = len(vectors)
    nearest, parent = np.full(n, np.inf), np.full(n, -1)
    order, parents, edges, place = [], [], [], np.full(n, -1)
    for _ in range(n):
        new = int(np.where(place < 0, nearest, np.inf).argmin()) if order else 0
        place[new] = len(order)
        order.append(new)
        parents.append(place[parent[new]] if parent[new] >= 0 else -1)
        edges.append(nearest[new])
        distance = np.linalg.norm(vectors - vectors[new], axis=1)
        closer = distance < nearest
        nearest[closer], parent[closer] = distance[closer], new
    return np.array(order), np.array(parents), np.array(edges)


@dataclass
class AnchorBlock:
    """Anchors in tree order. ``ranges`` holds, for each anchor, the lowest and highest score of every list it wants."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    ranges: list[np.ndarray]


@dataclass
class Best:
    """The best rows of each list of one anchor so far, and which scores could still change them."""

    ranges: np.ndarray
    most: int
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    id: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self):
        self.low, self.high = self.ranges[:, 0].min(), self.ranges[:, 1].max()

    def add(self, score: np.ndarray, id: np.ndarray) -> None:
        score, id = np.concatenate([self.score, score]), np.concatenate([self.id, id])
        order = np.lexsort((id, -score))
        score, id = score[order], id[order]
        new = np.append(True, (score[1:] != score[:-1]) | (id[1:] != id[:-1]))
        score, id = score[new], id[new]
        chosen, least = np.zeros(len(score), bool), []
        for low, high in self.ranges:
            start, end = np.searchsorted(-score, [-high, -low + 1])
            chosen[start : min(end, start + self.most)] = True
            least.append(score[start + self.most - 1] if end - start >= self.most else low)
        self.score, self.id, self.low = score[chosen], id[chosen], min(least)


def search(anchors: AnchorBlock, best: list[Best], ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same_label: bool) -> tuple[int, int]:
    """Adds a block of rows to the anchors' lists. Returns how many scores were computed, and how many the bounds saved."""
    norms = np.linalg.norm(rows, axis=1)
    # A little more than the length of the edge, for rounding.
    edges = anchors.edges * (1 + 1e-9) + np.linalg.norm(anchors.vectors, axis=1) * 1e-12
    bounds, scored = [], 0
    waits = np.bincount(anchors.parents[1:], minlength=len(best)) if len(best) > 1 else np.zeros(1, int)
    for j, (parent, edge, wanted) in enumerate(zip(anchors.parents, edges, best)):
        if parent < 0:
            lower, upper = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        else:
            lower, upper = bounds[parent]
            lower, upper = lower - edge * norms, upper + edge * norms
            waits[parent] -= 1
            if not waits[parent]:
                bounds[parent] = None
        open_ = np.flatnonzero((upper >= wanted.low) & (lower <= wanted.high))
        found = scores(rows if len(open_) == len(ids) else rows[open_], norms, anchors.vectors[j])
        lower[open_] = upper[open_] = found
        bounds.append((lower, upper) if waits[j] else None)
        scored += len(open_)
        hit = (found >= wanted.low) & (found <= wanted.high) & ((labels[open_] == anchors.labels[j]) == same_label)
        if same_label:
            hit &= ids[open_] != anchors.ids[j]
        if hit.any():
            wanted.add(found[hit], ids[open_[hit]])
    return scored, len(best) * len(ids) - scored


def usable_rows(items: DataFrame, scale: int, id: str, label: str, vector: str) -> DataFrame:
    """``id, label, vector`` in whole numbers, without the rows that lack one of them or have a component that is no finite number.

    Rows whose squared length is 2 ** 62 or more are left out too, since their scores wouldn't fit into 64 bits.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = items.select(items[id].cast("long").alias("id"), items[label].cast("long").alias("label"), items[vector].cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**62)


def row_blocks(rows: DataFrame) -> DataFrame:
    """Up to ``ROWS`` rows as one."""

    def packed(batches):
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                values = [part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"))]
                yield pa.record_batch([pa.array([v.tobytes()], pa.binary()) for v in values], ["ids", "labels", "vectors"])

    return rows.mapInArrow(packed, "ids binary, labels binary, vectors binary")


def anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Up to ``ANCHORS`` anchors as one row, those of a label side by side. ``ranges`` has the lowest and highest scores wanted."""

    def packed(batches):
        for batch in batches:
            for first in range(0, len(batch), ANCHORS):
                part = batch.slice(first, ANCHORS)
                vectors = matrix(part.column("vector"))
                order, parents, edges = spanning_tree(vectors)
                ranges = [np.array([(r["low"], r["high"]) for r in some]) for some in part.column("ranges").to_pylist()]
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                block = AnchorBlock(ids[order], labels[order], vectors[order], parents, edges, [ranges[i] for i in order])
                yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["anchors"])

    return anchors.repartitionByRange("label", "id").sortWithinPartitions("label", "id").mapInArrow(packed, "anchors binary")


def best_rows(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``anchor_id, id, score``: what each task found best for each anchor's ranges, ``most`` rows a range.

    Every block of anchors meets every block of rows. Spark sends the anchors to all tasks if they are small, and otherwise pairs
    partitions with each other; a task keeps only lists, which it returns at its end.
    """

    def found(batches):
        lists: dict[bytes, tuple[AnchorBlock, list[Best]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if (name := row["anchors"]) not in lists:
                    block = pickle.loads(name)
                    lists[name] = block, [Best(ranges, most) for ranges in block.ranges]
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                search(*lists[name], ids, labels, np.frombuffer(row["vectors"]).reshape(len(ids), -1), same_label)
        for block, best in lists.values():
            anchor = np.repeat(block.ids, [len(b.id) for b in best])
            columns = [anchor, np.concatenate([b.id for b in best]), np.concatenate([b.score for b in best])]
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "id", "score"])

    pairs = row_blocks(rows).crossJoin(saved(anchor_blocks(anchors), "anchor-blocks"))
    return pairs.mapInArrow(found, "anchor_id long, id long, score long")


def ranked(found: DataFrame, most: int, *lists: str) -> DataFrame:
    """The first ``most`` rows of each list, with their ``rank``. Equal rows that different tasks found count once."""
    order = Window.partitionBy(*lists).orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    items: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Rows of ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id is divisible by ``every``; all rows are searched for each. A score is the inner product of two
    vectors whose components were multiplied by ``scale`` and rounded down. An anchor's positives are the best rows of its own label,
    and each one's negatives are the best rows of other labels that score ``low`` to ``high`` percent of it. Ties go to the smaller id.

    Rows that lack an id, a label, a vector or a component take no part, nor do those with a component that is no finite number.
    Equal rows count once; of different rows with an anchor's id, the least by label and vector is the anchor. Shorter vectors are
    filled up with zeros. Anchors without positives or negatives give no rows, nor does an empty table.
    """
    rows = usable_rows(items, scale, id, label, vector)
    anchors = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = saved(anchors.select("id", "row.*"), "anchors")
    all_scores = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    found = best_rows(rows, anchors.withColumn("ranges", all_scores), positives, same_label=True)
    found = ranked(found, positives, "anchor_id").where("score >= 0")
    wanted = saved(found.select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        # Hundreds and the rest apart, so that no product leaves 64 bits.
        F.expr(f"score div 100 * {low} + (score % 100 * {low} + 99) div 100").alias("low"),
        F.expr(f"score div 100 * {high} + score % 100 * {high} div 100").alias("high"),
    ), "positives")
    ranges = wanted.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    found = best_rows(rows, anchors.join(ranges, "id"), negatives, same_label=False)
    found = found.join(wanted, "anchor_id").where(F.col("score").between(F.col("low"), F.col("high")))
    return ranked(found, negatives, "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
