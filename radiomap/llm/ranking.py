"""Ranks and running totals inside groups of any size.

A window over a whole group would put a large source into one task. Here each row has a place in [0, 1) that
orders its group; the places are cut into as many cells as the square root of the row count. Totals of the
cells are summed first, and the window only runs inside a cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, key: Column, text: Column) -> Column:
    """The same for every run; rows with the same key and text are interchangeable."""
    return F.xxhash64(F.lit(seed), key, text)


def fraction(h: Column) -> Column:
    """A hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(float(2**53))


def with_totals_before(df: DataFrame, rows: int, group: list[str], place: str, order: list[str], size: str | None = None) -> DataFrame:
    """Adds ``rank`` (rows of the group before this one) and, with ``size``, ``before`` (their sizes' sum).

    ``rows`` is the table's row count, ``place`` a double in [0, 1), spread about evenly, and ``order`` breaks ties.
    """
    cells = math.isqrt(max(rows, 1)) + 1
    df = df.withColumn("cell", F.floor(F.col(place) * cells))
    amount = F.col(size) if size else F.lit(0)
    totals = df.groupBy(*group, "cell").agg(F.count("*").alias("cell_rows"), F.sum(amount).alias("cell_size"))
    earlier = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(g).alias(f"total_{g}") for g in group], F.col("cell").alias("total_cell"),
        F.coalesce(F.sum("cell_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("size_before"),
    )
    same = F.col("cell") == F.col("total_cell")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"total_{g}"))
    inside = Window.partitionBy(*group, "cell").orderBy(place, *order)
    df = df.join(totals, same).withColumn("rank", F.col("rows_before") + F.row_number().over(inside) - 1)
    if size:
        running = F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))
        df = df.withColumn("before", F.col("size_before") + running - amount)
    return df.drop(*[f"total_{g}" for g in group], "total_cell", "rows_before", "size_before", "cell")
