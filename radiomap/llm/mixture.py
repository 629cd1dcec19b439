"""Mixing sources to target weights, preferring better documents.

A source whose target exceeds its size is repeated whole first. What is left of the target is filled by weighted
sampling without replacement: each document draws u ** (1 / quality), the documents are ordered by it, highest
first, and taken until the budget of words is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.llm.ranking import fraction, seeded_hash, with_totals_before
from radiomap.llm.rows import WORD, packed, text_or_empty, unpacked


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def plainness(text: Column) -> Column:
    """Quality weight from 1 to 2: one, and the share of a text's signs that are not symbols or digits."""
    n = F.length(text_or_empty(text))
    odd = F.regexp_count(text_or_empty(text), F.lit(r"[#*$%&|<>=_0-9]"))
    return F.when(n > 0, 2 - odd / n).otherwise(F.lit(1.0))


def cycled_weights(sources: DataFrame, cycle: list[float]) -> DataFrame:
    """Gives the sources, in code point order and null last, the weights of ``cycle`` in turn.

    ``sources`` has one row per source, so one ordered pass over it is small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in cycle]), F.pmod(place, F.lit(len(cycle)))))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``source, source_size, weight``.

    The targets add up to ``share`` times all sizes, in proportion to the weights. None exceeds ``most`` times its
    source's size; what a source cannot take goes to the others by weight.
    """
    cap = most * F.col("source_size")
    by_need = Window.orderBy(F.col("level"), F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    df = sources.withColumn("level", cap / F.col("weight"))
    budget = share * F.sum("source_size").over(everything)
    capped_before = F.coalesce(F.sum(cap).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("budget", budget).withColumn("full", capped_before + F.col("level") * weight_from <= F.col("budget"))
    spent = F.sum(F.when(F.col("full"), cap).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), cap).otherwise((F.col("budget") - spent) * F.col("weight") / open_weight)
    return df.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, cycle: list[float], share: float, most: float = 2.0, seed: int = 29,
    source: str = "source", key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, the times that the mix takes each document.

    The words taken from a source miss its target by half a document at most. Documents without a source form a
    source of their own; null and empty texts have size 0. Reruns give the same mix. An empty table gives an empty result.
    """
    total = docs.count()
    h = seeded_hash(seed, docs[key], docs[text])
    df = packed(docs, source=docs[source], size=word_count(docs[text]), h=h, quality=plainness(docs[text]))
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, cycle), share, most).withColumnRenamed("source", "aimed")
    df = df.withColumn("place", 1 - F.pow(fraction(F.col("h")), 1 / F.col("quality")))
    df = with_totals_before(df, total, ["source"], "place", ["h"], "size")
    df = df.join(targets, F.col("source").eqNullSafe(F.col("aimed")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    rest = F.col("target") - epochs * F.col("source_size")
    extra = (rest > 0) & (F.col("before") + F.col("size") / 2 <= rest)
    df = df.withColumn("copies", (epochs + extra.cast("int")).cast("int"))
    return unpacked(df, ["size", "source_size", "target", "copies"])


def repeated(mix: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    taken = mix.where("copies > 0")
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_number")).select(*columns)
