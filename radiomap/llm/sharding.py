"""Shards that all have the corpus's mixture of sources.

Rows are shuffled inside their source by a seeded hash and ranked. Ordered by rank / source size, the sources
interleave in proportion, so equal cuts of that order hold equal shares of every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.llm.ranking import fraction, seeded_hash, with_totals_before
from radiomap.llm.rows import packed, unpacked


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 17, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the place in the shard, from 0, without gaps) to every row.

    Row counts of shards differ by one at most, and each source's rows in a shard differ from its share by about one.
    Rows without a source form one of their own. Nulls, empty texts and repeated rows are dealt out like any other;
    an empty table gives an empty result.
    """
    total = docs.count()
    df = packed(docs, source=docs[source], h=seeded_hash(seed, docs[key], docs[text]))
    df = df.withColumn("place", fraction(F.col("h")))
    sizes = df.groupBy("source").agg(F.count("*").alias("source_rows")).withColumnRenamed("source", "sized")
    df = with_totals_before(df, total, ["source"], "place", ["h"])
    df = df.join(sizes, F.col("source").eqNullSafe(F.col("sized"))).drop("sized")
    df = df.withColumn("place", (F.col("rank") + 0.5) / F.col("source_rows")).withColumn("all", F.lit(0))
    df = with_totals_before(df.drop("rank"), total, ["all"], "place", ["source", "h"])
    df = df.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}").cast("int"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return unpacked(df.withColumn("slot", (F.col("rank") - first).cast("long")), ["shard", "slot"])
