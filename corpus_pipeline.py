"""From raw documents to training shards, in five stages.

Each stage takes all that the one before kept: documents that the quality rules reject go, one document of each group of
near duplicates stays, documents with benchmark passages go, sources are mixed to their target weights, and the mix is
dealt into shards. Every stage is written before the next one starts, so a restart loses one stage at most.

All stages keep the documents' columns, whatever their names. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiomap.llm import decontaminate, jobs, mixture, near_duplicates, quality, sharding
from radiomap.llm.rows import put_back, set_aside
from radiomap.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules. Those without a text don't."""
    verdicts = quality.quality_verdicts(set_aside(docs, "doc_id", "text"), jobs.trusted_ids(spark, sf_dir))
    return put_back(verdicts.where("kept"), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group connected by near-equal texts."""
    return near_duplicates.without_copies(docs, near_duplicates.near_duplicate_groups(docs))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    return decontaminate.without_overlaps(docs, decontaminate.benchmark_overlaps(docs, jobs.table(spark, sf_dir, "benchmark")))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of each source, as often as the mix takes them."""
    mix = mixture.mix_sources(set_aside(docs, "doc_id", "text", "source"), jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)
    return put_back(mixture.repeated(mix, mix.columns), docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with ``shard`` and ``slot``, which take the place of columns that had these names before."""
    return sharding.interleaved_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of ``sf_dir`` and returns the sharded mix."""
    folder = run_folder(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
