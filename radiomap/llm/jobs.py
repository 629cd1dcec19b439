"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiomap.llm import decontaminate, infilling, language_model, languages, mixture, near_duplicates, notices, passages, quality, secrets, sharding, token_counts

SHARDS = 40
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good."""
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = quality.quality_verdicts(table(spark, folder, "documents"), trusted_ids(spark, folder))
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality_score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the place."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half epochs takes from each document."""
    mix = mixture.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; all shards have as many rows and the same mixture of sources."""
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64("text").alias("text"),
    )
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by near-equal texts: 90 % of their three-word shingles in common."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), k=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each text is under a model learned from six in seven of them."""
    return language_model.text_scores(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return notices.license_notices(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind a document holds, and where."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in secrets.RULES if r.base]))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.encode(secrets.listed(base), "UTF-8"), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"),
    )


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the byte-level tokenizer in the folder ``TOKENIZER_DIR``."""
    return token_counts.token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two in three of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    found = languages.predicted_languages(docs, languages.fitted(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    return infilling.digests(infilling.cut_texts(table(spark, folder, "documents")))
