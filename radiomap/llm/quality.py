"""Quality rules for documents: plain text statistics, and a likelihood ratio against trusted text.

The ratio compares two multinomial models over hashed words and word pairs: one learned from trusted
documents, one from the whole corpus. A document's score is the mean of log(p_trusted / p_corpus) over
its n-grams, so long and short documents are judged alike, and a fixed threshold decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.llm.rows import packed, settled, text_or_empty, unpacked, words_of

#: Hash buckets of the n-gram models: the size of both models and of the table sent along with the scoring.
BUCKETS = 16384
#: Trusted documents that the target model learns from, at most; chosen by hash. The corpus model uses every document.
TRUSTED_SAMPLE = 20_000
#: Documents whose mean log ratio is below this are rejected.
LEAST_SCORE = -0.1

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def corpus_ratios(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", key: str = "doc_id") -> list[float]:
    """log(p_trusted / p_corpus) for each bucket, from every document and from the trusted ones among them.

    ``trusted_ids`` has one column of keys. At most ``TRUSTED_SAMPLE`` of them, in hash order, are used, which bounds
    the broadcast. Without trusted documents every ratio is 0.
    """
    ids = trusted_ids.toDF("trusted_id").where("trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_SAMPLE)
    known = docs.select(docs[key].alias("k"), docs[text].alias("t")).join(F.broadcast(ids), F.col("k") == F.col("trusted_id"), "left")
    hashes = known.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), F.transform(words_of(F.col("t")), lambda w: F.xxhash64(w)).alias("hashes"))
    words = F.transform("hashes", lambda h: bucket(h))
    pairs = F.transform("hashes", lambda h, i: bucket(h, F.get("hashes", i + 1)))
    places = hashes.select("trusted", F.explode_outer(F.concat(words, pairs)).alias("bucket")).where("bucket is not null")
    corpus, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for r in places.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("m")).collect():
        corpus[r.bucket] += r.n
        target[r.bucket] += r.m
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(corpus) / sum(target))
    return [round(math.log(t / c) + shift, 4) for t, c in zip(target, corpus)]


def quality_verdicts(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document with its statistics, ``base_failed``, ``quality_score`` and the verdict ``kept``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts the words covered by
    five-word windows that occur twice or more in the same text. A document fails at once with fewer than ``MIN_WORDS``
    words or over ``MAX_REPEAT_PERCENT`` % repeated words; null and empty texts therefore fail. The likelihood ratio
    decides on the others. Repeated rows are judged alike, and an empty table gives an empty result.
    """
    ratios = corpus_ratios(docs, trusted_ids, text, key)
    df = packed(docs, t=text_or_empty(docs[text]), words=words_of(docs[text]))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("pairs", F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1))))
    df = with_score(with_statistics(df), ratios)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    df = df.withColumn("base_failed", failed)
    df = df.select("*", settled("kept", ~failed & (F.col("quality_score") >= LEAST_SCORE)))
    return unpacked(df, [*STATISTICS, "base_failed", "quality_score", "kept"])


def with_statistics(df: DataFrame) -> DataFrame:
    """Adds ``STATISTICS`` from ``t`` (the text), ``words``, and the hashes of words and ``pairs``."""
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform("pairs", lambda p, i: F.xxhash64(p, F.get("pairs", i + 2), F.get("hashes", i + 4)))
    df = df.withColumn("lines", lines).withColumn("windows", F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - 4, F.lit(0))))
    # Only texts that repeat a window need their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, k: F.coalesce(F.get("sorted", k)["h"] == e["h"], F.lit(False))
    df = df.withColumn("places", F.array_sort(F.transform(
        F.filter("sorted", lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e["i"],
    )))
    covered = F.transform("places", lambda p, k: F.least(F.lit(5), F.coalesce(F.get("places", k + 1) - p, F.lit(5))))
    return df.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
    })


def with_score(df: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds ``quality_score``: the mean log ratio over the words and word pairs; 0 for a text without words."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    total = F.aggregate("hashes", F.lit(0.0), lambda a, h: a + F.get(table, bucket(h))) + F.aggregate(
        "pairs", F.lit(0.0), lambda a, p: a + F.get(table, F.pmod(p, F.lit(BUCKETS)).cast("int"))
    )
    return df.withColumn("quality_score", F.when(F.size("words") > 0, total / (2 * F.size("words"))).otherwise(F.lit(0.0)))
