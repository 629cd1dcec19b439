"""Finding benchmark passages in training text, also with words replaced.

Seeds are hashes of a few words at fixed offsets of a short window; the words between are ignored, so a replaced word
leaves some seeds intact. Seeds of the benchmark are joined with those of the documents. Each hit aligns an item with
the text, and the words around it are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.llm.rows import settled, text_or_empty, without_keys, words_of

#: Offsets of the words that each mask looks at; the words between them may differ. Wherever the words of a region are
#: replaced, if enough are left for ``LEAST_SHARE``, one of the masks finds a place in it where all of its words are intact.
MASKS = ((0, 1, 2, 4), (0, 3, 4, 5), (0, 2, 5, 6))
#: Words that an item or a text has at least.
SPAN = 8
#: Words compared at a time, and the least share of them that must be equal.
REGION = 13
LEAST_SHARE = 0.75
#: Benchmark seeds sent to every executor, at most (about 40 bytes each); more are joined by shuffle.
MOST_SENT_SEEDS = 1_000_000


def masked(mask: tuple[int, ...]) -> Callable[[Column, Column], Column]:
    """The seed of one mask, from the word at a place; null where the mask doesn't fit."""
    _, *later = mask
    seed = lambda h, i: F.xxhash64(F.lit(MASKS.index(mask)), h, *[F.get("hashes", i + x) for x in later])
    return lambda h, i: F.when(F.get("hashes", i + later[-1]).isNotNull(), seed(h, i))


def seeds(df: DataFrame, words: Column, *keep: str) -> DataFrame:
    """Rows of ``keep, place, seed``: each mask laid at each word where it fits."""
    df = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    laid = F.concat(*[F.transform("hashes", masked(mask)) for mask in MASKS])
    df = df.select(*keep, F.size("hashes").alias("n"), F.when(F.size("hashes") >= SPAN, laid).alias("seeds"))
    return df.select(*keep, "n", F.posexplode_outer("seeds").alias("at", "seed")).where("seed is not null").select(*keep, (F.col("at") % F.col("n")).alias("place"), "seed")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows of ``doc_id, item_id, first_word, share``: where a document holds a passage of a benchmark item.

    A passage counts when ``LEAST_SHARE`` of ``REGION`` consecutive words (or of the whole item, if that is shorter) are
    equal, ignoring case. ``first_word`` is where the item would start in the document. Items and texts of fewer than
    ``SPAN`` words, and null ones, match nothing. Repeated rows give one row per key, item and place.
    """
    items = benchmark.select(benchmark[item].alias("item_id"), words_of(F.lower(benchmark[item_text])).alias("item_words"))
    wanted = seeds(items, F.col("item_words"), "item_id")
    wanted = wanted.select("item_id", F.col("place").alias("item_place"), F.col("seed").alias("item_seed")).distinct()
    if wanted.count() <= MOST_SENT_SEEDS:
        wanted = F.broadcast(wanted)
    texts = docs.select(docs[key].alias("doc_id"), text_or_empty(docs[text]).alias("t"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "t"))
    hits = seeds(texts, words_of(F.lower("t")), "row").join(wanted, F.col("seed") == F.col("item_seed"))
    hits = hits.select(F.col("row").alias("hit_row"), "item_id", (F.col("place") - F.col("item_place")).alias("first_word")).distinct()
    # Each alignment is compared word by word over the whole item.
    found = texts.join(hits, F.col("row") == F.col("hit_row")).join(items.withColumnRenamed("item_id", "aligned"), F.col("item_id").eqNullSafe(F.col("aligned")))
    found = found.select("doc_id", "item_id", "first_word", "item_words", settled("words", words_of(F.lower("t"))))
    equal = F.transform("item_words", lambda w, i: F.when((i + F.col("first_word") >= 0) & (F.get("words", i + F.col("first_word")) == w), 1).otherwise(0))
    found = found.select("doc_id", "item_id", "first_word", F.least(F.lit(REGION), F.size("item_words")).alias("region"), settled("equal", equal))
    sums = F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("region") + 1),
        lambda i: F.aggregate(F.slice("equal", i, F.col("region")), F.lit(0), lambda a, x: a + x),
    )
    found = found.withColumn("share", F.array_max(sums) / F.col("region")).where(F.col("share") >= LEAST_SHARE)
    return found.groupBy("doc_id", "item_id", "first_word").agg(F.max("share").alias("share"))


def without_overlaps(docs: DataFrame, overlaps: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that share no passage with the benchmark. Documents with a null key are kept."""
    return without_keys(docs, key, overlaps.select("doc_id"))
