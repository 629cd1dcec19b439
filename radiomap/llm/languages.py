"""The language of each text: the one whose model would compress it best.

Each language has a tree of byte contexts of up to four bytes, with the counts of the bytes that followed them. A byte that
followed its context is coded there; any other one costs an escape and is coded in the next shorter context, which leaves out the
bytes ruled out by then, so the probabilities of all bytes always add up to one. The counts are frozen after training, and a
text's code length under a language is the exact sum over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiomap.llm.hashing import BLOCK, text_blocks
from radiomap.llm.rows import text_or_empty
from radiomap.session import cut_lineage, saved

#: Bytes of the longest context.
ORDER = 4

#: What each text is preceded by, so that its first bytes have contexts of their own.
START = "\0" * ORDER

#: The prediction for texts that have no letter.
UNKNOWN = "und"


def windows(data: np.ndarray) -> np.ndarray:
    """For each byte the eight bytes that end with it, as a number whose highest byte is the last one."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def grams(window: np.ndarray, order: int) -> np.ndarray:
    """Each window's last byte with the ``order`` bytes before it. The length stands in the highest byte."""
    return window >> np.uint64(56 - 8 * order) | np.uint64(order + 1 << 56)


def contexts(window: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes before each window's last byte."""
    return grams(window << np.uint64(8), order - 1) if order else np.full(len(window), 1 << 60, np.uint64)


class Numbers:
    """Looks up many 64-bit numbers, none of them zero, at once. ``order`` says which number lies in which place."""

    def __init__(self, numbers: np.ndarray):
        self.bits = max(2 * len(numbers), 2).bit_length()
        self.table = np.zeros(1 << self.bits, np.uint64)
        place, left = self.first_place(numbers), np.arange(len(numbers))
        while len(left):
            free = left[self.table[place[left]] == 0]
            self.table[place[free]] = numbers[free]
            left = left[self.table[place[left]] != numbers[left]]
            place[left] = self.next_place(place[left])
        self.order = place

    def first_place(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def next_place(self, place: np.ndarray) -> np.ndarray:
        return place + 1 & len(self.table) - 1

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each number, and whether it is there at all."""
        place = self.first_place(numbers)
        there = self.table[place]
        found = there == numbers
        left = np.flatnonzero(~found & (there != 0))
        while len(left):
            place[left] = self.next_place(place[left])
            there = self.table[place[left]]
            found[left] = there == numbers[left]
            left = left[(there != numbers[left]) & (there != 0)]
        return place, found


@dataclass
class CodeLengths:
    """Bits that each language needs for a byte after its context, for every combination that any language has met."""

    languages: list[str]
    known: Numbers
    bits: np.ndarray
    met: Numbers
    escapes: np.ndarray

    def of_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text and one column per language. ``data`` holds the texts, each after a ``START``."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for first in range(0, len(data), BLOCK):
            # A long text is taken in parts; each begins with the bytes before it, which are its context.
            lead = min(first, 7)
            bits = self.of_bytes(windows(data[first - lead : first + BLOCK])[lead:])
            texts = slice(np.searchsorted(offsets, first, "right") - 1, np.searchsorted(offsets, first + len(bits)))
            starts = offsets[texts] - first
            begun = (starts[:, None] + np.arange(ORDER)).ravel()
            bits[begun[(begun >= 0) & (begun < len(bits))]] = 0
            total[texts] += np.add.reduceat(bits, np.maximum(starts, 0), axis=0, dtype=np.float64)
        return total

    def of_bytes(self, window: np.ndarray) -> np.ndarray:
        """One row per byte and one column per language."""
        place, found = self.known.find(grams(window, ORDER))
        bits = self.bits[place]
        left = np.flatnonzero(~found)
        bits[left] = 0
        for order in range(ORDER - 1, -1, -1):
            place, found = self.met.find(contexts(window[left], order + 1))
            bits[left[found]] += self.escapes[place[found]]
            place, found = self.known.find(grams(window[left], order))
            bits[left[found]] += self.bits[place[found]]
            left = left[~found]
        return bits


def learned(languages: list[str], number: np.ndarray, language: np.ndarray, n: np.ndarray) -> CodeLengths:
    """The model, from how often (``n``) each byte with its longest context (``number``) occurs in each language."""
    known, met, costs, escapes = [], [], [], []
    bytes_alone = np.arange(256, dtype=np.uint64) << np.uint64(56)
    window = number << np.uint64(56 - 8 * ORDER)
    shorter, below = bytes_alone, np.full((256, len(languages)), 1 / 256)
    for order in range(ORDER + 1):
        gram, at = np.unique(np.concatenate([grams(window, order), grams(bytes_alone, 0)]) if not order else grams(window, order), return_inverse=True)
        count = np.zeros((len(gram), len(languages)))
        np.add.at(count, (at[: len(window)], language), n)
        last = gram << np.uint64(56 - 8 * order)
        context, at = np.unique(contexts(last, order), return_inverse=True)
        seen, total, kinds, ruled_out = count > 0, *np.zeros((3, len(context), len(languages)))
        # What the next shorter context says about the same byte.
        lower = below[np.searchsorted(shorter, grams(last, order - 1))] if order else below
        np.add.at(total, at, count)
        np.add.at(kinds, at, seen)
        np.add.at(ruled_out, at, seen * lower)
        total = np.where(total, total, np.nan)
        # Each kind of byte gives half an occurrence to the escape, which the bytes not seen here share.
        escape = np.nan_to_num(kinds / (2 * total) / np.maximum(1 - ruled_out, 1e-9), nan=1.0)
        below = np.where(seen, (2 * count - 1) / (2 * total[at]), escape[at] * lower)
        shorter = gram
        known.append(gram)
        met.append(context)
        costs.append(-np.log2(below))
        escapes.append(-np.log2(escape))
    return CodeLengths(languages, *placed(known, costs), *placed(met, escapes))


def placed(numbers: list[np.ndarray], values: list[np.ndarray]) -> tuple[Numbers, np.ndarray]:
    found = Numbers(np.concatenate(numbers))
    table = np.zeros((len(found.table), values[0].shape[1]), np.float32)
    table[found.order] = np.concatenate(values)
    return found, table


def sample_of(labelled: DataFrame, lang: str, text: str, sample_bytes: int) -> DataFrame:
    """Whole texts of each language in the order of a hash, the last of which reaches ``sample_bytes``."""
    size = F.octet_length(text).cast("long")
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & (size > 0))
    rows = rows.withColumns({"size": size, "h": F.xxhash64("text")})
    sizes = rows.groupBy("lang").agg(F.sum("size").alias("all"), F.max("size").alias("longest"))
    sizes = saved(sizes.withColumnRenamed("lang", "sized"), "language-sizes")
    # Four times the share that is needed, plus the longest text, leaves a small table that still holds enough.
    share = (4.0 * sample_bytes + 4 * F.col("longest")) / F.col("all")
    rows = rows.join(sizes, F.col("lang") == F.col("sized")).where((F.col("h") / float(2**64) + 0.5) < share)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("h", "text").rowsBetween(Window.unboundedPreceding, -1))
    chosen = rows.select("lang", "h", "size", "text").withColumn("before", F.coalesce(before, F.lit(0)))
    return chosen.where(F.col("before") < sample_bytes).select("lang", "text")


def prepared(text: Column) -> Column:
    return F.concat(F.lit(START), F.lower(text))


def fitted(labelled: DataFrame, lang: str = "lang", text: str = "text", sample_bytes: int = 1 << 20) -> CodeLengths | None:
    """Learns from about ``sample_bytes`` of text in each language; None if no row has both a language and a text."""
    sample = cut_lineage(sample_of(labelled, lang, text, sample_bytes))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not languages:
        return None

    def counted(batches):
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, data, offsets in text_blocks(batch.column("text")):
                text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                inside = np.arange(len(data)) - offsets[text_of] >= ORDER
                found = grams(windows(data), ORDER)[inside]
                language = np.array([languages.index(name) for name in names[first : first + len(offsets) - 1]])[text_of[inside]]
                for code in np.unique(language):
                    number, n = np.unique(found[language == code], return_counts=True)
                    yield pa.record_batch([pa.array(number.view(np.int64)), pa.array(np.full(len(n), code)), pa.array(n)], ["number", "language", "n"])

    counts = sample.select("lang", prepared(F.col("text")).alias("text")).mapInArrow(counted, "number long, language long, n long")
    table = counts.groupBy("number", "language").agg(F.sum("n").alias("n")).toArrow()
    number, language, n = (table.column(name).to_numpy() for name in ("number", "language", "n"))
    return learned(languages, number.view(np.uint64), language, n)


def predicted_languages(docs: DataFrame, model: CodeLengths | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``<key>, lang_pred, score``, one per row of ``docs``, whole texts of any length.

    ``score`` is the predicted language's share of the likelihood under all languages. Texts that are null or have no letter, and all
    texts if there is no model, are ``und`` with score 0. Of equal languages the first by name is taken. Repeated rows give repeated
    results, and an empty table an empty one.
    """
    readable = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(docs[key].alias(key), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        model = sent.value
        for batch in batches:
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, data, offsets in text_blocks(batch.column("text")):
                bits = model.of_texts(data, offsets)
                rows = slice(first, first + len(bits))
                best[rows] = bits.argmin(axis=1)
                score[rows] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            names = pa.array(model.languages).take(pa.array(best))
            yield pa.record_batch([batch.column(key), batch.column("readable"), names, pa.array(score)], [key, "readable", "lang_pred", "score"])

    df = docs.select(docs[key].alias(key), readable.alias("readable"), prepared(text_or_empty(docs[text])).alias("text"))
    key_type = df.schema[key].dataType.simpleString()
    df = df.mapInArrow(scored, f"`{key}` {key_type}, readable boolean, lang_pred string, score double")
    return df.select(key, F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))
