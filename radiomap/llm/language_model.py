"""A word-pair language model in log-frequency Bloom filters.

The filters hold, for each repeated pair of words, one entry for every power of two that its count reaches. Scoring probes
level after level until one is missing, which gives the count up to a factor of two, and mixes the pair's probability
with the word's own. What a word's seen successors take is missing from all words that follow it, so the probabilities of all
next words add up to 1, but for pairs that a filter reports by mistake.

All words and pairs that occur ``LEAST`` times are in the model. They are dealt by hash into parts of about ``PART`` entries, so
a larger corpus has more parts, not larger ones. Tasks look up many texts in one part after another and hold one part at a time.
"""

from __future__ import annotations

import pickle
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.llm.hashing import mix, text_blocks, word_hashes
from radiomap.session import cut_lineage

#: Times that a word or pair occurs in the training texts, at least, to be in the model's parts.
LEAST = 2
#: Words or pairs in one part, about.
PART = 1 << 21
BITS_PER_ENTRY = 12
PROBES = 8
#: How much of a word's seen continuations is believed; the rest goes to the words' own probabilities.
TRUST = 0.5
#: From a power of two about half-way to the next.
HALFWAY = 1.4
#: The token that ends every text.
END = np.uint64(0x5EED5EED5EED5EED)
#: Tokens counted inside a task before they are passed on.
FLUSH = 1 << 22
#: Tokens looked up together, about.
LOOKED_UP = 1 << 20
#: The bits of a pair's key that tell its first word.
FIRST = np.uint64(0xFFFFFFFF00000000)


def is_held_out(key, folds: int = 7, fold: int = 2) -> bool:
    return zlib.crc32(str(key).encode()) % folds == fold


def _tokens(batch: pa.RecordBatch):
    """For each block of texts: their keys, the token hashes with an end after each text, and the text of every token."""
    for first, data, offsets in text_blocks(batch.column("text")):
        words, begins = word_hashes(data, offsets)
        rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins) + 1)
        tokens = np.insert(words, begins[1:], END)
        yield batch.column("id").slice(first, len(offsets) - 1).to_pylist(), tokens, rows


def _counted(batches, keys_of):
    """Rows of ``h, n``: the keys that ``keys_of`` finds in each block, added up inside the task."""
    held, size = [], 0

    def flush():
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        for i in range(0, len(keys), 1 << 17):
            yield pa.record_batch({"h": pa.array(keys[i : i + (1 << 17)].view(np.int64)), "n": pa.array(counts[i : i + (1 << 17)])})

    for batch in batches:
        for ids, tokens, rows in _tokens(batch):
            train = ~np.array([is_held_out(i) for i in ids], bool)
            held.append(keys_of(tokens, rows, train[rows]))
            size += len(held[-1])
            if size > FLUSH:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()


def _gathered(batches):
    """Blocks of tokens as ``_tokens`` gives them, put together to about ``LOOKED_UP`` tokens."""
    held, size, n = ([], [], []), 0, 0
    for batch in batches:
        for ids, tokens, rows in _tokens(batch):
            for kept, new in zip(held, (ids, tokens, rows + n)):
                kept.append(new)
            size, n = size + len(tokens), n + len(ids)
            if size > LOOKED_UP:
                yield sum(held[0], []), np.concatenate(held[1]), np.concatenate(held[2])
                held, size, n = ([], [], []), 0, 0
    if n:
        yield sum(held[0], []), np.concatenate(held[1]), np.concatenate(held[2])


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Upper half: the first word. Lower half: the second one."""
    return (before & FIRST) | (words >> np.uint64(32))


class WordTable:
    """Exact counts of words, and how often repeated pairs begin with them, as a share of the count."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shares: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.n = keys[order], counts[order].astype(np.min_scalar_type(counts.max()))
        self.shares = np.minimum(shares[order], np.finfo(np.float16).max).astype(np.float16)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Two rows: the count and the share of each word; 0 for words that are not there."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, [self.n[at].astype(float), self.shares[at].astype(float)], 0.0)


class CountFilter:
    """Counts of keys, each to the power of two below, in a Bloom filter."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.floor(np.log2(np.maximum(counts / LEAST, 1))).astype(np.int64) + 1
        self.size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
        bits = np.zeros(self.size, bool)
        for level in range(int(levels.max(initial=0))):
            for places in self._places(keys[levels > level], level):
                bits[places] = True
        self.bits = np.packbits(bits, bitorder="little")

    def _places(self, keys: np.ndarray, level: int):
        a = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        b = mix(a) | np.uint64(1)
        for i in range(PROBES):
            yield ((a + np.uint64(i) * b) % np.uint64(self.size)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """One row: the count of each key, half-way between two powers of two; 0 for keys that are not there."""
        found, left, level = np.zeros(len(keys)), np.arange(len(keys)), 0
        while len(left):
            there = np.ones(len(left), bool)
            for places in self._places(keys[left], level):
                there &= (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            left = left[there]
            found[left] = LEAST * 2.0**level * HALFWAY
            level += 1
        return found[None]


def _sent_parts(counts: DataFrame, kind: type) -> list:
    """Rows of ``h`` and its values as broadcast tables of the given kind, dealt by hash; None for a part without rows.

    Parts are built in tasks and pass through the driver one by one.
    """
    n_parts, columns = 1 << (counts.count() // PART).bit_length(), counts.columns

    def built(rows: pa.Table) -> pa.Table:
        keys, *values = (rows.column(c).to_numpy() for c in columns)
        return pa.table({"part": rows.column("part")[:1], "data": pa.array([pickle.dumps(kind(keys.view(np.uint64), *values))], pa.binary())})

    part = F.col("h").bitwiseXOR(F.shiftrightunsigned("h", 32)).bitwiseAND(F.lit(n_parts - 1).cast("long"))
    parts = [None] * n_parts
    for row in cut_lineage(counts.withColumn("part", part).groupBy("part").applyInArrow(built, "part long, data binary")).toLocalIterator():
        parts[row.part] = counts.sparkSession.sparkContext.broadcast(pickle.loads(row.data))
    return parts


def _looked_up(keys: np.ndarray, parts: list, n_values: int) -> np.ndarray:
    """The values of each key, one row for each value, from the part that the key belongs to."""
    keys, place = np.unique(keys, return_inverse=True)
    part = (keys ^ (keys >> np.uint64(32))) & np.uint64(len(parts) - 1)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(len(parts) + 1, dtype=np.uint64))
    found = np.zeros((n_values, len(keys)))
    for i, sent in enumerate(parts):
        at = order[ends[i] : ends[i + 1]]
        if sent is not None and len(at):
            found[:, at] = sent.value.look_up(keys[at])
            if "_path" in vars(sent):
                # A worker would keep every part that it has read; it can read this one again from its file.
                vars(sent).pop("_value", None)
    return found[:, place]


def text_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one per document.

    The model learns from the texts whose key is not held out, and scores all. ``base_score`` is the log10 probability under
    word counts with one added to each; ``score`` is that under the pair model. A null text counts as empty and has only its
    end. Rows without a key are left out; repeated rows give repeated results. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text")).where("id is not null")
    total = lambda df: df.groupBy("h").agg(F.sum("n").alias("n"))
    words = cut_lineage(total(texts.mapInArrow(lambda batches: _counted(batches, lambda tokens, rows, train: tokens[train]), "h long, n long")))
    n_train, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def training_pairs(tokens, rows, train):
        at = np.flatnonzero((rows[1:] == rows[:-1]) & train[1:]) + 1
        return _pair_keys(tokens[at - 1], tokens[at])

    pairs = cut_lineage(total(texts.mapInArrow(lambda batches: _counted(batches, training_pairs), "h long, n long")).where(F.col("n") >= LEAST))
    # What a filter will say of each pair, added up for the pairs that begin alike.
    filtered = F.pow(F.lit(2.0), F.length(F.bin(F.floor(F.col("n") / LEAST))) - 1) * LEAST * HALFWAY
    first = lambda h: F.col(h).bitwiseAND(F.lit(int(FIRST.view(np.int64))))
    firsts = pairs.groupBy(first("h").alias("first")).agg(F.sum(filtered).alias("followed"))
    common = words.where(F.col("n") >= LEAST).join(firsts, first("h") == F.col("first"), "left")
    word_parts = _sent_parts(common.select("h", "n", (F.coalesce("followed", F.lit(0.0)) / F.col("n")).alias("share")), WordTable)
    pair_parts = _sent_parts(pairs, CountFilter)
    every = float(n_train + n_words + 1)

    def score(batches):
        for ids, tokens, rows in _gathered(batches):
            n = len(ids)
            counts, shares = _looked_up(tokens, word_parts, 2)
            known = counts > 0
            add = lambda at, x: np.bincount(rows[at], weights=x, minlength=n).astype(float)
            own = counts[known] + 1.0
            at = np.flatnonzero(known[:-1] & (rows[1:] == rows[:-1])) + 1
            share, both = shares[at - 1], known[at]
            pair = np.zeros(len(at))
            pair[both] = _looked_up(_pair_keys(tokens[at - 1], tokens[at])[both], pair_parts, 1)[0]
            seen = pair / (counts[at - 1] * np.maximum(share, 1.0))
            gain = np.log10(TRUST * seen * every / (counts[at] + 1.0) + 1 - TRUST * np.minimum(share, 1.0))
            # Words that occur once have no repeated pairs; their counts are joined afterwards.
            others = np.split(tokens[~known].view(np.int64), np.searchsorted(rows[~known], np.arange(1, n)))
            yield pa.record_batch({
                "id": pa.array(ids, pa.int64()), "held_out": pa.array([is_held_out(i) for i in ids], pa.bool_()),
                "n_tokens": pa.array(np.bincount(rows, minlength=n)), "n_common": pa.array(np.bincount(rows[known], minlength=n)),
                "logs": pa.array(add(known, np.log10(own))), "gain": pa.array(add(at, gain)), "others": pa.array(others, pa.list_(pa.int64())),
            })

    scored = cut_lineage(texts.mapInArrow(score, "id long, held_out boolean, n_tokens long, n_common long, logs double, gain double, others array<long>"))
    rare = scored.select("id", "n_tokens", F.explode("others").alias("token")).join(words.where(F.col("n") < LEAST), F.col("token") == F.col("h"))
    # Repeated rows of a key have the same tokens, so each row's share is the group's, divided by the repeats.
    rare = rare.groupBy("id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    repeats = scored.groupBy("id").agg(F.count("*").alias("repeats"))
    rare = rare.withColumnRenamed("id", "rare_id").join(repeats.withColumnRenamed("id", "repeat_id"), F.col("rare_id") == F.col("repeat_id"))
    out = scored.drop("others").join(rare, F.col("id") == F.col("rare_id"), "left")
    part = lambda c: F.coalesce(F.col(c) / F.col("repeats"), F.lit(0.0))
    base = F.col("logs") + part("rare_logs") - F.col("n_tokens") * F.log10(F.lit(every))
    return out.select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", (F.col("n_common") + part("n_rare")).cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
