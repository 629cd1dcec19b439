"""Passages that repeat across documents, found by content-defined chunks.

A rolling gear hash of the last 16 bytes sets the chunk borders, so they move with the text: an insertion changes the chunks
around it and no others. A border falls where the hash is the least among its neighbours, so every stretch of text has one
soon. Chunks are compared by digest; neighbouring chunks that are known from an earlier document make one passage, which
then grows at both ends for as long as the two texts agree.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiomap.llm.hashing import span_hashes, text_blocks
from radiomap.llm.rows import packed, unpacked
from radiomap.session import cut_lineage

GEAR = np.random.default_rng(7).integers(0, 2**16, 256, dtype=np.uint16)
#: Bytes that the gear hash covers.
REACH = 16
#: A border's hash is the least among so many on either side, which makes chunks of about 47 bytes.
NEIGHBOURS = 23
#: Bytes compared beyond each end of a run of shared chunks. The next chunk is not shared, and hardly any is as long as this.
BEYOND = 192
#: Words that a repeated passage has at least.
LEAST_WORDS = 40
#: No border falls where the hash has this value.
NOWHERE = np.uint16(0xFFFF)


def borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin, and the end. Texts are cut apart; no border falls inside a character or near a text's start."""
    gear = GEAR[data]
    for step in (1, 2, 4, 8):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint16(step))
    gear[:-1][(data[1:] & 0xC0) == 0x80] = NOWHERE
    for near in range(REACH - 1):
        gear[np.minimum(offsets[:-1] + near, len(data) - 1)] = NOWHERE
    least = gear.copy()
    for step in range(1, NEIGHBOURS + 1):
        np.minimum(least[step:], gear[:-step], out=least[step:])
        np.minimum(least[:-step], gear[step:], out=least[:-step])
    at = np.flatnonzero((gear == least) & (gear != NOWHERE)) + 1
    # Borders are closer than this only where a few signs repeat. One in about 48 bytes stays, counted from the first.
    first = np.diff(at, prepend=-REACH) > NEIGHBOURS
    step = (at - at[first][np.cumsum(first) - 1]) // 48
    return np.union1d(at[first | (np.diff(step, prepend=-1) != 0)], offsets)


def chunks(texts: DataFrame) -> DataFrame:
    """Rows of ``id, first_byte, end_byte, n_words, digest``."""
    def cut(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                if not len(data):
                    continue
                at = borders(data, offsets)
                starts, ends = at[:-1], at[1:]
                blank = (data == 32) | ((data >= 9) & (data <= 13))
                begins = np.concatenate([[0], np.cumsum(~blank & np.concatenate([[True], blank[:-1]]))])
                # Of equal offsets (empty texts) the last one holds the bytes.
                row = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(first + row)),
                    "first_byte": pa.array((starts - offsets[row]).astype(np.int32)), "end_byte": pa.array((ends - offsets[row]).astype(np.int32)),
                    "n_words": pa.array((begins[ends] - begins[starts]).astype(np.int32)), "digest": pa.array(span_hashes(data, starts, ends).view(np.int64)),
                })

    return texts.mapInArrow(cut, "id long, first_byte int, end_byte int, n_words int, digest long")


def agreeing(a: bytes, b: bytes) -> bytes:
    """What two texts have in common from the start on, up to the last whole word."""
    n = len(os.path.commonprefix([a, b]))
    if (a[n : n + 1] + b[n : n + 1]).strip():
        while n and not a[n - 1 : n].isspace():
            n -= 1
    return a[:n].rstrip()


def surroundings(texts: DataFrame, places: DataFrame) -> DataFrame:
    """``near`` for each place ``text_id, at, after`` of a text: the bytes before it, or those after it and the one before.

    Texts are compressed for their way to the places.
    """
    def squeeze(batches):
        for batch in batches:
            data = [zlib.compress(t or b"", 1) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "data": pa.array(data, pa.binary())})

    def look(batches):
        for batch in batches:
            found = []
            for id, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "data", "places"))):
                data = zlib.decompress(data)
                for p in wanted:
                    at = p["at"]
                    found.append((id, at, p["after"], data[at - 1 : at + BEYOND] if p["after"] else data[max(at - BEYOND, 0) : at]))
            if found:
                kinds = {"text_id": pa.int64(), "at": pa.int32(), "after": pa.bool_(), "near": pa.binary()}
                yield pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), zip(*found))})

    wanted = places.distinct().groupBy("text_id").agg(F.collect_list(F.struct("at", "after")).alias("places"))
    found = texts.mapInArrow(squeeze, "id long, data binary").join(wanted, F.col("id") == F.col("text_id"))
    return found.select("id", "data", "places").mapInArrow(look, "text_id long, at int, after boolean, near binary")


def grown(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """The runs, from the first to the last whole word that both texts share around them."""
    place = lambda id, at, after: F.struct(F.col(id).alias("text_id"), F.col(at).alias("at"), F.lit(after).alias("after"))
    sides = F.array(place("id", "first_byte", False), place("from.id", "from.at", False), place("id", "end_byte", True), place("to.id", "to.at", True))
    ends = runs.select(F.col("id").alias("run_id"), F.col("first_byte").alias("run_byte"), F.posexplode(sides).alias("side", "place")).select("run_id", "run_byte", "side", "place.*")
    ends = ends.join(surroundings(texts, ends.select("text_id", "at", "after")), ["text_id", "at", "after"])
    ends = ends.groupBy("run_id", "run_byte").agg(*[F.max(F.when(F.col("side") == i, F.col("near"))).alias(f"near{i}") for i in range(4)])

    def compare(batches):
        for batch in batches:
            near = [batch.column(f"near{i}").to_pylist() for i in range(4)]
            before = [agreeing(a[::-1], b[::-1]) for a, b in zip(*near[:2])]
            after, lasts = [agreeing(a, b) for a, b in zip(*near[2:])], [a[:1] for a in near[2]]
            yield pa.record_batch({
                "run_id": batch.column("run_id"), "run_byte": batch.column("run_byte"),
                "before": pa.array([len(b) for b in before], pa.int32()), "after": pa.array([len(a) - 1 if a or last.isspace() else 0 for a, last in zip(after, lasts)], pa.int32()),
                # A word that goes on after the run has been counted in it.
                "more_words": pa.array([len(b.split()) + len(a.split()) - bool(a[:1].strip()) for b, a in zip(before, after)], pa.int32()),
            })

    more = ends.mapInArrow(compare, "run_id long, run_byte int, before int, after int, more_words int")
    return runs.join(more, (F.col("id") == F.col("run_id")) & (F.col("first_byte") == F.col("run_byte"))).select(
        "id", (F.col("first_byte") - F.col("before")).alias("first_byte"), (F.col("end_byte") + F.col("after")).alias("end_byte"),
        (F.col("n_words") + F.col("more_words")).alias("n_words"), "first_doc_id",
    )


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``doc_id, first_byte, end_byte, n_words, first_doc_id``: passages that a document with a smaller key has too.

    Offsets count UTF-8 bytes. A passage has ``LEAST_WORDS`` words and ends with the last whole word that both texts share
    (up to 48 bytes earlier if it repeats one short line);
    ``first_doc_id`` is where its longest chunk comes from. The document with the smallest key keeps a passage and has no row
    for it. Null and empty texts, and rows without a key, have no passages; rows that share a key don't repeat each other.
    An empty table gives an empty result. Texts of any length are read whole.
    """
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text")).where("id is not null")
    pieces = chunks(texts)
    known = pieces.groupBy("digest").agg(F.min(F.struct("id", F.col("first_byte").alias("at"))).alias("source"), F.max("id").alias("last")).where("source.id < last")
    found = pieces.join(known.select(F.col("digest").alias("known"), "source"), (F.col("digest") == F.col("known")) & (F.col("id") > F.col("source.id")))
    order = Window.partitionBy("id").orderBy("first_byte", "end_byte")
    found = found.withColumn("new", F.coalesce((F.col("first_byte") > F.lag("end_byte").over(order)).cast("int"), F.lit(1)))
    source_end = F.struct(F.col("source.id").alias("id"), (F.col("source.at") + F.col("end_byte") - F.col("first_byte")).alias("at"))
    runs = found.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "run").agg(
        F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"), F.sum("n_words").alias("n_words"),
        F.max_by("source.id", F.struct("n_words", "first_byte")).alias("first_doc_id"),
        F.min_by("source", "first_byte").alias("from"), F.max_by(source_end, "end_byte").alias("to"),
    )
    passages = grown(cut_lineage(runs), texts).where(F.col("n_words") >= LEAST_WORDS)
    return passages.select(F.col("id").alias("doc_id"), "first_byte", "end_byte", "n_words", "first_doc_id")


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the given passages cut from their texts."""
    spans = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.array_sort(F.collect_list(F.struct("first_byte", "end_byte"))).alias("spans"))
    df = packed(docs, k=docs[key], data=F.encode(docs[text].cast("string"), "UTF-8")).join(spans, F.col("k") == F.col("cut_id"), "left")
    kept = F.aggregate(
        "spans", F.struct(F.lit("").cast("binary").alias("data"), F.lit(0).alias("at")),
        lambda a, s: F.struct(F.concat(a["data"], F.substring(F.col("data"), a["at"] + 1, s["first_byte"] - a["at"])).alias("data"), s["end_byte"].alias("at")),
        lambda a: F.concat(a["data"], F.substring(F.col("data"), a["at"] + 1, F.octet_length("data"))),
    )
    return unpacked(df.withColumn(text, F.decode(F.coalesce(kept, F.col("data")), "UTF-8")), [text]).select(*docs.columns)
