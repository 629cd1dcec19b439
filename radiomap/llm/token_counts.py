"""How many tokens a tokenizer gives for each text.

The tokenizer is compiled into a transducer. Texts are cut into chunks, each chunk gives a map from entry state to exit state
and tokens, and the maps of a text compose in order. Only the maps are shuffled, never the texts.
"""

from __future__ import annotations

import gc
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.llm.rows import text_or_empty
from radiomap.llm.transducer import TokenCounter

#: Characters of a chunk.
CHUNK = 1 << 16


@lru_cache(1)
def compiled(definition: str) -> TokenCounter:
    """The transducer of a Python worker, which keeps what it has compiled from task to task."""
    return TokenCounter(definition)


@contextmanager
def no_collector():
    """Python looks for garbage by walking through all states again and again. They have none: dropped states are cleared."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``doc_id, n_bytes, n_tokens, over_limit``, one per document.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, read once by the caller. Whole texts count, without
    begin, end or other added tokens; the strings of special tokens count as one token where a text holds them. Null texts
    count as empty; repeated rows give repeated results, and an empty table an empty one.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def chunk_maps(batches):
        machine = compiled(sent.value)
        for batch in batches:
            with no_collector():
                maps = [machine.chunk_map(chunk) for chunk in batch.column("chunk").to_pylist()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            if maps:
                yield pa.record_batch([*batch.columns[:-1], *columns], ["row", "doc_id", "n_bytes", "place", "head", "inner", "tail"])

    def composed(batches):
        machine = compiled(sent.value)
        for batch in batches:
            counts = [machine.compose([(m["head"], m["inner"], m["tail"]) for m in maps]) for maps in batch.column("maps").to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    df = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[key].alias("doc_id"), text_or_empty(docs[text]).alias("t"),
    )
    id_type = df.schema["doc_id"].dataType.simpleString()
    last = F.floor(F.greatest(F.length("t") - 1, F.lit(0)) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("t"), i * CHUNK + 1, F.lit(CHUNK)))
    df = df.select("row", "doc_id", F.octet_length("t").cast("long").alias("n_bytes"), F.posexplode(chunks).alias("place", "chunk"))
    df = df.mapInArrow(chunk_maps, f"row long, doc_id {id_type}, n_bytes long, place int, head string, inner long, tail string")
    maps = F.array_sort(F.collect_list(F.struct("place", "head", "inner", "tail")))
    df = df.groupBy("row", "doc_id", "n_bytes").agg(maps.alias("maps")).drop("row")
    df = df.mapInArrow(composed, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return df.withColumn("over_limit", F.col("n_tokens") > limit)
