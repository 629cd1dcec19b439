"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut at two random places. Its parts are marked ``<P>`` (before), ``<M>`` (middle) and ``<S>`` (after), and the middle
comes last. Texts travel as pieces keyed by document and place in the output. One shuffle brings a document's pieces together in
order, and from there on they are streamed: no step holds more of a text than a piece, except the one that returns whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.llm.hashing import text_blocks
from radiomap.llm.rows import text_or_empty

#: The parts in the order of the text.
MARKS = (b"<P>", b"<M>", b"<S>")

#: Which part comes when. The suffix comes first in ``spm``, right after the prefix in ``psm``; ``plain`` texts stay as they are.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

#: Units of a piece. A unit is a run of the letters A to Z, or any other character.
PIECE = 1 << 14

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units and where the characters of a block's UTF-8 texts begin."""
    chars = (data & 0xC0) != 0x80
    inside = _LETTER[data]
    inside[1:] &= inside[:-1].copy()
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(chars & ~inside), np.flatnonzero(chars)


def cut_texts(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rearranged texts in pieces: ``row, <key>, n, form, prefix_chars, middle_chars, place, piece``.

    ``n`` counts a text's units. The key and the seed decide the cuts and the form, so reruns agree and rows that share a key are cut
    by the same draws. Empty and null texts, and texts that hold a mark themselves, stay plain, as do ``plain_percent`` of the others; of the
    rest ``spm_percent`` begin with the suffix. Every row gives a piece at least, and an empty table gives none.
    """
    whole = text_or_empty(docs[text])
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(whole, F.lit(mark.decode()))
    df = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].alias(key), marked.alias("marked"), *draws, whole.alias("text"))
    schema = f"row long, `{key}` {df.schema[key].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, place long, piece binary"

    def cut(batches):
        for batch in batches:
            marked = batch.column("marked").to_numpy(zero_copy_only=False)
            draws = np.array([batch.column(f"draw{i}").to_numpy() for i in range(4)])
            for first, data, offsets in text_blocks(batch.column("text")):
                unit, char = units(data, offsets)
                bounds = np.searchsorted(unit, offsets)
                n = np.diff(bounds)
                rows = slice(first, first + len(n))
                cuts = np.sort(draws[:2, rows] % (n + 1), axis=0) + bounds[:-1]
                plain = (n == 0) | marked[rows] | (draws[2, rows] % 100 >= 100 - plain_percent)
                form = np.where(plain, "plain", np.where(draws[3, rows] % 100 < spm_percent, "spm", "psm"))
                unit = np.append(unit, len(data))
                # The end of a text is the next one's start, also if texts without units lie between.
                chars = np.diff(np.searchsorted(char, unit[np.array([bounds[:-1], *cuts])]), axis=0)
                source, place, pieces = [], [], []
                for i, (a, b, c, d) in enumerate(zip(bounds[:-1].tolist(), *cuts.tolist(), bounds[1:].tolist())):
                    parts = [(b"", a, d)] if plain[i] else [(MARKS[k], *((a, b), (b, c), (c, d))[k]) for k in ORDERS[form[i]]]
                    here = len(source)
                    for mark, start, end in parts:
                        for at in range(start, max(end, start + 1), PIECE):
                            pieces.append(mark + data[unit[at] : unit[min(at + PIECE, end)]].tobytes())
                            mark = b""
                            place.append(len(source) - here)
                            source.append(i)
                source = np.array(source)
                of_doc = [pa.array(n), pa.array(form.tolist()), *(pa.array(c, mask=plain) for c in chars)]
                carried = [batch.column(name).slice(first, len(n)) for name in ("row", key)]
                columns = [c.take(pa.array(source)) for c in (*carried, *of_doc)]
                yield pa.record_batch([*columns, pa.array(place), pa.array(pieces, pa.binary())], ["row", key, "n", "form", "prefix_chars", "middle_chars", "place", "piece"])

    return df.mapInArrow(cut, schema)


def in_order(pieces: DataFrame) -> DataFrame:
    """Each document's pieces in one partition, one after the other."""
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each document, as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (group for _, group in groupby(rows, key=lambda row: row["row"]))


def batched(rows: Iterator[dict], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(some, schema)


def arrow_schema(df: DataFrame, *names: str, **added: pa.DataType) -> pa.Schema:
    """Arrow types for some of a DataFrame's columns and for new ones."""
    found = df.select(*names).limit(0).toArrow().schema
    return pa.schema([*found, *(pa.field(name, kind) for name, kind in added.items())])


def infilled_texts(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rearranged texts in whole: ``<key>, form, text``."""
    schema = arrow_schema(pieces, key, "form", text=pa.string())

    def joined(batches):
        def texts():
            for group in by_document(batches):
                rows = list(group)
                yield {key: rows[0][key], "form": rows[0]["form"], "text": b"".join(row["piece"] for row in rows).decode()}
        return batched(texts(), schema, 64)

    kind = pieces.schema[key].dataType.simpleString()
    return in_order(pieces).mapInArrow(joined, f"`{key}` {kind}, form string, text string")


def digests(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """SHA-256 of every rearranged text and of the text restored from it: ``<key>, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``.

    The marks in the output alone say which part a piece belongs to. The pieces are sorted a second time, where they are, into the
    order of the original text.
    """
    about = [key, "n", "form", "prefix_chars", "middle_chars"]
    kinds = {f.name: f.dataType.simpleString() for f in pieces.schema.fields}
    columns = ", ".join(f"`{name}` {kinds[name]}" for name in about)
    passed_on = arrow_schema(pieces, "row", *about, place=pa.int64(), piece=pa.binary(), output_sha256=pa.string())
    result = arrow_schema(pieces, *about, output_sha256=pa.string(), restored_sha256=pa.string())

    def assembled(batches):
        def rows():
            for group in by_document(batches):
                digest, part = hashlib.sha256(), 0
                for place, row in enumerate(group):
                    piece = row["piece"]
                    digest.update(piece)
                    if row["form"] != "plain" and piece[:3] in MARKS:
                        part, piece = MARKS.index(piece[:3]), piece[3:]
                    yield {"row": row["row"], "place": (part << 40) + place, "piece": piece}
                yield {"row": row["row"], **{name: row[name] for name in about}, "place": -1, "output_sha256": digest.hexdigest()}
        return batched(rows(), passed_on, 1024)

    def restored(batches):
        def rows():
            for group in by_document(batches):
                found, digest = next(group), hashlib.sha256()
                for row in group:
                    digest.update(row["piece"])
                yield {name: found[name] for name in (*about, "output_sha256")} | {"restored_sha256": digest.hexdigest()}
        return batched(rows(), result, 10_000)

    df = in_order(pieces).mapInArrow(assembled, f"row long, {columns}, place long, piece binary, output_sha256 string")
    return df.sortWithinPartitions("row", "place").mapInArrow(restored, f"{columns}, output_sha256 string, restored_sha256 string")
