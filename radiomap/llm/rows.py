"""Carrying the caller's columns through an operator without name clashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.session import cut_lineage

#: The column that holds a caller's whole row while an operator works.
ROW = "caller_row"

#: ASCII white space: what separates words.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def packed(docs: DataFrame, **needed: Column) -> DataFrame:
    """The caller's row as one struct, and beside it only the columns that the operator works on."""
    return docs.select(F.struct(*[docs[quoted(c)] for c in docs.columns]).alias(ROW), *[v.alias(k) for k, v in needed.items()])


def unpacked(df: DataFrame, added: Sequence[str]) -> DataFrame:
    """The caller's columns, then ``added``. An input column with the name of an added one is replaced."""
    taken = {a.lower() for a in added}
    names = [f.name for f in df.schema[ROW].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(ROW)[n].alias(n) for n in names], *added)


#: The column that holds what an operator neither reads nor changes.
ASIDE = "set_aside"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one, so that no column that an operator adds can take their place."""
    others = [docs[quoted(c)] for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias(ASIDE))


def put_back(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of a table whose others were :func:`set_aside`."""
    inside = {f.name for f in df.schema[ASIDE].dataType.fields}
    return df.select(*[F.col(ASIDE)[c].alias(c) if c in inside else c for c in columns])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space) as an array; no text gives no words.

    Splitting at a plain space is several times faster than at a pattern, so every blank becomes one first.
    """
    spaced = text_or_empty(text)
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def settled(name: str, value: Column) -> Column:
    """``value``, computed once for each row whatever later steps do with it.

    Spark may write a column's definition out where it is used: inside a later filter, or inside a lambda that refers to it,
    which would build an array anew for each element. It never does so across ``explode``.
    """
    return F.explode_outer(F.array(value)).alias(name)


#: Keys sent to every executor, at most (16 bytes each); more are joined by shuffle.
MOST_SENT_KEYS = 1_000_000


def without_keys(docs: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The documents whose key is not in the one column of ``gone``. Documents without a key are kept."""
    gone = cut_lineage(gone.toDF("gone_key").distinct())
    if gone.count() <= MOST_SENT_KEYS:
        gone = F.broadcast(gone)
    return docs.join(gone, docs[key] == F.col("gone_key"), "left_anti")
