"""Secrets in texts, found through a trigram index.

From the literal parts of each rule's pattern follows which trigrams every match must hold: one set of trigrams for each
way the pattern can branch. The index lists the texts of every such trigram; a text in all lists of a set is a candidate,
and only candidates are searched with the pattern. A rule without such trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiomap.llm.rows import packed, settled, text_or_empty, unpacked


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    #: The group that holds the secret, and the signs that it has at least.
    group: int = 0
    least: int = 1
    base: bool = False


RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, True),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32, True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

#: Stands for a part of a pattern that is not literal.
_GAP = "\0"


def literal_ways(pattern: str) -> list[str]:
    """Each way through a pattern's alternatives, as its literal text in lower case with gaps between."""
    def ways(items) -> list[str]:
        out = [""]
        for name, value in items:
            name = str(name)
            if name == "LITERAL":
                parts = [chr(value).lower()]
            elif name == "SUBPATTERN":
                parts = ways(value[-1])
            elif name == "BRANCH":
                parts = [w for branch in value[1] for w in ways(branch)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                parts = ["", *ways(value[2])]
            else:
                parts = [_GAP]
            out = [a + b for a in out for b in parts]
        return list(dict.fromkeys(out))

    return ways(re._parser.parse(pattern))


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """One set of trigrams for each way; a match holds all of one set. None if some way has no trigram."""
    sets = []
    for way in literal_ways(pattern):
        parts = way.split(_GAP)
        sets.append(frozenset(p[i : i + 3] for p in parts for i in range(len(p) - 2)))
    return list(dict.fromkeys(sets)) if all(sets) else None


def candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows of ``row, kinds``: the rules whose trigrams a text holds. ``texts`` has ``row`` and ``t``."""
    needs = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(required_trigrams(r.pattern) or []) for t in sorted(s)]
    grams = sorted({t for _, _, t, _ in needs})
    lower = texts.select("row", F.lower("t").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))
    postings = lower.select("row", F.explode(held).alias("gram")).distinct()
    wanted = texts.sparkSession.createDataFrame(needs, "kind string, way int, need string, size int")
    hits = postings.join(wanted, F.col("gram") == F.col("need")).groupBy("row", "kind", "way", "size").count().where("count = size")
    return hits.groupBy("row").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """``start, end`` of every match of a rule in ``text``, in code points. Matches with too short a secret are dropped."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda g: F.length(g)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("secret"),
    )
    none = F.array().cast("array<struct<start: int, end: int>>")
    placed = F.aggregate(
        F.filter(found, lambda m: m["size"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["secret"] >= rule.least, F.array_append(a["spans"], F.struct((a["at"] + m["gap"]).alias("start"), (a["at"] + m["gap"] + m["size"]).alias("end")))).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(rule.pattern), placed).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``secrets``: ``start, place, kind, end`` of every secret, in order; ``place`` is the rule's place in ``rules``.

    Offsets count code points, ends are exclusive. Null texts count as empty. Repeated rows have equal results.
    """
    texts = docs.select(text_or_empty(docs[text]).alias("t"), F.xxhash64(docs[key], text_or_empty(docs[text])).alias("row"))
    found = candidates(texts, rules).withColumnRenamed("row", "found_row")
    df = packed(docs, t=text_or_empty(docs[text]), row=F.xxhash64(docs[key], text_or_empty(docs[text])))
    df = df.join(found, F.col("row") == F.col("found_row"), "left")
    parts = []
    for place, rule in enumerate(rules):
        own = spans(F.col("t"), rule)
        if required_trigrams(rule.pattern):
            own = F.when(F.array_contains("kinds", rule.kind), own)
        parts.append(_named(own, place, rule.kind))
    return unpacked(df.select("*", settled("secrets", F.array_sort(F.concat(*parts)))), ["secrets"])


def _named(found: Column, place: int, kind: str) -> Column:
    none = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    return F.coalesce(F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"))), none)


def listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
