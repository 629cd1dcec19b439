"""License notices in texts, exact phrases and notices with small errors.

A notice with at most ``k`` errors, cut into ``k + 1`` pieces, leaves one piece intact. Only texts that hold a piece are
searched, around that piece, by a pattern that allows ``k`` errors.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Phrases that are looked for as they are, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may hold errors, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "under the terms of the eclipse public license": "epl",
    "boost software license version 1 0": "bsl-1.0",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the origin of this software must not be misrepresented": "zlib",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under the creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
}
#: One error is allowed for so many signs.
SIGNS_PER_ERROR = 10

_WORD_SIGNS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


class Notice:
    def __init__(self, words: str, label: str):
        self.label, self.size, self.errors = label, len(words), len(words) // SIGNS_PER_ERROR
        cuts = [len(words) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(words[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?be)(?:%b){e<=%d}" % (regex.escape(words.encode(), literal_spaces=True), self.errors))

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of each place, from left to right, without overlaps."""
        windows = set()
        for piece, at in self.pieces:
            hit = text.find(piece)
            while hit >= 0:
                windows.add(max(0, hit - at - self.errors))
                hit = text.find(piece, hit + 1)
        found, done = [], 0
        for start in sorted(windows):
            start = max(start, done)
            m = self.pattern.search(text, start, start + self.size + 3 * self.errors)
            if m:
                found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                done = m.end()
        return found


def scan(text: str | None, notices: list[Notice]) -> dict:
    """Counts, labels and places of the notices in one text; places are words, from 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_SIGNS).split()
    line = b" %b " % b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    blanks_before = lambda at: int(np.searchsorted(blanks, at))
    places, labels, score, spans = [], set(), 0.0, []
    for phrase, label in PHRASES.items():
        wanted = b" %b " % phrase.encode()
        hit = line.find(wanted)
        while hit >= 0:
            places.append(blanks_before(hit))
            labels.add(label)
            spans.append((places[-1], places[-1] + phrase.count(" ") + 1, label))
            score = 1.0
            hit = line.find(wanted, hit + 1)
    base = ",".join(sorted(labels))
    for notice in notices:
        for start, end, errors in notice.find(line):
            labels.add(notice.label)
            score = max(score, 1 - errors / notice.size)
            first = max(blanks_before(start + 1) - 1, 0)
            spans.append((first, max(first + 1, blanks_before(end)), notice.label))
    return {
        "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": base, "labels": ",".join(sorted(labels)), "score": score,
        "spans": [{"first_word": a, "end_word": b, "label": c} for a, b, c in sorted(spans)],
    }


SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string())]))),
])


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", known: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per document with its phrases, notices and their places. Null texts count as empty; repeated rows give repeated results.

    ``known`` maps the words of each notice, in lower case with one blank between, to its label.

    ``n_base, first_word, last_word, base_labels`` are about the exact phrases; ``labels, score, spans`` hold the notices as
    well. ``score`` is 1 for an exact phrase, else the share of a notice's signs that are right, else 0.
    """
    def look(batches):
        notices = [Notice(words, label) for words, label in known.items()]
        for batch in batches:
            rows = [{"doc_id": i} | scan(t.as_py(), notices) for i, t in zip(batch.column("id").to_pylist(), batch.column("text"))]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return docs.select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text")).mapInArrow(
        look, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<first_word: long, end_word: long, label: string>>",
    )
