"""Language prediction: exact code lengths against plain Python, accuracy on unseen texts, and odd rows. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from radiomap.llm import languages
from radiomap.llm.hashing import BLOCK

WORDS = {"aa": "ba lo mira tesu kolo pan".split(), "bb": "strx grom välk zent und kerz".split(), "cc": "ñu élo pra mira osto quez".split()}


def prose(rng, name, n):
    return " ".join(rng.choice(WORDS[name]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, name, rng.randint(1, 60)), name) for i in range(60) for name in WORDS]
    return spark.createDataFrame(rows + [(1, None, "aa"), (2, "lost", None), (3, "", "dd")], "doc_id long, text string, lang string").cache()


@pytest.fixture(scope="module")
def model(labelled):
    return languages.fitted(labelled)


def bits_by_hand(texts, text):
    """Code length of a text under the texts of one language, byte by byte."""
    follow = {}
    for t in texts:
        data = b"\0" * 4 + t.lower().encode()
        for i in range(4, len(data)):
            for k in range(5):
                follow.setdefault(data[i - k : i], Counter())[data[i]] += 1

    def probability(context, byte):
        lower = lambda b: probability(context[1:], b) if context else 1 / 256
        seen = follow.get(context)
        if not seen:
            return lower(byte)
        n = sum(seen.values())
        if byte in seen:
            return (2 * seen[byte] - 1) / (2 * n)
        return len(seen) / (2 * n) * lower(byte) / (1 - sum(lower(b) for b in seen))

    data = b"\0" * 4 + text.lower().encode()
    assert math.isclose(sum(probability(data[-4:], b) for b in range(256)), 1)
    return -sum(math.log2(probability(data[i - 4 : i], data[i])) for i in range(4, len(data)))


def code_lengths(model, texts):
    data = [b"\0" * 4 + t.lower().encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    return model.of_texts(np.frombuffer(b"".join(data), np.uint8), offsets)


def test_code_lengths_are_exact(labelled, model):
    texts = ["mira välk", "", "x", "ÉLO ñu 12", "\0\0", "日本"]
    got = code_lengths(model, texts)
    assert model.languages == ["aa", "bb", "cc"]
    for column, name in enumerate(model.languages):
        known = [r.text for r in labelled.where(f"lang = '{name}' and text is not null").collect()]
        assert got[:, column] == pytest.approx([bits_by_hand(known, t) for t in texts], rel=1e-5)


def test_long_texts_are_scored_whole(model):
    part = "mira välk élo " * 7
    long = part * (2 * BLOCK // len(part.encode()))
    parts = code_lengths(model, [part * 10, part * 11, long])
    expected = parts[0] + (parts[1] - parts[0]) * (len(long) // len(part) - 10)
    assert parts[2] == pytest.approx(expected, rel=1e-4)


def test_unseen_texts(spark, model):
    rng = random.Random(9)
    rows = [(i, prose(rng, name, 6), name) for i in range(50) for name in WORDS]
    docs = spark.createDataFrame(rows, "key long, text string, want string")
    got = {(r.key, r.lang_pred) for r in languages.predicted_languages(docs, model, key="key").collect()}
    assert len({(k, name) for k, _, name in rows} & got) > 0.97 * len(rows)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 +"), (None, "välk grom"), (4, "mira"), (4, "mira")], "doc_id long, text string")
    got = sorted(languages.predicted_languages(docs, model).collect(), key=lambda r: (r.doc_id or 0))
    assert [r.lang_pred for r in got] == ["bb", "und", "und", "und", got[4].lang_pred, got[4].lang_pred]
    assert all(0 <= r.score <= 1 for r in got) and got[1].score == 0
    assert not languages.predicted_languages(docs.limit(0), model).count()
    untaught = languages.fitted(docs.selectExpr("text", "cast(null as string) lang"))
    assert untaught is None
    assert {r.lang_pred for r in languages.predicted_languages(docs, untaught).collect()} == {"und"}


def test_sample_is_bounded(labelled):
    sizes = languages.sample_of(labelled, "lang", "text", 500).selectExpr("lang", "octet_length(text) n").groupBy("lang").sum("n").collect()
    assert {r.lang for r in sizes} == {"aa", "bb", "cc"}
    assert all(500 <= r["sum(n)"] < 1000 for r in sizes)
