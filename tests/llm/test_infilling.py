"""Texts rearranged for filling in the middle, against plain Python. All texts are made up."""

import hashlib
import random
import re

import pytest

from radiomap.llm import infilling


def by_hand(key, text, seed):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draws = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, plain, spm = (int(draws[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    start, middle, end = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    if spm % 100 < 20:
        return len(units), "spm", len(start), len(middle), f"<S>{end}<P>{start}<M>{middle}"
    return len(units), "psm", len(start), len(middle), f"<P>{start}<S>{end}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice(["ab", "Z", " ", "é", "日", "1", "\n", "😀", "<", "P>"]) for _ in range(rng.randint(0, 40)))) for i in range(300)]
    long = "".join(rng.choice("ab é1") for _ in range(5 * infilling.PIECE))
    return rows + [(400, None), (401, ""), (402, "a<M>b"), (403, long), (404, "x" * 100_000), (None, "no key"), (7, rows[7][1]), (7, "other text")]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_python(spark, rows, seed):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = infilling.cut_texts(docs, seed)
    wanted = [(key, text or "", by_hand(key, text, seed)) for key, text in rows]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(repr, map(tuple, infilling.digests(pieces).collect()))) == sorted(repr((k, *w[:4], sha(w[4]), sha(t))) for k, t, w in wanted)
    assert sorted(map(repr, map(tuple, infilling.infilled_texts(pieces).collect()))) == sorted(repr((k, w[1], w[4])) for k, _, w in wanted)


def test_all_plain_other_names_and_no_rows(spark):
    docs = spark.createDataFrame([("a", "one two", 5), ("b", "three", 6)], "name string, body string, place int")
    pieces = infilling.cut_texts(docs, plain_percent=100, key="name", text="body")
    assert sorted(map(tuple, infilling.infilled_texts(pieces, "name").collect())) == [("a", "plain", "one two"), ("b", "plain", "three")]
    assert not infilling.digests(infilling.cut_texts(docs.limit(0), key="name", text="body"), "name").count()
