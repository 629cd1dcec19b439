"""Token counts against the tokenizer library, on made-up texts with odd characters."""

import os
import random

import pytest
from tokenizers import Tokenizer

from radiomap.llm import token_counts
from radiomap.llm.transducer import TokenCounter

SIGNS = [
    "'", "'s", "'re", "'r", "'ll", "l", "v", " ", "  ", "\n", "\t", "\xa0", "　", "é", "ß", "中", "1", "²", "!", "--",
    "<|endoftext|>", "the", "ing", "\x1c", "😀", "́", "A", "don't", "=" * 9,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]


@pytest.fixture(scope="module")
def expected(path, texts):
    return [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_transducer_counts_as_the_library(path, texts, expected):
    with open(path, encoding="utf-8") as file:
        machine = TokenCounter(file.read())
    assert [machine.count(t) for t in texts] == expected
    for size in (1, 2, 5, 11):
        assert [machine.compose([machine.chunk_map(t[i : i + size]) for i in range(0, len(t), size)]) for t in texts] == expected


def test_words_between_spaces(path, texts, expected):
    """Lines of words count as the library counts them, and a word is worked out once, whatever signs follow it."""
    with open(path, encoding="utf-8") as file:
        machine = TokenCounter(file.read())
    lines = [" ".join(texts[i : i + 5]) for i in range(0, len(texts), 5)] + [" a  b", "a \n b", "a\n b ", "it's, 'tis' x1 \tb\nc. d"]
    assert [machine.count(t) for t in lines] == [len(e) for e in Tokenizer.from_file(path).encode_batch(lines, add_special_tokens=False)]
    walked, walk = [], machine.walk
    machine.walk = lambda text: walked.append(text) or walk(text)
    machine.count("see gateways gateways, gateways. gateways!")
    assert sum("gateways" in text for text in walked) == 1


def test_counts_of_a_table(spark, path, texts, expected, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (None, None, "x"), (-1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.token_counts(docs, path, limit=10).collect()
    assert len(got) == len(rows)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got}
    assert counts == {i: (len(t.encode()), n, n > 10) for i, (t, n) in enumerate(zip(texts, expected))} | {None: (0, 0, False), -1: (0, 0, False)}
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
