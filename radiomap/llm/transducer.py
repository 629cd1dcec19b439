"""A byte-level BPE tokenizer as a deterministic transducer that counts tokens.

Each transition reads one character and carries the change in the number of tokens. A state knows what later characters can
still alter: the open piece (a run of letters, digits, blanks or other signs), and each place in it where a longer token may
begin, with the token that ends there. States and transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import math
import re
import string
import unicodedata
from functools import lru_cache, partial

#: States kept at a time; beyond that the compiled part is dropped and built anew.
MOST_STATES = 200_000

ONE_BYTE = [bytes([b]) for b in range(256)]

#: Endings that are pieces of their own when no sign or space precedes their apostrophe.
ENDINGS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}

#: White space followed by other characters. No piece goes on from other characters into white space, so each of these parts
#: begins a piece, whatever came before.
PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: All before the last part, found from the end.
BEFORE_LAST = re.compile(r".*[\S\x1c-\x1f](?=[^\S\x1c-\x1f])", re.DOTALL)

#: Signs that begin a piece when they follow a letter.
SIGNS = string.punctuation + string.digits

#: Characters of the strings whose counts are remembered, at most, and how many of these strings are kept.
SHORT, MOST_REMEMBERED = 32, 400_000


@lru_cache(1 << 16)
def kind_of(char: str) -> str:
    """``L`` for letters, ``N`` for numbers, ``Z`` for white space, ``P`` for everything else."""
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return "Z"
    kind = unicodedata.category(char)[0]
    return kind if kind in "LN" else "P"


class State(dict):
    """Maps a character to the next state and the change in tokens."""

    def __init__(self, machine: TokenCounter, key: tuple):
        self.machine, self.key = machine, key

    def __missing__(self, char: str) -> tuple[State, int]:
        key, change = self.machine.follow(*self.key, char)
        self[char] = self.machine.state(key), change
        return self[char]


class Remembered(dict):
    """Maps a word to its tokens, those of the ``lead`` before it included."""

    def __init__(self, machine: TokenCounter, lead: str = ""):
        self.machine, self.lead = machine, lead

    def __missing__(self, word: str) -> float:
        if self.lead and not word.isalpha():
            if not word or kind_of(word[-1]) == "Z":
                # White space meets the next space, so the words cannot be counted one by one.
                return math.inf
            first, *others = PART.findall(self.lead + word)
            if others:
                return self[first[1:]] + sum(map(self.machine.remembered.__getitem__, others))
        bare = word.rstrip(SIGNS)
        if len(bare) < len(word) and bare[-1:].isalpha():
            count = self[bare] + self.machine.remembered[word[len(bare):]]
        else:
            count = self.machine.walk(self.lead + word)
        if len(word) <= SHORT:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = count
        return count


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON ``definition`` does, without adding any."""

    #: The only place where a token may begin before a piece's first byte: text so far, token before it, tokens since.
    FRESH = ((b"", None, 0),)
    CLOSED = ("", FRESH, 0, "")

    def __init__(self, definition: str):
        described = json.loads(definition)
        model, splitter = described["model"], described["pre_tokenizer"] or {}
        added = described["added_tokens"]
        plain = not (described["normalizer"] or model.get("ignore_merges") or splitter.get("add_prefix_space"))
        plain &= not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not plain:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        # The file writes bytes that have no visible character as characters from 256 on.
        hidden = iter(range(256, 512))
        byte = {chr(b) if chr(b).isprintable() and b != 32 else chr(next(hidden)): b for b in range(256)}
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.ranks = {tuple(bytes(byte[c] for c in part) for part in pair): rank for rank, pair in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        if len(self.halves) < len(self.ranks):
            raise ValueError("each token must have one merge")
        self.right_edge, self.left_edge = (lru_cache(MOST_STATES)(partial(self.edge, side)) for side in (1, 0))
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for (a, b), rank in self.ranks.items() if self.apart(a, b, rank)}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.added = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")
        self.separate = lru_cache(MOST_STATES)(self.apart)
        self.remembered, self.spaced = Remembered(self), Remembered(self, " ")
        self.states: dict[tuple, State] = {}

    def state(self, key: tuple) -> State:
        if key not in self.states:
            if len(self.states) >= MOST_STATES:
                for old in self.states.values():
                    old.clear()
                self.states.clear()
            self.states[key] = State(self, key)
        return self.states[key]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        sections = self.added.split(text)
        return len(sections) - 1 + sum(map(self.count_section, sections))

    def count_section(self, text: str) -> int:
        """Tokens of a text without added ones. Each space begins a part, unless it lies in a longer run of white space."""
        first, *words = text.split(" ")
        if not words or not first or kind_of(first[-1]) != "Z":
            total = sum(map(self.spaced.__getitem__, words))
            if total < math.inf:
                return total + sum(map(self.remembered.__getitem__, PART.findall(first)))
        return sum(map(self.remembered.__getitem__, PART.findall(text)))

    def walk(self, text: str) -> int:
        """Tokens of a text without added ones, by following the transitions."""
        state, total = self.state(self.CLOSED), 0
        for char in text:
            state, change = state[char]
            total += change
        return total

    def follow(self, kind: str, cuts: tuple, lead: int, mark: str, char: str) -> tuple[tuple, int]:
        """The next state's key and the change in tokens.

        ``mark`` is the last blank of a run, or the beginning of an ending such as ``'re``; ``lead`` is the change in tokens if
        the run's last blank is taken off.
        """
        if mark + char in ENDINGS:
            return self.CLOSED, self.feed(self.FRESH, mark + char)[1] - len(mark)
        new, change, spaced = kind_of(char), 0, False
        if new != kind:
            cuts = self.FRESH
            if kind == "Z":
                # The last blank leaves its run: a space joins the next piece, any other blank stands alone.
                spaced = mark == " "
                alone, n = self.feed(cuts, mark)
                change, cuts = lead + n, alone if spaced else cuts
        cuts, n = self.feed(cuts, char)
        if new == "Z":
            return (new, cuts, -n, char), change + n
        opens = char == "'" and new != kind and not spaced
        goes_on = mark == "'" and char in "rvl"
        return (new, cuts, 0, "'" if opens else mark + char if goes_on else ""), change + n

    def feed(self, cuts: tuple, text: str) -> tuple[tuple, int]:
        """Adds ``text`` to the open piece; returns its new cuts and the change in tokens.

        Exactly one token can end the piece: one that starts at a cut and that merging leaves beside the token before it.
        """
        change, tokens, beginnings = 0, self.tokens, self.beginnings
        for byte in map(ONE_BYTE.__getitem__, text.encode()):
            token, open_cuts = None, []
            for part, before, since in cuts:
                part += byte
                if token is None and part in tokens and (before is None or self.separate(before, part)):
                    token, n = part, since + 1
                if part in beginnings:
                    open_cuts.append((part, before, since))
            cuts = (*[(part, before, since - n) for part, before, since in open_cuts], (b"", token, 0))
            change += n
        return cuts, change

    def edge(self, side: int, token: bytes, until: float) -> list[tuple[bytes, float]]:
        """The parts that lie at one side of a token while it is merged, each with the rank of the merge that ends it."""
        parts = [(token, until)]
        while token in self.halves:
            until, token = self.ranks[self.halves[token]], self.halves[token][side]
            parts.append((token, until))
        return parts

    def apart(self, left: bytes, right: bytes, until: float = math.inf) -> bool:
        """Whether no merge up to the rank ``until`` joins two neighbours across their border.

        Merges go by rank, and from left to right within one, so a part is joined to its right neighbour only if it has not been
        merged to the left by then.
        """
        for a, left_ends in self.right_edge(left, until):
            for b, right_ends in self.left_edge(right, until):
                rank = self.ranks.get((a, b), math.inf)
                if rank < left_ends and rank <= right_ends and rank < until:
                    return False
        return True

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does to any state it is entered with, as ``head, inner, tail``.

        From its first certain start of a piece on, a chunk ends in the same state whatever came before. Only ``head`` depends
        on the entry state; ``inner`` counts the tokens up to the last certain start, and ``tail`` leads to the exit state.
        Without such a start, all is ``head`` and ``inner`` is None.
        """
        last = BEFORE_LAST.match(chunk)
        if last is None:
            return chunk, None, ""
        first = PART.match(chunk).end()
        return chunk[:first], self.count(chunk[first : last.end()]), chunk[last.end() :]

    def compose(self, maps: list[tuple[str, int | None, str]]) -> int:
        """Tokens of the text whose chunks have these maps, in order."""
        total, pending = 0, []
        for head, inner, tail in maps:
            pending.append(head)
            if inner is not None:
                total += self.count("".join(pending)) + inner
                pending = [tail]
        return total + self.count("".join(pending))
