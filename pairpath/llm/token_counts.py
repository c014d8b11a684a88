"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair encoding has a property that allows this: a sequence of tokens is a word's
encoding exactly if each two neighbours are the encoding of their joint bytes. So the last
token of a prefix is the one vocabulary entry that ends there and may follow the last token
of the prefix before it, and the prefix has one token more than that one. Filling this in
from left to right counts all prefixes in one pass; cutting a text or fitting it into a
budget then needs no further encoding.

A text's table has a signed byte for each UTF-8 byte: by how much the count changes there.
Words and their tables recur, so a worker keeps them and joins a text's table from those of
its words.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.byte_letters import BYTE_LETTERS
from pairpath.llm.tables import slices, utf8

# Words whose tables a Python worker keeps.
CACHED_WORDS = 1_200_000

# How byte-level vocabularies cut a text into words before they merge bytes.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_SPACES = regex.compile(rf"[{_SPACE}]+")
_SINGLE_SPACE = regex.compile(rf"(?<=[^{_SPACE}])(?= [^{_SPACE}])")


class _OddSpace(Exception):
    """White space next to a space: the text doesn't fall apart at single spaces."""


class _Tables(dict):
    """Tables by word, for words that follow ``before`` (nothing or a space)."""

    def __init__(self, counter: PrefixCounter, before: str):
        super().__init__()
        self.counter, self.before = counter, before

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpace
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = self.counter.exact(self.before + word)
        return self[word]


class PrefixCounter:
    """Prefix tables for the byte-level BPE tokenizer in the file ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        vocabulary = data["model"]["vocab"]
        self.special = [t["content"] for t in data["added_tokens"]]
        self.specials = regex.compile(f"({'|'.join(map(regex.escape, sorted(self.special, key=len, reverse=True)))})")
        self.ids = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
        self.longest = max(map(len, self.ids))
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank
            self.parts.setdefault(vocabulary[left + right], (vocabulary[left], vocabulary[right], rank))
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.short: dict[str, list[int]] = {}
        self.previous: tuple[bytes, list[int], list[int]] = b"", [-1], [0]
        self.first, self.later = _Tables(self, ""), _Tables(self, " ")

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of ``token`` while it is built, each with the rank that ends it."""
        key = token, side
        if key not in self.edges:
            out = [(token, float("inf"))]
            while token in self.parts:
                rank, token = self.parts[token][2], self.parts[token][side]
                out.append((token, rank))
            self.edges[key] = out
        return self.edges[key]

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether the encoding of both tokens' joint bytes is just ``a, b``.

        It is not if a merge joins what stands at their border before either side has been
        merged into something else; of equal merges the left one comes first.
        """
        key = a, b
        if key not in self.neighbours:
            self.neighbours[key] = not any(
                (rank := self.merges.get((x, y))) is not None and rank < x_ends and rank <= y_ends
                for x, x_ends in self._edge(a, 1)
                for y, y_ends in self._edge(b, 0)
            )
        return self.neighbours[key]

    def _counts(self, word: str) -> list[int]:
        """Token counts of all prefixes of one word in bytes, from the empty one on.

        What the word shares with the start of the one before is taken over, so words are
        best asked for in sorted order.
        """
        if word in self.short:
            return self.short[word]
        data, ids, known = word.encode(), self.ids, self.neighbours
        old, last, counts = self.previous
        same = next((i for i, (x, y) in enumerate(zip(data, old)) if x != y), min(len(data), len(old)))
        last, counts = last[:same + 1], counts[:same + 1]
        for end in range(same + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = ids.get(data[start:end])
                if token is None:
                    continue
                if start == 0 or known.get((last[start], token)) or self._may_follow(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        if len(word) <= 2:
            self.short[word] = counts
            return counts
        self.previous = data, last, counts
        if word in ("'re", "'ve", "'ll"):
            return [0, 1, 2, counts[3]]  # without its last letter this is a mark and a word
        return counts

    def exact(self, text: str) -> bytes:
        """The table of any text, word by word."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            counts = self._counts(text)
            return array("b", map(int.__sub__, counts[1:], counts)).tobytes()
        *pairs, rest = self.specials.split(text) if self.special else [text]
        tables = []
        for before, special in zip(pairs[::2], pairs[1::2]):
            cut = array("b", self._plain(before + special[:-1]))
            cut.append(sum(array("b", self._plain(before))) + 1 - sum(cut))
            tables.append(cut.tobytes())
        return b"".join([*tables, self._plain(rest)])

    def _plain(self, text: str) -> bytes:
        """The table of a text without special tokens' strings."""
        counts, base, at = [0], 0, 0
        while at < len(text):
            spaces = _SPACES.match(text, at)
            if spaces and spaces[0] != " ":
                # A text that is cut here ends in white space, which is then one word. With
                # more behind it, its last character stands alone or begins the next word.
                run, at = spaces[0], spaces.end()
                counts += [base + c for c in self._counts(run)[1:]]
                if at == len(text):
                    break
                base += self._counts(run[:-1])[-1]
                if run[-1] != " ":
                    base += self._counts(run[-1])[-1]
                    continue
                word, skip = _WORDS.match(text, at - 1)[0], 2
                at -= 1
            else:
                word, skip = _WORDS.match(text, at)[0], 1
            own = self._counts(word)
            counts += [base + c for c in own[skip:]]
            base += own[-1]
            at += len(word)
        return array("b", map(int.__sub__, counts[1:], counts)).tobytes()

    def learn(self, texts: list[str]) -> None:
        """Make the tables of the texts' new words, in sorted order."""
        new = {w for text in texts for w in text.split(" ") if w not in self.later}
        for word in sorted(w for w in new if w and not w[0].isspace() and not w[-1].isspace()):
            self.later[word]

    def table(self, text: str) -> bytes:
        """By how much the token count changes at each byte of ``text``."""
        first, *later = text.split(" ")
        if not text:
            return b""
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except _OddSpace:
            return b"".join(map(self.exact, _SINGLE_SPACE.split(text)))


def tokens_in(table: bytes, size: int | None = None) -> int:
    """Tokens of the text's first ``size`` bytes, or of all, from its table."""
    return int(np.frombuffer(table, np.int8)[:size].sum(dtype=np.int64))


def bytes_within(table: bytes, budget: int) -> int:
    """Length of the longest prefix with at most ``budget`` tokens."""
    counts = accumulate(np.frombuffer(table, np.int8).tolist(), initial=0)
    return max(i for i, count in enumerate(counts) if count <= budget)


_counters: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """The worker's counter for a tokenizer file; later tasks find its words counted."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def prefix_counts(docs: DataFrame, tokenizer: str, tables: bool = True) -> DataFrame:
    """Token counts of ``docs(doc_id, text)`` for the byte-level BPE file ``tokenizer``.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and, with ``tables``, ``prefixes``: the
    table that ``tokens_in`` and ``bytes_within`` read. No begin or end tokens are counted;
    a special token's string inside a text is one token. Null counts as the empty text,
    which has none. The file must be readable by every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counter(tokenizer)
        for batch in slices(batches, "bytes", 4 << 20):
            texts = [t.decode("utf-8") for t in batch.column("bytes").to_pylist()]
            words.learn(texts)
            found = [words.table(t) for t in texts]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t) for t in found], pa.int64()),
                "n_tokens": pa.array([tokens_in(t) for t in found], pa.int64()),
            } | ({"prefixes": pa.array(found, pa.binary())} if tables else {})
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_bytes long, n_tokens long" + ", prefixes binary" * tables
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes")).mapInArrow(run, schema)
