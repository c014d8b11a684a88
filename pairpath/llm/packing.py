"""Packing of tokenised documents into training windows of equal length.

Documents are turned into token ids, each closed by an end token. What fills whole windows
is cut off first. The remainders are cut into pieces and spread over windows by the largest
differencing method of Karmarkar and Karp, for many ways: every piece starts as a partial
partition with all its tokens in one window; the two partitions whose fullest and emptiest
windows differ most are merged, the fullest windows of one with the emptiest of the other,
until one is left. Its windows are nearly equal. If the fullest exceeds the capacity, the
number of windows rises by one and the merging starts again.

Tasks pack what they read in batches of a fixed number of windows, so nothing is shuffled
and no task needs more than a batch in memory.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.byte_letters import BYTE_LETTERS
from pairpath.llm.tables import slices, utf8

CAPACITY = 2048

# Windows that are balanced together, the longest piece of a remainder, and the size up to which
# short pieces are balanced as one, so that a batch has at most 8,192 to balance.
BATCH_WINDOWS = 256
PIECE = 256
TOGETHER = 64

# Words whose ids a Python worker remembers.
CACHED_WORDS = 500_000

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_LOWER = bytes(32 if b in b"\n\t\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

# Special tokens' brackets, and combining marks (U+0300 to U+036F).
_CASED = re.compile(rb"<\||\xcc|\xcd[\x80-\xaf]")

# Letters a-z and U+00DF to U+00FF, and such a word followed by ASCII marks; apostrophes may
# belong to a contraction.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
_WORD_AND_MARKS = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]+)")


class Encoder(dict):
    """Token ids of whole texts from a tokenizer that lower-cases and drops white space.

    Such a tokenizer gives a text's ids word by word, so each word is encoded once and its
    ids are kept here, under its bytes. Plain lower-case letters go to the tokenizer's
    model at once, as its normalisation would leave them as they are. Some texts keep their
    case: those with special tokens' brackets, which are matched before lower-casing, and those
    with combining marks, which join their letter before it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        marked = _WORD_AND_MARKS.fullmatch(word)
        if marked:
            ids = self[marked[1]] + self[marked[2]]
        elif _LETTERS.fullmatch(word):
            ids = array("I", [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        else:
            found = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """The text's ids, without special tokens at its ends."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text if _CASED.search(text) else text.translate(_LOWER)).split(b" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; later tasks find its words remembered."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def balance(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """The window of each piece after multiway differencing, and the fullest one's size."""
    heap, merges = [], []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, i, loads))
    heapq.heapify(heap)
    # Loads are kept in falling order; a merge remembers how it was sorted.
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heap[0]
        loads = x + y[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        merges.append((a, b, order))
        heapq.heapreplace(heap, (int(loads[-1] - loads[0]), len(sizes) + len(merges) - 1, loads))
    places = {heap[0][1]: np.arange(windows)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        merged = places.pop(len(sizes) + i)
        places[a] = np.empty(windows, np.int64)
        places[a][order] = merged
        places[b] = places[a][::-1]
    return np.array([places[i][0] for i in range(len(sizes))]), int(heap[0][2][0])


def joined(sizes: list[int], least: int) -> np.ndarray:
    """Numbers that join neighbouring pieces until they have ``least`` tokens together."""
    out, group, held = [], 0, 0
    for size in sizes:
        out.append(group)
        held += size
        if held >= least:
            group, held = group + 1, 0
    return np.array(out)


def windows_for(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each piece, over as few windows as differencing can fit them into."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        placed, fullest = balance(sizes, windows)
        if fullest <= capacity:
            return placed
        windows += 1


def _pack(tokenizer: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        rest: list[tuple] = []
        waiting = 0

        def emit() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            rows.clear()
            return batch

        def settle() -> None:
            """Balance the waiting pieces; neighbours that meet in a window become one again."""
            nonlocal sequence, waiting
            sizes = [b - a for _, a, b, _ in rest]
            group = joined(sizes, min(TOGETHER, capacity // 8))
            placed = windows_for(np.bincount(group, sizes).astype(int).tolist(), capacity)[group]
            last, offset = None, 0
            for i in np.argsort(placed, kind="stable"):
                doc_id, a, b, ids = rest[i]
                if placed[i] != last:
                    sequence, offset, last = sequence + 1, 0, placed[i]
                elif rows[-1][0] == doc_id and before is ids and rows[-1][1] + rows[-1][2] == a:
                    start, offset = rows[-1][1], rows.pop()[6]
                    a = start
                rows.append((doc_id, a, b - a, ids[a:b].tobytes(), len(ids), sequence, offset))
                before, offset = ids, offset + b - a
            rest.clear()
            waiting = 0

        for batch in slices(batches, "bytes", 4 << 20):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("bytes").to_pylist()):
                ids = np.append(encode(text), np.uint32(end)).astype("<u4")
                full = len(ids) - len(ids) % capacity
                for a in range(0, full, capacity):
                    sequence += 1
                    rows.append((doc_id, a, capacity, ids[a:a + capacity].tobytes(), len(ids), sequence, 0))
                rest.extend((doc_id, a, min(a + PIECE, len(ids)), ids) for a in range(full, len(ids), PIECE))
                waiting += len(ids) - full
                if waiting >= BATCH_WINDOWS * capacity:
                    settle()
            yield emit()
        if rest:
            settle()
            yield emit()

    return run


def pack(docs: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in a window of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Returns one
    row per piece: ``doc_id``, ``start`` in the document's ids, ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. A null or empty text is its end token alone; repeated rows are packed
    each. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes"))
    return rows.mapInArrow(_pack(tokenizer, end, capacity), _PIECES)
