"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.tokenizer import PATTERN, rank_file, read_ranks

# Unicode white space.  No piece of the split pattern reaches from another character into the white space after it,
# nor from a letter into a comma or full stop.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(rf"[{SPACE}]*+(?:[^{SPACE},.]++(?<=[a-zà-öø-ÿ])(?=[,.])|[^{SPACE}]+)|[{SPACE}]+\Z")
PIECE = regex.compile(PATTERN)
SHORT = 40
REMEMBERED = 400_000


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: the neighbours that form the lowest rank merge until none form a token."""
    none = len(ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in the same order by a queue, for pieces where a full search each time takes too long."""
    ends, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))

    def pair(start: int) -> list[tuple[int, int, int]]:
        middle = ends[start]
        token = piece[start:ends[middle]] if middle < len(piece) else b""
        return [(ranks[token], start, start + len(token))] if token in ranks else []

    queue = [entry for start in range(len(piece) - 1) for entry in pair(start)]
    heapify(queue)
    gone = bytearray(len(piece))
    while queue:
        _, start, end = heappop(queue)
        middle = ends[start]
        if gone[start] or middle >= end or middle >= len(piece) or ends[middle] != end:
            continue
        gone[middle], ends[start] = 1, end
        if end < len(piece):
            before[end] = start
        for entry in pair(start) + (pair(before[start]) if start else []):
            heappush(queue, entry)
    return [ranks[piece[start:ends[start]]] for start in range(len(piece)) if not gone[start]]


class WordIds(dict):
    """Ids, as 32-bit integers in bytes, by word with the white space before it.

    A task merges each distinct word once, and forgets all words when there are too many.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = []
        for found in PIECE.findall(word):
            piece = found.encode("utf-8", "replace")
            if piece in self.ranks:
                ids.append(self.ranks[piece])
            else:
                ids += (merge_short if len(piece) <= SHORT else merge_long)(piece, self.ranks)
        self[word] = packed = array("i", ids).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, WORD.findall(text))), np.int32)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs``; null counts as empty, and no special tokens are added."""
    path = ranks_path or rank_file()

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(read_ranks(path))
        for batch in of:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [words.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, ids array<int>")


@cache
def _pieces(path: str) -> pa.Array:
    ranks = read_ranks(path)
    return pa.array(sorted(ranks, key=ranks.get), pa.binary())


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes of all its tokens one after the other.

    Null counts as no ids.  An id outside the rank file raises an error.
    """
    path = ranks_path or rank_file()

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(1)
                pieces = _pieces(path).take(ids.flatten())
                # The pieces lie one after the other, so a text ends where the last of its pieces does.
                ends = np.frombuffer(pieces.buffers()[1], np.int32)[np.cumsum([0, *(len(x or ()) for x in ids)])]
                texts = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends), pieces.buffers()[2]])
                yield pa.record_batch([*part.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(batches, "doc_id long, ids array<int>, decoded binary")
