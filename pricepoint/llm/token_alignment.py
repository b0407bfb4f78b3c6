"""How the tokens of two tokenizers cover the same text, and which tokens usually go together."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from pricepoint.llm.storage import stored
from pricepoint.llm.tokenizer import PATTERN

# One space between two other characters.  Tokens of both kinds begin at such a space and never reach across it.
CUT = re.compile(r"(?<=\S) (?=\S)")
B_IDS = 1 << 16  # a pair of ids is one number: a * B_IDS + b
REMEMBERED = 500_000
CHUNK_LINKS = 4_000_000


def byte_tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def _byte_tokenizer(path: str) -> tuple[Encoding, list[int]]:
    """The tokenizer, and the number of bytes of each token.

    Ids of a byte-level vocabulary follow the order of its merges, so they
    serve as ranks; short segments are then encoded in a third of the time.
    """
    letters = _byte_letters()
    ranks = {bytes(map(letters.get, token)): i for token, i in Tokenizer.from_file(path).get_vocab(False).items()
             if letters.keys() >= set(token) and not token.startswith("<|")}
    sizes = [0] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


@cache
def _piece_tokenizer(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The tokenizer, and the bytes of each token."""
    tokenizer = SentencePieceProcessor(model_file=path)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    return tokenizer, [bytes([int(piece[1:-1], 16)]) if tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]


def ends(sizes: list[int]) -> dict[int, int]:
    """The index of each token by the offset at which it ends."""
    return {end: i for i, end in enumerate(accumulate(sizes))}


def align(a: list[int], b: list[int], a_ends: dict[int, int], b_ends: dict[int, int]) -> tuple[list, list[int]]:
    """Groups ``(a ids, b ids)`` between the offsets where both end, and all pairs of tokens that overlap."""
    groups, links = [], []
    a_at, b_at = list(a_ends), list(b_ends)
    i = j = 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        to_i, to_j = a_ends[end] + 1, b_ends[end] + 1
        groups.append((a[i:to_i], b[j:to_j]))
        links.append(a[i] * B_IDS + b[j])
        while i + 1 < to_i or j + 1 < to_j:  # the token that ends first makes way for the next one
            if a_at[i] < b_at[j]:
                i += 1
            else:
                j += 1
            links.append(a[i] * B_IDS + b[j])
        i, j = to_i, to_j
    return groups, links


class Segments(dict):
    """Aligned segments of text: ``(n_a, n_b, n_groups, groups as text, pairs)``, or None where bytes differ.

    Each distinct segment is aligned once; when there are too many, all are forgotten.
    """

    def __init__(self, a_path: str, b_path: str):
        super().__init__()
        self.a, self.a_sizes = _byte_tokenizer(a_path)
        self.b, self.b_bytes = _piece_tokenizer(b_path)

    def learn(self, segments: set[str]) -> None:
        new = [s for s in segments if s not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(segments)
        for s, b in zip(new, self.b.encode(new, num_threads=1)):
            a, pieces = self.a.encode_ordinary(" " + s), [self.b_bytes[i] for i in b]
            if b"".join(pieces) != b" " + s.encode():
                self[s] = None
                continue
            groups, links = align(a, b, ends([self.a_sizes[i] for i in a]), ends(list(map(len, pieces))))
            shown = ";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups])
            self[s] = len(a), len(b), len(groups), shown, array("I", links).tobytes()


@cache
def _segments(a_path: str, b_path: str) -> Segments:
    """Kept by the process from task to task."""
    return Segments(a_path, b_path)


NO_TOKENS = [(0, 0, 0, "", b"")]
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "groups string, pairs binary, times binary")
NAMES, TYPES = zip(*(field.split() for field in ALIGNED.split(", ")))
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def align_texts(docs: DataFrame, a_path: str, b_path: str, show_groups: bool = False) -> DataFrame:
    """The token groups of each text, and its distinct pairs of overlapping tokens with their numbers.

    Rows are dealt to chunks of bounded size, in which later steps look pairs up together.
    """

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _segments(a_path, b_path)
        chunk, size = uuid.uuid4().int >> 65, 0
        for batch in (whole.slice(at, 500) for whole in of for at in range(0, whole.num_rows, 500)):
            texts = [CUT.split(text) if text else [] for text in batch.column(1).to_pylist()]
            known.learn({segment for text in texts for segment in text})
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                parts = [known[segment] for segment in text]
                parts = NO_TOKENS if not parts or None in parts else parts
                n_a, n_b, n_groups, shown, links = zip(*parts)
                shown = ";".join(shown)
                pairs, times = np.unique(np.frombuffer(b"".join(links), "<u4"), return_counts=True)
                n_links = int(times.sum())
                if size and size + n_links > CHUNK_LINKS:
                    chunk, size = uuid.uuid4().int >> 65, 0
                size += n_links
                rows.append((chunk, doc_id, sum(n_a), sum(n_b), sum(n_groups), n_links,
                             hashlib.sha256(shown.encode()).hexdigest() if shown else "",
                             shown if show_groups else None, pairs.tobytes(), times.astype("<u4").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, ARROW[t]) for x, t in zip(zip(*rows), TYPES)], list(NAMES))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, ALIGNED)


def _pairs_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a chunk each pair occurs."""
    for batch in batches:
        chunks = batch.column(0).to_numpy()
        for chunk in np.unique(chunks):
            held = batch.column(1).filter(pa.array(chunks == chunk)).to_pylist()
            pairs, n_docs = np.unique(np.frombuffer(b"".join(held), "<u4"), return_counts=True)
            yield pa.record_batch([np.full(len(pairs), chunk), pairs.astype(np.int64), n_docs], ["chunk", "pair", "n"])


def _score(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Look the pairs of a chunk's documents up in what is known of them."""
    order = np.argsort(known["pair"].to_numpy())
    pairs = known["pair"].to_numpy()[order]
    n_docs, best = known["n_docs"].to_numpy()[order], known["best"].to_numpy(zero_copy_only=False)[order]
    n_best, count_sum = [], []
    for held, times in zip(docs["pairs"], docs["times"]):
        at = np.searchsorted(pairs, np.frombuffer(held.as_py(), "<u4"))
        times = np.frombuffer(times.as_py(), "<u4").astype(np.int64)
        n_best.append(int(times[best[at]].sum()) if len(at) else 0)
        count_sum.append(int((times * n_docs[at]).sum()) if len(at) else 0)
    return docs.drop_columns(["chunk", "pairs", "times"]).append_column(
        "n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def align_documents(docs: DataFrame, a_path: str | None = None, b_path: str | None = None,
                    show_groups: bool = False) -> DataFrame:
    """How two tokenizers cut each text, and how usual their pairs of overlapping tokens are.

    Tokenizer a is byte-level BPE and reads a space before the text; b works
    on pieces and adds that space itself.  Neither adds special tokens.  The
    byte offsets at which tokens of both end cut a text into groups.  Tokens
    whose bytes overlap are linked, and a pair of ids counts the documents
    that have it linked.

    Returns one row for each row of ``docs``: ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    to the partner that a's token has in most documents, ties included),
    ``count_sum`` (the counts of all links added up), ``groups_sha256``, and
    with ``show_groups`` also ``groups``, written ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that b doesn't give back byte by byte (with
    the mark that b has for spaces, U+2581), has no tokens: all numbers are 0 and the digest is empty.
    Repeated rows and null ids count like any others; no rows give no rows.
    """
    aligned = stored(align_texts(docs, a_path or byte_tokenizer_file(), b_path or piece_tokenizer_file(), show_groups),
                     "aligned-texts")
    wanted = stored(aligned.select("chunk", "pairs").mapInArrow(_pairs_by_chunk, "chunk long, pair long, n long")
                    .groupBy("chunk", "pair").agg(F.sum("n").alias("n")), "token-pairs")
    counts = wanted.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn("a", F.expr(f"pair div {B_IDS}"))
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    known = counts.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))
    answers = wanted.select("chunk", "pair").join(known, "pair")
    scored = ", ".join(f"{name} {kind}" for name, kind in zip(NAMES, TYPES) if name not in ("chunk", "pairs", "times"))
    found = aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score, f"{scored}, n_best long, count_sum long")
    return found if show_groups else found.drop("groups")
