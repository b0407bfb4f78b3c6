"""Lines and passages that several documents share, removed from all but the first."""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from pricepoint.llm.storage import broadcast_if_small, free_name, stored

# Line ends, sentence marks before white space, and full-width marks.  All start
# with one character class, which lets the search skip from one to the next.
UNIT_END = re.compile(r"[\s.!?。！？](?:(?<=\n)\s*|(?<=\s)\s*\n\s*|(?<=[.!?])[.!?]*\s+|(?<=[。！？])[。！？]*\s*)")
# Scripts that don't part words: a word is about two characters of Chinese or
# Japanese and four of Thai, Lao, Burmese or Khmer, which part phrases by blanks.
PHRASED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNPARTED = re.compile(f"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{{2}}|[{PHRASED}]{{4}}")
UNPARTED_END = re.compile(rf"{UNIT_END.pattern}|[｡．។။]+\s*|(?<=[{PHRASED}])\s+(?=[{PHRASED}])")
UNIT_WORDS = 4
PASSAGE_WORDS = 20
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _digest(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))


def units_and_lines(text: str) -> tuple[tuple[list[int], list[int], list[bytes]], tuple[list[int], list[int], list[bytes]]]:
    """Where each unit of a text ends, its number of words, and its digest; then the same for whole lines.

    Units are lines, cut further at the ends of sentences, as a copied passage
    rarely begins or ends with a line.  Together they cover the text.  For the
    digest, letters are lower-cased and white space is one blank.  In scripts
    that don't part words their number is estimated from the characters.
    """
    unparted = not text.isascii() and UNPARTED.search(text) is not None
    marks = list((UNPARTED_END if unparted else UNIT_END).finditer(text))
    ends = [m.end() for m in marks]
    last = [i for i, m in enumerate(marks) if "\n" in m.group()]  # the last unit of each line
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    if not last or last[-1] < len(ends) - 1:
        last.append(len(ends) - 1)
    words = [text[a:b].lower().split() for a, b in zip([0, *ends], ends)]
    sizes, digests = [len(w) for w in words], [_digest(w) for w in words]
    if unparted:
        sizes = [n + len(UNPARTED.findall(text[a:b])) for n, a, b in zip(sizes, [0, *ends], ends)]
    lines = [(a, b + 1) for a, b in zip([0, *(i + 1 for i in last)], last)]
    return (ends, sizes, digests), (
        [ends[i] for i in last], [sum(sizes[a:b]) for a, b in lines],
        [digests[a] if b == a + 1 else xxhash.xxh3_128_digest(b"".join(digests[a:b])) for a, b in lines])


def units(text: str) -> tuple[list[int], list[int], list[bytes]]:
    """The units of :func:`units_and_lines`."""
    return units_and_lines(text)[0]


def removed_spans(text: str, foreign: Set[bytes], foreign_lines: Set[bytes],
                  passage_words: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """Character spans of ``text`` that repeat an earlier document or an earlier part of the text.

    ``foreign`` holds the digests that an earlier document has, and
    ``foreign_lines`` those that are a whole line there.  A span is a repeated
    line, whatever stands around it, or a run of repeated units of at least
    ``passage_words`` words in all.  Units and lines under ``UNIT_WORDS`` words
    are too common to tell a copy; they go with the repeated units around them.
    """
    of_units, of_lines = units_and_lines(text)
    spans, seen = [], set()
    before = 0
    for end, n, digest in zip(*of_lines):
        if n >= UNIT_WORDS:
            if digest in foreign_lines or digest in seen:
                spans.append((before, end))
            seen.add(digest)
        before = end
    seen = set()
    start = stop = before = n_words = 0
    for end, n, digest in [*zip(*of_units), (len(text), UNIT_WORDS, b"")]:
        if n >= UNIT_WORDS:
            if digest in foreign or digest in seen:
                start, n_words = (start, n_words) if n_words else (before, 0)
                n_words, stop = n_words + n, end
            else:
                if n_words >= passage_words:
                    spans.append((start, stop))
                n_words = 0
            seen.add(digest)
        before = end
    joined: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            start, stop = joined[-1][0], max(stop, joined.pop()[1])
        joined.append((start, stop))
    return joined


def _unit_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, high, low, line)`` for each distinct unit and line of each document; ``line`` marks whole lines."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                parts = units_and_lines(text.as_py() or "")
                found.append({d: whole for whole, (_, sizes, digests) in zip((False, True), parts)
                              for n, d in zip(sizes, digests) if n >= UNIT_WORDS})
            halves = np.frombuffer(b"".join(d for of in found for d in of), "<i8").reshape(-1, 2)
            whole = pa.array([line for of in found for line in of.values()], pa.bool_())
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            for at in range(0, len(ids), 100_000):
                part = slice(at, at + 100_000)
                yield pa.record_batch([ids[part], np.ascontiguousarray(halves[part, 0]),
                                       np.ascontiguousarray(halves[part, 1]), whole[part]], ["doc_id", "high", "low", "line"])

    return docs.select("doc_id", "text").mapInArrow(split, "doc_id long, high long, low long, line boolean")


def cut_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated lines and passages cut out of ``text``, and what was cut.

    A line or passage stays in the document with the smallest ``doc_id``, at its first
    place there.  All columns stay; ``removed`` is added: an array of
    (``start``, ``end``) character offsets in the original text.

    Null texts stay null and empty ones empty, with nothing removed.  Rows
    that share a ``doc_id`` count as one document and don't lose passages to
    each other; those without one count as a last document.  A column ``removed`` that
    ``docs`` already has is replaced.
    """
    docs = docs.drop("removed")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    row, others = free_name(docs, "_rank"), free_name(docs, "_foreign")
    digests = stored(_unit_digests(docs.select(rank.alias("doc_id"), "text")), "unit-digests")
    shared = stored(digests.groupBy("high", "low").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                                         F.min(F.when(F.col("line"), F.col("doc_id"))).alias("line_owner"))
                    .where("owner < last").drop("last"), "shared-units")
    copied = digests.drop("line").join(broadcast_if_small(shared), ["high", "low"]).where("doc_id > owner").groupBy(
        F.col("doc_id").alias(row)).agg(F.collect_set(F.struct("high", "low", F.expr("coalesce(doc_id > line_owner, false)").alias("line"))).alias(others))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, foreign in zip(batch.column("text").to_pylist(), batch.column(others)):
                of = {pack("<qq", d["high"], d["low"]): d["line"] for d in foreign.as_py() or ()}
                spans = removed_spans(text or "", of.keys(), {d for d, line in of.items() if line}, passage_words)
                kept = zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text or "")])
                texts.append(None if text is None else "".join(text[a:b] for a, b in kept))
                removed.append([{"start": a, "end": b} for a, b in spans])
            out = batch.drop_columns([others])
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield out.append_column("removed", pa.array(removed, SPANS))

    joined = docs.join(copied, rank == F.col(row), "left").drop(row)
    spans = StructType().add("start", "integer").add("end", "integer")
    return joined.mapInArrow(cut, StructType([*docs.schema.fields, StructField("removed", ArrayType(spans))]))
