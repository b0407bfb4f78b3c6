"""What each document filter removes in every order of filters, and what it adds to the others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.storage import stored

FILTERS = "ABCDE"
SPECIAL = b"#$%&*|"
COPY = 1 << FILTERS.index("E")  # the bit of the filter that needs other documents


def _without(text: bytes, characters: bytes) -> int:
    return len(text.translate(None, characters))


def failures(text: bytes, n_chars: int) -> int:
    """The filters that a UTF-8 text fails by itself, as bits: A is the lowest.

    A: under 200 words; B: under half of the words are distinct; C: over 2 %
    of the characters are in A-Z; D: it has a character of ``SPECIAL``.
    Words are parted by ASCII white space.
    """
    words = text.split()
    upper = len(text) - _without(text, ascii_uppercase.encode())
    found = (len(words) < 200, 2 * len(set(words)) < len(words), 50 * upper > n_chars, _without(text, SPECIAL) < len(text))
    return sum(fails << i for i, fails in enumerate(found))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.utf8_length(batch.column(2)).to_pylist()
        texts = [text.as_py().encode() for text in batch.column(2)]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(map(failures, texts, sizes), pa.int32()),
             pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())], ["doc_id", "part", "mask", "digest"])


def document_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` of each row: its source and the filters it fails, as bits.

    Filter E fails texts that a smaller ``doc_id`` has too.  All copies of a
    text but the first are found by their id, so a common text is no hot key.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")), F.coalesce("text", F.lit("")))
                  .mapInArrow(_failures, "doc_id long, part string, mask int, digest binary"), "filter-failures")
    named = rows.where("doc_id is not null")
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), COPY).otherwise(0)
    return named.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask")).unionByName(
        rows.where("doc_id is null").select("doc_id", "part", "mask"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """How much of each cell's content passes every subset of filters.

    ``cells`` has a row for each set of failed filters.  The walk goes through
    the subsets in Gray code, so one filter is switched on or off at a time.
    Each cell counts how many of its failed filters are on; when that number
    leaves zero the cell's content goes, and it comes back when it returns.
    """
    failing = np.zeros(len(cells), int)
    passed = cells.sum(0)
    states = np.zeros_like(cells)
    states[0] = passed
    on = 0
    for step in range(1, len(cells)):
        bit = step & -step
        on ^= bit
        has = (np.arange(len(cells)) & bit) > 0
        if on & bit:
            passed = passed - cells[has & (failing == 0)].sum(0)
            failing[has] += 1
        else:
            failing[has] -= 1
            passed = passed + cells[has & (failing == 0)].sum(0)
        states[on] = passed
    return states


def audit(cells: np.ndarray) -> Iterator[tuple]:
    """A row for each order of filters and each step, from the numbers of documents, good and toxic ones in each cell."""
    states = survivors(cells)
    every, n = len(cells) - 1, len(FILTERS)
    alone, shapley = {}, {}
    for i in range(n):
        bit = 1 << i
        alone[i] = int(states[every ^ bit, 0] - states[every, 0])
        shapley[i] = sum(factorial(on.bit_count()) * factorial(n - 1 - on.bit_count()) * int(states[on, 0] - states[on | bit, 0])
                         for on in range(every + 1) if not on & bit)
    for order in permutations(range(n)):
        on = 0
        for step, i in enumerate(order, start=1):
            left, gone = states[on | 1 << i], states[on] - states[on | 1 << i]
            fails = int(states[0, 0] - states[1 << i, 0])
            yield ("".join(FILTERS[x] for x in order), step, int(left[0]), int(gone[0]), fails - int(gone[0]), alone[i],
                   int(gone[1]), int(gone[2]), shapley[i])
            on |= 1 << i


AUDIT = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, found in zip(*(column.to_pylist() for column in batch.columns)):
            cells = np.zeros((1 << len(FILTERS), 3), np.int64)
            for cell in found:
                cells[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
            columns = [pa.array(x, pa.string() if name == "filter_order" else pa.int32() if name == "step" else pa.int64())
                       for name, x in zip(AUDIT, zip(*audit(cells)))]
            yield pa.record_batch([pa.array([part] * len(columns[0]), pa.string()), *columns], ["part", *AUDIT])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes in each order of the five, for each ``source`` of ``docs``.

    The filters are those of :func:`failures` and E, which removes a text that
    a smaller ``doc_id`` has too.  Documents are counted once by source and
    failed filters; the orders are worked out from these counts alone.

    Returns ``part`` (the source; null counts as empty), ``filter_order``,
    ``step`` (from 1), and numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (its filter fails them, but an earlier one
    had removed them), ``unique_fails`` (only its filter fails them),
    ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley`` (removed by its filter, added
    up over all orders).

    A null text counts as empty.  Rows without an id are neither copies nor
    labelled, and repeated rows aren't copies of each other.  Of several
    labels for one id the highest counts.  No rows give no rows.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    failed = document_failures(docs)
    marked = failed.where("doc_id is not null").join(known, "doc_id", "left").select("part", "mask", "good", "toxic").union(
        failed.where("doc_id is null").selectExpr("part", "mask", "null", "null"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    cells = marked.groupBy("part", "mask").agg(F.count("*").alias("n"), total("good"), total("toxic"))
    # At most 32 cells for each source.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_audit_parts, "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in AUDIT[2:]))
