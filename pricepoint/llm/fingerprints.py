"""Fingerprints that are alike for texts that share much of their wording."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

BITS = 128


def simhash(text: str | None) -> str:
    """The fingerprint of a whole text as 32 hexadecimal digits.

    Terms are pairs of neighbouring words in lower case.  Each votes for the
    set bits of its hash and against the others, with its length as weight:
    long words tell more about a text than short, common ones.  A single word
    is one term, and a text without words has only zeros.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    if not words:
        return "0" * (BITS // 4)
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh3_128_digest
    spans = list(zip(starts, ends[1:] or ends))
    votes = np.zeros(BITS)
    for at in range(0, len(spans), 8192):
        part = spans[at:at + 8192]
        bits = np.unpackbits(np.frombuffer(b"".join(digest(joined[a:b]) for a, b in part), np.uint8)).reshape(-1, BITS)
        weights = np.array([b - a for a, b in part], np.float32)
        votes += 2.0 * (weights @ bits.astype(np.float32)) - weights.sum(dtype=np.float64)
    return np.packbits(votes > 0).tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint in place of each text.

    ``columns`` maps text columns to the names of their fingerprints.  Equal
    texts have equal fingerprints; null counts as empty.
    """
    kept = [c for c in docs.columns if c not in columns]
    schema = docs.select(*kept, *(F.lit("").alias(new) for new in columns.values())).schema

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of:
            prints = [pa.array([simhash(text.as_py()) for text in batch.column(old)], pa.string()) for old in columns]
            yield pa.record_batch([*(batch.column(c) for c in kept), *prints], [*kept, *columns.values()])

    return docs.mapInArrow(batches, schema)


def differing_bits(a: Column | str, b: Column | str) -> Column:
    """The Hamming distance of two fingerprints."""
    half = BITS // 8
    part = lambda x, at: F.conv(F.substring(x, at, half), 16, -10).cast("long")
    return F.bit_count(part(a, 1).bitwiseXOR(part(b, 1))) + F.bit_count(part(a, half + 1).bitwiseXOR(part(b, half + 1)))


def count_alike(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each ``fingerprint`` of ``queries``, how many rows of ``prints`` lie within ``radius`` bits.

    Each fingerprint is cut into one block more than the radius, so two that
    are close agree in at least one block.  There is a table for each block,
    sorted by it; a query looks up its own blocks and checks the full distance
    of what it finds.  A match counts in the first table that has it.  Equal
    fingerprints are counted before the lookup, so large groups of copies cost
    one entry.  Returns ``fingerprint`` and ``n_alike``, which counts the row
    itself.
    """
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 1)) for i in range(radius + 2)]
    blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("fingerprint").alias(name), "n", F.posexplode(F.array(*blocks)).alias("block", "key"))

    every = tables(prints.groupBy("fingerprint").agg(F.count("*").alias("n")), "found")
    asked = tables(queries.select("fingerprint", F.lit(0).alias("n")).distinct(), "fingerprint").drop("n")
    earlier = F.lit(False)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        same = F.substring("fingerprint", a + 1, b - a) == F.substring("found", a + 1, b - a)
        earlier = earlier | ((F.col("block") > i) & same)
    close = (differing_bits("fingerprint", "found") <= radius) & ~earlier
    return asked.join(every.withColumnRenamed("block", "_block").withColumnRenamed("key", "_key"),
                      F.expr("block = _block and key = _key") & close).groupBy("fingerprint").agg(
        F.sum("n").alias("n_alike"))
