"""Near-copies of documents, found by SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.components import connected_components
from pricepoint.llm.storage import stored, without_surplus

SEED = 42
SEGMENTS = 4


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A-Z are lower-cased and words are parted by ASCII white space.  Each run
    of ``shingle_words`` words votes with the bits of its XXH64; a bit is set
    if more than half of the votes set it.  A shorter text votes as a whole,
    and one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    votes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])),
                        np.uint64)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(votes), 65536):
        part = votes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(votes), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)``, one row for each row of ``docs``."""

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                  ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, text_hash long, fingerprint long")


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all ``fingerprint`` values up to ``max_bits`` apart.

    Each distinct fingerprint is cut into segments, and the Hamming ball of
    radius one within each segment is enumerated, the other segments staying
    as they are.  Two fingerprints two bits apart meet in such a value half
    way, so the table of values holds every match.  All fingerprints that hold
    one value are at most two bits from each other, and there are 65 at most.
    Linking each to the smallest of them keeps every group connected without
    listing its pairs, however many near-copies a text has.  For one bit only
    values that are fingerprints themselves count.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").distinct().repartition(partitions)
    width = 64 // SEGMENTS
    ball = ", ".join(
        f"transform(sequence(0, {width - 1}), i -> fingerprint ^ shiftleft(1L, {s * width} + i))"
        for s in range(SEGMENTS))
    probes = distinct.select("fingerprint", F.expr(
        f"explode(concat(array(fingerprint), {ball}))" if max_bits else "fingerprint").alias("value"))
    if max_bits == 2:
        met = (probes.groupBy("value").agg(F.collect_set("fingerprint").alias("found"))
               .where("size(found) > 1").select(F.array_min("found").alias("b"), F.explode("found").alias("a")))
    else:
        met = probes.join(distinct.select(F.col("fingerprint").alias("b")), F.col("value") == F.col("b")).select(
            "b", F.col("fingerprint").alias("a"))
    return met.where(f"a <> b and bit_count(a ^ b) <= {max_bits}").select("a", "b").distinct()


def _with_first(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprint of each row, and ``first``: the row that stands for its group of near-copies.

    That is the one with the smallest ``doc_id``; rows without an id come last.
    """
    rows = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    first = rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    roots = connected_components(link_fingerprints(rows, max_bits))
    labelled = stored(first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-groups")
    lowest = labelled.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(labelled.drop("first").join(lowest, "root").select("fingerprint", "first"), "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each document with its group of near-copies.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach.  A null text counts as empty; texts
    without words share fingerprint zero and so one group.  Repeated rows each
    return a row.  A null ``doc_id`` never names a group that has another id.
    Other columns are ignored, and no rows give no rows.
    """
    return _with_first(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-copies, with all its columns.

    It is the one with the smallest ``doc_id``.  Rows are told apart by
    ``doc_id`` and text together, so null and reused ids cost no other text.
    """
    stays = F.expr("doc_id <=> first.doc_id and text_hash = first.text_hash")
    surplus = _with_first(docs, shingle_words, max_bits).groupBy("doc_id", F.col("text_hash").alias("text_key")).agg(
        F.first(stays).alias("repeated"), F.count("*").alias("n")).where("not repeated or n > 1")
    return without_surplus(docs, surplus, F.xxhash64("text"))
