"""Exact copies of documents, found through minimal perfect hash tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.storage import stored, without_surplus

SLOTS_PER_SHARD = 65536
NO_ID = -2**63  # a slot's mark for a text whose rows all lack a doc_id
INDEX_SCHEMA = "shard int, n_shards int, level_sizes array<int>, level_bits binary, digests binary, keep_ids binary, group_sizes binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: SHA-256 of each text with A-Z lower-cased; null counts as empty."""

    def batches(of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of:
            digests = [hashlib.sha256((text.as_py() or b"").lower()).digest() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        batches, "doc_id long, digest binary")


def _as_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    first, second = words[:, level % 4], words[:, (level + 1 + level // 4) % 4]
    mixed = (first ^ (second >> np.uint64(7 + level % 50))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(24)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash over distinct digests.

    A level marks each position that exactly one digest takes; the others go
    on to the next level.  The rank of its mark is a digest's slot.
    """
    levels: list[np.ndarray] = []
    while len(words):
        size = 2 * len(words) + 8
        at = _positions(words, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
        if len(levels) > 1000:
            raise ValueError("digests repeat")
    return levels


def slots_of(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest; for one outside the table -1 or any slot."""
    slots, left, taken = np.full(len(words), -1), np.arange(len(words)), 0
    for level, marks in enumerate(levels):
        at = _positions(words[left], level, len(marks))
        hit = marks[at]
        slots[left[hit]] = taken + np.cumsum(marks)[at[hit]] - 1
        taken += int(marks.sum())
        left = left[~hit]
    return slots


def _shard(n_shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def build_index(digests: DataFrame) -> DataFrame:
    """Perfect-hash tables over all distinct digests, one row for each shard.

    Slots hold the full digest, the largest ``doc_id`` that has it and how
    many rows do.  Copies are counted before digests are dealt to shards, so
    one very common text is one slot, and a shard has a bounded size.
    """
    groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "digest-groups")
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(partitions, -(-groups.count() // SLOTS_PER_SHARD))

    def build(table: pa.Table) -> pa.Table:
        digests = b"".join(table["digest"].to_pylist())
        words = _as_words(digests)
        levels = perfect_hash(words)
        order = np.argsort(slots_of(levels, words))
        keep = np.array([NO_ID if x is None else x for x in table["keep_id"].to_pylist()], "<i8")
        sizes = table["group_size"].to_numpy().astype("<i8")
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()), "n_shards": pa.array([n_shards], pa.int32()),
            "level_sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
            "level_bits": pa.array([b"".join(np.packbits(x).tobytes() for x in levels)], pa.binary()),
            "digests": pa.array([words[order].tobytes()], pa.binary()),
            "keep_ids": pa.array([keep[order].tobytes()], pa.binary()),
            "group_sizes": pa.array([sizes[order].tobytes()], pa.binary())})

    return stored(groups.withColumn("shard", _shard(n_shards)).groupBy("shard").applyInArrow(build, INDEX_SCHEMA),
                  "digest-index")


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Find each row's digest in ``index``: adds ``keep_id``, ``group_size`` and ``first``.

    ``keep_id`` and ``group_size`` are null for digests that the index lacks;
    every hit is confirmed on all 32 bytes.  ``first`` is true for one of the
    rows that repeat a ``doc_id`` and text.  A shard with many rows, as one
    with a very common text, is split over several groups that each get its
    table.
    """
    head = index.select("n_shards").first()
    if head is None:
        return digests.selectExpr("doc_id", "digest", "cast(null as long) keep_id", "cast(null as long) group_size",
                                  "true first")
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = digests.withColumn("shard", _shard(head[0]))
    loads = stored(rows.groupBy("shard").count(), "shard-loads")
    fair = max(1, (loads.agg(F.sum("count")).first()[0] or 0) // max(partitions, head[0]))
    loads = loads.select("shard", F.ceil(F.col("count") / (2 * fair)).cast("int").alias("slices"))
    rows = rows.join(loads, "shard").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    tables = index.join(loads, "shard").withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))

    def find(rows: pa.Table, table: pa.Table) -> pa.Table:
        ids, digests = rows["doc_id"], rows["digest"].to_pylist()
        words = _as_words(b"".join(digests))
        keep, size = np.full(len(words), NO_ID), np.zeros(len(words), np.int64)
        found = np.zeros(len(words), bool)
        if len(words) and table.num_rows:
            entry = table.slice(0, 1).to_pylist()[0]
            levels, at = [], 0
            for n in entry["level_sizes"]:
                part = np.frombuffer(entry["level_bits"], np.uint8, -(-n // 8), at)
                levels.append(np.unpackbits(part, count=n).astype(bool))
                at += len(part)
            held = _as_words(entry["digests"])
            slots = slots_of(levels, words)
            found = (slots >= 0) & (held[slots] == words).all(1)
            keep[found] = np.frombuffer(entry["keep_ids"], "<i8")[slots[found]]
            size[found] = np.frombuffer(entry["group_sizes"], "<i8")[slots[found]]
        seen: set = set()
        first = [key not in seen and not seen.add(key) for key in zip(ids.to_pylist(), digests)]
        return pa.table({"doc_id": ids, "digest": rows["digest"], "keep_id": pa.array(keep, mask=keep == NO_ID),
                         "group_size": pa.array(size, mask=~found), "first": pa.array(first, pa.bool_())})

    return rows.select("shard", "slice", "doc_id", "digest").groupBy("shard", "slice").cogroup(
        tables.drop("slices").groupBy("shard", "slice")).applyInArrow(
        find, "doc_id long, digest binary, keep_id long, group_size long, first boolean")


def exact_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row for each document with the copy that stays.

    Texts are equal if they are identical once A-Z are lower-cased; null
    counts as empty.  ``history`` is an index from :func:`build_index` over
    documents that were accepted earlier: their texts win over any new copy.
    Texts that the history lacks form groups of their own, in which the
    largest ``doc_id`` stays.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with this text, in
    the history for its members), ``kept`` and ``text_sha256``.  Of rows that
    repeat both ``doc_id`` and text one is kept.  Rows with a null ``doc_id`` stay only if no row of their group
    has an id, and then one of them does.  No rows give no rows.
    """
    rows = stored(text_digests(docs), "text-digests")
    shown = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")]
    known = None
    if history is not None:
        looked_up = stored(look_up(rows, history), "history-hits")
        known = looked_up.where("group_size is not null").withColumn("kept", F.lit(False)).select(*shown)
        rows = looked_up.where("group_size is null").select("doc_id", "digest")
    own = look_up(rows, build_index(rows)).withColumn("kept", F.expr("first and doc_id <=> keep_id")).select(*shown)
    return own if known is None else own.unionByName(known)


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay once exact copies are gone, with all their columns.

    Rows are told apart by ``doc_id`` and text together, so one without an id,
    or with an id that another text has too, goes only if its own text is a copy.
    """
    surplus = exact_copies(docs).where("not kept").select(
        "doc_id", F.col("text_sha256").alias("text_key"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeated"))
    small = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    return without_surplus(docs, surplus.distinct(), F.expr(f"sha2({small}, 256)"))
