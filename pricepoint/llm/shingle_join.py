"""Documents that share most of their word n-grams, joined by their exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.components import connected_components
from pricepoint.llm.storage import broadcast_if_small, stored

ORDERS = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 2_000_000  # shingles counted at once, or one longer text
SHARD_BYTES = 1 << 24  # of text for each shard, about 3 million shingles


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words in a UTF-8 text.

    A-Z are lower-cased and words are parted by ASCII white space.  A text
    with fewer words has one shingle of all its words, one without words none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    found = np.full(n, width, np.uint64)
    for i in range(width):
        found = (found ^ (found >> np.uint64(29))) * MIX + hashes[i:i + n]
    return np.unique(found ^ (found >> np.uint64(32)))


# A pack holds either a block's documents (shard < 0) or their shingles of one shard.
PACK = "block long, shard int, docs binary, single binary, repeated binary"
PACK_NAMES = [field.split()[0] for field in PACK.split(", ")]
ROW = np.dtype([("doc_id", "<i8"), ("no_id", "u1"), ("text_hash", "<i8"), ("n", "<u4"), ("set", "V16")])


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Rows of documents with their shingles, about ``CHUNK`` at a time."""
    rows, sets, size = [], [], 0
    for batch in batches:
        for doc_id, text_hash, text in zip(*(batch.column(i) for i in range(3))):
            found = shingles(text.as_py(), width)
            doc_id = doc_id.as_py()
            rows.append((doc_id or 0, doc_id is None, text_hash.as_py(), len(found), xxhash.xxh3_128_digest(found.tobytes())))
            sets.append(found)
            size += len(found)
            if size >= CHUNK:
                yield np.array(rows, ROW), sets
                rows, sets, size = [], [], 0
    if rows:
        yield np.array(rows, ROW), sets


def _count_shared(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n`` (shingles), ``set_hash`` and ``shared``: how many of them another row has too.

    Shingles meet in shards of bounded size, as 32-bit numbers.  A block of
    documents sends each one once, however many of its documents have it, so
    common ones don't pile up.  Two different shingles of a shard may meet in
    one number; then ``shared`` is too high, by one in a thousand at most.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(partitions, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, (rows, sets) in enumerate(_blocks(batches, width), start=first):
            every = np.concatenate(sets)
            owner = np.repeat(np.arange(len(rows), dtype=np.uint32), rows["n"])
            order = np.argsort(every)
            every, owner = every[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else order
            times = np.diff(np.append(starts, len(every)))
            here = np.bincount(owner[np.repeat(times > 1, times)], minlength=len(rows)).astype("<u4")
            value, owner = every[starts], owner[starts]
            shard, value = (value % np.uint64(n_shards)).astype(int), (value >> np.uint64(32)).astype("<u4")
            order = np.lexsort((owner, times > 1, shard))
            shard, value, owner, times = shard[order], value[order], owner[order], times[order]
            columns = [[block], [-1 - block % partitions], [rows.tobytes()], [here.tobytes()], [b""]]
            ends = np.flatnonzero(np.diff(shard, append=-1)) + 1
            for a, b in zip([0, *ends[:-1]], ends):
                middle = b - int((times[a:b] > 1).sum())
                counts = np.bincount(owner[a:middle], minlength=len(rows)).astype("<u4")
                for column, x in zip(columns, (block, int(shard[a]), counts.tobytes(), value[a:middle].tobytes(),
                                               value[middle:b].tobytes())):
                    column.append(x)
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                   *(pa.array(x, pa.binary()) for x in columns[2:])], PACK_NAMES)

    def count(packs: pa.Table) -> pa.Table:
        if packs["shard"][0].as_py() < 0:
            return packs.select(["block", "docs", "single"])
        single = [np.frombuffer(x.as_py(), "<u4") for x in packs["single"]]
        every = np.concatenate([*single, *(np.frombuffer(x.as_py(), "<u4") for x in packs["repeated"])])
        _, place, times = np.unique(every, return_inverse=True, return_counts=True)
        common, at, found = times[place] > 1, 0, []
        for mine, counts in zip(single, packs["docs"]):
            counts = np.frombuffer(counts.as_py(), "<u4")
            owner = np.repeat(np.arange(len(counts)), counts)
            found.append(np.bincount(owner[common[at:at + len(mine)]], minlength=len(counts)).astype("<u4").tobytes())
            at += len(mine)
        return pa.table({"block": packs["block"], "docs": pa.array([b""] * len(found), pa.binary()),
                         "single": pa.array(found, pa.binary())})

    def add_up(parts: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(parts["docs"].to_pylist()), ROW)
        shared = sum(np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in parts["single"])
        return pa.table({"doc_id": pa.array(rows["doc_id"].copy(), mask=rows["no_id"] > 0), "text_hash": rows["text_hash"].copy(),
                         "n": rows["n"].astype(np.int64), "set_hash": pa.array(list(map(bytes, rows["set"])), pa.binary()),
                         "shared": shared})

    packs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(pack, PACK)
    counted = packs.groupBy("shard").applyInArrow(count, "block long, docs binary, single binary")
    return counted.groupBy("block").applyInArrow(
        add_up, "doc_id long, text_hash long, n long, set_hash binary, shared long")


def _least_overlap(n: str, m: str, percent: int) -> str:
    """How many shingles sets of ``n`` and ``m`` must share."""
    return f"(({percent} * ({n} + {m}) + {99 + percent}) div {100 + percent})"


def _candidate_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's set of shingles, and the distinct sets that may have a partner.

    A set can only be linked if others have ``percent`` of its shingles.  This
    is asked twice: of all rows, and of one row for each set that is left, as
    copies share everything.
    """
    rows = stored(_count_shared(docs, width), "shared-shingles")
    enough = f"n > 0 and 100 * shared >= {percent} * n"
    row = lambda doc_id, text_hash: F.coalesce(doc_id, text_hash)
    one = rows.where(enough).groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select(
        row("one.doc_id", "one.text_hash").alias("_row"), F.col("one.text_hash").alias("_hash"))
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(stored(one, "set-rows")),
        (row(F.col("doc_id").cast("long"), F.xxhash64("text")) == F.col("_row")) & (F.xxhash64("text") == F.col("_hash")),
        "left_semi")
    texts = stored(texts, "set-texts")
    left = broadcast_if_small(stored(_count_shared(texts, width).where(enough).select("text_hash").distinct(), "candidates"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                sets = [shingles(text.as_py(), width) for text in batch.column(0).slice(at, 200)]
                yield pa.record_batch([pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                                       pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                                      ["set_hash", "shingles"])

    sets = texts.join(left, F.xxhash64("text") == F.col("text_hash"), "left_semi").select(F.col("text").cast("binary")).mapInArrow(
        cut, "set_hash binary, shingles array<long>")
    return rows, stored(sets.dropDuplicates(["set_hash"]).withColumn("node", F.xxhash64("set_hash")), "shingle-sets")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``n``, ``shared`` and for each order of shingles ``prefix_0`` ...: the first ones that others have too.

    All orders put rare shingles first, by powers of two of their number of
    sets; each order breaks ties in its own way.  A set's prefix is so long
    that two linked sets must have a common shingle in theirs.  Its first
    shingles are those that no other set has.
    """
    each = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select(
        "shingle", F.expr("int(log2(sets))").alias("rank"))
    found = each.join(common, "shingle").groupBy("node", "n").agg(F.collect_list(F.struct("rank", "shingle")).alias("_found"))
    found = found.withColumn("shared", F.size("_found")).where(f"100 * shared >= {percent} * n")
    length = f"greatest(0, n - ({percent} * n + 99) div 100 + 1 - (n - shared))"
    ordered = lambda i: F.expr(
        f"transform(slice(array_sort(transform(_found, x -> struct(x.rank, xxhash64(x.shingle, {i}), x.shingle))), 1, {length}), "
        "x -> x.shingle)").alias(f"prefix_{i}")
    return stored(found.select("node", "n", "shared", *(ordered(i) for i in range(ORDERS))), "shingle-prefixes")


def _verified(pairs: DataFrame, sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are linked.

    Before whole sets are compared, a pair must have common shingles in its
    prefixes under every order.
    """
    side = lambda df, name: df.select(*(F.col(c).alias(f"{name}_{c}") for c in df.columns))
    meet = " and ".join([f"arrays_overlap(a_prefix_{i}, b_prefix_{i})" for i in range(1, ORDERS)])
    least = _least_overlap("a_n", "b_n", percent)
    close = (pairs.join(side(prefixes, "a"), F.col("a") == F.col("a_node")).join(side(prefixes, "b"), F.col("b") == F.col("b_node"))
             .where(f"least(a_shared, b_shared) >= {least} and {meet}").select("a", "b", F.expr(least).alias("least")))
    whole = sets.select("node", "shingles")
    return close.join(side(whole, "a"), F.col("a") == F.col("a_node")).join(side(whole, "b"), F.col("b") == F.col("b_node")).where(
        "size(array_intersect(a_shingles, b_shingles)) >= least").select("a", "b")


def _size_step(n: str) -> str:
    """A number for each range of about one percent of set sizes."""
    return f"int(100 * ln({n}))"


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` for all sets that links join.

    In every group of sets with a common prefix shingle, the one with the
    fewest shingles of its own leads, and the others are compared with it.
    Most groups of near-copies are then one component.  Only sets outside
    their leader's component are compared with the rest of the group, as far
    as sizes and places in the prefix allow a link.
    """
    prefixes = _prefixes(sets, percent)
    entries = stored(prefixes.select("node", "n", (F.col("n") - F.col("shared")).alias("own"),
                                     F.posexplode("prefix_0").alias("place", "shingle")), "prefix-shingles")
    leaders = entries.groupBy("shingle").agg(F.min(F.struct("own", "node")).alias("lead"), F.count("*").alias("sets")).where(
        "sets > 1").select("shingle", F.col("lead.node").alias("leader"))
    led = stored(entries.join(leaders, "shingle"), "led-shingles")
    pairs = led.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(_verified(pairs, sets, prefixes, percent), "leader-links")
    found = connected_components(links)

    of = lambda name: found.select(F.col("node").alias(f"_{name}"), F.col("root").alias(f"{name}_root"))
    led = led.join(of("node"), F.col("node") == F.col("_node"), "left").join(
        of("leader"), F.col("leader") == F.col("_leader"), "left").select(
        "node", "n", "shingle", F.coalesce("node_root", "node").alias("root"), F.coalesce("leader_root", "leader").alias("lead"),
        # The largest partner with which this place is still in the prefix.
        F.expr(f"least(100 * n div {percent}, {100 + percent} * (n - own - place) div {percent} - n)").alias("most"))
    led = stored(led, "led-components")
    steps = F.expr(f"sequence({_size_step(f'({percent} * n + 99) div 100')}, {_size_step('most')})")
    apart = led.where(f"root <> lead and 100 * most >= {percent} * n").withColumn("step", F.explode(steps))
    others = led.select(*(F.col(c).alias(f"_{c}") for c in ("node", "n", "shingle", "root", "most"))).withColumn(
        "_step", F.expr(_size_step("_n")))
    rest = apart.join(others, F.expr("shingle = _shingle and step = _step and root <> _root and _n <= most and n <= _most"))
    rest = stored(rest.select(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct(), "other-pairs")
    if rest.isEmpty():
        return found
    return connected_components(links.union(_verified(rest, sets, prefixes, percent)))


def join_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row for each document with its group of documents that links join.

    Two documents are linked if the distinct runs of ``width`` words that both
    have are at least ``percent`` of those that either has.  Returns
    ``doc_id``, ``n_shingles`` (distinct runs) and ``component_id``, the
    smallest ``doc_id`` that links reach, its own included.

    A-Z count as lower case.  A text with fewer words has one run of all its
    words.  Null, empty and blank texts have none and are linked with nothing.
    Repeated rows each return a row.  A null ``doc_id`` never names a group
    that has another id.  Other columns are ignored, and no rows give no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    rows, sets = _candidate_sets(docs, width, percent)
    roots = _components(sets, percent).join(sets.select("node", "set_hash"), "node").select("set_hash", "root")
    lowest = rows.where("n > 0").groupBy("set_hash").agg(F.min("doc_id").alias("own"), F.count("*").alias("rows"))
    joined = stored(lowest.join(roots, "set_hash", "left"), "set-groups")
    groups = joined.where("root is not null").groupBy("root").agg(F.min("own").alias("first"))
    # Only sets that stand for more than one document need a look-up.
    named = joined.join(groups, "root", "left").where("rows > 1 or root is not null").select(
        "set_hash", F.coalesce("first", "own").alias("first"))
    return rows.join(named, "set_hash", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
