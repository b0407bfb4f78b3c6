"""Quality filter: how surprising a text is to a model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricepoint.llm.storage import broadcast_if_small, free_name, stored
from pricepoint.llm.symbols import N_SYMBOLS, code_points

N_GRAMS = N_SYMBOLS**3  # of the classes in symbols
CODE_BITS = 21  # of a code point, so that three make one number
SHARD = 1 << 20  # n-grams whose costs travel together
SHORT = 10
CHUNK = 1 << 20  # characters that are counted at once, or one longer text
SLICE = 1 << 28  # characters whose counts in one shard meet the model in one group, at least
SHARE = 64  # characters to a slice for each n-gram of the model, so that its copies stay small beside the texts


def trigram_codes(text: str) -> np.ndarray:
    """A number for each character with the two before it; different characters give different numbers.

    Texts count as if two line ends preceded them.
    """
    s = np.concatenate([[10, 10], code_points(text)]).astype(np.int64)
    return (s[:-2] << 2 * CODE_BITS) | (s[1:-1] << CODE_BITS) | s[2:]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, from the counts of counts."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))])


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis of ``counts``, smoothed with those of the next lower order."""
    cut = _discounts(counts)[np.minimum(counts, 3).astype(int)]
    total = counts.sum(-1, keepdims=True)
    seen = np.maximum(total, 1)
    return np.where(total > 0, (counts - cut) / seen + cut.sum(-1, keepdims=True) / seen * lower, lower)


def n_gram_costs(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney: minus the log probability of each trigram's last symbol.

    ``counts`` has one entry for each of the ``N_GRAMS`` trigrams.  Lower
    orders count in how many different contexts a symbol occurs.
    """
    cube = counts.reshape(N_SYMBOLS, N_SYMBOLS, N_SYMBOLS)
    pairs = (cube > 0).sum(0)
    single = (pairs > 0).sum(0)
    p1 = _interpolated(single, np.full(N_SYMBOLS, 1 / N_SYMBOLS))
    return -np.log(_interpolated(cube, _interpolated(pairs, p1))).ravel()


def _chunks(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Rows in runs of about ``CHUNK`` characters, with the distinct n-grams of each and their counts; null has none."""
    for batch in batches:
        start, size, grams, counts = 0, 0, [], []
        for row, text in enumerate(batch.column(text_column), start=1):
            codes = trigram_codes(text.as_py() or "")
            size += len(codes)
            for found, part in zip((grams, counts), np.unique(codes, return_counts=True)):
                found.append(part)
            if size >= CHUNK or row == batch.num_rows:
                yield batch.slice(start, row - start), grams, counts
                start, size, grams, counts = row, 0, [], []


def _smoothed(counts: DataFrame, context: list[str]) -> DataFrame:
    """``counts`` with ``p``, from ``n`` and the probability ``lower`` of the next lower order (see :func:`_interpolated`)."""
    n = [max(1, k) for k in counts.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()]
    y = n[0] / (n[0] + 2 * n[1])
    d1, d2, d3 = (min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))
    cut = f"CASE n WHEN 0 THEN 0D WHEN 1 THEN {d1}D WHEN 2 THEN {d2}D ELSE {d3}D END"
    sums = counts.groupBy(*context).agg(F.sum("n").alias("_total"), F.sum(F.expr(cut)).alias("_cut"))
    joined = counts.join(sums, context) if context else counts.crossJoin(sums)
    return joined.withColumn("p", F.expr(
        f"if(_total > 0, (n - {cut}) / _total + _cut / _total * lower, lower)")).drop("_total", "_cut", "lower")


def train(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``(n_gram, cost)`` for every trigram of characters in ``docs``, learned from all trusted texts.

    The same smoothing as in :func:`n_gram_costs`, over the characters that
    occur in ``docs``, as joins of counts: the model grows with the texts, and
    no n-gram shares its count with another.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, grams, counts in _chunks(batches, 0):
            learned = np.repeat(rows.column(1).to_numpy(zero_copy_only=False).astype(np.int64), [len(g) for g in grams])
            distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
            n = np.bincount(place, np.concatenate(counts) * learned, len(distinct))
            yield pa.record_batch([distinct, n.astype(np.int64)], ["n_gram", "n"])

    known = broadcast_if_small(trusted_ids.select("doc_id", F.lit(True).alias("_trusted")).distinct())
    texts = docs.select("doc_id", "text").join(known, "doc_id", "left").select("text", F.expr("_trusted IS NOT NULL"))
    three = stored(texts.mapInArrow(count, "n_gram long, n long").groupBy("n_gram").agg(F.sum("n").alias("n")).selectExpr(
        "n_gram", "n", f"shiftright(n_gram, {CODE_BITS}) AS before", f"n_gram & {(1 << 2 * CODE_BITS) - 1} AS pair"), "n-grams")
    # Lower orders count in how many different contexts a character occurs.
    two = stored(three.groupBy("pair").agg(F.count_if(F.col("n") > 0).alias("n")).selectExpr(
        "pair", "n", f"shiftright(pair, {CODE_BITS}) AS middle", f"pair & {(1 << CODE_BITS) - 1} AS last"), "pairs")
    one = two.groupBy("last").agg(F.count_if(F.col("n") > 0).alias("n"))
    one = _smoothed(one.withColumn("lower", F.lit(1 / max(1, one.count()))), [])
    two = _smoothed(two.join(one.select("last", F.col("p").alias("lower")), "last"), ["middle"])
    three = _smoothed(three.join(two.select("pair", F.col("p").alias("lower")), "pair"), ["before"])
    return stored(three.select("n_gram", F.expr("-ln(p) AS cost")), "n-gram-costs")


PACK = ("shard int, slice int, doc_ids array<long>, text_hashes array<long>, langs array<string>, rows binary, "
        "n_grams binary, places binary, counts binary")


def _place_type(n: int) -> str:
    return "<u2" if n <= 1 << 16 else "<u4"


def _count_documents(docs: DataFrame, n_shards: int, n_slices: int) -> DataFrame:
    """The n-gram counts of each document, packed by shard for many documents at a time.

    A pack lists its distinct n-grams once; documents name their places in that list.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, grams, counts in _chunks(batches, 3):
            owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
            grams, counts = np.concatenate(grams), np.concatenate(counts)
            split = -(-counts // 255)  # a count above one byte takes several entries
            small = np.full(split.sum(), 255, np.uint8)
            small[np.cumsum(split) - 1] = counts - 255 * (split - 1)
            owner, grams = np.repeat(owner, split), np.repeat(grams, split)
            ids = [[rows.column(i).to_pylist()] for i in range(3)]
            at = sum(ids[1][0]) % n_slices  # by content, so that a repeated task deals its rows alike
            for shard in range(n_shards):
                mine = slice(None) if n_shards == 1 else grams % n_shards == shard
                distinct, places = np.unique(grams[mine], return_inverse=True)
                yield pa.record_batch(
                    [pa.array([shard], pa.int32()), pa.array([at], pa.int32()), pa.array(ids[0], pa.list_(pa.int64())),
                     pa.array(ids[1], pa.list_(pa.int64())), pa.array(ids[2], pa.list_(pa.string())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (
                         np.bincount(owner[mine], minlength=rows.num_rows).astype("<u4"), distinct.astype("<i8"),
                         places.astype(_place_type(len(distinct))), small[mine]))],
                    ["shard", "slice", "doc_ids", "text_hashes", "langs", "rows", "n_grams", "places", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "lang", "text").mapInArrow(
        pack, PACK)


def perplexities(docs: DataFrame, costs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, lang, perplexity, n)`` for each distinct row of ``docs``; ``n`` counts characters.

    ``costs`` (``n_gram``, ``cost``) has every n-gram of ``docs``.  Costs and
    document counts are cut into the same shards of the n-grams and joined
    there, and the shares of a document are added up.  Texts themselves are
    not shuffled.  A shard is dealt over many slices, more of them the longer
    the texts are, so tasks stay even and bounded.  The perplexity of an empty or null text is null.
    """
    spark = docs.sparkSession
    characters = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_grams = costs.count()
    n_shards = n_grams // SHARD | 1  # odd, so that every character of an n-gram counts in the remainder
    n_slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards,
                   -(-characters // max(SLICE, SHARE * n_grams)))
    model = costs.select(F.expr(f"CAST(n_gram % {n_shards} AS INT) AS shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"), "n_gram", "cost")

    def score(packs: pa.Table, model: pa.Table) -> pa.Table:
        known, cost_of = model["n_gram"].to_numpy(), model["cost"].to_numpy()
        order = np.argsort(known)
        known, cost_of = known[order], cost_of[order]
        found: dict[str, list] = {"doc_id": [], "text_hash": [], "lang": [], "cost": [], "n": []}
        for batch in packs.to_batches(1):
            pack = batch.to_pylist()[0]
            entries = np.frombuffer(pack["rows"], "<u4")
            n = np.frombuffer(pack["counts"], np.uint8).astype(np.float64)
            owner = np.repeat(np.arange(len(entries)), entries)
            grams = np.frombuffer(pack["n_grams"], "<i8")
            cost = n * cost_of[np.searchsorted(known, grams)][np.frombuffer(pack["places"], _place_type(len(grams)))]
            found["doc_id"] += pack["doc_ids"]
            found["text_hash"] += pack["text_hashes"]
            found["lang"] += pack["langs"]
            found["cost"].append(np.bincount(owner, cost, len(entries)).astype(np.float64))
            found["n"].append(np.bincount(owner, n, len(entries)).astype(np.float64))
        none = [np.zeros(0)]
        return pa.table({"doc_id": pa.array(found["doc_id"], pa.int64()),
                         "text_hash": pa.array(found["text_hash"], pa.int64()),
                         "lang": pa.array(found["lang"], pa.string()),
                         "cost": np.concatenate(found["cost"] or none), "n": np.concatenate(found["n"] or none)})

    parts = _count_documents(docs, n_shards, n_slices).groupBy("shard", "slice").cogroup(
        model.groupBy("shard", "slice")).applyInArrow(
        score, "doc_id long, text_hash long, lang string, cost double, n double")
    return parts.groupBy("doc_id", "text_hash", "lang").agg(
        F.expr("exp(sum(cost) / nullif(sum(n), 0))").alias("perplexity"), F.sum("n").alias("n"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.5) -> DataFrame:
    """Whether each text reads like the trusted ones.

    ``trusted_ids`` (``doc_id``) names the documents of known good quality;
    all of them train the model.  A document is ``accepted`` if its perplexity
    is at most ``slack`` times the given ``quantile`` of the trusted documents
    in its language, or of all trusted documents if its language has none.
    The slack keeps clean texts on an unusual subject.  The limit is higher for
    texts of a few characters, whose mean says little: doubled at ``SHORT``.

    Returns ``doc_id``, ``text_hash``, ``lang``, ``perplexity``, ``threshold``
    and ``accepted``, one row for each distinct row of ``docs``.  Null and
    empty texts have no perplexity and are not accepted; a null language is a
    language of its own.  Without any trusted text there is no threshold and
    every text with characters is accepted.
    """
    trusted_ids = trusted_ids.select(F.col("doc_id").cast("long")).distinct()
    scores = stored(perplexities(docs, train(docs, trusted_ids)), "perplexities")
    known = scores.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi").where("perplexity is not null")
    level = F.percentile_approx("perplexity", quantile, 10_000)
    limits = known.groupBy("lang").agg(level.alias("own")).withColumnRenamed("lang", "of")
    overall = known.agg(level).first()[0]
    return scores.join(broadcast_if_small(limits), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "text_hash", "lang", "perplexity",
        (slack * F.coalesce("own", F.lit(overall).cast("double")) * F.expr(f"1 + try_divide({SHORT}, n)"))
        .alias("threshold")).withColumn(
        "accepted", F.expr("perplexity is not null and coalesce(perplexity <= threshold, true)"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` accepts, with all their columns."""
    judged = judge_quality(docs, trusted_ids, quantile, slack).where("not accepted")
    id_, text_hash = free_name(docs, "_id"), free_name(docs, "_hash")
    refused = broadcast_if_small(judged.select(F.col("doc_id").alias(id_), F.col("text_hash").alias(text_hash)))
    return docs.join(refused, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(text_hash)),
                     "left_anti")
