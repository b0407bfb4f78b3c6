"""Training batches of documents of similar length, with the least padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricepoint.llm.storage import stored
from pricepoint.llm.tokenizer import encoding, rank_file

SLICE_TOKENS = 1 << 24  # ids that are put in order at once
CHUNK = 1 << 20  # ids that leave a task at once, or one longer text


def best_bounds(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Upper lengths of at most ``n_buckets`` buckets that need the least padding.

    ``histogram`` maps lengths to numbers of sequences.  Dynamic programming:
    the best split of all lengths up to one into k buckets ends with a last
    bucket after the best split of the shorter ones into k - 1.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum([histogram[int(x)] for x in lengths])])
    best = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    cuts = []
    for _ in range(min(n_buckets, len(lengths))):
        # padded size of all sequences up to each length, their last bucket starting after i shorter lengths
        new, cut = best.copy(), np.arange(len(best))
        for j, longest in enumerate(lengths, start=1):
            size = best[:j] + longest * (n[j] - n[:j])
            i = int(size.argmin())
            if size[i] < new[j]:
                new[j], cut[j] = size[i], i
        best = new
        cuts.append(cut)
    bounds, at = [], len(lengths)
    for cut in reversed(cuts):
        if cut[at] < at:
            bounds.append(int(lengths[at - 1]))
            at = int(cut[at])
    return bounds[::-1]


def token_type(ranks_path: str) -> np.dtype:
    """How ids are stored: unsigned and little-endian, in two bytes if the vocabulary allows it, else in four."""
    return np.dtype("<u2" if encoding(ranks_path).n_vocab <= 1 << 16 else "<u4")


def token_sequences(docs: DataFrame, ranks_path: str, sequence_tokens: int) -> DataFrame:
    """``(doc_id, start_token, tokens)``: each whole text in sequences of at most ``sequence_tokens`` ids.

    Ids are stored as :func:`token_type` says, ready for ``np.frombuffer``.  A
    text without tokens, or null, gives one empty sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoding(ranks_path).encode_ordinary, token_type(ranks_path)
        for batch in batches:
            ids, starts, sequences, size = [], [], [], 0
            for row, text in enumerate(batch.column(1), start=1):
                tokens = np.array(encode(text.as_py() or ""), kind)
                for start in range(0, max(1, len(tokens)), sequence_tokens):
                    ids.append(batch.column(0)[row - 1].as_py())
                    starts.append(start)
                    sequences.append(tokens[start:start + sequence_tokens].tobytes())
                size += len(tokens)
                if size >= CHUNK or row == batch.num_rows:
                    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                           pa.array(sequences, pa.binary())], ["doc_id", "start_token", "tokens"])
                    ids, starts, sequences, size = [], [], [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start_token long, tokens binary")


def pack_by_length(docs: DataFrame, sequence_tokens: int = 4096, batch_tokens: int = 65536, n_buckets: int = 16,
                   ranks_path: str | None = None) -> DataFrame:
    """Sequences of all documents, dealt to batches of one padded length.

    A document longer than ``sequence_tokens`` gives several sequences, so no
    token is lost.  The histogram of all sequence lengths, which has at most
    ``sequence_tokens`` entries, sets the bounds of ``n_buckets`` buckets.
    Inside a bucket a batch takes as many sequences as fit ``batch_tokens``
    once padded to the bucket's longest; only its last one may have fewer.

    Returns ``doc_id``, ``start_token``, ``n_tokens``, ``padded_tokens``,
    ``batch`` (counted from 0 in each bucket), ``position`` in the batch and
    ``tokens``, the ids themselves without padding (see :func:`token_type`).
    A text without tokens returns one row with ``n_tokens`` 0 and no batch.
    Repeated rows and null ids are packed like any others.
    """
    if not 0 < sequence_tokens <= batch_tokens:
        raise ValueError("a batch must hold at least one sequence")
    ranks_path = ranks_path or rank_file()
    n_tokens = F.expr(f"octet_length(tokens) div {token_type(ranks_path).itemsize}")
    cut = token_sequences(docs, ranks_path, sequence_tokens).select(
        "doc_id", "start_token", n_tokens.alias("n_tokens"), "tokens",
        F.monotonically_increasing_id().alias("_key"))
    cut = stored(cut, "sequences")
    histogram = dict(tuple(r) for r in cut.where("n_tokens > 0").groupBy("n_tokens").count().collect())
    bounds = best_bounds(histogram, n_buckets)
    n_slices = -(-sum(length * n for length, n in histogram.items()) // SLICE_TOKENS) or 1
    padded = F.expr(f"element_at(filter(array({', '.join(map(str, bounds))}), x -> x >= n_tokens), 1)") if bounds \
        else F.lit(None)
    rows = cut.where("n_tokens > 0").withColumn("padded_tokens", padded.cast("long")).withColumn(
        "_slice", F.pmod(F.xxhash64("_key"), F.lit(n_slices)))
    # A row's place in its bucket: its place in a slice of the bucket, after all earlier slices.
    sizes = rows.groupBy("padded_tokens", "_slice").count()
    before = sizes.select("padded_tokens", "_slice", (F.sum("count").over(
        Window.partitionBy("padded_tokens").orderBy("_slice")) - F.col("count")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("padded_tokens", "_slice").orderBy("_key")) - 1 + F.col("_before")
    fits = F.expr(f"{batch_tokens} div padded_tokens")
    packed = rows.join(before, ["padded_tokens", "_slice"]).withColumn("_place", place).select(
        "doc_id", "start_token", "n_tokens", "padded_tokens", F.floor(F.col("_place") / fits).alias("batch"),
        (F.col("_place") % fits).alias("position"), "tokens")
    none = F.lit(None).cast("long")
    return packed.union(cut.where("n_tokens = 0").select("doc_id", "start_token", "n_tokens", none, none, none, "tokens"))
