"""Documents in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricepoint.llm.storage import stored

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def scan_documents(spark: SparkSession, folder: str, separator: int, token_type: str = "<u2",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The number of tokens of each document in the token files below ``folder``.

    A file is a plain run of token ids of ``token_type``, with the id
    ``separator`` after each document.  Tasks search blocks of the files on
    their own.  A document that crosses blocks gets its missing tokens from a
    running maximum of the last separator before each block, and its place in
    the file from a running count; both use one row for each block.

    Returns ``path``, ``document`` (its place in the file, from 0),
    ``n_tokens`` without the separator, and ``ended``, which is false for
    tokens after a file's last separator.  Empty files have no
    documents, and two separators in a row enclose an empty one.
    """
    width = np.dtype(token_type).itemsize
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("offset"))
    blocks = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "offset")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, offset in zip(*(column.to_pylist() for column in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(min(block_bytes, length - offset), offset), token_type)
                ends = np.flatnonzero(tokens == separator)
                last = int(ends[-1]) if len(ends) else None
                if offset + block_bytes >= length:
                    ends = np.append(ends, len(tokens))
                sizes = np.diff(ends, prepend=-1) - 1
                at = offset // width
                yield pa.record_batch(
                    [[path], [at], pa.array([None if last is None else at + last], pa.int64()),
                     [int((tokens == separator).sum())], pa.array([sizes], pa.list_(pa.int64()))],
                    ["path", "start", "last_end", "n_ended", "sizes"])

    found = stored(blocks.mapInArrow(
        search, "path string, start long, last_end long, n_ended long, sizes array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "start", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)).alias("open"),
                           F.coalesce(F.sum("n_ended").over(before), F.lit(0)).alias("done"))
    sizes = found.select("path", "start", "n_ended", F.posexplode("sizes").alias("i", "size"))
    return sizes.join(carried, ["path", "start"]).select(
        "path", (F.col("done") + F.col("i")).alias("document"),
        (F.col("size") + F.when(F.col("i") == 0, F.col("start") - F.col("open")).otherwise(0)).alias("n_tokens"),
        (F.col("i") < F.col("n_ended")).alias("ended")).where("ended or n_tokens > 0")
