"""From raw documents to training batches.

``run(spark, source_dir)`` takes the ``documents`` of a source folder through
the stages below.  Each stage works on all that the one before it kept and is
written to the shared work folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricepoint.llm import exact_dedup, length_packing, near_dedup, quality_model, queries, repeated_passages
from pricepoint.llm.storage import stored
from pricepoint.sources.raw import read_raw


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    return quality_model.keep_good(docs, queries.trusted_documents(spark, source_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each text, whatever the case of its letters."""
    return exact_dedup.keep_one_copy(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each group of near-copies."""
    return near_dedup.keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    cut = repeated_passages.cut_repeated_passages(docs)
    return cut.where("size(removed) = 0 or length(trim(text)) > 0").withColumn(
        "n_chars", F.when(F.size("removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        .cast(docs.schema["n_chars"].dataType)).drop("removed")


def training_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of all documents in batches of similar length."""
    return length_packing.pack_by_length(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", unlike_documents),
    ("substring dedup", documents_without_repeats),
    ("packing", training_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training batches of all documents in ``source_dir``."""
    docs = read_raw(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
