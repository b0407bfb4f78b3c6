"""Corpus reports: each takes ``(spark, source_dir)`` and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricepoint.llm import (byte_bpe, exact_dedup, filter_audit, language_id, length_packing, near_dedup, quality_model,
                            repeated_passages, shingle_join, token_alignment)
from pricepoint.sources.raw import read_raw


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_copies(read_raw(spark, source_dir, "documents"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-copies: 3-word shingles, at most 2 bits apart."""
    return near_dedup.near_copies(read_raw(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def trusted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of documents that people labelled as good and not toxic."""
    return read_raw(spark, source_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its perplexity under a model of the trusted ones, and whether it passes."""
    return quality_model.judge_quality(read_raw(spark, source_dir, "documents"), trusted_documents(spark, source_dir))


def length_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document dealt to training batches of similar length."""
    return length_packing.pack_by_length(read_raw(spark, source_dir, "documents"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and their original places."""
    docs = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_passages.cut_repeated_passages(docs)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its language, learned from three quarters of the labelled ones.

    The rest is held out, so the share of right answers can be measured on it.
    """
    docs = read_raw(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_raw(spark, source_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of those that share at least 85 % of their 4-word runs."""
    return shingle_join.join_similar(read_raw(spark, source_dir, "documents"), width=4, percent=85)


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five document filters removes in every order of them, for each source."""
    return filter_audit.audit_filters(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "labels"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's groups of tokens that two tokenizers cut at the same places, and how usual its token pairs are."""
    return token_alignment.align_documents(read_raw(spark, source_dir, "documents"))
