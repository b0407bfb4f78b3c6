"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricepoint.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Work that several later steps need is then done once, and a lost executor
    costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 250_000) -> DataFrame:
    """``df``, marked for broadcast only if it has at most ``most_rows`` narrow rows.

    A larger table is left to Spark, which shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def without_surplus(docs: DataFrame, surplus: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` that ``surplus`` doesn't name by both ``doc_id`` and text.

    ``surplus`` has ``doc_id``, ``text_key`` and ``repeated``, once for each
    ``doc_id`` and text; of rows that are ``repeated`` one stays.  ``text_key``
    computes the key of a text in ``docs``, only where the ``doc_id`` is named.
    """
    id_, text, key = (free_name(docs, name) for name in ("_id", "_text", "_key"))
    surplus = stored(surplus.select(F.col("doc_id").alias(id_), F.col("text_key").alias(text), "repeated"), "surplus")
    ids = broadcast_if_small(surplus.select(id_).distinct())
    same = F.col("doc_id").eqNullSafe(F.col(id_))
    named = docs.join(ids, same, "left_semi").withColumn(key, text_key)
    once = surplus.where("not repeated").drop("repeated")
    left = named.join(broadcast_if_small(once), same & (F.col(key) == F.col(text)), "left_anti")
    return docs.join(ids, same, "left_anti").unionByName(left.dropDuplicates(["doc_id", key]).drop(key))
