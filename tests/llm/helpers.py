"""Small document tables for the tests of this folder."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, partitions=3):
    """``rows``: (doc_id, text) pairs."""
    full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, DOCS).repartition(partitions)
