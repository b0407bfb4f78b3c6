"""File sources and sinks used around the warehouse.

Positional exports (ORC or Parquet) keep their ``_colN`` names until the
loaders name them; header-less CSV files are read either by inference with
caller-given names or with a declared schema; extracts are written as
header-less CSV, refusing to overwrite an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_export(spark: SparkSession, path: str, fmt: str = "orc") -> DataFrame:
    """A columnar export with positional column names (``_col0`` ...)."""
    return spark.read.format(fmt).load(path)


def read_csv_inferred(spark: SparkSession, path: str, names: list[str],
                      sep: str = ",") -> DataFrame:
    """A header-less CSV with inferred types, columns named by position.

    Inference reads the data once more; prefer :func:`read_csv_typed` for
    files read regularly.
    """
    return spark.read.csv(path, sep=sep, header=False, inferSchema=True).toDF(*names)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",") -> DataFrame:
    """A header-less CSV read with a declared schema."""
    return spark.read.schema(schema).csv(path, sep=sep, header=False)


def export_csv(df: DataFrame, path: str, files: int = 1) -> None:
    """Write ``df`` as ``files`` header-less CSV files; fails without writing
    if ``path`` exists.  The rows are shuffled to their files, so what
    computes them keeps its own number of tasks."""
    df.repartition(files).write.mode("errorifexists").csv(path, header=False)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Run SQL over ``df`` registered as the temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


# The extract's five columns, as a dashboard reads them back.
EXTRACT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("store_id", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()), T.StructField("end_time", T.TimestampType()),
    T.StructField("curr_price_amt", T.DoubleType()),
])
