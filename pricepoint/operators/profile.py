"""Column profiles of tables: what is missing, how values spread, and which one dominates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["row_count", "null_count", "blank_count", "placeholder_count", "distinct_count", "top_count"]


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``df``.

    Blank (empty or only spaces) and placeholder (NULL or N/A) values are
    counted in text columns and null for others.  Each distinct value is
    counted once with its rows, so a value that fills a column costs no more
    than a rare one.
    """
    text = [c for c, kind in df.dtypes if kind == "string"]
    bounds = df.agg(*[f(c).cast("string").alias(f"{f.__name__} {c}") for c in df.columns for f in (F.min, F.max)])
    columns = bounds.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c in text).alias("is_text"),
                 F.col(f"`min {c}`").alias("min_value"), F.col(f"`max {c}`").alias("max_value"))
        for c in df.columns]))).select("col.*")
    values = (df.select(*[F.col(c).cast("string") for c in df.columns])
              .unpivot([], df.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n")))
    counted = values.groupBy("column_name").agg(*[F.expr(sql).alias(count) for count, sql in zip(COUNTS, (
        "sum(n)", "sum(if(value IS NULL, n, 0))", "sum(if(trim(value) = '', n, 0))",
        "sum(if(upper(trim(value)) IN ('NULL', 'N/A'), n, 0))", "count(value)", "max(if(value IS NOT NULL, n, 0))"))])
    return columns.join(counted, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.when(F.lit(count not in ("blank_count", "placeholder_count")) | F.col("is_text"),
                 F.coalesce(count, F.lit(0).cast("long"))).alias(count) for count in COUNTS],
        "min_value", "max_value")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, evaluated as one job."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])
