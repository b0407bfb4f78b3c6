"""Warehouse jobs: staged dimension loads, history loads, imports, audit and
the batch KPI refresh.

Each job takes the DataFrames it reads and a :class:`Warehouse` (and, for
staging, a database), writes its tables, and returns what it wrote, read
back, so callers see exactly the stored rows.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.operators import conform, dimensions, kpis
from pricepoint.sources import text_rows
from pricepoint.sources.warehouse import CatalogDatabase, JdbcDatabase, Warehouse

log = logging.getLogger(__name__)

Database = CatalogDatabase | JdbcDatabase


def load_dimension_table(lines: DataFrame, spec: dimensions.DimensionSpec,
                         warehouse: Warehouse, database: Database) -> DataFrame:
    """Type a dimension file, keep its rejects, write the warehouse table,
    stage the rows in the database and promote them to a new table there.

    Promotion fails, and changes nothing, if the promoted table exists.
    """
    warehouse.overwrite(dimensions.dimension_rejects(lines, spec), f"{spec.name}_rejects")
    warehouse.overwrite(dimensions.load_dimension(lines, spec), spec.name)
    rows = warehouse.table(spec.name)
    staging = f"{spec.name}_staging"
    database.overwrite(rows, staging)
    database.create(database.read(staging), spec.name)
    return rows


def write_by_date(df: DataFrame, warehouse: Warehouse, table: str, date_column: str,
                  columns: list[str]) -> DataFrame:
    """Write ``df`` as a warehouse table partitioned by ``date_column`` and
    return it as stored, columns in ``columns`` order."""
    warehouse.overwrite(df, table, partition_by=[date_column])
    return warehouse.table(table).select(*columns)


def load_history_table(raw: DataFrame, fields, warehouse: Warehouse, table: str,
                       partition_column: str) -> DataFrame:
    """Name an exported history table by position (after checking its
    columns and types), write it partitioned by ``partition_column``, and
    log its row count and a ten-row preview."""
    named = conform.name_by_position(raw, fields)
    warehouse.overwrite(named, table, partition_by=[partition_column])
    stored = warehouse.table(table).select(*named.columns)
    log.info("%s: %d rows; preview: %s", table, stored.count(), stored.limit(10).collect())
    return stored


def import_table(database: Database, source_table: str, split_column: str,
                 warehouse: Warehouse, target: str, columns: list[str] | None = None,
                 replace: bool = False) -> DataFrame:
    """Copy a database table, or the given columns of it, into a new comma-delimited
    warehouse text table, reading it in two ranges of ``split_column``.  Fails if
    ``target`` exists, unless it is to be replaced.

    ``target`` is a view that gives back every value of the table
    ``<target>_text``, whose files hold the rows as lines."""
    if warehouse.exists(target) and not replace:
        raise FileExistsError(f"warehouse table {target} already exists")
    rows = database.read_split(source_table, split_column, 2)
    rows = rows.select(*columns) if columns else rows
    path = warehouse.new_folder(target)
    text_rows.written(rows).write.options(**text_rows.OPTIONS).csv(path)
    warehouse.register(f"{target}_text", rows.schema, path, "csv", text_rows.OPTIONS)
    warehouse.create_view(target, f"SELECT {', '.join(text_rows.decoded_sql(rows.schema))} "
                                  f"FROM {warehouse.qualified(target + '_text')}")
    return warehouse.table(target)


# Split columns used when the dimensions are imported back from the database.
DIMENSION_SPLIT_COLUMNS = {
    "calendar": "calendar_date", "department": "department_number", "item": "item_id",
    "store": "store_id", "currency": "currency_id",
}


def import_dimensions(spark: SparkSession, database: Database,
                      warehouse: Warehouse) -> DataFrame:
    """Copy the five promoted dimension tables into the warehouse, each read
    in two key ranges; returns (table_name, row_count) of the copies."""
    counts = []
    for name, column in DIMENSION_SPLIT_COLUMNS.items():
        warehouse.overwrite(database.read_split(name, column, 2), name)
        counts.append(warehouse.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return _union(counts)


def audit(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Column and row counts of warehouse tables, evaluated as one job."""
    parts = []
    for t in tables:
        df = warehouse.table(t)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"),
                             F.lit(len(df.columns)).cast("int").alias("column_count"),
                             "row_count"))
    return _union(parts)


def build_report(warehouse: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """What became of the input rows of each table.

    ``rows_rejected`` counts the distinct lines in the table's rejects, and
    ``rows_dropped`` header, empty and repeated lines; both are 0 for tables
    that aren't loaded from lines.
    """
    counts = []
    for name, source in sources.items():
        found = {"rows_read": source.agg(F.count("*")), "rows_written": warehouse.table(name).agg(F.count("*"))}
        if name in dimensions.SPECS:
            lines = dimensions.candidate_lines(source, dimensions.SPECS[name])
            found |= {"rows_rejected": warehouse.table(f"{name}_rejects").agg(F.count_distinct("value")),
                      "lines": lines.agg(F.count_distinct("value"))}
        counts += [n.toDF("n").select(F.lit(name).alias("table_name"), F.lit(count).alias("count"), "n")
                   for count, n in found.items()]
    total = "coalesce(sum(n) FILTER (WHERE count = '{0}'), 0)".format
    return _union(counts).groupBy("table_name").agg(
        *(F.expr(total(c)).alias(c) for c in ("rows_read", "rows_written", "rows_rejected")),
        F.expr(f"if(count_if(count = 'lines') > 0, {total('rows_read')} - {total('lines')}, 0)").alias("rows_dropped"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_kpis(spark: SparkSession, enriched: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write enriched sales once (partitioned by sale_date), then every KPI
    table from it.

    Each KPI is a view of the latest published version of its table.  A run
    writes its rows as a new version and publishes all KPIs together by adding
    one row to ``published_kpis``, so readers never see a mix and a failed run
    changes nothing for them.
    """
    warehouse.overwrite(enriched, "enriched_sales", partition_by=["sale_date"])
    stored = warehouse.table("enriched_sales")
    published = warehouse.qualified("published_kpis")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {published} (version STRING) USING parquet")
    version = f"v{time.time_ns():020d}"
    for name, (_, build) in kpis.KPI_TABLES.items():
        versions = warehouse.qualified(f"{name}_versions")
        rows = build(stored)
        (rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version")
         .saveAsTable(versions))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {warehouse.qualified(name)} AS "
                  f"SELECT {', '.join(rows.columns)} FROM {versions} "
                  f"WHERE version = (SELECT max(version) FROM {published})")
    spark.sql(f"INSERT INTO {published} VALUES ('{version}')")
    return _union([warehouse.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count")
                   for n in ("enriched_sales", *kpis.KPI_TABLES)])
