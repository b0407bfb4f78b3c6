"""Access to the raw input tables of a source folder.

A source folder holds one dataset per raw table: the five dimension
files as text lines (one ``value`` per line), the price and sales history as
exported with positional column names, the live price and sales event tables,
and the car specifications used by the clustering job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepoint.sources.files import read_export

DIMENSION_LINES = {
    "calendar": "calendar_lines",
    "department": "department_lines",
    "store": "store_lines",
    "currency": "currency_lines",
    "item": "item_lines",
}
PRICE_HISTORY = "price_history"
SALES_HISTORY = "sales_history"
PRICE_EVENTS = "price_events"
SALES_EVENTS = "sales_events"
CAR_SPECS = "car_specs"

# The columns imported from the live tables, by the key that splits them.
EVENT_IMPORTS = {
    PRICE_EVENTS: ("event_id", ["event_id", "item_id", "store_id", "price_chng_activation_ts", "geo_region_cd",
                                "price_change_reason", "prev_price_amt", "curr_price_amt", "row_insertion_dttm"]),
    SALES_EVENTS: ("sales_id", ["sales_id", "store_id", "item_id", "scan_type", "geo_region_cd", "currency_code", "scan_id",
                                "sold_unit_quantity", "sales_timestamp", "scan_dept_nbr", "row_insertion_dttm"]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan.

    A table is a Parquet dataset ``<name>.parquet``, or else, as it comes from
    its source, an ORC export ``<name>.orc`` or plain text ``<name>.txt``.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    for ending, read in ((".orc", read_export), (".txt", read_text_lines)):
        path = f"{source_dir.rstrip('/')}/{name}{ending}"
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path)):
            return read(spark, path)
    return spark.read.parquet(table_path(source_dir, name))


def read_lines(spark: SparkSession, source_dir: str, dimension: str) -> DataFrame:
    """The text lines of a dimension file as a one-column ``value`` DataFrame."""
    return read_raw(spark, source_dir, DIMENSION_LINES[dimension]).select("value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain text files, one row per line, as ``value``."""
    return spark.read.text(path)
