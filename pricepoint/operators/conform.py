"""Named history tables and one conformed view of history and live facts.

The history exports carry positional column names (``_col0`` ...).  Naming
them checks the exported types first, so a changed export fails loudly
instead of loading shifted columns.  The conformed views put history and live
rows side by side with real UTC timestamps; a ``source`` column keeps their
separately generated ids apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepoint.functions.parsing import date_and_time_sql, text_timestamp_sql

# Exported price-history columns, in export order, with their types.
PRICE_HISTORY_FIELDS = (
    ("item_id", T.LongType()), ("store_id", T.IntegerType()),
    ("price_chng_activation_ts", T.TimestampType()), ("geo_region_cd", T.StringType()),
    ("price_change_reason", T.StringType()), ("business_date", T.DateType()),
    ("prev_price_amt", T.DecimalType(15, 2)), ("curr_price_amt", T.DecimalType(15, 2)),
)

# Exported sales-history columns, in export order, with their types.
SALES_HISTORY_FIELDS = (
    ("sales_id", T.LongType()), ("Sales_date", T.DateType()), ("store_id", T.IntegerType()),
    ("item_id", T.LongType()), ("scan_type", T.ByteType()), ("geo_region_cd", T.StringType()),
    ("currency_code", T.StringType()), ("scan_id", T.LongType()),
    ("sold_unit_quantity", T.DecimalType(9, 2)), ("scan_date", T.DateType()),
    ("scan_time", T.StringType()), ("scan_dept_nbr", T.ShortType()),
)


class ExportSchemaError(ValueError):
    """The exported table does not have the expected columns and types."""


def name_by_position(df: DataFrame, fields) -> DataFrame:
    """Rename positional columns after checking their count and types."""
    actual = [f.dataType for f in df.schema.fields]
    expected = [t for _, t in fields]
    if len(actual) != len(expected):
        raise ExportSchemaError(
            f"expected {len(expected)} columns, found {len(actual)}: {df.columns}")
    for i, (a, e) in enumerate(zip(actual, expected)):
        if a != e:
            raise ExportSchemaError(
                f"column {i} ({df.columns[i]}) is {a.simpleString()}, "
                f"expected {e.simpleString()}")
    return df.toDF(*[n for n, _ in fields])


def load_price_history(raw: DataFrame) -> DataFrame:
    return name_by_position(raw, PRICE_HISTORY_FIELDS)


def load_sales_history(raw: DataFrame) -> DataFrame:
    return name_by_position(raw, SALES_HISTORY_FIELDS)


def clean_code_sql(col: str) -> str:
    """Trimmed, upper-cased code; empty text becomes null."""
    return f"nullif(upper(trim({col})), '')"


def clean_code(col: str):
    return F.expr(clean_code_sql(col))


CONFORMED_SALES_COLUMNS = ["source", "sales_id", "item_id", "store_id", "sale_ts",
                           "sale_date", "quantity", "scan_type", "currency_code"]


def conform_history_sales(sales_history: DataFrame) -> DataFrame:
    """History sales, one row per sales_id; the sale time combines the scan
    date and the scan time of day."""
    # Rows sharing a sales_id are exact copies, so a plain distinct over the
    # used columns removes them with a hash aggregation.
    used = ["sales_id", "item_id", "store_id", "scan_date", "scan_time",
            "sold_unit_quantity", "scan_type", "currency_code"]
    return (sales_history.select(*used).distinct()
            .selectExpr("'history' AS source", "sales_id", "item_id", "store_id",
                        f"{date_and_time_sql('scan_date', 'scan_time')} AS sale_ts",
                        "scan_date AS sale_date", "sold_unit_quantity AS quantity",
                        "CAST(scan_type AS INT) AS scan_type",
                        f"{clean_code_sql('currency_code')} AS currency_code"))


def conform_live_sales(sales_events: DataFrame) -> DataFrame:
    """Live sales with the sale time parsed from text.  The date of a UTC
    timestamp read from text is the text's own date."""
    ts = text_timestamp_sql("sales_timestamp")
    return sales_events.selectExpr(
        "'live' AS source", "sales_id", "item_id", "store_id", f"{ts} AS sale_ts",
        f"CASE WHEN ({ts}) IS NOT NULL THEN to_date(substring(sales_timestamp, 1, 10)) END "
        "AS sale_date",
        "sold_unit_quantity AS quantity", "CAST(scan_type AS INT) AS scan_type",
        f"{clean_code_sql('currency_code')} AS currency_code")


def conform_sales(sales_history: DataFrame, sales_events: DataFrame) -> DataFrame:
    """All sales, history and live, one row per (source, sales_id), with real
    UTC sale times, signed quantities and cleaned currency codes."""
    return conform_history_sales(sales_history).unionByName(conform_live_sales(sales_events))


CONFORMED_PRICE_COLUMNS = ["source", "event_id", "item_id", "store_id", "activation_ts",
                           "prev_price_amt", "curr_price_amt"]


def conform_history_prices(price_history: DataFrame, distinct: bool = True,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """History price changes, which carry no event id; ``keep`` names further columns.

    ``distinct`` collapses exact repeats over every exported column (rows
    that differ only in, say, the change reason all stay); pricing does not
    need it because repeats never change which price is in force.
    """
    if distinct:
        price_history = price_history.distinct()
    return price_history.selectExpr(
        "'history' AS source", "CAST(NULL AS BIGINT) AS event_id", "item_id", "store_id",
        "price_chng_activation_ts AS activation_ts", "prev_price_amt", "curr_price_amt", *keep)


def conform_live_prices(price_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live price changes with the activation time parsed from text."""
    return price_events.selectExpr(
        "'live' AS source", "event_id", "item_id", "store_id",
        f"{text_timestamp_sql('price_chng_activation_ts')} AS activation_ts",
        "prev_price_amt", "curr_price_amt", *keep)


def conform_prices(price_history: DataFrame, price_events: DataFrame,
                   distinct_history: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """All price changes, history and live, with a UTC activation time."""
    return (conform_history_prices(price_history, distinct_history, keep)
            .unionByName(conform_live_prices(price_events, keep)))
