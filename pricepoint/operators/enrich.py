"""Enrichment of priced sales with item, currency and fiscal attributes.

Every lookup is a many-to-one left join, so each priced sale comes out once.
Currency, calendar and department tables are small and fixed; they are
derived through an aggregation, so adaptive execution measures their real
size at run time and turns those joins into broadcast joins, falling back
to a shuffle join when a table turns out large.  The item table grows with
the business and is joined by a shuffle unless it is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepoint.functions.parsing import whole_number_sql
from pricepoint.operators.conform import clean_code_sql

ENRICHED_COLUMNS = [
    "source", "sales_id", "sale_date", "item_id", "store_id", "quantity", "sale_price",
    "department_number", "department_category_number", "unit_cost", "usd_rate",
    "year_week_number", "fiscal_year", "month_number", "quarter_number",
    "revenue_usd", "cost_usd", "profit_usd",
]


def clean_item_keys(items: DataFrame, departments: DataFrame) -> DataFrame:
    """Items with integer department keys and the department descriptions.

    A key such as ``dept-num:2`` becomes the whole number after its last
    colon; anything else becomes null.
    """
    keys = ["department_number", "department_category_number", "department_sub_catg_number"]
    cleaned = items.selectExpr(
        "item_id",
        *[f"{whole_number_sql(f'substring_index({c}, {chr(39)}:{chr(39)}, -1)')} AS {c}"
          for c in keys],
        "unit_cost")
    descriptions = departments.select(*keys, "department_description",
                                      "department_category_description",
                                      "department_sub_catg_desc")
    return (cleaned.join(descriptions, keys, "left")
            .select("item_id", *keys, "department_description",
                    "department_category_description", "department_sub_catg_desc", "unit_cost"))


def usd_rates(currencies: DataFrame) -> DataFrame:
    """One rate per cleaned currency code; null when several rows share a code."""
    return (currencies
            .selectExpr(f"{clean_code_sql('currency_code')} AS currency_code",
                        "usd_exchange_rate")
            .where("currency_code IS NOT NULL")
            .groupBy("currency_code")
            .agg(F.expr("count(1) AS _n"), F.expr("first(usd_exchange_rate) AS _rate"))
            .selectExpr("currency_code", "CASE WHEN _n = 1 THEN _rate END AS usd_rate"))


def fiscal_lookup(calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by date text, with integer fiscal periods."""
    return calendar.selectExpr(
        "calendar_date AS _date_text", "year_week_number",
        "CAST(year_week_number DIV 100 AS INT) AS fiscal_year",
        f"{whole_number_sql('month_number')} AS month_number",
        f"{whole_number_sql('quarter_number')} AS quarter_number")


def usd_measures_sql() -> list[str]:
    """Revenue, cost and profit in US dollars.

    Price is in the sale's currency and the rate is dollars per unit of it;
    cost is already in dollars.  quantity x price is exact in decimal and
    becomes a double only when the double rate or cost enters.
    """
    revenue = "CAST(quantity * sale_price AS DOUBLE) * usd_rate"
    cost = "CAST(quantity AS DOUBLE) * unit_cost"
    return [f"{revenue} AS revenue_usd", f"{cost} AS cost_usd",
            f"{revenue} - {cost} AS profit_usd"]


def enrich_sales(priced: DataFrame, items: DataFrame, currencies: DataFrame,
                 calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach category, cost, rate and fiscal periods; compute USD measures.

    ``items`` is the output of :func:`clean_item_keys`; ``currencies`` and
    ``calendar`` are loaded dimension rows; ``keep`` names further columns
    of ``priced`` to carry through.
    """
    item_cols = items.select("item_id", "department_number",
                             "department_category_number", "unit_cost")
    joined = (priced
              .join(item_cols, "item_id", "left")
              .join(usd_rates(currencies), "currency_code", "left")
              .withColumn("_date_text", F.expr("date_format(sale_date, 'yyyy-MM-dd')"))
              .join(fiscal_lookup(calendar), "_date_text", "left"))
    return joined.selectExpr(*ENRICHED_COLUMNS[:15], *usd_measures_sql(), *keep)
