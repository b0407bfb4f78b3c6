"""The original event report chain, computed from per-item counts.

The original report joined every price event of an item with every sales
event of that item, joined the result to sales again for a store, and
aggregated the multiplied rows.  For an item with P price events and S sales
events that is P x S^2 rows -- quadratic in the busiest item.  Every figure
the chain prints is a function of small per-item aggregates, so these
operators compute them from those aggregates and never build the pairs:

* the extract holds, per price event, S^2 copies;
* the per-price amount join holds, per item, G x P x S^2 rows;
* the item total is P x S^4 x A, A being the sum of the item's prices.

Events are matched on non-null ``item_id`` only, as the original did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepoint.functions.parsing import text_timestamp_sql, utc_date_sql

WIDE = "decimal(38,0)"


def _price_rows(price_events: DataFrame, session_tz: str) -> DataFrame:
    start = text_timestamp_sql("price_chng_activation_ts")
    return (price_events.where("item_id IS NOT NULL")
            .selectExpr("item_id", f"{utc_date_sql(start, session_tz)} AS date",
                        "CAST(curr_price_amt AS DOUBLE) AS curr_price_amt",
                        "curr_price_amt AS _exact_price"))


def sales_per_item(sales_events: DataFrame) -> DataFrame:
    """S (sales events) and K (distinct stores, null counted once) per item."""
    return (sales_events.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).cast(WIDE).alias("S"),
                 (F.countDistinct("store_id")
                  + F.max(F.when(F.col("store_id").isNull(), 1).otherwise(0))).alias("K")))


def item_day_count(price_events: DataFrame, sales_events: DataFrame,
                   session_tz: str) -> DataFrame:
    """Extract rows per item and date of the price change: S^2 per event."""
    s = sales_per_item(sales_events)
    return (_price_rows(price_events, session_tz)
            .groupBy("item_id", "date").agg(F.count(F.lit(1)).alias("_n"))
            .join(s, "item_id")
            .select("item_id", "date", (F.col("_n") * F.col("S") * F.col("S"))
                    .cast("bigint").alias("count")))


def item_price_count(price_events: DataFrame, sales_events: DataFrame,
                     session_tz: str) -> DataFrame:
    """Extract rows per item, date and price, and amount = price x count."""
    s = sales_per_item(sales_events)
    return (_price_rows(price_events, session_tz)
            .groupBy("item_id", "date", "curr_price_amt").agg(F.count(F.lit(1)).alias("_n"))
            .join(s, "item_id")
            .select("item_id", "date", "curr_price_amt",
                    (F.col("_n") * F.col("S") * F.col("S")).cast("bigint").alias("count"))
            .withColumn("amount", F.col("curr_price_amt") * F.col("count")))


def item_totals(price_events: DataFrame, sales_events: DataFrame,
                session_tz: str) -> DataFrame:
    """Per item: rows of the amount join (G x P x S^2) and their amount total
    (P x S^4 x A), a double because it soon exceeds any exact type."""
    s = sales_per_item(sales_events)
    per_item = (_price_rows(price_events, session_tz)
                .groupBy("item_id")
                .agg(F.count(F.lit(1)).cast(WIDE).alias("P"),
                     F.sum("_exact_price").alias("A")))
    g = _group_counts(price_events, session_tz)
    p, n, amount = (F.col(c).cast("double") for c in ("P", "S", "A"))
    return (per_item.join(s, "item_id").join(g, "item_id")
            .select("item_id",
                    (F.col("G") * F.col("P") * F.col("S") * F.col("S")).cast("bigint")
                    .alias("item_count"),
                    (p * n * n * n * n * amount).alias("total")))


def _group_counts(price_events: DataFrame, session_tz: str) -> DataFrame:
    """G: distinct (date, price) groups per item, null values forming groups."""
    return (_price_rows(price_events, session_tz)
            .select("item_id", "date", "curr_price_amt").distinct()
            .groupBy("item_id").agg(F.count(F.lit(1)).cast(WIDE).alias("G")))


def store_totals(price_events: DataFrame, sales_events: DataFrame,
                 session_tz: str) -> DataFrame:
    """Each distinct store among an item's sales events, given the item's
    whole count and total."""
    stores = (sales_events.where(F.col("item_id").isNotNull())
              .select("item_id", "store_id").distinct())
    return (item_totals(price_events, sales_events, session_tz)
            .join(stores, "item_id")
            .select("item_id", "store_id", "item_count", "total"))


def dated_totals(price_events: DataFrame, sales_events: DataFrame,
                 session_tz: str) -> DataFrame:
    """Store totals repeated on each date the item's price changed.  The
    output is bounded by items x stores x change dates."""
    dates = (_price_rows(price_events, session_tz).select("item_id", "date").distinct())
    return (store_totals(price_events, sales_events, session_tz)
            .join(dates, "item_id")
            .select("item_id", "store_id", "item_count", "total", "date"))


def daily_total(price_events: DataFrame, sales_events: DataFrame,
                session_tz: str) -> DataFrame:
    """Per change date, the sum over items changed that day of K x total."""
    dates = (_price_rows(price_events, session_tz).select("item_id", "date").distinct())
    k = sales_per_item(sales_events).select("item_id", "K")
    return (item_totals(price_events, sales_events, session_tz)
            .join(k, "item_id").join(dates, "item_id")
            .groupBy("date")
            .agg(F.sum(F.col("total") * F.col("K")).alias("total")))
