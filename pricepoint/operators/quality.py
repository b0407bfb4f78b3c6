"""Data-quality reports over sales and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepoint.functions.parsing import text_timestamp
from pricepoint.operators import pricing


def unpriced_sales(priced: DataFrame) -> DataFrame:
    """Per sale date and store, the sales no change could price."""
    return (priced.where(F.col("sale_price").isNull())
            .groupBy("sale_date", "store_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("quantity").alias("units"),
                 F.count(F.when(F.col("price_basis") == "none", 1)).alias("no_change"),
                 F.count(F.when(F.col("price_basis") == "before_first", 1)).alias("before_first")))


def repriced_sale_days(sales: DataFrame, prices: DataFrame,
                       bucket_seconds: int = pricing.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Days whose sales change price once live changes join the history.

    Only sales of an item and store that has a usable live change can change
    price, so only those are priced: the semi-join keeps the work proportional
    to the live changes rather than to all of history.  One pricing finds both
    prices.  Each row of a repeated id is compared with all rows of that id.
    """
    usable = pricing.usable_changes(prices)
    live_keys = usable.where(F.col("source") == "live").select(*pricing.KEY).distinct()
    affected = sales.where("sales_id IS NOT NULL").join(live_keys, pricing.KEY, "left_semi")
    priced = pricing.price_sales_as_of(affected, usable, bucket_seconds, known="source = 'history'")
    before = "collect_list(struct(known_sale_price AS price)) OVER (PARTITION BY source, sales_id)"
    return (priced.selectExpr("sale_date", "quantity", "sale_price", f"{before} AS before")
            .selectExpr("sale_date", "quantity", "sale_price", "inline(before)")
            .where("NOT (sale_price <=> price)")
            .groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("repriced_sales"),
                 F.sum("quantity").alias("repriced_units")))


def store_currency_check(sales: DataFrame) -> DataFrame:
    """Stores whose sales carry two or more currency codes.

    The set of codes per store is bounded by the number of currencies, so
    collecting it is safe however many sales a store has.
    """
    return (sales.where(F.col("store_id").isNotNull() & F.col("currency_code").isNotNull())
            .groupBy("store_id")
            .agg(F.array_sort(F.collect_set("currency_code")).alias("currency_codes"),
                 F.count(F.lit(1)).alias("sales"))
            .where(F.size("currency_codes") >= 2))


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])


def live_event_rejects(sales_events: DataFrame, price_events: DataFrame) -> DataFrame:
    """Live rows that cannot be used, with their reasons in a fixed order."""
    sale = sales_events.select(
        F.lit("sale").alias("kind"), F.col("sales_id").alias("id"),
        _reasons([("bad_time", text_timestamp("sales_timestamp").isNull()),
                  ("no_item", F.col("item_id").isNull()),
                  ("no_store", F.col("store_id").isNull()),
                  ("no_quantity", F.col("sold_unit_quantity").isNull())]).alias("reasons"))
    price = price_events.select(
        F.lit("price").alias("kind"), F.col("event_id").alias("id"),
        _reasons([("bad_time", text_timestamp("price_chng_activation_ts").isNull()),
                  ("no_item", F.col("item_id").isNull()),
                  ("no_store", F.col("store_id").isNull()),
                  ("no_price", F.col("curr_price_amt").isNull())]).alias("reasons"))
    return sale.unionByName(price).where(F.col("reasons") != "")


def count_keys(check_name: str, rows: DataFrame, keys: list[str], known: DataFrame) -> DataFrame:
    """How many of ``rows`` have each key, and whether it is 'known', 'missing' or 'null'.

    ``known`` holds the keys of a dimension under the same names; a key is
    null if any part of it is.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    found = counts.join(known.select(*keys, F.lit("known").alias("_known")).distinct(), keys, "left")
    complete = F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    return found.select(F.lit(check_name).alias("check_name"),
                        F.to_json(F.array(*(F.col(k).cast("string") for k in keys))).alias("key"), "row_count",
                        F.when(~complete, "null").otherwise(F.coalesce("_known", F.lit("missing"))).alias("status"))


def summarise_keys(counted: DataFrame, check_names: list[str]) -> DataFrame:
    """One row for each check, also for those that had no rows."""
    rows = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, F.col("row_count"))), F.lit(0))
    names = counted.sparkSession.createDataFrame([(n,) for n in check_names], "check_name string")
    return names.join(counted, "check_name", "left").groupBy("check_name").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), rows("null").alias("null_rows"),
        rows("missing").alias("orphan_rows"), F.count_if(F.col("status") == "missing").alias("orphan_keys"))
