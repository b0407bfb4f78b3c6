"""Reviews for buyers: sales by hierarchy, what moved revenue, and what each store should keep.

Every report adds sales up by item and store first, so later steps (subtotals,
rankings, comparisons) see a row for each pair at most, however many sales
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEM_LEVELS = ["department_number", "department_category_number", "department_sub_catg_number"]
STORE_LEVELS = ["region_number", "market_number", "store_id"]
MEASURES = ["revenue_usd", "profit_usd"]


def _units(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.abs("quantity"))), F.lit(0)).cast("decimal(19,2)")


def sales_rollup(enriched: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales at every pair of an item level and a store level, subtotals included.

    Level 0 is the whole, 1 to 3 are ``ITEM_LEVELS`` and ``STORE_LEVELS``.
    Columns below a row's level are null; so is an unknown value, which forms
    a group of its own.  Returns are sales with a negative quantity.
    """
    sales = (enriched.where("sale_date IS NOT NULL")
             .groupBy(F.expr("CAST(trunc(sale_date, 'MM') AS DATE) AS month"), "item_id", "store_id", *ITEM_LEVELS[:2])
             .agg(F.count("*").alias("sales"), _units(F.col("quantity") > 0).alias("units_sold"),
                  _units(F.col("quantity") < 0).alias("units_returned"), *[F.sum(c).alias(c) for c in MEASURES])
             .join(items.select("item_id", ITEM_LEVELS[2]), "item_id", "left")
             .join(stores.select("store_id", *STORE_LEVELS[:2]), "store_id", "left"))
    levels = [["month", *ITEM_LEVELS[:i], *STORE_LEVELS[:j]] for i in range(4) for j in range(4)]

    def level(columns: list[str]) -> Column:
        return (3 - sum((F.grouping(c).cast("int") for c in columns), F.lit(0))).cast("int")

    return (sales.groupingSets(levels, "month", *ITEM_LEVELS, *STORE_LEVELS)
            .agg(level(ITEM_LEVELS).alias("item_level"), level(STORE_LEVELS).alias("store_level"),
                 F.sum("sales").alias("sales"),
                 *[F.sum(c).cast("decimal(19,2)").alias(c) for c in ("units_sold", "units_returned")],
                 *[F.round(F.sum(c), 10).alias(c) for c in MEASURES])
            .select("month", "item_level", "store_level", *ITEM_LEVELS, *STORE_LEVELS,
                    "sales", "units_sold", "units_returned", *MEASURES))


def revenue_bridge(enriched: DataFrame, earlier: tuple[str, str], later: tuple[str, str]) -> DataFrame:
    """What changed each department's revenue between two periods (first and last ``sale_date``).

    An item that a store sold in both periods changes revenue by its mean price
    (at the later units) and by its units (at the earlier price).  Revenue of
    items without units in one of the periods counts as new or dropped.
    Revenue before plus the four effects gives revenue after.
    """
    def in_period(period: tuple[str, str]) -> Column:
        return F.col("sale_date").between(*(F.lit(day).cast("date") for day in period))

    def total(column: str, period: tuple[str, str]) -> Column:
        return F.coalesce(F.sum(F.when(in_period(period), F.col(column))), F.lit(0))

    lines = (enriched.where(F.col("revenue_usd").isNotNull() & (in_period(earlier) | in_period(later)))
             .groupBy("department_number", "item_id", "store_id")
             .agg(total("quantity", earlier).cast("double").alias("u0"), total("revenue_usd", earlier).alias("r0"),
                  total("quantity", later).cast("double").alias("u1"), total("revenue_usd", later).alias("r1")))
    both = "u0 > 0 AND u1 > 0"
    effects = {
        "revenue_before_usd": "r0",
        "price_effect_usd": f"CASE WHEN {both} THEN r1 - u1 * (r0 / u0) END",
        "volume_effect_usd": f"CASE WHEN {both} THEN (u1 - u0) * (r0 / u0) END",
        "new_usd": f"CASE WHEN NOT ({both}) THEN r1 END",
        "dropped_usd": f"CASE WHEN NOT ({both}) THEN -r0 END",
        "revenue_after_usd": "r1",
    }
    return lines.groupBy("department_number").agg(
        *[F.expr(f"round(coalesce(sum({effect}), 0), 10)").alias(name) for name, effect in effects.items()])


def assortment_review(prices: DataFrame, sales: DataFrame, year_sales: DataFrame, review_date: str) -> DataFrame:
    """What every priced item earned its store in a year, and which items carry the store.

    ``prices`` has one row for each item and store; ``sales`` are all sales, of
    which only item, store, date and quantity are read, and ``year_sales`` the
    enriched ones of the year.  Ranked by revenue, the items that bring a
    store's first 80 % are class A, those up to 95 % class B, the rest class C.
    Items without revenue have no class.
    """
    key = ["item_id", "store_id"]
    last = (sales.where((F.col("quantity") > 0) & (F.col("sale_date") <= F.lit(review_date).cast("date")))
            .groupBy(*key).agg(F.max("sale_date").alias("last_sale_date")))
    earned = year_sales.groupBy(*key).agg(F.sum("quantity").alias("units"),
                                          *[F.round(F.sum(c), 10).alias(c) for c in MEASURES])
    found = (prices.join(last, key, "left").join(earned, key, "left")
             .withColumn("units", F.coalesce("units", F.lit(0)).cast("decimal(19,2)")))
    # Exact sums, so that a share of just 80 or 95 % falls on its right side.
    ranked = F.col("revenue_usd") > 0
    amount = F.when(ranked, F.col("revenue_usd")).cast("decimal(25,10)")
    store = Window.partitionBy("store_id")
    before = F.coalesce(F.sum(amount).over(store.orderBy(F.when(ranked, F.col("revenue_usd")).desc_nulls_last(), "item_id")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("decimal(35,10)"))
    return (found.withColumns({"_before": before, "_all": F.sum(amount).over(store)})
            .withColumn("sales_class", F.when(ranked, F.expr(
                "CASE WHEN _before * 20BD < _all * 16BD THEN 'A' WHEN _before * 20BD < _all * 19BD THEN 'B' ELSE 'C' END")))
            .select(*prices.columns, "last_sale_date", "units", *MEASURES, "sales_class"))
