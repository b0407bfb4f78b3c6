"""Business KPIs over enriched sales.

Each KPI is one aggregation by period (map-side combined, so a hot day or
store never gathers raw rows in one task) followed, for top-k reports, by a
``row_number`` filter that Spark plans as a per-partition group limit before
the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Output column names of each reporting grain, in key order.
GRAINS = {
    "day": [("sale_date", "day")],
    "week": [("year_week_number", "year_week_number")],
    "month": [("fiscal_year", "fiscal_year"), ("month_number", "month_number")],
    "quarter": [("fiscal_year", "fiscal_year"), ("quarter_number", "quarter_number")],
}


def _period(grain: str):
    cols = GRAINS[grain]
    present = F.lit(True)
    for src, _ in cols:
        present = present & F.col(src).isNotNull()
    return [F.col(src).alias(out) for src, out in cols], [out for _, out in cols], present


def sales_totals(enriched: DataFrame, grain: str) -> DataFrame:
    """Units, unpriced units and revenue in US dollars per period."""
    period, names, present = _period(grain)
    return (enriched.where(present)
            .groupBy(*period)
            .agg(F.sum("quantity").alias("units"),
                 F.coalesce(F.sum(F.when(F.col("sale_price").isNull(), F.col("quantity"))),
                            F.lit(0).cast("decimal(19,2)")).alias("unpriced_units"),
                 F.sum("revenue_usd").alias("revenue_usd")))


def top_k_per_group(df: DataFrame, groups: list[str], measure: str,
                    tie_keys: list[str], k: int) -> DataFrame:
    """Rows ranked 1..k within each group: measure descending with nulls
    last, then the tie keys ascending; ``rank`` has no ties."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last(),
                                            *[F.col(c).asc() for c in tie_keys])
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def top_profit(enriched: DataFrame, grain: str, entity: str, k: int = 5) -> DataFrame:
    """The k most profitable ``entity`` values (item_id or store_id) per period."""
    period, names, present = _period(grain)
    sums = (enriched
            .where(F.col("profit_usd").isNotNull() & F.col(entity).isNotNull() & present)
            .groupBy(*period, entity)
            .agg(F.sum("profit_usd").alias("profit_usd")))
    return (top_k_per_group(sums, names, "profit_usd", [entity], k)
            .select(*names, F.col("rank").cast("int"), entity, "profit_usd"))


def top_categories(enriched: DataFrame, by: str, k: int = 5) -> DataFrame:
    """The k best-selling (department, category) pairs per day, by US-dollar
    amount (``by='amount'``) or units (``by='quantity'``)."""
    measure = {"amount": "revenue_usd", "quantity": "quantity"}[by]
    cat = ["department_number", "department_category_number"]
    sums = (enriched
            .where(F.col(cat[0]).isNotNull() & F.col(cat[1]).isNotNull()
                   & F.col("sale_date").isNotNull())
            .groupBy(F.col("sale_date").alias("day"), *cat)
            .agg(F.sum(measure).alias("value")))
    return (top_k_per_group(sums, ["day"], "value", cat, k)
            .select("day", F.col("rank").cast("int"), *cat, "value"))


def daily_profit_pct(enriched: DataFrame) -> DataFrame:
    """Revenue, cost and profit per day over fully known rows, and profit as
    a percentage of cost (null when cost is zero)."""
    return (enriched
            .where(F.col("profit_usd").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy(F.col("sale_date").alias("day"))
            .agg(F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("cost_usd").alias("cost_usd"),
                 F.sum("profit_usd").alias("profit_usd"))
            .withColumn("profit_pct",
                        F.try_divide(F.col("profit_usd") * 100,
                                     F.when(F.col("cost_usd") != 0, F.col("cost_usd")))))


def store_day_profit(enriched: DataFrame) -> DataFrame:
    """Revenue, cost and profit of every store on every day.

    ``unknown_sales`` counts the sales whose profit is unknown; the sums are
    over the others.
    """
    known = F.col("profit_usd").isNotNull()
    return (enriched.where("sale_date IS NOT NULL AND store_id IS NOT NULL")
            .groupBy(F.col("sale_date").alias("day"), "store_id")
            .agg(F.count("*").alias("sales"), F.count_if(~known).alias("unknown_sales"),
                 *[F.sum(F.when(known, F.col(c))).alias(c) for c in ("revenue_usd", "cost_usd", "profit_usd")]))


def comparable_store_sales(enriched: DataFrame, stores: DataFrame) -> DataFrame:
    """Growth of revenue per month and market over stores that also sold a year earlier."""
    monthly = (enriched.where("revenue_usd IS NOT NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL")
               .groupBy("store_id", F.expr("CAST(trunc(sale_date, 'MM') AS DATE) AS month"))
               .agg(F.sum("revenue_usd").alias("revenue_usd")))
    earlier = monthly.select("store_id", F.add_months("month", 12).alias("month"),
                             F.col("revenue_usd").alias("prior_revenue_usd"))
    growth = 100 * (F.col("revenue_usd") - F.col("prior_revenue_usd")) / F.col("prior_revenue_usd")
    return (monthly.join(earlier, ["store_id", "month"])
            .join(stores.select("store_id", "market_number"), "store_id", "left")
            .groupBy("month", "market_number")
            .agg(F.count("*").alias("stores"), F.sum("revenue_usd").alias("revenue_usd"),
                 F.sum("prior_revenue_usd").alias("prior_revenue_usd"))
            .withColumn("growth_pct", F.when(F.col("prior_revenue_usd") >= 0.01, growth)))


# The KPI tables of the dashboards: the period they report on, and how each is computed from enriched sales.
KPI_TABLES = {
    "sales_totals_day": ("day", lambda e: sales_totals(e, "day")),
    "sales_totals_week": ("week", lambda e: sales_totals(e, "week")),
    "sales_totals_quarter": ("quarter", lambda e: sales_totals(e, "quarter")),
    "top_categories_amount": ("day", lambda e: top_categories(e, "amount")),
    "top_categories_quantity": ("day", lambda e: top_categories(e, "quantity")),
    "top_profit_items_day": ("day", lambda e: top_profit(e, "day", "item_id")),
    "top_profit_items_week": ("week", lambda e: top_profit(e, "week", "item_id")),
    "top_profit_items_quarter": ("quarter", lambda e: top_profit(e, "quarter", "item_id")),
    "top_profit_stores_day": ("day", lambda e: top_profit(e, "day", "store_id")),
    "top_profit_stores_week": ("week", lambda e: top_profit(e, "week", "store_id")),
    "top_profit_stores_month": ("month", lambda e: top_profit(e, "month", "store_id")),
    "top_profit_stores_quarter": ("quarter", lambda e: top_profit(e, "quarter", "store_id")),
    "daily_profit_pct": ("day", daily_profit_pct),
}
