"""One callable per report or job, each taking ``(spark, source_dir)``.

Every function reads the raw tables in ``source_dir`` and returns the
result DataFrame without collecting it.  Jobs that must also write tables
(loads, refreshes, imports) write below the session's shared work folder and
return what they wrote, read back.  They take a :class:`Warehouse` to replace
its earlier tables; without one they open a new one below the work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.functions.fiscal import fiscal_attributes_sql
from pricepoint.functions.parsing import text_timestamp_sql
from pricepoint.operators import (clustering, conform, dimensions, enrich, forecast, kpis,
                                  legacy, merchandising, price_effects, pricing, profile, quality, reports)
from pricepoint.operators.enrich import ENRICHED_COLUMNS
from pricepoint.operators.conform import CONFORMED_PRICE_COLUMNS, CONFORMED_SALES_COLUMNS
from pricepoint.plans import warehouse_jobs
from pricepoint.plans.inputs import RetailInputs
from pricepoint.session import new_work_dir, work_root
from pricepoint.sources import raw
from pricepoint.sources.warehouse import CatalogDatabase, Warehouse
from pricepoint.streaming.daily_kpis import DailyKpis
from pricepoint.streaming.keyed import KeyedCopy

# The moment used by the point-in-time price report when none is given.
DEFAULT_AS_OF = "2020-06-01 00:00:00"

# The years compared by the revenue bridge, and the date of the assortment review, when none are given.
BRIDGE_YEARS = ("2019-02-01", "2020-01-31"), ("2020-02-01", "2021-01-31")
REVIEW_DATE = "2021-01-30"


# --- conformed facts and pricing -------------------------------------------------

def history_live_sales(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """All sales, history and live, written once as a warehouse table
    partitioned by sale_date and returned as stored."""
    warehouse = warehouse or _fresh_warehouse(spark, "conformed_sales")[0]
    return warehouse_jobs.write_by_date(
        RetailInputs(spark, source_dir).conformed_sales, warehouse, "history_live_sales",
        "sale_date", CONFORMED_SALES_COLUMNS)


def history_live_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return RetailInputs(spark, source_dir).conformed_prices().select(*CONFORMED_PRICE_COLUMNS)


def price_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return RetailInputs(spark, source_dir).priced_sales


def price_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_ranges(RetailInputs(spark, source_dir).pricing_changes)


def prices_as_of(spark: SparkSession, source_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    return pricing.prices_as_of(RetailInputs(spark, source_dir).pricing_changes, at)


def broken_price_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.broken_price_chains(RetailInputs(spark, source_dir).conformed_prices())


def price_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_change_summary(RetailInputs(spark, source_dir).conformed_prices())


def enrich_sales(spark: SparkSession, source_dir: str,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Priced and enriched sales, written once partitioned by sale_date (the
    table every KPI reads) and returned as stored."""
    warehouse = warehouse or _fresh_warehouse(spark, "enriched_sales")[0]
    return warehouse_jobs.write_by_date(
        RetailInputs(spark, source_dir).enriched_sales, warehouse, "enriched_sales",
        "sale_date", ENRICHED_COLUMNS)


def clean_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return RetailInputs(spark, source_dir).clean_items


def fiscal_period_derive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fiscal attributes of every sale date, by the chain's fiscal rule."""
    dates = (RetailInputs(spark, source_dir).conformed_sales
             .where(F.col("sale_date").isNotNull())
             .select(F.col("sale_date").alias("calendar_date")).distinct())
    return dates.selectExpr("calendar_date", *fiscal_attributes_sql("calendar_date"))


# --- KPIs ------------------------------------------------------------------------

def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return RetailInputs(spark, source_dir).enriched_sales


def sales_totals_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_totals(_enriched(spark, source_dir), "day")


def sales_totals_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_totals(_enriched(spark, source_dir), "week")


def sales_totals_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_totals(_enriched(spark, source_dir), "quarter")


def top_categories_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_categories(_enriched(spark, source_dir), "amount")


def top_categories_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_categories(_enriched(spark, source_dir), "quantity")


def top_profit_items_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "day", "item_id")


def top_profit_items_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "week", "item_id")


def top_profit_items_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "quarter", "item_id")


def top_profit_stores_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "day", "store_id")


def top_profit_stores_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "week", "store_id")


def top_profit_stores_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "month", "store_id")


def top_profit_stores_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_profit(_enriched(spark, source_dir), "quarter", "store_id")


def daily_profit_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_profit_pct(_enriched(spark, source_dir))


def store_day_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.store_day_profit(_enriched(spark, source_dir))


def comparable_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RetailInputs(spark, source_dir)
    return kpis.comparable_store_sales(inputs.enriched_sales, inputs.dimension("store"))


def price_change_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RetailInputs(spark, source_dir)
    return price_effects.price_change_margin(
        pricing.price_ranges(inputs.pricing_changes), inputs.conformed_sales,
        inputs.dimension("item"), inputs.dimension("currency"))


def price_change_response(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RetailInputs(spark, source_dir)
    prices = conform.conform_prices(inputs.price_history, inputs.price_events,
                                    distinct_history=False, keep=("price_change_reason",))
    return price_effects.price_change_response(
        pricing.price_ranges(inputs.pricing_changes), inputs.conformed_sales, prices)


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales at every level of the item and store hierarchies."""
    inputs = RetailInputs(spark, source_dir)
    return merchandising.sales_rollup(inputs.enriched_sales, inputs.clean_items, inputs.dimension("store"))


def revenue_bridge(spark: SparkSession, source_dir: str, earlier: tuple[str, str] = BRIDGE_YEARS[0],
                   later: tuple[str, str] = BRIDGE_YEARS[1]) -> DataFrame:
    """How much prices, volume, new and dropped items changed each department's revenue."""
    sales = RetailInputs(spark, source_dir).enriched_between(min(earlier[0], later[0]), max(earlier[1], later[1]))
    return merchandising.revenue_bridge(sales, earlier, later)


def assortment_review(spark: SparkSession, source_dir: str, review_date: str = REVIEW_DATE) -> DataFrame:
    """Every store's priced items with what they earned in the 364 days up to the review."""
    inputs = RetailInputs(spark, source_dir)
    day = dt.date.fromisoformat(review_date)
    year = inputs.enriched_between((day - dt.timedelta(363)).isoformat(), review_date)
    prices = pricing.prices_as_of(inputs.pricing_changes, f"{day + dt.timedelta(1)} 00:00:00")
    return merchandising.assortment_review(prices, inputs.conformed_sales, year, review_date)


# --- data quality ----------------------------------------------------------------

def unpriced_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unpriced_sales(RetailInputs(spark, source_dir).priced_sales)


def repriced_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = RetailInputs(spark, source_dir)
    return quality.repriced_sale_days(inputs.conformed_sales, inputs.pricing_changes,
                                      inputs.bucket_seconds)


def store_currency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.store_currency_check(RetailInputs(spark, source_dir).conformed_sales)


def live_event_rejects(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Live rows that cannot be used, written to a quarantine table and returned as stored."""
    warehouse = warehouse or _fresh_warehouse(spark, "quarantine")[0]
    inputs = RetailInputs(spark, source_dir)
    warehouse.overwrite(quality.live_event_rejects(inputs.sales_events, inputs.price_events),
                        "live_event_rejects")
    return warehouse.table("live_event_rejects")


def warehouse_key_check(spark: SparkSession, source_dir: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Keys of sales, prices and items that no dimension row has.

    The table ``missing_keys`` lists them with their numbers of rows; the
    result counts them per check.
    """
    warehouse = warehouse or _fresh_warehouse(spark, "key_check")[0]
    inputs = RetailInputs(spark, source_dir)
    sales = inputs.conformed_sales.withColumn("calendar_date", F.col("sale_date").cast("string"))
    currencies = inputs.dimension("currency").select(conform.clean_code("currency_code").alias("currency_code"))
    departments = ["department_number", "department_category_number", "department_sub_catg_number"]
    checks = {
        "sales_item": (sales, ["item_id"], inputs.dimension("item")),
        "sales_store": (sales, ["store_id"], inputs.dimension("store")),
        "sales_currency": (sales, ["currency_code"], currencies),
        "sales_date": (sales, ["calendar_date"], inputs.dimension("calendar")),
        "price_item": (inputs.conformed_prices(), ["item_id"], inputs.dimension("item")),
        "price_store": (inputs.conformed_prices(), ["store_id"], inputs.dimension("store")),
        "item_department": (inputs.clean_items, departments, inputs.dimension("department")),
    }
    for i, (name, (rows, keys, known)) in enumerate(checks.items()):
        counted = quality.count_keys(name, rows, keys, known)
        every = counted if i == 0 else every.unionByName(counted)
    warehouse.overwrite(every, "checked_keys")
    counted = warehouse.table("checked_keys")
    warehouse.overwrite(counted.where("status = 'missing'").drop("status"), "missing_keys")
    return quality.summarise_keys(counted, list(checks))


# --- the original event report chain ---------------------------------------------

def _events(spark: SparkSession, source_dir: str):
    inputs = RetailInputs(spark, source_dir)
    return inputs.price_events, inputs.sales_events, spark.conf.get("spark.sql.session.timeZone")


def legacy_item_day_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.item_day_count(*_events(spark, source_dir))


def legacy_item_price_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.item_price_count(*_events(spark, source_dir))


def legacy_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.item_totals(*_events(spark, source_dir))


def legacy_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.store_totals(*_events(spark, source_dir))


def legacy_dated_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.dated_totals(*_events(spark, source_dir))


def legacy_daily_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy.daily_total(*_events(spark, source_dir))


# --- dashboard reports ------------------------------------------------------------

def price_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_by_minute(*_events(spark, source_dir))


def price_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.box_stats(price_by_minute(spark, source_dir))


def price_box_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.box_stats_approx(price_by_minute(spark, source_dir))


def extract_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.extract_measures(*_events(spark, source_dir))


# --- cars and demand ---------------------------------------------------------------

def _cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return RetailInputs(spark, source_dir).read(raw.CAR_SPECS)


def car_numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.numeric_summary(_cars(spark, source_dir), clustering.CAR_NUMERIC)


def car_cluster_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = clustering.feature_rows(_cars(spark, source_dir), clustering.CAR_FEATURES)
    model = clustering.fit_kmeans(rows, clustering.CAR_FEATURES, k=4)
    return clustering.centers_frame(spark, model, clustering.CAR_FEATURES)


def car_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = clustering.feature_rows(_cars(spark, source_dir), clustering.CAR_FEATURES)
    model = clustering.fit_kmeans(rows, clustering.CAR_FEATURES, k=4)
    return clustering.assign(model, rows, clustering.CAR_FEATURES)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_next_week(RetailInputs(spark, source_dir).conformed_sales)


def demand_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(RetailInputs(spark, source_dir).conformed_sales)


# --- warehouse loads ---------------------------------------------------------------

def _fresh_warehouse(spark: SparkSession, purpose: str):
    """A new warehouse and staging database below the session's work folder."""
    root = work_root(spark)
    warehouse = Warehouse.fresh(spark, root, purpose)
    database = CatalogDatabase(Warehouse(spark, warehouse.name + "_db",
                                         warehouse.location + "_db"))
    return warehouse, database


def _dimension_load(spark: SparkSession, source_dir: str, name: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    fresh, database = _fresh_warehouse(spark, f"{name}_load")
    return warehouse_jobs.load_dimension_table(
        RetailInputs(spark, source_dir).lines(name), dimensions.SPECS[name], warehouse or fresh, database)


def calendar_load(spark: SparkSession, source_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    return _dimension_load(spark, source_dir, "calendar", warehouse)


def department_load(spark: SparkSession, source_dir: str,
                    warehouse: Warehouse | None = None) -> DataFrame:
    return _dimension_load(spark, source_dir, "department", warehouse)


def store_load(spark: SparkSession, source_dir: str,
               warehouse: Warehouse | None = None) -> DataFrame:
    return _dimension_load(spark, source_dir, "store", warehouse)


def currency_load(spark: SparkSession, source_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    return _dimension_load(spark, source_dir, "currency", warehouse)


def item_load(spark: SparkSession, source_dir: str,
              warehouse: Warehouse | None = None) -> DataFrame:
    return _dimension_load(spark, source_dir, "item", warehouse)


def price_history_load(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    warehouse = warehouse or _fresh_warehouse(spark, "price_history_load")[0]
    return warehouse_jobs.load_history_table(
        RetailInputs(spark, source_dir).read(raw.PRICE_HISTORY),
        conform.PRICE_HISTORY_FIELDS, warehouse, "price_history", "business_date")


def sales_history_load(spark: SparkSession, source_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    warehouse = warehouse or _fresh_warehouse(spark, "sales_history_load")[0]
    return warehouse_jobs.load_history_table(
        RetailInputs(spark, source_dir).read(raw.SALES_HISTORY),
        conform.SALES_HISTORY_FIELDS, warehouse, "sales_history", "scan_date")


def _events_import(spark: SparkSession, source_dir: str, table: str, key: str) -> DataFrame:
    warehouse, database = _fresh_warehouse(spark, f"{table}_import")
    database.overwrite(RetailInputs(spark, source_dir).read(table), table)
    return warehouse_jobs.import_table(database, table, key, warehouse, table)


def price_events_import(spark: SparkSession, source_dir: str) -> DataFrame:
    return _events_import(spark, source_dir, raw.PRICE_EVENTS, "event_id")


def sales_events_import(spark: SparkSession, source_dir: str) -> DataFrame:
    return _events_import(spark, source_dir, raw.SALES_EVENTS, "sales_id")


# The warehouse tables written by the loads, in load order.
WAREHOUSE_TABLES = ["calendar", "department", "item", "store", "currency", "price_history",
                    "sales_history", "price_events", "sales_events"]


def load_warehouse(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> Warehouse:
    """Run every load into one warehouse: the five dimensions (staged and
    promoted in a new database), both histories and both event imports."""
    fresh, database = _fresh_warehouse(spark, "retail")
    warehouse = warehouse or fresh
    inputs = RetailInputs(spark, source_dir)
    for name, spec in dimensions.SPECS.items():
        warehouse_jobs.load_dimension_table(inputs.lines(name), spec, warehouse, database)
    warehouse_jobs.load_history_table(inputs.read(raw.PRICE_HISTORY),
                                      conform.PRICE_HISTORY_FIELDS, warehouse,
                                      "price_history", "business_date")
    warehouse_jobs.load_history_table(inputs.read(raw.SALES_HISTORY),
                                      conform.SALES_HISTORY_FIELDS, warehouse,
                                      "sales_history", "scan_date")
    for table, (key, columns) in raw.EVENT_IMPORTS.items():
        database.overwrite(inputs.read(table), table)
        warehouse_jobs.import_table(database, table, key, warehouse, table, columns, replace=True)
    return warehouse


def open_warehouse(spark: SparkSession, name: str = "retail_warehouse", root: str | None = None) -> Warehouse:
    """The named warehouse below ``root`` (by default the shared work folder), with the tables of earlier sessions."""
    return Warehouse.open(spark, name, f"{(root or work_root(spark)).rstrip('/')}/{name}")


def warehouse_build(spark: SparkSession, source_dir: str, name: str = "retail_warehouse",
                    root: str | None = None) -> DataFrame:
    """Build all nine tables under a name that later sessions can open, in place of an earlier build.

    Returns for each table how many input rows were read, written, rejected and dropped.
    """
    warehouse = load_warehouse(spark, source_dir, open_warehouse(spark, name, root))
    warehouse.save_catalog()
    inputs = RetailInputs(spark, source_dir)
    lines = {dimension: inputs.lines(dimension) for dimension in dimensions.SPECS}
    return warehouse_jobs.build_report(warehouse, {
        **lines, **{table: inputs.read(table) for table in WAREHOUSE_TABLES if table not in lines}})


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = load_warehouse(spark, source_dir)
    return warehouse_jobs.audit(warehouse, WAREHOUSE_TABLES)


def warehouse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, placeholders, distinct values, range and skew of every column after the loads."""
    warehouse = load_warehouse(spark, source_dir)
    return profile.profile_tables({name: warehouse.table(name) for name in WAREHOUSE_TABLES})


def dimension_warehouse_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions (promoting them into the database), then import
    them into a second warehouse in two key ranges each."""
    staging, database = _fresh_warehouse(spark, "dimension_stage")
    inputs = RetailInputs(spark, source_dir)
    for name, spec in dimensions.SPECS.items():
        warehouse_jobs.load_dimension_table(inputs.lines(name), spec, staging, database)
    target, _ = _fresh_warehouse(spark, "dimension_import")
    return warehouse_jobs.import_dimensions(spark, database, target)


def kpi_batch_refresh(spark: SparkSession, source_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Conform sales once (written by date), price and enrich them, write the
    enriched table once and every KPI table from it."""
    warehouse = warehouse or _fresh_warehouse(spark, "kpi_refresh")[0]
    inputs = RetailInputs(spark, source_dir)
    conformed = warehouse_jobs.write_by_date(inputs.conformed_sales, warehouse,
                                             "history_live_sales", "sale_date",
                                             CONFORMED_SALES_COLUMNS)
    priced = pricing.price_sales_as_of(conformed, inputs.pricing_changes, inputs.bucket_seconds)
    enriched = enrich.enrich_sales(priced, inputs.clean_items, inputs.dimension("currency"),
                                   inputs.dimension("calendar"))
    return warehouse_jobs.refresh_kpis(spark, enriched, warehouse)


def kpi_daily_refresh(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the histories, then the live rows of one insertion day after the other, and keep all KPI tables current.

    Returns what each load restated.  Rows without a readable insertion time
    come last.  With a ``state_dir`` the next run goes on from its state.
    """
    inputs = RetailInputs(spark, source_dir)
    job = DailyKpis(spark, state_dir or new_work_dir(spark, "daily-kpis"), inputs.sales_history, inputs.price_history,
                    inputs.clean_items, inputs.dimension("currency"), inputs.dimension("calendar"))
    job.bootstrap()
    inserted = F.to_date(F.expr(f"CASE WHEN ({text_timestamp_sql('row_insertion_dttm')}) IS NOT NULL "
                                "THEN substring(row_insertion_dttm, 1, 10) END"))
    live = [df.withColumn("_loaded", inserted) for df in (inputs.sales_events, inputs.price_events)]
    days = {r[0] for r in live[0].select("_loaded").union(live[1].select("_loaded")).distinct().collect()}
    for day in sorted(days, key=lambda d: (d is None, d)):
        job.load(day, *(df.where(F.col("_loaded").eqNullSafe(F.lit(day))).drop("_loaded") for df in live))
    return job.restatements()


# --- keyed copies of the live tables -------------------------------------------------

def _keyed_copy(spark: SparkSession, source_dir: str, table: str, key: str) -> DataFrame:
    """Load the live table into a new keyed copy twice; the second load
    replaces every row by key, so the copy equals one load."""
    rows = RetailInputs(spark, source_dir).read(table)
    copy = KeyedCopy(spark, new_work_dir(spark, f"{table}-keyed"), key)
    copy.load(rows)
    return copy.load(rows)


def sales_events_keyed_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _keyed_copy(spark, source_dir, raw.SALES_EVENTS, "sales_id")


def price_events_keyed_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _keyed_copy(spark, source_dir, raw.PRICE_EVENTS, "event_id")
