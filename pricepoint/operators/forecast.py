"""Item demand forecast from weekly sales, and its error on past weeks.

Weeks run from Saturday to Friday, and only those that lie wholly within the
first to last sale date count.  The forecast for a week is an item's mean
weekly demand in the weeks before it; weeks without sales count as zero.
Sales are summed per item and week first, so a hot item costs no more than
any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepoint.functions import fiscal

UNITS = "decimal(19,2)"


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units per item and week (``week_start``, a Saturday) of all dated sales."""
    start = F.expr(f"date_sub(sale_date, {fiscal.week_day_nbr('sale_date')} - 1)")
    return (sales.where("item_id IS NOT NULL AND sale_date IS NOT NULL")
            .groupBy("item_id", start.alias("week_start"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(UNITS).alias("units")))


def complete_weeks(sales: DataFrame) -> tuple[dt.date, int]:
    """The first complete week of all dated sales, and the number of complete weeks."""
    first, last = (sales.where("item_id IS NOT NULL AND sale_date IS NOT NULL")
                   .agg(F.min("sale_date"), F.max("sale_date")).first())
    if first is None:
        return dt.date(1970, 1, 3), 0
    start = first + dt.timedelta(days=(5 - first.weekday()) % 7)
    return start, max(0, ((last - start).days + 1) // 7)


def forecast_next_week(sales: DataFrame, window_weeks: int = 8) -> DataFrame:
    """Per item: forecast units for the week after the last complete one.

    Every item with a dated sale has a row; one without sales in the window
    has a forecast of 0.  With fewer complete weeks than ``window_weeks`` the
    window holds those there are; without any the forecast is null.
    ``weekly_trend`` is the least-squares slope over the window.
    """
    start, weeks = complete_weeks(sales)
    n = min(window_weeks, weeks)
    next_week = F.lit(start + dt.timedelta(days=7 * weeks))
    age = F.datediff(next_week, "week_start") / 7
    recent = age.between(1, n)
    x, y = n - age, F.col("units").cast("double")
    per_item = weekly_units(sales).groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(recent, y)), F.lit(0.0)).alias("sy"),
        F.coalesce(F.sum(F.when(recent, x * y)), F.lit(0.0)).alias("sxy"),
        F.count_if(recent).cast("int").alias("weeks_with_sales"))
    # Sums of 0 .. n-1 and of their squares.
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.try_divide(F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy"), F.lit(n * sxx - sx * sx))
    return per_item.select(
        "item_id", next_week.alias("forecast_week_start"),
        F.expr(fiscal.year_week_number(f"DATE'{start + dt.timedelta(days=7 * weeks)}'")).alias("forecast_year_week"),
        F.try_divide(F.col("sy"), F.lit(float(n))).alias("forecast_units"), slope.alias("weekly_trend"),
        "weeks_with_sales", F.col("sy").alias("window_units"))


def forecast_accuracy(sales: DataFrame, windows: tuple[int, ...] = (4, 8, 13)) -> DataFrame:
    """Error of the forecast on past weeks for several window lengths.

    An item is tested in each complete week after that of its first sale that
    has as many complete weeks before it as the longest window, so all windows
    are judged on the same weeks.  One row per window and item, and one per
    window with a null ``item_id`` over all items.
    """
    sales = sales.where("quantity IS NOT NULL")
    start, weeks = complete_weeks(sales)
    longest = max(windows)
    week = (F.datediff("week_start", F.lit(start)) / 7).cast("int")
    sold = weekly_units(sales).select("item_id", week.alias("week"), "units")
    # A row for each week from the first sale on; earlier weeks are zero and add nothing to a window.
    every = (sold.groupBy("item_id").agg(F.min("week").alias("first_week"))
             .where(F.col("first_week") < weeks)
             .select("item_id", "first_week", F.explode(F.sequence(
                 F.greatest("first_week", F.lit(0)), F.lit(max(weeks - 1, 0)))).alias("week")))
    units = every.join(sold, ["item_id", "week"], "left").withColumn("units", F.coalesce("units", F.lit(0).cast(UNITS)))
    by_week = Window.partitionBy("item_id").orderBy("week")
    before = {n: F.coalesce(F.sum("units").over(by_week.rowsBetween(-n, -1)), F.lit(0)) for n in windows}
    tested = units.select("*", *(total.alias(f"before_{n}") for n, total in before.items())).where(
        (F.col("week") >= longest) & (F.col("week") > F.col("first_week")))
    tests = tested.select("item_id", "units", F.inline(F.array(*(
        F.struct(F.lit(n).alias("window_weeks"), F.col(f"before_{n}").alias("before")) for n in windows))))
    # Sums stay exact decimals and are divided by the window length once.
    per_item = tests.groupBy("window_weeks", "item_id").agg(
        F.count("*").alias("tests"), F.sum("units").alias("units"), F.sum("before").alias("before"),
        F.sum(F.abs(F.col("before") - F.col("units") * F.col("window_weeks"))).alias("error"))
    sums = [F.sum(c).alias(c) for c in ("tests", "units", "before", "error")]
    overall = per_item.groupBy("window_weeks").agg(*sums).withColumn("item_id", F.lit(None).cast("long"))
    mean = lambda total: F.col(total).cast("double") / F.col("window_weeks")
    return per_item.unionByName(overall).select(
        "window_weeks", "item_id", "tests", F.col("units").cast(UNITS).alias("units"),
        F.round(mean("before"), 6).alias("forecast_units"), (mean("error") / F.col("tests")).alias("mean_abs_error"))
