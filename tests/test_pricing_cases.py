"""Hand-worked pricing and KPI cases on rows built here."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pricepoint.operators import enrich, kpis, pricing

T = dt.datetime
SALES_SCHEMA = ("source string, sales_id bigint, item_id bigint, store_id int, sale_ts timestamp, "
                "sale_date date, quantity decimal(9,2), scan_type int, currency_code string")
PRICE_SCHEMA = ("source string, event_id bigint, item_id bigint, store_id int, "
                "activation_ts timestamp, prev_price_amt decimal(15,2), curr_price_amt decimal(15,2)")


@pytest.fixture(scope="module")
def case(spark):
    prices = spark.createDataFrame([
        ("live", 1, 100, 1, T(2020, 2, 1, 9), D("10.00"), D("12.00")),
        ("live", 2, 100, 1, T(2020, 2, 2, 9), D("11.00"), D("15.00")),
        ("live", 3, 100, 1, T(2020, 2, 2, 9), D("15.00"), D("14.00")),
        # Unusable rows: no time, no price, no store.
        ("history", None, 100, 1, None, D("1.00"), D("2.00")),
        ("history", None, 100, 1, T(2020, 2, 1, 12), D("1.00"), None),
        ("history", None, 100, None, T(2020, 2, 1, 12), D("1.00"), D("3.00")),
    ], PRICE_SCHEMA)
    sales = spark.createDataFrame([
        ("live", 1, 100, 1, T(2020, 2, 1, 8, 59, 59), dt.date(2020, 2, 1), D("1.00"), 0, "EUR"),
        ("live", 2, 100, 1, T(2020, 2, 1, 9), dt.date(2020, 2, 1), D("2.00"), 0, "EUR"),
        ("live", 3, 100, 1, T(2020, 2, 2, 8), dt.date(2020, 2, 2), D("1.50"), 0, "EUR"),
        ("live", 4, 100, 1, T(2020, 2, 2, 9), dt.date(2020, 2, 2), D("1.00"), 0, "EUR"),
        ("live", 5, 100, 2, T(2020, 2, 2, 10), dt.date(2020, 2, 2), D("3.00"), 0, "EUR"),
        ("history", 6, 100, 1, None, dt.date(2020, 2, 3), D("1.00"), 0, "EUR"),
        ("history", 7, None, 1, T(2020, 2, 3), dt.date(2020, 2, 3), D("1.00"), 0, "EUR"),
    ], SALES_SCHEMA)
    items = spark.createDataFrame([(100, 7, 70, 6.0)],
                                  "item_id bigint, department_number int, "
                                  "department_category_number int, unit_cost double")
    currencies = spark.createDataFrame([(1, " eur ", "Euro", 0.5)],
                                       "currency_id int, currency_code string, "
                                       "currency_name string, usd_exchange_rate double")
    calendar = spark.createDataFrame(
        [("2020-02-01", 202001, "1", "1"), ("2020-02-02", 202002, "1", "1")],
        "calendar_date string, year_week_number int, month_number string, quarter_number string")
    return sales, prices, items, currencies, calendar


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, 10 ** 8])
def test_sale_prices(case, bucket_seconds):
    sales, prices = case[0], case[1]
    rows = {r.sales_id: (r.sale_price, r.price_basis)
            for r in pricing.price_sales_as_of(sales, prices, bucket_seconds).collect()}
    assert rows == {
        1: (D("10.00"), "before_first"),   # before the first change
        2: (D("12.00"), "change"),         # the start is inclusive
        3: (D("12.00"), "change"),         # the earlier current price wins over a broken chain
        4: (D("14.00"), "change"),         # equal times: highest event id
        5: (None, "none"),                 # another store
        6: (None, "none"),                 # no sale time
        7: (None, "none"),                 # no item
    }


def test_daily_totals_and_profit(case):
    sales, prices, items, currencies, calendar = case
    priced = pricing.price_sales_as_of(sales, prices, 3600)
    enriched = enrich.enrich_sales(priced, items, currencies, calendar)
    totals = {r.day: r for r in kpis.sales_totals(enriched, "day").collect()}
    assert totals[dt.date(2020, 2, 1)].units == D("3.00")
    assert totals[dt.date(2020, 2, 1)].unpriced_units == D("0.00")
    assert totals[dt.date(2020, 2, 1)].revenue_usd == pytest.approx(17.0)
    assert totals[dt.date(2020, 2, 2)].units == D("5.50")
    assert totals[dt.date(2020, 2, 2)].unpriced_units == D("3.00")
    assert totals[dt.date(2020, 2, 2)].revenue_usd == pytest.approx(16.0)
    profit = {r.day: r for r in kpis.daily_profit_pct(enriched).collect()}
    assert profit[dt.date(2020, 2, 1)].cost_usd == pytest.approx(18.0)
    assert profit[dt.date(2020, 2, 1)].profit_usd == pytest.approx(-1.0)
    assert profit[dt.date(2020, 2, 1)].profit_pct == pytest.approx(-5.5556, abs=1e-4)
    assert profit[dt.date(2020, 2, 2)].cost_usd == pytest.approx(15.0)
    assert profit[dt.date(2020, 2, 2)].profit_pct == pytest.approx(6.6667, abs=1e-4)


def test_price_ranges_cover_the_timeline(case):
    prices = case[1]
    ranges = sorted(pricing.price_ranges(prices, 60).collect(),
                    key=lambda r: (r.valid_from is not None, r.valid_from))
    assert [(r.valid_from, r.valid_to, r.price) for r in ranges] == [
        (None, T(2020, 2, 1, 9), D("10.00")),
        (T(2020, 2, 1, 9), T(2020, 2, 2, 9), D("12.00")),
        (T(2020, 2, 2, 9), None, D("14.00")),
    ]


def test_prices_as_of_and_broken_chains(case):
    prices = case[1]
    assert pricing.prices_as_of(prices, "2020-02-01 10:00:00").first().price == D("12.00")
    assert pricing.prices_as_of(prices, "2020-01-01 00:00:00").first().price == D("10.00")
    broken = {(r.event_id, r.expected_prev) for r in pricing.broken_price_chains(prices, 60).collect()}
    # Both changes at the tied time are checked against 12.00.
    assert broken == {(2, D("12.00")), (3, D("12.00"))}


def test_top_k_ranks_without_ties(spark):
    df = spark.createDataFrame(
        [(1, 10, 5.0), (1, 11, 5.0), (1, 12, None), (1, 13, 7.0), (2, 10, -1.0)],
        "g int, k int, v double")
    out = sorted(tuple(r) for r in kpis.top_k_per_group(df, ["g"], "v", ["k"], 3)
                 .select("g", "rank", "k").collect())
    assert out == [(1, 1, 13), (1, 2, 10), (1, 3, 11), (2, 1, 10)]
