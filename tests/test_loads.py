"""Dimension loads on dirty lines built here, and the fiscal rule."""

import datetime as dt
import tempfile

import pytest

from pricepoint.functions import fiscal
from pricepoint.functions.parsing import text_timestamp, whole_number
from pricepoint.operators import conform, dimensions, kpis
from pricepoint.operators.enrich import clean_item_keys
from pricepoint.plans import jobs
from pricepoint.plans.inputs import RetailInputs
from pricepoint.sources.warehouse import Warehouse

TAB = "\t"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_currency_load_handles_dirty_lines(spark):
    spec = dimensions.CURRENCY
    raw = lines(spark, [
        spec.header,
        "1\tUSD\tUS Dollar\t1.0",
        "1\tUSD\tUS Dollar\t1.0",              # identical line
        "2\tCAD\tCanadian Dollar\tNULL",        # missing rate
        " 3 \t EUR\tEuro, \"common\"\t1.1",     # spaces around the id, comma and quote kept
        "4\tGBP\tPound\t1.2",
        "4\tGBP\tPound sterling\t1.3",          # key shared with other text
        "x\tJPY\tYen\t0.01",                    # not a whole number
        "",                                     # empty line
        "5\tCHF",                               # short line
    ])
    rows = {r.currency_id: r for r in dimensions.load_dimension(raw, spec).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[2].usd_exchange_rate is None
    assert rows[3].currency_code == " EUR" and rows[3].currency_name == 'Euro, "common"'
    assert rows[5].currency_name is None and rows[5].usd_exchange_rate is None
    rejects = {(r.value, r.reason) for r in dimensions.dimension_rejects(raw, spec).collect()}
    assert rejects == {("4\tGBP\tPound\t1.2", "duplicate_key"),
                       ("4\tGBP\tPound sterling\t1.3", "duplicate_key"),
                       ("x\tJPY\tYen\t0.01", "null_key")}


def test_item_keys_are_cleaned(spark):
    items = dimensions.load_dimension(lines(spark, [
        TAB.join(["7", "US", "LAMP", "123456789012", "LAMP", "dept-num:2", "dept-catg-num:30",
                  "dept-sub-catg-num:400", "ACME, INC", "9", "A", "ACTIVE", "NULL"]),
        TAB.join(["8", "US", "MUG", "1", "MUG", "dept-num:x", "", "5", "V", "9", "A", "ACTIVE",
                  "2.5"]),
    ]), dimensions.ITEM)
    depts = dimensions.load_dimension(lines(spark, ["2\t30\t400\tHOME\tLIGHT\tLAMPS\tUS"]),
                                      dimensions.DEPARTMENT)
    out = {r.item_id: r for r in clean_item_keys(items, depts).collect()}
    assert (out[7].department_number, out[7].department_category_number,
            out[7].department_sub_catg_number) == (2, 30, 400)
    assert out[7].department_description == "HOME" and out[7].unit_cost is None
    assert (out[8].department_number, out[8].department_category_number,
            out[8].department_sub_catg_number) == (None, None, 5)
    assert out[8].department_description is None and out[8].unit_cost == 2.5


@pytest.mark.parametrize("day,expected", [
    (dt.date(2011, 2, 20), (2, 4, 201104, 1, 1, 1)),
    (dt.date(2048, 3, 13), (7, 6, 204806, 2, 1, 1)),
    (dt.date(2048, 3, 21), (1, 8, 204808, 2, 1, 1)),
    (dt.date(2018, 1, 1), (3, 49, 201749, 12, 4, 2)),
])
def test_fiscal_rule(spark, day, expected):
    row = (spark.createDataFrame([(day,)], "d date")
           .select(*fiscal.fiscal_attributes("d")).first())
    assert tuple(row) == expected


def test_text_parsing(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("+7",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [12, None, 7, None, None]
    ts = spark.createDataFrame([("2021-02-28 23:15:33",), ("2021-02-28T23:15:33.5",),
                                ("2021-02-29 00:00:00",), ("N/A",), ("2021-02-28 23:15",)],
                               "t string")
    got = [r[0] for r in ts.select(text_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2021, 2, 28, 23, 15, 33)
    assert got[1] == dt.datetime(2021, 2, 28, 23, 15, 33, 500000)
    assert got[2:] == [None, None, None]


def test_history_export_schema_is_checked(spark):
    bad = spark.createDataFrame([(1, 2)], "_col0 bigint, _col1 int")
    with pytest.raises(conform.ExportSchemaError):
        conform.load_price_history(bad)


def test_loads_into_one_warehouse_and_kpis_published_together(spark, small_dir, monkeypatch):
    warehouse = Warehouse.fresh(spark, tempfile.mkdtemp(prefix="warehouse-"), "named")
    for _ in range(2):  # the second load replaces the first one's tables
        rows = jobs.currency_load(spark, small_dir, warehouse).count()
        assert warehouse.table("currency").count() == rows > 0
    rejected = RetailInputs(spark, small_dir).dimension_rejects("currency").count()
    assert warehouse.table("currency_rejects").count() == rejected
    two = {"daily_profit_pct": kpis.KPI_TABLES["daily_profit_pct"],
           "sales_totals_week": kpis.KPI_TABLES["sales_totals_week"]}
    monkeypatch.setattr(kpis, "KPI_TABLES", two)
    jobs.kpi_batch_refresh(spark, small_dir, warehouse)
    days, weeks = (warehouse.table(n).count() for n in two)
    assert days > weeks > 0
    # The second table fails: neither changes, although the first was written.
    monkeypatch.setattr(kpis, "KPI_TABLES", {
        "daily_profit_pct": ("day", lambda e: two["daily_profit_pct"][1](e).limit(1)),
        "sales_totals_week": ("week", lambda e: 1 / 0)})
    with pytest.raises(ZeroDivisionError):
        jobs.kpi_batch_refresh(spark, small_dir, warehouse)
    assert [warehouse.table(n).count() for n in two] == [days, weeks]
    monkeypatch.setattr(kpis, "KPI_TABLES", two)
    counts = {r.table_name: r.row_count for r in jobs.kpi_batch_refresh(spark, small_dir, warehouse).collect()}
    assert (counts["daily_profit_pct"], counts["sales_totals_week"]) == (days, weeks)
