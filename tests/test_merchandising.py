"""Buyers' reviews, column profiles and item versions on rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pricepoint.operators import merchandising
from pricepoint.operators.profile import profile_table
from pricepoint.streaming.versions import DatedVersions

D1, D2, D3 = dt.date(2019, 2, 1), dt.date(2020, 2, 1), dt.date(2021, 2, 1)
SALES = ("sale_date date, item_id bigint, store_id int, quantity decimal(9,2), department_number int, "
         "department_category_number int, revenue_usd double, profit_usd double")


def test_every_pair_of_levels_counts_every_sale_once(spark):
    day = dt.date(2020, 3, 9)
    sales = spark.createDataFrame([
        (day, 1, 1, D(2), 10, 11, 20.0, 5.0), (day, 1, 2, D(-1), 10, 11, -10.0, -2.5), (day, 2, 1, D(3), 10, None, None, None),
        (day, None, 9, None, None, None, None, None), (None, 1, 1, D(9), 10, 11, 90.0, 9.0)], SALES)
    items = spark.createDataFrame([(1, 12), (2, None)], "item_id bigint, department_sub_catg_number int")
    stores = spark.createDataFrame([(1, "R", "M"), (2, "R", None)], "store_id int, region_number string, market_number string")
    found = merchandising.sales_rollup(sales, items, stores).collect()
    for i in range(4):
        for j in range(4):
            assert sum(r.sales for r in found if (r.item_level, r.store_level) == (i, j)) == 4
    rows = {tuple(r[1:9]): tuple(r[9:]) for r in found}
    assert {r.month for r in found} == {dt.date(2020, 3, 1)} and len(rows) == len(found)
    assert rows[0, 0, None, None, None, None, None, None] == (4, D(5), D(1), 10.0, 2.5)
    assert rows[1, 1, 10, None, None, "R", None, None] == (3, D(5), D(1), 10.0, 2.5)
    assert rows[2, 2, 10, None, None, "R", "M", None] == (1, D(3), D(0), None, None)  # an unknown category
    assert rows[3, 3, None, None, None, None, None, 9] == (1, D(0), D(0), None, None)


def test_effects_lead_from_one_revenue_to_the_other(spark):
    first, last = dt.date(2019, 6, 1), dt.date(2020, 6, 1)
    sales = spark.createDataFrame([
        (first, 1, 1, D(10), 10, 0, 100.0, 0.0), (last, 1, 1, D(8), 10, 0, 96.0, 0.0),  # 10 to 12 dollars, 2 units fewer
        (first, 2, 1, D(1), 10, 0, 7.0, 0.0), (last, 2, 2, D(1), 10, 0, 9.0, 0.0),  # moved to another store
        (last, 3, 1, D(-1), 10, 0, -5.0, 0.0), (first, 3, 1, D(1), 10, 0, 5.0, 0.0),  # only sent back later
        (last, None, None, D(1), None, 0, 4.0, 0.0), (dt.date(2021, 6, 1), 9, 1, D(1), 30, 0, 4.0, 0.0)], SALES)
    found = {r[0]: tuple(r[1:]) for r in merchandising.revenue_bridge(
        sales, ("2019-02-01", "2020-01-31"), ("2020-02-01", "2021-01-31")).collect()}
    assert found == {10: (112.0, 16.0, -20.0, 4.0, -12.0, 100.0), None: (0.0, 0.0, 0.0, 4.0, 0.0, 4.0)}


def test_classes_follow_the_share_of_better_items(spark):
    day = dt.date(2021, 1, 30)
    sales = spark.createDataFrame([(day, item, 1, D(1), 10, 0, float(usd), 1.0) for item, usd in
                                   enumerate([50, 15, 15, 15, 5, 0, -3])] + [(day, 1, None, D(1), 10, 0, 500.0, 1.0)], SALES)
    prices = spark.createDataFrame([(item, store, D(1)) for item in range(8) for store in (1, 2)],
                                   "item_id bigint, store_id int, price decimal(15,2)")
    found = merchandising.assortment_review(prices, sales, sales, "2021-01-30").collect()
    classes = {r.item_id: r.sales_class for r in found if r.store_id == 1}
    assert len(found) == 16 and "".join(classes[i] or "-" for i in range(8)) == "AAABC---"
    assert {(r.last_sale_date, r.units, r.revenue_usd, r.sales_class) for r in found if r.store_id == 2} == {
        (None, D(0), None, None)}


def test_profile_counts_gaps_and_dominant_values(spark):
    rows = spark.createDataFrame([("a", 9), ("a", 10), ("A ", 10), ("", None), ("  ", None), (" n/a ", None), (None, None)],
                                 "`odd name` string, n int")
    assert {tuple(r) for r in profile_table(rows, "t").collect()} == {
        ("t", "odd name", 7, 1, 2, 1, 5, 2, "", "a"), ("t", "n", 7, 4, None, None, 2, 2, "9", "10")}
    assert {tuple(r) for r in profile_table(rows.where("false"), "t").collect()} == {
        ("t", "odd name", 0, 0, 0, 0, 0, 0, None, None), ("t", "n", 0, 0, None, None, 0, 0, None, None)}


def test_versions_change_only_with_their_rows(spark, tmp_path):
    store = DatedVersions(spark, str(tmp_path / "items"), "id")
    rows = lambda *of: spark.createDataFrame(of, "id bigint, name string, cost double")
    first, second = rows((1, "a", 1.0), (2, None, 2.0), (3, "c", None)), rows((1, "a", 1.5), (2, None, 2.0), (4, "d", 4.0))
    store.apply(first, D1)
    store.apply(second, D2)
    wanted = {(1, D1, D2, "a", 1.0), (1, D2, None, "a", 1.5), (2, D1, None, None, 2.0), (3, D1, D2, "c", None),
              (4, D2, None, "d", 4.0)}
    found = lambda: sorted(map(tuple, store.versions().collect()), key=str)
    assert found() == sorted(wanted, key=str)
    store.apply(second, D2)
    assert found() == sorted(wanted, key=str)
    with pytest.raises(ValueError):
        store.apply(first, D1)
    closed = store.store.parts("versions")[D2.isoformat()]
    store.apply(first, D3)
    assert store.store.parts("versions")[D2.isoformat()] == closed  # its files stay as they are
    for day, delivered in [(D1, first), (dt.date(2020, 1, 31), first), (D2, second), (D3, first)]:
        assert sorted(store.as_of(day).collect(), key=str) == sorted(delivered.collect(), key=str)
    store.apply(second, D3)  # a corrected delivery of the same day
    assert found() == sorted(wanted, key=str)
