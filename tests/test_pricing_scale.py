"""Pricing gives one answer whatever the time-bucket width, and its plan never
gathers a key's raw rows in one partition."""

import re
from pricepoint.plans import jobs
from pricepoint.plans.inputs import RetailInputs


def _prices(spark, sf_dir, width):
    inputs = RetailInputs(spark, sf_dir, bucket_seconds=width)
    return sorted((r.source, r.sales_id, r.sale_price, r.price_basis)
                  for r in inputs.priced_sales.collect())


def test_bucket_width_does_not_change_prices(spark, sf_dir):
    assert _prices(spark, sf_dir, 60) == _prices(spark, sf_dir, 10 ** 9)


def test_raw_rows_are_partitioned_with_the_time_bucket(spark, sf_dir):
    inputs = RetailInputs(spark, sf_dir)
    plan = inputs.priced_sales._jdf.queryExecution().executedPlan().toString()
    partitionings = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    keyed = [p for p in partitionings if "item_id" in p and "store_id" in p]
    assert any("bucket" in p for p in keyed)
    # Exchanges on (item_id, store_id) alone carry only per-bucket summaries
    # and sale-bucket markers; raw changes and sales go by bucket too.
    assert re.search(r"Window \[[^\]]*last\(_p", plan)


def test_price_ranges_read_each_history_once(spark, sf_dir):
    ranges = jobs.price_ranges(spark, sf_dir)
    ranges.collect()
    plan = ranges._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2  # past and live changes


def test_two_prices_of_each_sale_take_one_pass_over_the_changes(spark, sf_dir):
    days = jobs.repriced_sale_days(spark, sf_dir)
    days.collect()
    plan = days._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan.*price_history", plan)) == 1
