"""Spark pricing and KPI reports against independent DuckDB statements."""

import pytest

from pricepoint.plans import duckdb_sql as q
from pricepoint.plans import jobs
from tests.frames import assert_same_rows, duck_rows, spark_rows

STEP_REPORTS = [
    ("history_live_sales", "conformed_sales"),
    ("history_live_prices", "conformed_prices"),
    ("price_asof_join", "priced_sales"),
    ("clean_item_keys", "clean_items"),
    ("enrich_sales", "enriched_sales"),
]


@pytest.mark.parametrize("report,step", STEP_REPORTS)
def test_step_matches_sql(spark, duck, sf_dir, report, step):
    df = getattr(jobs, report)(spark, sf_dir)
    sql = q.step_statement(step)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql), report)
