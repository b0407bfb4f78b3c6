"""KPI reports against independent DuckDB statements."""

import pytest

from pricepoint.plans import duckdb_sql, jobs
from tests.frames import assert_same_rows, duck_rows, spark_rows

KPI_REPORTS = [
    "sales_totals_day", "sales_totals_week", "sales_totals_quarter",
    "top_categories_amount", "top_categories_quantity",
    "top_profit_items_day", "top_profit_items_week", "top_profit_items_quarter",
    "top_profit_stores_day", "top_profit_stores_week", "top_profit_stores_month",
    "top_profit_stores_quarter", "daily_profit_pct",
]


@pytest.mark.parametrize("report", KPI_REPORTS)
def test_kpi_matches_sql(spark, duck, sf_dir, report):
    df = getattr(jobs, report)(spark, sf_dir)
    sql = duckdb_sql.report_statements()[report]
    assert_same_rows(spark_rows(df), duck_rows(duck, sql), report)
