"""The warehouse is built from plain text, ORC exports and live tables, and found again by a later session."""

import tempfile

from pricepoint.plans import jobs
from pricepoint.plans.inputs import RetailInputs
from pricepoint.sources import raw


def content(df):
    return sorted(map(str, df.collect()))


def test_build_from_source_formats_and_reopen(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="sources-")
    given = RetailInputs(spark, small_dir)
    for name in raw.DIMENSION_LINES.values():
        given.read(name).coalesce(1).write.text(f"{folder}/{name}.txt")
    for name in (raw.PRICE_HISTORY, raw.SALES_HISTORY):
        given.read(name).write.orc(f"{folder}/{name}.orc")
    for name in raw.EVENT_IMPORTS:
        given.read(name).write.parquet(f"{folder}/{name}.parquet")
    root = tempfile.mkdtemp(prefix="warehouse-")
    report = sorted(jobs.warehouse_build(spark, folder, "chain", root).collect())
    assert [r.table_name for r in report] == sorted(jobs.WAREHOUSE_TABLES)
    for r in report:
        assert r.rows_read == r.rows_written + r.rows_rejected + r.rows_dropped > 0, r
    assert sorted(jobs.warehouse_build(spark, folder, "chain", root).collect()) == report

    before = {t: content(spark.table(f"chain.{t}")) for t in jobs.WAREHOUSE_TABLES}
    assert all(len(before[r.table_name]) == r.rows_written for r in report)
    assert before["price_history"] == content(given.price_history.select(*spark.table("chain.price_history").columns))
    assert before["sales_events"] == content(given.sales_events)

    # A later session has an empty catalog.
    for table in spark.catalog.listTables("chain"):
        spark.sql(f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} chain.{table.name}")
    later = spark.newSession()
    assert not later.catalog.listTables("chain")
    jobs.open_warehouse(later, "chain", root)
    assert {t: content(later.table(f"chain.{t}")) for t in jobs.WAREHOUSE_TABLES} == before
    assert sorted(jobs.warehouse_build(later, folder, "chain", root).collect()) == report
