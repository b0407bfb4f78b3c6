"""Text tables give back every value, whatever characters it holds."""

import tempfile
from decimal import Decimal as D

import pytest

from pricepoint.plans import warehouse_jobs
from pricepoint.sources import text_rows
from pricepoint.sources.warehouse import CatalogDatabase, Warehouse
from pricepoint.streaming.ingest import IncrementalIngest

# Made-up values that line-based text easily loses.
VALUES = [None, "", "a\nb", "a\rb", "\r\n", "\\N", "\\", "\\\\", "\\n", "\\\n", "\\\\n", "\\r\\N", "back\\slash,comma", 'say "x"', '"', '\\"',
          " outer ", "\t", "NULL", "plain", "é 日本"]
ROWS = [(i, value, D("1.50") if i % 2 else None) for i, value in enumerate(VALUES)]
SCHEMA = "id bigint, said string, amount decimal(9,2)"


def rows_of(df):
    return sorted(tuple(r) for r in df.select("id", "said", "amount").collect())


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark, tempfile.mkdtemp(prefix="text-"), "text")


def test_import_returns_every_value(spark, warehouse):
    database = CatalogDatabase(warehouse)
    database.overwrite(spark.createDataFrame(ROWS, SCHEMA), "source")
    copy = warehouse_jobs.import_table(database, "source", "id", warehouse, "copy")
    assert rows_of(copy) == rows_of(warehouse.table("copy")) == ROWS
    lines = spark.read.text(warehouse.table("copy").inputFiles()).count()
    assert lines == len(ROWS)  # one line for each row
    with pytest.raises(FileExistsError):
        warehouse_jobs.import_table(database, "source", "id", warehouse, "copy")
    some = warehouse_jobs.import_table(database, "source", "id", warehouse, "some", ["said", "id"])
    assert some.columns == ["said", "id"] and sorted(r.id for r in some.collect()) == list(range(len(ROWS)))


def test_landing_returns_every_value_over_polls(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    rows = spark.createDataFrame(ROWS, SCHEMA)
    seen = {"below": 8}
    job = IncrementalIngest(spark, lambda: rows.where(rows["id"] < seen["below"]), "id", rows.schema,
                            f"{folder}/landing", f"{folder}/state", poll_seconds=0)
    assert job.poll_once() == 8
    seen["below"] = 99
    assert job.poll_once() == len(ROWS) - 8  # rewrites the unfilled file
    assert rows_of(job.landed()) == ROWS


def test_only_text_columns_change(spark):
    df = spark.createDataFrame([(1, "a\\b")], "`odd ``name` int, said string")
    assert text_rows.written(df).first() == (1, "a\\\\b")
