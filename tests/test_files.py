"""File sources and sinks round-trip on rows built here."""

import datetime as dt
import os
import tempfile

import pytest

from pricepoint.operators import clustering
from pricepoint.sources import files, warehouse


def test_extract_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="extract-"), "out")
    rows = [(1, 2, dt.datetime(2021, 2, 1, 0, 25), dt.datetime(2021, 2, 1, 8, 50), 9.5),
            (3, None, None, dt.datetime(2021, 2, 2, 1, 2, 3), None)]
    df = spark.createDataFrame(rows, files.EXTRACT_SCHEMA)
    files.export_csv(df, folder)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
    back = files.read_csv_typed(spark, folder, files.EXTRACT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        files.export_csv(df, folder)


def test_inferred_csv_and_views(spark):
    folder = tempfile.mkdtemp(prefix="cars-")
    with open(os.path.join(folder, "cars.csv"), "w") as f:
        # Car rows made up for the test; "?" marks an unknown horsepower.
        f.write("18.0,8,307.0,130,3504\n15.0,8,350.0,?,3693\n")
    df = files.read_csv_inferred(spark, folder, ["mpg", "cylinders", "displacement",
                                                 "horsepower", "weight"])
    assert dict(df.dtypes)["horsepower"] == "string"
    assert dict(df.dtypes)["cylinders"] == "int"
    out = files.sql_over_view(df, "cars", "SELECT count(*) AS n FROM cars WHERE mpg > 16")
    assert out.first().n == 1
    ids = clustering.with_row_id(df).select("row_id").collect()
    assert len({r.row_id for r in ids}) == 2
    labels = clustering.index_labels(df, "cylinders").select("label").distinct().collect()
    assert [r.label for r in labels] == [0.0]


def test_import_ranges_hold_every_row_once(spark):
    df = spark.createDataFrame([("2018-01-01", 1), ("2019-06-30", 2), ("2022-12-31", 30), (None, None), ("2020-02-02", 7)],
                               "day string, n int")
    for column, lo, hi in (("day", "2018-01-01", "2022-12-31"), ("n", 1, 30)):
        for parts in (1, 2, 3):
            ranges = warehouse.range_predicates(column, lo, hi, parts)
            assert len(ranges) == parts
            assert sum(df.where(r).count() for r in ranges) == df.count()
