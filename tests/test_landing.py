"""Streams land once, late rows are found by range, and copies are repaired."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricepoint.streaming.ingest import IncrementalIngest, TextLanding, land_stream
from pricepoint.streaming.keyed import KeyedCopy

SCHEMA = "id bigint, note string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_late_row_reads_the_ids_of_one_range(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="late-")
    frame = lambda ids: spark.createDataFrame([(i, f"row {i}") for i in ids], SCHEMA)
    seen = [frame(i for i in range(0, 1000) if i != 205)]
    job = IncrementalIngest(spark, lambda: seen[0], "id", seen[0].schema, f"{work}/landing", f"{work}/state",
                            lookback=10, id_range=100)
    assert job.poll_once() == 999
    seen[0] = frame(range(0, 1000))  # one row committed late
    assert job.poll_once() == 0      # beyond the look-back
    assert job.landing.missing_from(seen[0]).agg(F.min("id"), F.max("id")).first() == (200, 299)
    read, ranges = job.landing.store.read, []
    monkeypatch.setattr(job.landing.store, "read", lambda table, parts=None: ranges.append(parts) or read(table, parts))
    assert job.poll_once(reconcile=True) == 1
    assert ranges == [["2"]]
    assert rows_of(job.landed()) == rows_of(seen[0])
    assert job.landing.missing_from(seen[0]).isEmpty()


@pytest.mark.parametrize("id_col", [None, "id"])
def test_a_stream_stopped_before_its_commit_lands_nothing_twice(spark, monkeypatch, id_col):
    work = tempfile.mkdtemp(prefix="stream-")
    schema = spark.createDataFrame([], SCHEMA).schema
    make = lambda: TextLanding(spark, schema, f"{work}/landing", f"{work}/state", id_col)
    run = lambda landing: land_stream(spark.readStream.schema(schema).parquet(f"{work}/source"), landing,
                                      f"{work}/checkpoint").awaitTermination()
    source = lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/source")
    source((1, "a\nb"), (2, None))
    landing = make()
    land = landing.land

    def land_and_stop(*args):
        land(*args)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(landing, "land", land_and_stop)
    with pytest.raises(Exception, match="stopped after the write"):
        run(landing)
    assert not os.listdir(f"{work}/checkpoint/commits")
    run(make())  # the stream delivers the same batch again
    assert rows_of(make().landed()) == [(1, "a\nb"), (2, None)]
    source((3, ""))
    run(make())
    assert rows_of(make().landed()) == [(1, "a\nb"), (2, None), (3, "")]


def test_repair_lists_differences_and_rewrites_only_their_ranges(spark):
    source = spark.createDataFrame([(i, None if i % 3 else f"v{i}") for i in range(50)], SCHEMA)
    copy = KeyedCopy(spark, tempfile.mkdtemp(prefix="copy-"), "id", range_keys=10)
    wrong = source.where("id <> 11").replace("v12", "V12", "note").unionByName(source.where("id IN (13, 31)")).unionByName(
        spark.createDataFrame([(70, None)], SCHEMA))
    before = copy.load(wrong)
    assert rows_of(copy.repair(source)) == [(11, "missing"), (12, "changed"), (13, "repeated"), (31, "repeated"), (70, "extra")]
    assert rows_of(copy.read()) == rows_of(source)
    kept = set(before.inputFiles()) & set(copy.read().inputFiles())
    assert {f.split("/part=")[1].split("/")[0] for f in kept} == {"0", "2", "4"}
    assert copy.repair(source).isEmpty()
