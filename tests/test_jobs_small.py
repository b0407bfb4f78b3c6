"""Clustering, sketches, forecasts, keyed copies, landing and text tables
on small inputs built here."""

import datetime as dt
import glob
import math
import os
import random
import tempfile
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from pricepoint.functions import parsing
from pricepoint.operators import clustering, forecast, legacy
from pricepoint.plans import warehouse_jobs
from pricepoint.sources.warehouse import CatalogDatabase, Warehouse
from pricepoint.streaming.ingest import IncrementalIngest
from pricepoint.streaming.keyed import KeyedCopy


def test_kmeans_invariants(spark):
    rnd = random.Random(3)
    rows = [(rnd.gauss(c, 1.0), rnd.gauss(-c, 1.0)) for c in (0, 10, 20, 30) for _ in range(25)]
    rows += [(float("nan"), 1.0), (None, 2.0)]      # dropped rows
    df = spark.createDataFrame(rows, "a double, b double")
    kept = clustering.feature_rows(df, ["a", "b"])
    found = clustering.fit_kmeans(kept, ["a", "b"], k=4)
    centers = np.array(found)
    assigned = clustering.assign(found, kept, ["a", "b"]).collect()
    assert len(assigned) == 100
    pts = np.array([(r.a, r.b) for r in assigned])
    pred = np.array([r.prediction for r in assigned])
    assert len(set(pred)) == 4
    dist = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == pred).all()
    for k in range(4):
        assert np.allclose(pts[pred == k].mean(axis=0), centers[k], rtol=1e-4)
    frame = clustering.centers_frame(spark, found, ["a", "b"]).collect()
    assert len(frame) == 8


def test_kmeans_refills_centres_and_reports_unsettled_ones(spark):
    points = [(0.0,), (0.0,), (1.0,), (10.0,), (11.0,)]
    df = spark.createDataFrame(points, "a double")
    # Two centres on one spot: the second has no rows and moves to the farthest one.
    assert clustering._next_centers(df, ["a"], [[0.0], [0.0]]) == [[4.4], [11.0]]
    assert sorted(clustering.fit_kmeans(df, ["a"], k=9)) == [[0.0], [1.0], [10.0], [11.0]]
    with pytest.raises(RuntimeError):
        clustering.fit_kmeans(df, ["a"], k=2, max_passes=0)
    assert clustering.fit_kmeans(df.limit(0), ["a"]) == []


def test_forecast_matches_brute_force(spark):
    rnd = random.Random(11)
    start = dt.date(2021, 1, 2)           # a Saturday
    rows = [("history", i, rnd.randint(1, 4), start + dt.timedelta(days=rnd.randint(0, 83)),
             D(rnd.randint(-2, 9))) for i in range(200)]
    # The last week has two days and doesn't count; item 7 sold only at the start.
    rows += [("history", 500, 1, start + dt.timedelta(days=85), D(400)), ("history", 501, 7, start, D(3))]
    rows.append(("history", 999, 9, None, D("1.00")))       # no date: ignored
    df = spark.createDataFrame(rows, "source string, sales_id bigint, item_id bigint, "
                                     "sale_date date, quantity decimal(9,2)")
    got = {r.item_id: r for r in forecast.forecast_next_week(df, window_weeks=4).collect()}
    assert got.keys() == {1, 2, 3, 4, 7}
    for item, r in got.items():
        weekly = [0.0] * 13
        for row in rows:
            if row[2] == item and row[3]:
                weekly[(row[3] - start).days // 7] += float(row[4])
        assert r.forecast_units == pytest.approx(sum(weekly[8:12]) / 4)
        assert r.weekly_trend == pytest.approx(np.polyfit(range(4), weekly[8:12], 1)[0], abs=1e-9)
        assert r.forecast_week_start == start + dt.timedelta(days=84)
    assert forecast.forecast_next_week(df.limit(0)).count() == 0
    one_day = forecast.forecast_next_week(df.where("sales_id = 501")).first()
    assert (one_day.item_id, one_day.forecast_units) == (7, None)


def test_very_busy_item_has_a_total(spark):
    n = 100_000
    sales = spark.range(n).selectExpr("1L item_id", "CAST(id % 5 AS INT) store_id")
    prices = spark.range(1000).selectExpr(
        "1L item_id", "'2021-02-01 10:00:00' price_chng_activation_ts", "CAST(99999 AS DECIMAL(15,2)) curr_price_amt")
    out = legacy.item_totals(prices, sales, "UTC").first()
    assert out.total == pytest.approx(1000.0 * n ** 4 * 99999 * 1000)


def test_text_times_in_the_repeated_autumn_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-11-01 05:30:00",), ("2020-11-01 06:30:00",)], "t string")
        ts = parsing.text_timestamp_sql("t")
        rows = df.selectExpr(f"unix_seconds({ts}) s", f"CAST({parsing.utc_wall_clock_sql(ts)} AS STRING) w", "t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in rows] == [1604208600, 1604212200] and all(r.w == r.t for r in rows)


def test_keyed_copy_replaces_by_key(spark):
    root = tempfile.mkdtemp(prefix="keyed-", dir=os.environ.get("TMPDIR"))
    copy = KeyedCopy(spark, root, "id")
    copy.load(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, v string"))
    copy.load(spark.createDataFrame([(2, "B"), (4, "d")], "id bigint, v string"))
    out = copy.load(spark.createDataFrame([(2, "B"), (4, "d")], "id bigint, v string"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, None), (4, "d")]


def test_keyed_copy_rewrites_only_touched_ranges(spark):
    copy = KeyedCopy(spark, tempfile.mkdtemp(prefix="keyed-"), "id", range_keys=10)
    before = copy.load(spark.createDataFrame([(-3, "z"), (1, "a"), (12, "b"), (35, "c")], "id bigint, v string"))
    after = copy.load(spark.createDataFrame([(12, "B"), (13, "d")], "id bigint, v string"))
    assert sorted(tuple(r) for r in after.collect()) == [(-3, "z"), (1, "a"), (12, "B"), (13, "d"), (35, "c")]
    replaced = set(before.inputFiles()) - set(after.inputFiles())
    assert len(replaced) == 1 and "/part=1/" in replaced.pop()
    assert len(copy.superseded()) == 1 and copy.superseded()[0].endswith("/part=1")
    assert copy.load(spark.createDataFrame([], "id bigint, v string")).count() == 5


def test_incremental_landing_catches_late_rows(spark):
    work = tempfile.mkdtemp(prefix="landing-")
    schema = "id bigint, note string"
    source = os.path.join(work, "source")

    def read_source():
        return spark.read.schema(schema).parquet(source)

    def job():
        return IncrementalIngest(spark, read_source, "id", read_source().schema,
                                 os.path.join(work, "landing"), os.path.join(work, "state"),
                                 lookback=3, poll_seconds=0)

    # Text values with commas, quotes, spaces, empty and null, made up for the test.
    spark.createDataFrame([(1, "a, b"), (2, ' "q" '), (5, "")], schema) \
        .write.mode("append").parquet(source)
    assert job().poll_once() == 3
    spark.createDataFrame([(6, None), (3, "late")], schema).write.mode("append").parquet(source)
    assert job().poll_once() == 2
    # Below the look-back window: only a full reconciliation finds it.
    spark.createDataFrame([(0, "very late")], schema).write.mode("append").parquet(source)
    j = job()
    assert j.poll_once() == 0
    j.run(stop_when_idle=True)
    assert j.poll_once(reconcile=True) == 0
    landed = sorted(tuple(r) for r in j.landed().collect())
    assert landed == [(0, "very late"), (1, "a, b"), (2, ' "q" '), (3, "late"), (5, ""),
                      (6, None)]


def _landing_job(spark, work, **options):
    source = os.path.join(work, "source")
    schema = spark.read.parquet(source).schema
    return IncrementalIngest(spark, lambda: spark.read.schema(schema).parquet(source), "id", schema,
                             os.path.join(work, "landing"), os.path.join(work, "state"), poll_seconds=0, **options)


def _land(spark, work, ids, **options):
    spark.createDataFrame([(i,) for i in ids], "id bigint").write.mode("append").parquet(os.path.join(work, "source"))
    return _landing_job(spark, work, **options).poll_once()


@pytest.mark.parametrize("step", ["csv 1", "parquet 1", "text 1"])  # rows, their ids, the new state
def test_landing_stopped_at_each_write(spark, monkeypatch, step):
    work = tempfile.mkdtemp(prefix="landing-")
    assert _land(spark, work, [1, 2]) == 2
    spark.createDataFrame([(3,)], "id bigint").write.mode("append").parquet(os.path.join(work, "source"))
    kind, fails_at = step.split()
    write, calls = getattr(DataFrameWriter, kind), []

    def stop_after(self, *args, **kwargs):
        write(self, *args, **kwargs) if kind != "text" else None
        calls.append(1)
        if len(calls) == int(fails_at):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, kind, stop_after)
        with pytest.raises(RuntimeError):
            _landing_job(spark, work).poll_once()
    assert sorted(r.id for r in _landing_job(spark, work).landed().collect()) == [1, 2]
    assert _land(spark, work, [4]) == 2
    assert sorted(r.id for r in _landing_job(spark, work).landed().collect()) == [1, 2, 3, 4]


def test_landed_files_roll_by_size_only(spark):
    work = tempfile.mkdtemp(prefix="landing-")
    for start in (100, 200, 300):
        _land(spark, work, range(start, start + 50))  # 4 bytes a row
    newest = max(glob.glob(os.path.join(work, "landing", "version=*")))
    assert len(glob.glob(newest + "/*/*.csv")) == 1  # one unfilled file takes the rows of every poll
    _land(spark, work, range(400, 900), roll_bytes=1000)
    job = _landing_job(spark, work, roll_bytes=1000)
    assert sorted(r.id for r in job.landed().collect()) == [*range(100, 150), *range(200, 250),
                                                            *range(300, 350), *range(400, 900)]
    newest = max(glob.glob(os.path.join(work, "landing", "version=*")))
    sizes = [os.path.getsize(f) for f in sorted(glob.glob(newest + "/*/*.csv"))]
    assert len(sizes) == 3 and all(800 < size < 1200 for size in sizes[:2]) and sum(sizes) == 4 * 650


def test_text_table_import_round_trip(spark):
    root = tempfile.mkdtemp(prefix="import-")
    warehouse = Warehouse.fresh(spark, root, "wh")
    database = CatalogDatabase(Warehouse.fresh(spark, root, "db"))
    rows = spark.createDataFrame(
        [(1, "x,y", D("1.50")), (2, '"', None), (3, "", D("0.00")), (None, "  s  ", D("2.00")),
         (9, None, D("3.00"))], "id bigint, t string, amt decimal(15,2)")
    database.overwrite(rows, "events")
    out = warehouse_jobs.import_table(database, "events", "id", warehouse, "events")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    with pytest.raises(Exception):
        warehouse_jobs.import_table(database, "events", "id", warehouse, "events")
