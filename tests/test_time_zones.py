"""Reports read text times as UTC and give the same answers whatever the
session time zone."""

import pytest

from pricepoint.plans import jobs

REPORTS = {
    "price_asof_join": lambda r: (r.source, r.sales_id, r.sale_date, r.sale_price,
                                  r.price_basis, r.sale_ts.timestamp() if r.sale_ts else None),
    "legacy_item_day_count": tuple,
    "price_by_minute": lambda r: tuple(round(v, 6) if isinstance(v, float) else v for v in r),
    "prices_as_of": tuple,
}


@pytest.mark.parametrize("report", sorted(REPORTS))
def test_same_answer_in_another_zone(spark, sf_dir, report):
    key = REPORTS[report]
    utc = sorted(map(key, getattr(jobs, report)(spark, sf_dir).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(key, getattr(jobs, report)(spark, sf_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
