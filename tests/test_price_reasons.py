"""Which change gives the reason of a price change, worked out by hand."""

import datetime as dt

from pricepoint.functions.parsing import decimal_number, whole_number

T = dt.datetime
CHANGES = "event_id bigint, item_id bigint, store_id int, activation_ts timestamp, prev_price_amt decimal(15,2), " \
          "curr_price_amt decimal(15,2), price_change_reason string"


def test_numbers_end_where_the_text_does(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("12\r",), ("12\n",), ("1.5\r",), ("1.5",)], "t string")
    found = [tuple(r) for r in df.select(whole_number("t"), decimal_number("t")).collect()]
    assert found == [(12, 12.0), (12, 12.0), (None, None), (None, None), (None, None), (None, 1.5)]
