"""Point-in-time pricing over a log of price changes.

A price change for an item at a store is in force from its activation time
until the next change of that item and store.  Several changes can share one
activation time; the *winner* is the one with the highest event id (a change
with an id beats one without), then the highest current price, then the
highest previous price.  Before a key's first change, its winner's previous
price applies.

Scale design.  One item and store can hold a large share of all changes, so
nothing here partitions by (item, store) alone over raw rows.  Time is cut
into buckets (an hour by default) and work is split by (item, store, bucket):

* within a bucket a window orders the bucket's changes and sales;
* across buckets only one summary row per (item, store, bucket) travels --
  the bucket's closing price and opening previous price -- and a small window
  over those summaries carries the last price forward.

Changes are dealt to tasks once, by (item, store, bucket); the windows and the
summaries both read them there.  Only the summaries, never a hot key's raw
rows, are gathered by item and store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepoint.functions.parsing import sql_string, text_timestamp_sql

DEFAULT_BUCKET_SECONDS = 3600
# Base of the salted buckets given to sales that cannot be priced.
UNPRICABLE_BUCKET = -(2 ** 62)
KEY = ["item_id", "store_id"]


def usable_changes(prices: DataFrame) -> DataFrame:
    """Changes that can price a sale: item, store, time and price all known."""
    return prices.where("item_id IS NOT NULL AND store_id IS NOT NULL "
                        "AND activation_ts IS NOT NULL AND curr_price_amt IS NOT NULL")


def time_bucket_sql(ts: str, bucket_seconds: int) -> str:
    """Index of the fixed-width time bucket holding ``ts``."""
    return f"CAST(floor(unix_micros({ts}) / {bucket_seconds * 1_000_000}) AS BIGINT)"


# Ordering among changes at one time; the greatest is the winner: a change
# with an event id beats one without, then the highest id, current price and
# previous price.
GOODNESS = ("named_struct('has_id', event_id IS NOT NULL, 'id', coalesce(event_id, 0), "
            "'curr', curr_price_amt, 'prev', prev_price_amt)")
# Greatest for the winner at the latest time.
LATEST_WINNER = f"named_struct('t', activation_ts, 'g', {GOODNESS})"
# Greatest for the winner at the earliest time.
EARLIEST_WINNER = f"named_struct('t', -unix_micros(activation_ts), 'g', {GOODNESS})"
KEY_SQL = "item_id, store_id"


def bucket_summaries(changes: DataFrame, among: dict[str, str]) -> DataFrame:
    """Per (item, store, bucket): closing price and opening previous price.

    ``among`` maps prefixes of these two columns to the changes they are taken from.
    """
    return changes.groupBy(*KEY, "bucket").agg(*(
        F.expr(f"max_by({price}, CASE WHEN {which} THEN {winner} END) AS {prefix}{name}")
        for prefix, which in among.items()
        for name, price, winner in (("close_price", "curr_price_amt", LATEST_WINNER), ("open_prev", "prev_price_amt", EARLIEST_WINNER))))


def price_sales_as_of(sales: DataFrame, prices: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      known: str | None = None) -> DataFrame:
    """Add ``sale_price`` and ``price_basis`` to every sale.

    ``sales`` needs item_id, store_id and sale_ts; every input row comes out
    once.  ``price_basis`` is 'change' when a change at or before the sale
    time priced it, 'before_first' when the key's changes all come later (the
    first winner's previous price, possibly null), and 'none' otherwise.

    ``known`` is an SQL condition on price changes.  With it, every sale also
    gets ``known_sale_price``, its price from the changes that meet it alone.
    """
    # Prefixes of columns, and the changes that their prices are taken from.
    among = {"": "true"} | ({"known_": "known"} if known else {})
    # The summaries and the windows read one exchange of the changes.  The
    # filter, which a join implies, keeps its plan alike for both.
    changes = (usable_changes(prices)
               .selectExpr(*KEY, f"{time_bucket_sql('activation_ts', bucket_seconds)} AS bucket", "activation_ts", "event_id",
                           "prev_price_amt", "curr_price_amt", *([f"({known}) AS known"] if known else []))
               .where("bucket IS NOT NULL").repartition(*KEY, "bucket"))
    schema = sales.schema
    sale_cols = [f.name for f in schema.fields]
    others = [c for c in sale_cols if c not in KEY]
    price_type = changes.schema["curr_price_amt"].dataType.simpleString()
    pricable = "item_id IS NOT NULL AND store_id IS NOT NULL AND sale_ts IS NOT NULL"
    # Sales that cannot be priced travel with the rest but under a salted
    # bucket far below any real time, which matches no change: however many
    # there are, they spread over many partitions and get basis 'none'.
    bucket = (f"CASE WHEN {pricable} THEN {time_bucket_sql('sale_ts', bucket_seconds)} "
              f"ELSE {UNPRICABLE_BUCKET} - pmod(xxhash64({', '.join(sale_cols)}), 1024) END")
    priced_in = sales.where(pricable)

    # Across buckets: for every bucket holding sales, the last closing price
    # of an earlier bucket and the key's opening previous price.
    summaries = bucket_summaries(changes, among)
    markers = (priced_in.selectExpr(*KEY, f"{bucket} AS bucket").distinct()
               .selectExpr(*KEY, "bucket", "0 AS is_change")
               .unionByName(summaries.withColumn("is_change", F.lit(1)), allowMissingColumns=True))
    carry = (markers
             .selectExpr(*KEY, "bucket", "is_change", *(
                 x for p in among for x in (
                     f"last({p}close_price, true) OVER (PARTITION BY {KEY_SQL} ORDER BY bucket, "
                     f"is_change ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {p}carry_price",
                     f"min(CASE WHEN {p}close_price IS NOT NULL THEN named_struct('bucket', bucket, "
                     f"'open_prev', {p}open_prev) END) OVER (PARTITION BY {KEY_SQL}) AS {p}first_change")))
             .where("is_change = 0").drop("is_change"))

    # Within a bucket: order changes before sales at equal times, and among
    # tied changes put the winner last, so the last non-null change price
    # seen by a sale is the price in force.
    change_rows = changes.selectExpr(
        *KEY, "bucket", "activation_ts AS _t", "0 AS _kind", f"{GOODNESS} AS _g",
        *(f"CASE WHEN {which} THEN curr_price_amt END AS {p}_p" for p, which in among.items()))
    sale_rows = sales.selectExpr(
        *KEY, f"{bucket} AS bucket", "sale_ts AS _t", "1 AS _kind", *others).repartition(*KEY, "bucket")
    within = (change_rows.unionByName(sale_rows, allowMissingColumns=True)
              .selectExpr("*", *(f"last({p}_p, true) OVER (PARTITION BY {KEY_SQL}, bucket "
                                 "ORDER BY _t, _kind, _g ROWS BETWEEN UNBOUNDED PRECEDING "
                                 f"AND CURRENT ROW) AS {p}in_bucket" for p in among))
              .where("_kind = 1"))

    change_price = "coalesce({0}in_bucket, {0}carry_price)"
    price = f"CAST(coalesce({change_price}, {{0}}first_change.open_prev) AS {price_type}) AS {{0}}sale_price"
    return (within.join(carry, [*KEY, "bucket"], "left")
            .selectExpr(*sale_cols, price.format(""),
                        f"CASE WHEN {change_price.format('')} IS NOT NULL THEN 'change' "
                        "WHEN first_change IS NOT NULL THEN 'before_first' ELSE 'none' END AS price_basis",
                        *(price.format(p) for p in among if p)))


def price_ranges(prices: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Validity ranges [valid_from, valid_to) of price per item and store.

    n distinct activation times give n + 1 ranges: an opening range with a
    null start priced at the first winner's previous price, then one range
    per time, the last one open-ended.
    """
    changes = usable_changes(prices).selectExpr(
        "*", f"{time_bucket_sql('activation_ts', bucket_seconds)} AS bucket").where("bucket IS NOT NULL")
    # One exchange by (item, store, bucket) serves the per-time winners, the
    # per-bucket summaries and the within-bucket window.  The filter, which
    # the join below implies, keeps its plan alike for both of its readers.
    winners = (changes.repartition(*KEY, "bucket")
               .groupBy(*KEY, "bucket", "activation_ts")
               .agg(F.expr(f"max({GOODNESS}) AS w")))
    buckets = (winners.groupBy(*KEY, "bucket")
               .agg(F.expr("min(activation_ts) AS first_ts"),
                    F.expr("min_by(w.prev, activation_ts) AS open_prev"))
               .selectExpr(*KEY, "bucket", "first_ts", "open_prev",
                           f"lead(first_ts) OVER (PARTITION BY {KEY_SQL} ORDER BY bucket) AS next_bucket_ts",
                           f"row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY bucket) AS _n"))
    # The first change of a key also gives its opening range.
    opens = "_n = 1 AND activation_ts = first_ts"
    return (winners
            .selectExpr("*", f"lead(activation_ts) OVER (PARTITION BY {KEY_SQL}, bucket "
                             "ORDER BY activation_ts) AS _next")
            .join(buckets, [*KEY, "bucket"])
            .selectExpr(*KEY, "named_struct('valid_from', activation_ts, "
                              "'valid_to', coalesce(_next, next_bucket_ts), 'price', w.curr) AS _own",
                        f"CASE WHEN {opens} THEN named_struct('valid_from', CAST(NULL AS TIMESTAMP), "
                        "'valid_to', first_ts, 'price', open_prev) END AS _opening")
            .selectExpr(*KEY, "inline(CASE WHEN _opening IS NULL THEN array(_own) ELSE array(_opening, _own) END)"))


def prices_as_of(prices: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The price in force for every item and store at one moment (UTC text
    ``yyyy-MM-dd HH:mm:ss`` or a naive datetime read as UTC).

    One aggregation per key with map-side combining: the winner at the latest
    time at or before ``at``, else the first winner's previous price.
    """
    # The moment is read as UTC, whatever the session time zone.
    text = at if isinstance(at, str) else at.strftime("%Y-%m-%d %H:%M:%S.%f")
    at_sql = f"({text_timestamp_sql(sql_string(text))})"
    return (usable_changes(prices).groupBy(*KEY)
            .agg(F.expr(f"max_by(curr_price_amt, CASE WHEN activation_ts <= {at_sql} "
                        f"THEN {LATEST_WINNER} END) AS _current"),
                 F.expr(f"max(CASE WHEN activation_ts <= {at_sql} THEN 1 END) AS _any"),
                 F.expr(f"max_by(prev_price_amt, {EARLIEST_WINNER}) AS _opening"))
            .selectExpr(*KEY, "CASE WHEN _any = 1 THEN _current ELSE _opening END AS price"))


def broken_price_chains(prices: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct changes whose previous price is null or differs from the
    winner's price at the latest earlier activation time of the same key."""
    cols = ["source", "event_id", *KEY, "activation_ts", "prev_price_amt", "curr_price_amt"]
    changes = (usable_changes(prices).select(*cols)
               .selectExpr("*", f"{time_bucket_sql('activation_ts', bucket_seconds)} AS bucket")
               .repartition(*KEY, "bucket")
               .groupBy(*cols, "bucket").count().drop("count"))
    with_winner = changes.selectExpr(
        "*", f"max({GOODNESS}) OVER (PARTITION BY {KEY_SQL}, bucket, activation_ts) AS _winner")
    with_prev = with_winner.selectExpr(
        "*", f"last(_winner.curr) OVER (PARTITION BY {KEY_SQL}, bucket "
             "ORDER BY unix_micros(activation_ts) "
             "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev_in_bucket")
    carry = (with_winner.groupBy(*KEY, "bucket")
             .agg(F.expr("max_by(_winner.curr, activation_ts) AS close_price"))
             .selectExpr(*KEY, "bucket", f"lag(close_price) OVER (PARTITION BY {KEY_SQL} "
                                         "ORDER BY bucket) AS carry_price"))
    expected = "coalesce(_prev_in_bucket, carry_price)"
    return (with_prev.join(carry, [*KEY, "bucket"])
            .where(f"{expected} IS NOT NULL AND (prev_price_amt IS NULL "
                   f"OR prev_price_amt <> {expected})")
            .selectExpr(*KEY, "activation_ts", "source", "event_id", "prev_price_amt",
                        "curr_price_amt", f"CAST({expected} AS DECIMAL(15,2)) AS expected_prev"))


def price_change_summary(prices: DataFrame) -> DataFrame:
    """Per item and store: number of distinct usable changes, distinct times,
    first and last change, price extremes and the number of live changes."""
    cols = ["source", "event_id", *KEY, "activation_ts", "prev_price_amt", "curr_price_amt"]
    distinct_changes = usable_changes(prices).select(*cols).distinct()
    return (distinct_changes.groupBy(*KEY)
            .agg(F.expr("count(1) AS changes"),
                 F.expr("count(DISTINCT activation_ts) AS change_times"),
                 F.expr("min(activation_ts) AS first_change"),
                 F.expr("max(activation_ts) AS last_change"),
                 F.expr("min(curr_price_amt) AS min_price"),
                 F.expr("max(curr_price_amt) AS max_price"),
                 F.expr("count(CASE WHEN source = 'live' THEN 1 END) AS live_changes")))
