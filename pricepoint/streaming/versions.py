"""Dated versions of the rows of a table that arrives as whole deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.sources.parts import PartStore

OPEN = "open"


class DatedVersions:
    """Every version of each row, with the days between which it was valid.

    A version starts with the delivery that brings or changes a row
    (``valid_from``) and ends with the next one that changes or lacks it
    (``valid_to``, null while it lasts).  Ended versions are stored by the day
    they ended, so a delivery reads and rewrites lasting versions only.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.store = PartStore(spark, root)
        self.key = key

    def apply(self, delivery: DataFrame, day: dt.date) -> None:
        """Take in all rows as of ``day``; ``delivery`` has one row for each key, and always the same columns.

        The latest delivery may come again: the same rows change nothing, and
        corrected rows replace what it did.  Earlier ones are refused.
        """
        latest = self.store.settings().get("latest")
        if latest and day.isoformat() < latest:
            raise ValueError(f"the delivery of {day} comes after that of {latest}")
        today, never = F.lit(day), F.lit(None).cast("date")
        new = delivery.select(self.key, F.struct(*delivery.columns).alias("new"))
        if latest:
            # What lasted before this day, also if its delivery was taken in already.
            before = self.store.read("versions", [OPEN, day.isoformat()]).where(F.col("valid_from") < today)
            old = before.select(self.key, F.struct(*delivery.columns).alias("old"), "valid_from")
        else:
            old = new.where("false").select(self.key, F.col("new").alias("old"), never.alias("valid_from"))

        def version(row: str, start, end, part: str):
            return F.struct(F.col(row).alias("row"), start.alias("valid_from"), end.alias("valid_to"),
                            F.lit(part).alias("part"))

        ended = version("old", F.col("valid_from"), today, day.isoformat())
        lasting = version("old", F.col("valid_from"), never, OPEN)
        begun = version("new", today, never, OPEN)
        versions = (F.when(F.col("old").eqNullSafe(F.col("new")), F.array(lasting))
                    .when(F.col("old").isNull(), F.array(begun))
                    .when(F.col("new").isNull(), F.array(ended)).otherwise(F.array(ended, begun)))
        rows = old.join(new, self.key, "full").select(F.explode(versions).alias("v")).select(
            "v.row.*", "v.valid_from", "v.valid_to", "v.part")
        self.store.publish({"versions": (rows, [OPEN, day.isoformat()])}, {"latest": day.isoformat()})

    def versions(self) -> DataFrame:
        """All versions: the key, its days, then the other columns as delivered."""
        found = self.store.read("versions")
        first = [self.key, "valid_from", "valid_to"]
        return found.select(*first, *[c for c in found.columns if c not in first])

    def as_of(self, day: dt.date) -> DataFrame:
        """The rows of the latest delivery up to ``day``; versions that had ended by then are not read."""
        parts = [part for part in self.store.parts("versions") if part == OPEN or part > day.isoformat()]
        return self.store.read("versions", parts).where(F.col("valid_from") <= F.lit(day)).drop("valid_from", "valid_to")
