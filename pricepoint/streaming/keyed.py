"""A keyed copy of a table, replaced range by range.

Each load merges its rows into the copy by key: a reloaded key replaces its
row, keys absent from the load keep their last values.  The copy is cut into
ranges of keys.  A load writes a new version of the ranges that it touches and
leaves the others as they are; one step then makes the new versions current,
so a failed load leaves the previous snapshot in force and a repeated load
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.sources.parts import PartStore, part_names

ROWS = "rows"


class KeyedCopy:
    """A copy below ``root`` with one row for each ``key``, an integer column.

    ``range_keys`` is the width of a range, and so the most rows it can hold.
    However many loads there were, a read opens the latest files of each range.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, range_keys: int = 1_000_000):
        self.store = PartStore(spark, root)
        self.key = key
        self._range = F.coalesce(F.floor(F.col(key) / range_keys), F.lit(0)).cast("string").alias("part")

    def read(self) -> DataFrame | None:
        """The current snapshot, or None before the first load."""
        return self.store.read(ROWS) if self.store.parts(ROWS) else None

    def load(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` (one per key) into the copy; returns the new snapshot."""
        touched = part_names(rows.select(self._range))
        merged = rows
        if self.store.parts(ROWS):
            old = self.store.read(ROWS, touched)
            merged = old.join(rows.select(self.key), self.key, "left_anti").select(*old.columns).unionByName(
                rows.select(*old.columns))
        if touched:
            self.store.publish({ROWS: (merged.withColumn("part", self._range), touched)})
        snapshot = self.read()
        return rows if snapshot is None else snapshot

    def _sums(self, rows: DataFrame) -> dict[str, tuple]:
        """The number of rows and their checksum in each range."""
        checksum = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
        return {r[0]: (r[1], r[2]) for r in rows.groupBy(self._range).agg(F.count("*"), checksum).collect()}

    def _differing(self, source: DataFrame) -> list[str]:
        """Ranges whose count or checksum differs from the source's."""
        there, here = self._sums(source), self._sums(self.store.read(ROWS))
        return sorted(r for r in there.keys() | here.keys() if there.get(r) != here.get(r))

    def repair(self, source: DataFrame) -> DataFrame:
        """Make the copy equal to ``source`` (one row per key) and return what was different.

        ``difference`` of a key is 'missing' if only the source has it, 'extra'
        if only the copy does, 'changed' if the copy has a row with another
        value (null equals null), or else 'repeated' if it has the row more
        than once.  Only ranges with another count or checksum are compared
        row by row and written again.
        """
        differing = self._differing(source)
        copy = self.store.read(ROWS, differing)
        source = source.select(*copy.columns).where(self._range.isin(differing))
        rows = source.withColumn("_s", F.lit(1)).withColumn("_c", F.lit(0)).unionByName(
            copy.withColumn("_s", F.lit(0)).withColumn("_c", F.lit(1)))
        found = rows.groupBy(*copy.columns).agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")).groupBy(self.key).agg(
            F.expr("CASE WHEN sum(_c) = 0 THEN 'missing' WHEN sum(_s) = 0 THEN 'extra' "
                   "WHEN count_if(_s = 0) > 0 THEN 'changed' WHEN sum(_c) > 1 THEN 'repeated' END").alias("difference"))
        found = found.where("difference IS NOT NULL").checkpoint(eager=True)
        if differing:
            self.store.publish({ROWS: (source.withColumn("part", self._range), differing)})
        return found

    def superseded(self) -> list[str]:
        """Folders of replaced ranges, which may go once no earlier reader needs them."""
        return self.store.superseded()
