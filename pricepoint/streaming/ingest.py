"""Landing of live tables and streams as text files, each row exactly once.

:class:`TextLanding` appends batches of rows to comma-delimited files that
roll by size alone: a batch is written together with the last unfilled file,
and goes on to further files once ``roll_bytes`` are reached.  With an id
column it also keeps the ids that it has, by ranges, and leaves out rows that
come again.  New files and ids count only once one published state lists them,
so stopping at any moment neither loses, repeats nor hides a row.

Rows reach it in two ways: :class:`IncrementalIngest` polls a growing table,
and :func:`land_stream` takes the micro-batches of a stream.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepoint.session import work_root
from pricepoint.sources import text_rows
from pricepoint.sources.parts import PartStore, part_names

ROLL_BYTES = 256 * 1024 * 1024
ID_RANGE = 1_000_000
IDS = "ids"


class TextLanding:
    """Text files below ``landing_dir`` with the columns of ``schema``; their state is below ``state_dir``.

    ``id_col`` is a whole number that is never null.  Without one only whole
    batches are told apart, by their name.
    """

    def __init__(self, spark: SparkSession, schema: T.StructType, landing_dir: str, state_dir: str,
                 id_col: str | None = None, roll_bytes: int = ROLL_BYTES, id_range: int = ID_RANGE):
        self.spark = spark
        self.schema = schema
        self.landing_dir = landing_dir.rstrip("/")
        self.store = PartStore(spark, state_dir)
        self.id_col, self.roll_bytes, self.id_range = id_col, roll_bytes, id_range
        work_root(spark)  # batches are materialised as reliable checkpoints

    def _names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _range(self, column: str):
        return F.floor(F.col(column) / self.id_range).cast("string")

    def _ids(self, ranges: list[str]) -> DataFrame:
        if not self.store.parts(IDS):
            return self.spark.createDataFrame([], "id long")
        return self.store.read(IDS, ranges)

    def position(self) -> int | None:
        """The highest id landed."""
        return self.store.settings().get("position")

    def land(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Append the rows that haven't landed yet; returns how many these were.

        ``batch`` names a stream and the number of its micro-batch.  One that
        has landed before is left out as a whole.
        """
        state = self.store.settings()
        batches = state.get("batches", {})
        if batch and batches.get(batch[0], -1) >= batch[1]:
            return 0
        names = self._names()
        fresh = rows.select(*names).checkpoint(eager=True)  # a growing source may change meanwhile
        tables, position, ranges = {}, state.get("position"), state.get("ranges", {})
        if self.id_col:
            touched = part_names(fresh.select(self._range(self.id_col).alias("part")))
            known = self._ids(touched)
            id_col = F.col(self.id_col)
            fresh = fresh.dropDuplicates([self.id_col]).join(
                known.withColumnRenamed("id", self.id_col), self.id_col, "left_anti").select(*names).checkpoint(eager=True)
        line = F.to_csv(F.struct(*names), text_rows.OPTIONS)
        n, size = text_rows.written(fresh).agg(F.count("*"), F.sum(F.octet_length(line) + 1)).first()
        if n and self.id_col:
            ids = known.union(fresh.select(id_col.cast("long"))).withColumn("part", self._range("id")).checkpoint(eager=True)
            tables[IDS] = ids, touched
            ranges |= self.sums(ids.select("id"), "id")
            position = max(x for x in (position, fresh.agg(F.max(id_col)).first()[0]) if x is not None)
        files = state.get("files", [])
        if n:
            files = self._write(fresh, size, files)
        if n or batch:
            self.store.publish(tables, {"files": files, "position": position, "ranges": ranges,
                                        "batches": batches | dict([batch] if batch else [])})
        return n

    def _write(self, rows: DataFrame, size: int, files: list) -> list:
        """Write ``rows`` after the last unfilled file; returns all current files as ``[folder, bytes]``."""
        if files and files[-1][1] < self.roll_bytes:
            folder, filled = files[-1]
            rows, size, files = self._read([folder]).unionByName(rows), size + filled, files[:-1]
        version, count = f"v{time.time_ns():020d}", -(-size // self.roll_bytes)
        # Rows are dealt by a hash, so that all files but the last are full.
        deal = F.xxhash64(*([self.id_col] if self.id_col else rows.columns))
        file = F.floor(F.pmod(deal, F.lit(size)) / self.roll_bytes).cast("int")
        (text_rows.written(rows.withColumn("file", file)).repartition(count, "file").write.partitionBy("file")
         .options(**text_rows.OPTIONS).csv(f"{self.landing_dir}/version={version}"))
        return files + [[f"version={version}/file={i}", min(self.roll_bytes, size - i * self.roll_bytes)] for i in range(count)]

    def _read(self, folders: list[str]) -> DataFrame:
        return text_rows.read(self.spark, [f"{self.landing_dir}/{f}" for f in folders], self.schema)

    def landed(self) -> DataFrame:
        """Every landed row, read back with its column types."""
        files = self.store.settings().get("files", [])
        return self._read([f for f, _ in files]) if files else self.spark.createDataFrame([], self.schema)

    def sums(self, rows: DataFrame, id_col: str) -> dict[str, list]:
        """The number of ids and their checksum in each range."""
        total = F.sum(F.xxhash64(F.col(id_col).cast("long")).cast("decimal(38,0)")).cast("string")
        return {r[0]: [r[1], r[2]] for r in rows.groupBy(self._range(id_col)).agg(F.count("*"), total).collect()}

    def missing_from(self, source: DataFrame) -> DataFrame:
        """The rows of ``source`` in those ranges of ids that differ from what has landed.

        The source is asked for a count and a checksum of each range; only the
        ranges that differ are read.
        """
        landed = self.store.settings().get("ranges", {})
        differ = [int(r) for r, found in self.sums(source, self.id_col).items() if landed.get(r) != found]
        id_col = F.col(self.id_col)
        spans = [(id_col >= r * self.id_range) & (id_col < (r + 1) * self.id_range) for r in sorted(differ)]
        return source.where(reduce(lambda a, b: a | b, spans)) if spans else source.limit(0)


class IncrementalIngest:
    """Poll ``read_source()`` by ``id_col`` and land new rows as text.

    Every poll reads the source rows whose id lies above the last landed one
    minus a look-back margin.  Rows can commit later than that, after higher
    ids; so now and then counts and checksums of id ranges are compared, which
    finds them however late they are.
    """

    def __init__(self, spark: SparkSession, read_source: Callable[[], DataFrame],
                 id_col: str, schema: T.StructType, landing_dir: str, state_dir: str,
                 lookback: int = 10_000, reconcile_every: int = 720,
                 roll_bytes: int = ROLL_BYTES, poll_seconds: float = 5.0, id_range: int = ID_RANGE):
        self.read_source = read_source
        self.id_col = id_col
        self.landing = TextLanding(spark, schema, landing_dir, state_dir, id_col, roll_bytes, id_range)
        self.lookback = lookback
        self.reconcile_every = reconcile_every
        self.poll_seconds = poll_seconds

    def poll_once(self, reconcile: bool = False) -> int:
        """Land the rows not landed yet; returns how many were landed."""
        source, position = self.read_source(), self.landing.position()
        if reconcile:
            source = self.landing.missing_from(source)
        elif position is not None:
            source = source.where(F.col(self.id_col) > position - self.lookback)
        return self.landing.land(source)

    def run(self, max_polls: int | None = None, stop_when_idle: bool = False) -> None:
        """Poll every ``poll_seconds``; compare ranges of ids with the source every
        ``reconcile_every`` polls and before stopping because nothing is new."""
        polls = 0
        while max_polls is None or polls < max_polls:
            polls += 1
            landed = self.poll_once(reconcile=polls % self.reconcile_every == 0)
            if landed == 0 and stop_when_idle and self.poll_once(reconcile=True) == 0:
                return
            time.sleep(self.poll_seconds)

    def landed(self) -> DataFrame:
        """Every landed row, read back with the source's column types."""
        return self.landing.landed()


def land_stream(stream: DataFrame, landing: TextLanding, checkpoint: str, available_now: bool = True,
                processing_seconds: int = 5):
    """Land every micro-batch of a streaming DataFrame once; returns the query.

    A batch that comes again, because the stream stopped after the write and
    before its own checkpoint, is known by its number and changes nothing.
    """
    def land(rows: DataFrame, number: int) -> None:
        landing.land(rows, (checkpoint, number))

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{processing_seconds} seconds"}
    return writer.trigger(**trigger).start()
