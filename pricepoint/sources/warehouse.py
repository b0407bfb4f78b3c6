"""Warehouse and database tables as read and written by the jobs.

``Warehouse`` is a catalog database at a chosen location.  ``Database`` is where staged rows go before
promotion: either a JDBC database (``JdbcDatabase``) or, where none is
reachable, a second catalog database (``CatalogDatabase``).  Both expose the
same three operations, so jobs do not care which one they use.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepoint.functions.parsing import sql_string


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, on any file system that Spark reaches; none if it doesn't exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(where) if f.isDirectory()] if files.exists(where) else []


def deal_by_range(df: DataFrame, columns: list[str]) -> DataFrame:
    """Deal rows over all tasks by ranges of ``columns``, as a writer partitioned by them needs.

    A value lies in one range, so it gets few files, but a hot one is cut over
    several.  Many small partitions are written side by side.
    """
    spread = F.xxhash64(*(F.col(c) for c in df.columns if c not in columns))
    return df.repartitionByRange(*columns, spread)


class Warehouse:
    """A catalog database whose tables live under ``location``.

    Every write of a table goes to a folder of its own, and the catalog then
    names the new one, so readers of the old rows are not disturbed and a
    stopped write changes nothing.  No folder is ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        self._statements: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {sql_string(location)}")

    @classmethod
    def fresh(cls, spark: SparkSession, root: str, prefix: str = "warehouse") -> "Warehouse":
        """A new, uniquely named warehouse below ``root``."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{prefix}_{tag}", f"{root.rstrip('/')}/{prefix}_{tag}")

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> "Warehouse":
        """The warehouse at ``location``, with the tables that an earlier session saved (see :meth:`save_catalog`).

        Tables that the session's catalog still knows stay as they are.
        """
        warehouse = cls(spark, name, location)
        for number in sorted(folders_in(spark, f"{location}/_catalog"), reverse=True):
            saved = spark.read.schema("position int, name string, statement string").json(
                f"{location}/_catalog/{number}").orderBy("position").collect()
            if saved:  # a stopped write left none
                for row in saved:
                    warehouse._statements[row["name"]] = row["statement"]
                    if not warehouse.exists(row["name"]):
                        warehouse._run(row["statement"])
                break
        return warehouse

    def save_catalog(self) -> None:
        """Write beside the tables what a later session needs to find them: names, columns, formats and folders."""
        number = max(map(int, folders_in(self.spark, f"{self.location}/_catalog")), default=0) + 1
        rows = [(i, name, statement) for i, (name, statement) in enumerate(self._statements.items())]
        self.spark.createDataFrame(rows, "position int, name string, statement string").coalesce(1).write.json(
            f"{self.location}/_catalog/{number:012d}")

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def new_folder(self, table: str) -> str:
        return f"{self.location}/{table}-{uuid.uuid4().hex[:10]}"

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
        path = self.new_folder(table)
        writer = (deal_by_range(df, partition_by) if partition_by else df).write.format(fmt).options(**(options or {}))
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
        self.register(table, df.schema, path, fmt, options, partition_by)

    def create(self, df: DataFrame, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> None:
        """Write a new table; fails without writing if the table exists."""
        if self.exists(table):
            raise FileExistsError(f"table {table} already exists")
        self.overwrite(df, table, fmt=fmt, options=options)

    def register(self, table: str, schema, path: str, fmt: str, options: dict[str, str] | None = None,
                 partition_by: list[str] | None = None) -> None:
        """Declare a table over files already written at ``path``, in place of an earlier one of this name."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        given = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in (options or {}).items())
        self._declare(table, f"CREATE TABLE {self.qualified(table)} ({columns}) USING {fmt}"
                      + (f" OPTIONS ({given})" if given else "")
                      + (f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else "")
                      + f" LOCATION {sql_string(path)}")

    def create_view(self, name: str, query: str) -> None:
        """Declare a view, in place of an earlier table or view of this name."""
        self._declare(name, f"CREATE VIEW {self.qualified(name)} AS {query}")

    def _declare(self, name: str, statement: str) -> None:
        if self.exists(name):
            kind = "VIEW" if self.spark.catalog.getTable(f"{self.name}.{name}").tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {self.qualified(name)}")
        self._run(statement)
        self._statements.pop(name, None)
        self._statements[name] = statement  # in the order in which they can be run again

    def _run(self, statement: str) -> None:
        self.spark.sql(statement)
        if " PARTITIONED BY " in statement:
            self.spark.sql(f"MSCK REPAIR TABLE {statement.split()[2]}")

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.name))


class CatalogDatabase:
    """Staging tables in a catalog database, standing in for a JDBC database."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def overwrite(self, df: DataFrame, table: str) -> None:
        self.warehouse.overwrite(df, table)

    def create(self, df: DataFrame, table: str) -> None:
        self.warehouse.create(df, table)

    def read(self, table: str) -> DataFrame:
        return self.warehouse.table(table)

    def read_split(self, table: str, column: str, parts: int = 2) -> DataFrame:
        """Read in ``parts`` ranges of ``column`` between its min and max;
        rows with a null ``column`` go to the first range."""
        df = self.read(table)
        return split_by_range(df, column, parts)


class JdbcDatabase:
    """A database reached through Spark's JDBC data source."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def create(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="errorifexists", properties=self.properties)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def read_split(self, table: str, column: str, parts: int = 2) -> DataFrame:
        """One query per range of a number, date, timestamp or text column; the
        database finds the column's min and max, and nulls fall in the first range."""
        bounds = self.read(f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds").first()
        if bounds["lo"] is None:
            return self.read(table)
        return self.spark.read.jdbc(self.url, table, properties=self.properties,
                                    predicates=range_predicates(column, bounds["lo"], bounds["hi"], parts))


def range_predicates(column: str, lo, hi, parts: int) -> list[str]:
    """SQL conditions that together hold for every row exactly once."""
    def literal(value) -> str:
        return str(value) if isinstance(value, (int, float, Decimal)) else "'" + str(value).replace("'", "''") + "'"

    cuts = [literal(cut) for cut in _cuts(lo, hi, parts)]
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def split_by_range(df: DataFrame, column: str, parts: int = 2) -> DataFrame:
    """The rows of ``df`` read as ``parts`` disjoint ranges of ``column``.

    The boundaries are cut evenly between the column's min and max (by value
    for numbers and dates, by the first differing character for text); nulls join
    the first range.  Together the ranges hold every row exactly once.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df
    cuts = _cuts(lo, hi, parts)
    c = F.col(column)
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (c >= F.lit(cuts[i - 1]))
        if i < parts - 1:
            cond = cond & (c < F.lit(cuts[i]))
        if i == 0:
            cond = cond | c.isNull()
        pieces.append(df.where(cond))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def _cuts(lo, hi, parts: int) -> list:
    if isinstance(lo, str):
        # Cut on the first character after the common prefix of min and max.
        n = 0
        while n < min(len(lo), len(hi)) and lo[n] == hi[n]:
            n += 1
        a = ord(lo[n]) if n < len(lo) else 0
        b = ord(hi[n]) if n < len(hi) else a
        return [hi[:n] + chr(a + (b - a + 1) * i // parts) for i in range(1, parts)]
    if hasattr(lo, "toordinal"):
        a, b = lo.toordinal(), hi.toordinal()
        return [type(lo).fromordinal(a + (b - a) * i // parts) for i in range(1, parts)]
    return [lo + (hi - lo) * i / parts for i in range(1, parts)]
