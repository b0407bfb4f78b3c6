"""Rows as comma-delimited text lines that give back every value exactly.

Quotes are doubled, spaces kept, the empty string is written as ``""`` and null
as the marker ``\\N``.  Inside text, a backslash is written as two, and line
breaks as ``\\n`` and ``\\r``, so a row is always one line and text never reads
as the marker.  Files can therefore be split anywhere between lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "header": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _texts(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as they are written, with backslashes and line breaks of text encoded."""
    texts = _texts(rows.schema)
    return rows.select(*(
        F.expr(rf"replace(replace(replace({_quoted(c)}, r'\', r'\\'), char(10), r'\n'), char(13), r'\r')").alias(c)
        if c in texts else F.col(_quoted(c)) for c in rows.columns))


def decoded_sql(schema: T.StructType) -> list[str]:
    """Expressions that undo :func:`written` for every column."""
    texts = _texts(schema)

    def decoded(name: str) -> str:
        # Pieces between encoded backslashes hold only encoded line breaks.
        breaks = r"transform(split({0}, r'\\\\'), x -> replace(replace(x, r'\n', char(10)), r'\r', char(13)))".format(name)
        return rf"if(contains({name}, r'\'), array_join({breaks}, r'\'), {name}) AS {name}"

    return [decoded(_quoted(f.name)) if f.name in texts else _quoted(f.name) for f in schema.fields]


def read(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """The rows of text files, in the column order of ``schema``."""
    return spark.read.schema(schema).options(**OPTIONS).csv(path).selectExpr(*decoded_sql(schema))
