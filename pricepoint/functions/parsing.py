"""Parsing of text fields and timestamps into typed columns.

Every rule is null-safe: text that does not match gives null rather than an
error, so one bad field never fails a load.  The rules are written as Spark
SQL expression text (``*_sql`` functions) so a whole projection can be handed
to Catalyst in one ``selectExpr`` call; the Column-returning wrappers parse
that text with ``F.expr``.  All of it is built-in and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A whole number: optional sign and decimal digits.  \z, unlike $, doesn't match before a last line break.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A finite decimal number, optionally in scientific notation.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text timestamps accepted from the live tables: yyyy-MM-dd HH:mm:ss, with an
# optional fraction of a second and an optional T in place of the space.
TEXT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# A time of day written HH:mm:ss with two digits each.
TIME_OF_DAY = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Session time-zone names that are UTC.
UTC_NAMES = ("UTC", "Etc/UTC", "Z", "+00:00", "GMT")


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def session_time_zone() -> str | None:
    active = SparkSession.getActiveSession()
    return active.conf.get("spark.sql.session.timeZone") if active else None


def field_sql(parts: str, index: int) -> str:
    """Zero-based field of a split line; null past the end of the line."""
    return f"get({parts}, {index})"


def split_sql(line: str, sep: str = "\t") -> str:
    """Split on a literal separator with no quoting rules."""
    return f"split({line}, {sql_string(sep)}, -1)"


def whole_number_sql(text: str, dtype: str = "int") -> str:
    """Trimmed text as an integer type; null when not a whole number or too big."""
    return (f"CASE WHEN trim({text}) RLIKE {sql_string(WHOLE_NUMBER)} "
            f"THEN try_cast(trim({text}) AS {dtype}) END")


def decimal_number_sql(text: str, dtype: str = "double") -> str:
    """Trimmed text as a number; null for text such as ``NULL`` or empty."""
    return (f"CASE WHEN trim({text}) RLIKE {sql_string(DECIMAL_NUMBER)} "
            f"THEN try_cast(trim({text}) AS {dtype}) END")


def text_timestamp_sql(text: str) -> str:
    """Read a text timestamp as UTC, whatever the session time zone.

    The text must match the accepted form exactly; impossible dates and
    times (such as 2021-02-30 or hour 24) give null.
    """
    return (f"CASE WHEN {text} RLIKE {sql_string(TEXT_TIMESTAMP)} "
            f"THEN try_cast(concat({text}, 'Z') AS TIMESTAMP) END")


def date_and_time_sql(day: str, time_text: str) -> str:
    """A date and a ``HH:mm:ss`` time of day as a UTC timestamp; other time
    text (empty, ``24:00:00``, a missing leading zero) gives null."""
    return (f"CASE WHEN {time_text} RLIKE {sql_string(TIME_OF_DAY)} AND {day} IS NOT NULL "
            f"THEN try_cast(concat(CAST({day} AS STRING), ' ', {time_text}, 'Z') AS TIMESTAMP) END")


def utc_wall_clock_sql(ts: str, session_tz: str | None = None) -> str:
    """The UTC wall-clock reading of a timestamp, as TIMESTAMP_NTZ."""
    tz = session_tz or session_time_zone()
    local = f"CAST({ts} AS TIMESTAMP_NTZ)"
    if tz is None or tz in UTC_NAMES:
        return local
    # Counted from the epoch, as a local reading is ambiguous when clocks go back.
    return (f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + "
            f"make_dt_interval(0, 0, 0, CAST(unix_micros({ts}) AS DECIMAL(20,0)) / 1000000))")


def utc_date_sql(ts: str, session_tz: str | None = None) -> str:
    """The UTC calendar date of a timestamp."""
    return f"to_date({utc_wall_clock_sql(ts, session_tz)})"


# Column-returning forms, for DataFrame code that composes Columns.

def whole_number(text: str, dtype: str = "int") -> Column:
    return F.expr(whole_number_sql(text, dtype))


def decimal_number(text: str, dtype: str = "double") -> Column:
    return F.expr(decimal_number_sql(text, dtype))


def text_timestamp(text: str) -> Column:
    return F.expr(text_timestamp_sql(text))


def date_and_time(day: str, time_text: str) -> Column:
    return F.expr(date_and_time_sql(day, time_text))


def utc_date(ts: str, session_tz: str | None = None) -> Column:
    return F.expr(utc_date_sql(ts, session_tz))


def utc_wall_clock(ts: str, session_tz: str | None = None) -> Column:
    return F.expr(utc_wall_clock_sql(ts, session_tz))
