"""The chain's fiscal calendar as Spark SQL expressions.

Fiscal years start in February and weeks start on Saturday.  Week 1 of fiscal
year Y is the Saturday-start week that holds 1 February of Y, so a fiscal year
can begin in late January.  Months are numbered from February (1) to January
(12), independently of the week-based year.  Each function takes the SQL text
of a DATE expression and returns SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _week_one_start(year: str) -> str:
    """The Saturday on or before 1 February of ``year``."""
    return f"date_sub(next_day(make_date({year}, 2, 1), 'Sat'), 7)"


def week_day_nbr(day: str) -> str:
    """1 for Saturday through 7 for Friday."""
    return f"CAST(dayofweek({day}) % 7 + 1 AS INT)"


def fiscal_year(day: str) -> str:
    """The latest fiscal year whose week 1 starts on or before ``day``."""
    return (f"CAST(CASE WHEN {day} >= {_week_one_start(f'year({day})')} "
            f"THEN year({day}) ELSE year({day}) - 1 END AS INT)")


def week_number(day: str) -> str:
    """Week of the fiscal year, counted from week 1."""
    return f"CAST(datediff({day}, {_week_one_start(fiscal_year(day))}) DIV 7 + 1 AS INT)"


def year_week_number(day: str) -> str:
    """Fiscal year x 100 + fiscal week."""
    return f"CAST({fiscal_year(day)} * 100 + {week_number(day)} AS INT)"


def month_number(day: str) -> str:
    """1 for February through 12 for January."""
    return f"CAST((month({day}) + 10) % 12 + 1 AS INT)"


def quarter_number(day: str) -> str:
    return f"CAST(({month_number(day)} - 1) DIV 3 + 1 AS INT)"


def half_year_number(day: str) -> str:
    return f"CAST(({month_number(day)} - 1) DIV 6 + 1 AS INT)"


def fiscal_attributes_sql(day: str) -> list[str]:
    """All derived attributes of a date, aliased, for one ``selectExpr``."""
    return [f"{week_day_nbr(day)} AS week_day_nbr", f"{week_number(day)} AS week_number",
            f"{year_week_number(day)} AS year_week_number",
            f"{month_number(day)} AS month_number", f"{quarter_number(day)} AS quarter_number",
            f"{half_year_number(day)} AS half_year_number"]


def fiscal_attributes(day: str) -> list[Column]:
    return [F.expr(e) for e in fiscal_attributes_sql(day)]
