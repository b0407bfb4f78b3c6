"""Typed loads of the five dimension text files.

Each file has one record per line, fields separated by TAB with no quoting.
A load splits every line once, types the fields by position, drops the
header line and empty lines, collapses identical lines, and sends lines whose
key is missing or shared with a different line to a reject output.  The
result does not depend on line order.

Deduplication and key checks are one aggregation by key (``min``/``max`` of
the line text), which Spark combines map-side, so a key repeated many times
costs no more than the rows it collapses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepoint.functions.parsing import (decimal_number_sql, field_sql, split_sql, sql_string,
                                         whole_number_sql)


@dataclass(frozen=True)
class DimensionSpec:
    """Field names in file order, their Spark types, and the key fields."""

    name: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def header(self) -> str:
        """The header line each file carries: its field names joined by TAB."""
        return "\t".join(self.columns)


# Field names and types of the five dimension files, in file order.
CALENDAR = DimensionSpec("calendar", (
    ("calendar_date", "string"), ("date_desc", "string"), ("week_day_nbr", "int"),
    ("week_number", "string"), ("week_name", "string"), ("year_week_number", "int"),
    ("month_number", "string"), ("month_name", "string"), ("quarter_number", "string"),
    ("quarter_name", "string"), ("half_year_number", "string"), ("half_year_name", "string"),
    ("geo_region_cd", "string"),
), ("calendar_date",))

DEPARTMENT = DimensionSpec("department", (
    ("department_number", "int"), ("department_category_number", "int"),
    ("department_sub_catg_number", "int"), ("department_description", "string"),
    ("department_category_description", "string"), ("department_sub_catg_desc", "string"),
    ("geo_region_cd", "string"),
), ("department_number", "department_category_number", "department_sub_catg_number"))

ITEM = DimensionSpec("item", (
    ("item_id", "bigint"), ("geo_region_cd", "string"), ("item_description", "string"),
    ("unique_product_cd", "string"), ("unique_product_cd_desc", "string"),
    ("department_number", "string"), ("department_category_number", "string"),
    ("department_sub_catg_number", "string"), ("vendor_name", "string"),
    ("vendor_number", "string"), ("item_status_cd", "string"), ("item_status_desc", "string"),
    ("unit_cost", "double"),
), ("item_id",))

STORE = DimensionSpec("store", (
    ("store_id", "int"), ("geo_region_cd", "string"), ("store_name", "string"),
    ("sub_division_name", "string"), ("sub_division_number", "string"),
    ("region_number", "string"), ("region_name", "string"), ("market_number", "string"),
    ("market_name", "string"), ("city_name", "string"), ("open_date", "string"),
    ("open_status_desc", "string"), ("postal_cd", "string"), ("state_prov_cd", "string"),
), ("store_id",))

CURRENCY = DimensionSpec("currency", (
    ("currency_id", "int"), ("currency_code", "string"), ("currency_name", "string"),
    ("usd_exchange_rate", "double"),
), ("currency_id",))

SPECS = {s.name: s for s in (CALENDAR, DEPARTMENT, ITEM, STORE, CURRENCY)}


def _typed_sql(parts: str, index: int, dtype: str) -> str:
    raw = field_sql(parts, index)
    if dtype in ("int", "bigint"):
        return whole_number_sql(raw, dtype)
    if dtype == "double":
        return decimal_number_sql(raw, "double")
    return raw


def typed_fields_sql(spec: DimensionSpec, parts: str = "_parts") -> list[str]:
    """One SQL expression per field over the already split line ``parts``."""
    return [f"{_typed_sql(parts, i, t)} AS {n}" for i, (n, t) in enumerate(spec.fields)]


def _key_sql(spec: DimensionSpec, parts: str = "_parts") -> str:
    """The line's key as a struct, null when any key field is null."""
    idx = {n: i for i, n in enumerate(spec.columns)}
    types = dict(spec.fields)
    cols = [(k, _typed_sql(parts, idx[k], types[k])) for k in spec.key]
    present = " AND ".join(f"({c}) IS NOT NULL" for _, c in cols)
    pairs = ", ".join(f"'{k}', {c}" for k, c in cols)
    return f"CASE WHEN {present} THEN named_struct({pairs}) END"


def candidate_lines(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Lines that may become rows: not the header and not empty, with their key."""
    return (lines
            .where(f"value IS NOT NULL AND value <> {sql_string(spec.header)} AND value <> ''")
            .selectExpr("value", f"{split_sql('value')} AS _parts")
            .selectExpr("value", f"{_key_sql(spec)} AS _key"))


def load_dimension(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The typed rows of a dimension: one per distinct line with a unique key."""
    by_key = (candidate_lines(lines, spec)
              .where("_key IS NOT NULL")
              .groupBy("_key")
              .agg(F.expr("min(value) AS _first"), F.expr("max(value) AS _last")))
    return (by_key.where("_first = _last")
            .selectExpr(f"{split_sql('_first')} AS _parts")
            .selectExpr(*typed_fields_sql(spec)))


def dimension_rejects(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct lines that give no row, with the reason: ``null_key`` or
    ``duplicate_key`` (the key also belongs to a line with other text)."""
    cand = candidate_lines(lines, spec)
    null_keys = (cand.where(F.col("_key").isNull())
                 .select("value", F.lit("null_key").alias("reason")))
    conflicted = (cand.where(F.col("_key").isNotNull())
                  .groupBy("_key")
                  .agg(F.countDistinct("value").alias("_n"))
                  .where(F.col("_n") > 1)
                  .select("_key"))
    dup = (cand.join(conflicted, "_key", "left_semi")
           .select("value", F.lit("duplicate_key").alias("reason")))
    return null_keys.unionByName(dup).distinct()
