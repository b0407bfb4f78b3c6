"""Independent SQL statements of what the reports compute, for DuckDB.

Each constant is a SELECT over the raw tables registered as views under
their own names (``price_history``, ``sales_events``, ``item_lines`` ...).
The statements are written directly in SQL -- ranking windows, DuckDB's
``ASOF`` join, plain aggregates -- rather than following the Spark plans,
so comparing the two checks the Spark jobs against a second formulation.

:func:`statement` assembles a report's statement with the shared steps it
depends on as common table expressions.
"""

from __future__ import annotations

from pricepoint.operators.dimensions import SPECS

TS_TEXT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
    "AND CAST(substr({c}, 12, 2) AS INTEGER) < 24 "
    "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def _ts(col: str) -> str:
    return TS_TEXT.format(c=col)


def _whole(expr: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS {sql_type}) END")


def _number(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}


def _dimension_rows(name: str) -> str:
    spec = SPECS[name]
    fields = []
    for i, (col, typ) in enumerate(spec.fields):
        raw = f"string_split(value, chr(9))[{i + 1}]"
        if typ in _SQL_TYPES:
            fields.append(f"{_whole(raw, _SQL_TYPES[typ])} AS {col}")
        elif typ == "double":
            fields.append(f"{_number(raw)} AS {col}")
        else:
            fields.append(f"{raw} AS {col}")
    keys = ", ".join(spec.key)
    key_present = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
    header = spec.header.replace("\t", "' || chr(9) || '")
    return f"""
SELECT * EXCLUDE (value) FROM (
  SELECT value, {', '.join(fields)}
  FROM (SELECT DISTINCT value FROM {name}_lines
        WHERE value IS NOT NULL AND value <> '' AND value <> ('{header}'))
) WHERE {key_present}
  AND ({keys}) IN (
    SELECT ({keys}) FROM (
      SELECT {', '.join(f'{_whole_or_text(spec, k, i)} AS {k}' for i, k in _key_fields(spec))}, value
      FROM (SELECT DISTINCT value FROM {name}_lines
            WHERE value IS NOT NULL AND value <> '' AND value <> ('{header}')))
    GROUP BY {keys} HAVING count(*) = 1)
"""


def _key_fields(spec):
    idx = {c: i for i, c in enumerate(spec.columns)}
    return [(idx[k], k) for k in spec.key]


def _whole_or_text(spec, key, index):
    typ = dict(spec.fields)[key]
    raw = f"string_split(value, chr(9))[{index + 1}]"
    return _whole(raw, _SQL_TYPES[typ]) if typ in _SQL_TYPES else raw


STEPS: dict[str, tuple[str, tuple[str, ...]]] = {}


def _step(name: str, sql: str, *deps: str) -> None:
    STEPS[name] = (sql, deps)


for _dim in SPECS:
    _step(f"{_dim}_rows", _dimension_rows(_dim))

# All sales, history and live, one row per (source, sales_id).
CONFORMED_SALES = f"""
SELECT 'history' AS source, sales_id, item_id, store_id,
  CASE WHEN regexp_full_match(scan_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND CAST(substr(scan_time, 1, 2) AS INTEGER) < 24
        AND CAST(substr(scan_time, 4, 2) AS INTEGER) < 60
        AND CAST(substr(scan_time, 7, 2) AS INTEGER) < 60
       THEN CAST(scan_date AS TIMESTAMP)
            + to_seconds(CAST(substr(scan_time, 1, 2) AS INTEGER) * 3600
                         + CAST(substr(scan_time, 4, 2) AS INTEGER) * 60
                         + CAST(substr(scan_time, 7, 2) AS INTEGER)) END AS sale_ts,
  scan_date AS sale_date, quantity, CAST(scan_type AS INTEGER) AS scan_type,
  NULLIF(upper(trim(currency_code)), '') AS currency_code
FROM (SELECT DISTINCT _col0 AS sales_id, _col2 AS store_id, _col3 AS item_id, _col4 AS scan_type,
             _col6 AS currency_code, _col8 AS quantity, _col9 AS scan_date, _col10 AS scan_time
      FROM sales_history)
UNION ALL
SELECT 'live', sales_id, item_id, store_id, ts, CAST(ts AS DATE), sold_unit_quantity,
       scan_type, NULLIF(upper(trim(currency_code)), '')
FROM (SELECT *, {_ts('sales_timestamp')} AS ts FROM sales_events)
"""
_step("conformed_sales", CONFORMED_SALES)

# All price changes, history rows distinct over every exported column.
CONFORMED_PRICES = f"""
SELECT 'history' AS source, CAST(NULL AS BIGINT) AS event_id, _col0 AS item_id,
       _col1 AS store_id, timezone('UTC', _col2) AS activation_ts,
       _col6 AS prev_price_amt, _col7 AS curr_price_amt
FROM (SELECT DISTINCT * FROM price_history)
UNION ALL
SELECT 'live', event_id, item_id, store_id, {_ts('price_chng_activation_ts')},
       prev_price_amt, curr_price_amt
FROM price_events
"""
_step("conformed_prices", CONFORMED_PRICES)

# The winning change of every item, store and activation time.
PRICE_WINNERS = """
SELECT item_id, store_id, activation_ts, prev_price_amt, curr_price_amt FROM (
  SELECT *, row_number() OVER (
      PARTITION BY item_id, store_id, activation_ts
      ORDER BY event_id IS NOT NULL DESC, event_id DESC, curr_price_amt DESC,
               prev_price_amt DESC NULLS LAST) AS rn
  FROM conformed_prices
  WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND activation_ts IS NOT NULL
    AND curr_price_amt IS NOT NULL)
WHERE rn = 1
"""
_step("price_winners", PRICE_WINNERS, "conformed_prices")

# Every sale priced by DuckDB's as-of join against the winning changes.
PRICED_SALES = """
SELECT s.source, s.sales_id, s.item_id, s.store_id, s.sale_ts, s.sale_date, s.quantity,
       s.scan_type, s.currency_code,
       CASE WHEN w.curr_price_amt IS NOT NULL THEN w.curr_price_amt
            WHEN f.item_id IS NOT NULL AND s.sale_ts IS NOT NULL THEN f.prev_price_amt
       END AS sale_price,
       CASE WHEN w.curr_price_amt IS NOT NULL THEN 'change'
            WHEN f.item_id IS NOT NULL AND s.sale_ts IS NOT NULL THEN 'before_first'
            ELSE 'none' END AS price_basis
FROM conformed_sales s
ASOF LEFT JOIN price_winners w
  ON s.item_id = w.item_id AND s.store_id = w.store_id AND s.sale_ts >= w.activation_ts
LEFT JOIN (SELECT item_id, store_id, first(prev_price_amt ORDER BY activation_ts) AS prev_price_amt
           FROM price_winners GROUP BY item_id, store_id) f
  ON s.item_id = f.item_id AND s.store_id = f.store_id
"""
_step("priced_sales", PRICED_SALES, "conformed_sales", "price_winners")

# Items with integer department keys and descriptions.
CLEAN_ITEMS = f"""
SELECT i.item_id, i.department_number, i.department_category_number,
       i.department_sub_catg_number, d.department_description,
       d.department_category_description, d.department_sub_catg_desc, i.unit_cost
FROM (SELECT item_id,
             {_whole("string_split(department_number, ':')[-1]", 'INTEGER')} AS department_number,
             {_whole("string_split(department_category_number, ':')[-1]", 'INTEGER')} AS department_category_number,
             {_whole("string_split(department_sub_catg_number, ':')[-1]", 'INTEGER')} AS department_sub_catg_number,
             unit_cost
      FROM item_rows) i
LEFT JOIN department_rows d
  ON i.department_number = d.department_number
 AND i.department_category_number = d.department_category_number
 AND i.department_sub_catg_number = d.department_sub_catg_number
"""
_step("clean_items", CLEAN_ITEMS, "item_rows", "department_rows")

# Priced sales with category, cost, rate, fiscal periods and USD measures.
ENRICHED_SALES = f"""
SELECT p.source, p.sales_id, p.sale_date, p.item_id, p.store_id, p.quantity, p.sale_price,
       i.department_number, i.department_category_number, i.unit_cost, r.usd_rate,
       c.year_week_number, CAST(c.year_week_number // 100 AS INTEGER) AS fiscal_year,
       {_whole('c.month_number', 'INTEGER')} AS month_number,
       {_whole('c.quarter_number', 'INTEGER')} AS quarter_number,
       CAST(p.quantity * p.sale_price AS DOUBLE) * r.usd_rate AS revenue_usd,
       CAST(p.quantity AS DOUBLE) * i.unit_cost AS cost_usd,
       CAST(p.quantity * p.sale_price AS DOUBLE) * r.usd_rate
         - CAST(p.quantity AS DOUBLE) * i.unit_cost AS profit_usd
FROM priced_sales p
LEFT JOIN clean_items i ON p.item_id = i.item_id
LEFT JOIN (SELECT upper(trim(currency_code)) AS code,
                  CASE WHEN count(*) = 1 THEN any_value(usd_exchange_rate) END AS usd_rate
           FROM currency_rows WHERE NULLIF(upper(trim(currency_code)), '') IS NOT NULL
           GROUP BY 1) r ON p.currency_code = r.code
LEFT JOIN calendar_rows c ON strftime(p.sale_date, '%Y-%m-%d') = c.calendar_date
"""
_step("enriched_sales", ENRICHED_SALES, "priced_sales", "clean_items", "currency_rows",
      "calendar_rows")


def statement(final_sql: str, *deps: str) -> str:
    """``final_sql`` preceded by its dependencies as common table expressions."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for d in STEPS[name][1]:
            visit(d)
        order.append(name)

    for d in deps:
        visit(d)
    ctes = ",\n".join(f"{n} AS ({STEPS[n][0]})" for n in order)
    return f"WITH {ctes}\n{final_sql}" if ctes else final_sql


def step_statement(name: str) -> str:
    """The statement of one shared step on its own."""
    return statement(f"SELECT * FROM {name}", name)


def _period_cols(grain: str) -> tuple[str, str, str]:
    """(select list, group list, not-null condition) of a reporting grain."""
    return {
        "day": ("sale_date AS day", "sale_date", "sale_date IS NOT NULL"),
        "week": ("year_week_number", "year_week_number", "year_week_number IS NOT NULL"),
        "month": ("fiscal_year, month_number", "fiscal_year, month_number",
                  "fiscal_year IS NOT NULL AND month_number IS NOT NULL"),
        "quarter": ("fiscal_year, quarter_number", "fiscal_year, quarter_number",
                    "fiscal_year IS NOT NULL AND quarter_number IS NOT NULL"),
    }[grain]


def sales_totals_sql(grain: str) -> str:
    sel, grp, present = _period_cols(grain)
    return statement(f"""
SELECT {sel}, sum(quantity) AS units,
       coalesce(sum(quantity) FILTER (WHERE sale_price IS NULL), 0) AS unpriced_units,
       sum(revenue_usd) AS revenue_usd
FROM enriched_sales WHERE {present} GROUP BY {grp}""", "enriched_sales")


def top_profit_sql(grain: str, entity: str) -> str:
    sel, grp, present = _period_cols(grain)
    out = [c.split(" AS ")[-1].strip() for c in sel.split(",")]
    return statement(f"""
SELECT {', '.join(out)}, CAST(rank AS INTEGER) AS rank, {entity}, profit_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(out)}
                               ORDER BY profit_usd DESC NULLS LAST, {entity}) AS rank
  FROM (SELECT {sel}, {entity}, sum(profit_usd) AS profit_usd FROM enriched_sales
        WHERE profit_usd IS NOT NULL AND {entity} IS NOT NULL AND {present}
        GROUP BY {grp}, {entity}))
WHERE rank <= 5""", "enriched_sales")


def top_categories_sql(measure: str) -> str:
    return statement(f"""
SELECT day, CAST(rank AS INTEGER) AS rank, department_number, department_category_number, value
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY value DESC NULLS LAST,
                                   department_number, department_category_number) AS rank
      FROM (SELECT sale_date AS day, department_number, department_category_number,
                   sum({measure}) AS value
            FROM enriched_sales
            WHERE department_number IS NOT NULL AND department_category_number IS NOT NULL
              AND sale_date IS NOT NULL
            GROUP BY ALL))
WHERE rank <= 5""", "enriched_sales")


DAILY_PROFIT_PCT = """
SELECT day, revenue_usd, cost_usd, profit_usd,
       CASE WHEN cost_usd <> 0 THEN 100 * profit_usd / cost_usd END AS profit_pct
FROM (SELECT sale_date AS day, sum(revenue_usd) AS revenue_usd, sum(cost_usd) AS cost_usd,
             sum(profit_usd) AS profit_usd
      FROM enriched_sales WHERE profit_usd IS NOT NULL AND sale_date IS NOT NULL
      GROUP BY sale_date)
"""


STORE_DAY_PROFIT = """
SELECT sale_date AS day, store_id, count(*) AS sales,
       count(*) FILTER (WHERE profit_usd IS NULL) AS unknown_sales,
       sum(revenue_usd) FILTER (WHERE profit_usd IS NOT NULL) AS revenue_usd,
       sum(cost_usd) FILTER (WHERE profit_usd IS NOT NULL) AS cost_usd, sum(profit_usd) AS profit_usd
FROM enriched_sales WHERE sale_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY sale_date, store_id
"""

COMPARABLE_STORE_SALES = """
SELECT *, CASE WHEN prior_revenue_usd >= 0.01
               THEN 100 * (revenue_usd - prior_revenue_usd) / prior_revenue_usd END AS growth_pct
FROM (SELECT a.month, s.market_number, count(*) AS stores, sum(a.revenue) AS revenue_usd,
             sum(b.revenue) AS prior_revenue_usd
      FROM store_months a
      JOIN store_months b ON a.store_id = b.store_id AND a.month = b.month + INTERVAL 1 YEAR
      LEFT JOIN store_rows s ON a.store_id = s.store_id
      GROUP BY 1, 2)
"""
_step("store_months", """
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue_usd) AS revenue
FROM enriched_sales WHERE revenue_usd IS NOT NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL
GROUP BY 1, 2
""", "enriched_sales")

# Every item and complete week (Saturday to Friday), with zeros, and the weeks that are tested.
DEMAND_FORECAST_ACCURACY = """
SELECT n AS window_weeks, item_id, count(*) AS tests, sum(units) AS units,
       round(sum(forecast), 6) AS forecast_units, avg(abs(forecast - units)) AS mean_abs_error
FROM (SELECT w.n, a.item_id, a.units,
             (SELECT sum(b.units) FROM item_weeks b
              WHERE b.item_id = a.item_id AND b.week BETWEEN a.week - w.n AND a.week - 1) / w.n AS forecast
      FROM item_weeks a, (VALUES (4), (8), (13)) w(n)
      WHERE a.week >= 13 AND a.week > a.first_week)
GROUP BY GROUPING SETS ((n, item_id), (n))
"""
_step("dated_sales", """
SELECT item_id, quantity, (sale_date - DATE '2000-01-01') // 7 AS week,
       min((sale_date - DATE '2000-01-01') // 7) OVER (PARTITION BY item_id) AS first_week,
       (min(sale_date) OVER () - DATE '2000-01-01' + 6) // 7 AS from_week,
       (max(sale_date) OVER () - DATE '2000-01-01' + 1) // 7 - 1 AS to_week
FROM conformed_sales WHERE item_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
""", "conformed_sales")
_step("item_weeks", """
SELECT i.item_id, i.first_week - i.from_week AS first_week, w.week - i.from_week AS week,
       coalesce(s.units, 0) AS units
FROM (SELECT DISTINCT item_id, first_week, from_week, to_week FROM dated_sales) i
JOIN (SELECT unnest(range(0, 3000)) AS week) w ON w.week BETWEEN i.from_week AND i.to_week
LEFT JOIN (SELECT item_id, week, sum(quantity) AS units FROM dated_sales GROUP BY 1, 2) s
  ON i.item_id = s.item_id AND w.week = s.week
""", "dated_sales")


def _key_check(name: str, table: str, keys: str, known: str, known_keys: str) -> str:
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(", "))
    missing = f"{complete} AND ({keys}) NOT IN (SELECT ({known_keys}) FROM {known} WHERE {known_keys.split(', ')[0]} IS NOT NULL)"
    return (f"SELECT '{name}' AS check_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE NOT ({complete})) AS null_rows, "
            f"count(*) FILTER (WHERE {missing}) AS orphan_rows, "
            f"count(DISTINCT ({keys})) FILTER (WHERE {missing}) AS orphan_keys FROM {table}")


_DEPARTMENT = "department_number, department_category_number, department_sub_catg_number"
WAREHOUSE_KEY_CHECK = "\nUNION ALL\n".join([
    _key_check("sales_item", "conformed_sales", "item_id", "item_rows", "item_id"),
    _key_check("sales_store", "conformed_sales", "store_id", "store_rows", "store_id"),
    _key_check("sales_currency", "conformed_sales", "currency_code", "currency_rows",
               "upper(trim(currency_code))"),
    _key_check("sales_date", "conformed_sales", "strftime(sale_date,'%Y-%m-%d')",
               "calendar_rows", "calendar_date"),
    _key_check("price_item", "conformed_prices", "item_id", "item_rows", "item_id"),
    _key_check("price_store", "conformed_prices", "store_id", "store_rows", "store_id"),
    _key_check("item_department", "clean_items", _DEPARTMENT, "department_rows", _DEPARTMENT),
])


def report_statements() -> dict[str, str]:
    """DuckDB statements keyed by report name."""
    out = {
        "history_live_sales": step_statement("conformed_sales"),
        "history_live_prices": step_statement("conformed_prices"),
        "price_asof_join": step_statement("priced_sales"),
        "clean_item_keys": step_statement("clean_items"),
        "enrich_sales": step_statement("enriched_sales"),
        "daily_profit_pct": statement(DAILY_PROFIT_PCT, "enriched_sales"),
        "top_categories_amount": top_categories_sql("revenue_usd"),
        "top_categories_quantity": top_categories_sql("quantity"),
    }
    for grain in ("day", "week", "quarter"):
        out[f"sales_totals_{grain}"] = sales_totals_sql(grain)
        out[f"top_profit_items_{grain}"] = top_profit_sql(grain, "item_id")
    for grain in ("day", "week", "month", "quarter"):
        out[f"top_profit_stores_{grain}"] = top_profit_sql(grain, "store_id")
    out["kpi_batch_refresh"] = _kpi_refresh({k: v for k, v in out.items()
                                             if k.startswith(("sales_totals", "top_", "daily_"))})
    out["stream_sales_totals"] = out["sales_totals_day"]
    out.update(EXTRA_REPORTS)
    return out


# --- loads ---------------------------------------------------------------------

PRICE_HISTORY_ROWS = """
SELECT _col0 AS item_id, _col1 AS store_id, timezone('UTC', _col2) AS price_chng_activation_ts,
       _col3 AS geo_region_cd, _col4 AS price_change_reason, _col5 AS business_date,
       _col6 AS prev_price_amt, _col7 AS curr_price_amt
FROM price_history
"""

SALES_HISTORY_ROWS = """
SELECT _col0 AS sales_id, _col1 AS Sales_date, _col2 AS store_id, _col3 AS item_id,
       _col4 AS scan_type, _col5 AS geo_region_cd, _col6 AS currency_code, _col7 AS scan_id,
       _col8 AS sold_unit_quantity, _col9 AS scan_date, _col10 AS scan_time,
       _col11 AS scan_dept_nbr
FROM sales_history
"""

# Column counts of the nine warehouse tables, as loaded.
WAREHOUSE_COLUMNS = {"calendar": 13, "department": 7, "item": 13, "store": 14, "currency": 4,
                     "price_history": 8, "sales_history": 12, "price_events": 9,
                     "sales_events": 11}


def _warehouse_audit() -> str:
    sources = {"price_history": "price_history", "sales_history": "sales_history",
               "price_events": "price_events", "sales_events": "sales_events"}
    parts = []
    for name, cols in WAREHOUSE_COLUMNS.items():
        src = sources.get(name, f"{name}_rows")
        parts.append(f"SELECT '{name}' AS table_name, CAST({cols} AS INTEGER) AS column_count, "
                     f"count(*) AS row_count FROM {src}")
    return statement("\nUNION ALL\n".join(parts), *[f"{d}_rows" for d in SPECS])


def _dimension_import() -> str:
    parts = [f"SELECT '{d}' AS table_name, count(*) AS row_count FROM {d}_rows" for d in SPECS]
    return statement("\nUNION ALL\n".join(parts), *[f"{d}_rows" for d in SPECS])


# --- fiscal calendar -------------------------------------------------------------

FISCAL_DATES = """
SELECT calendar_date,
       CAST((dayofweek(calendar_date) + 1) % 7 + 1 AS INTEGER) AS week_day_nbr,
       CAST((calendar_date - week_one) // 7 + 1 AS INTEGER) AS week_number,
       CAST(fy * 100 + (calendar_date - week_one) // 7 + 1 AS INTEGER) AS year_week_number,
       CAST(CASE WHEN month(calendar_date) = 1 THEN 12 ELSE month(calendar_date) - 1 END
            AS INTEGER) AS month_number,
       CAST((CASE WHEN month(calendar_date) = 1 THEN 12 ELSE month(calendar_date) - 1 END - 1)
            // 3 + 1 AS INTEGER) AS quarter_number,
       CAST((CASE WHEN month(calendar_date) = 1 THEN 12 ELSE month(calendar_date) - 1 END - 1)
            // 6 + 1 AS INTEGER) AS half_year_number
FROM (
  SELECT calendar_date, fy,
         make_date(fy, 2, 1) - CAST((dayofweek(make_date(fy, 2, 1)) + 1) % 7 AS INTEGER)
           AS week_one
  FROM (
    SELECT calendar_date,
           CASE WHEN calendar_date >= make_date(year(calendar_date), 2, 1)
                     - CAST((dayofweek(make_date(year(calendar_date), 2, 1)) + 1) % 7 AS INTEGER)
                THEN year(calendar_date) ELSE year(calendar_date) - 1 END AS fy
    FROM (SELECT DISTINCT sale_date AS calendar_date FROM conformed_sales
          WHERE sale_date IS NOT NULL)))
"""

# --- price history reports ---------------------------------------------------------

PRICE_RANGES = """
SELECT item_id, store_id, activation_ts AS valid_from,
       lead(activation_ts) OVER (PARTITION BY item_id, store_id ORDER BY activation_ts)
         AS valid_to,
       curr_price_amt AS price
FROM price_winners
UNION ALL
SELECT item_id, store_id, CAST(NULL AS TIMESTAMP), min(activation_ts),
       first(prev_price_amt ORDER BY activation_ts)
FROM price_winners GROUP BY item_id, store_id
"""

_step("price_ranges", PRICE_RANGES, "price_winners")

PRICE_CHANGE_MARGIN = """
SELECT *, margin_usd < 0 AS below_cost
FROM (SELECT r.*, c.usd_rate, i.unit_cost,
             round(CAST(r.price AS DOUBLE) * c.usd_rate - i.unit_cost, 8) AS margin_usd
      FROM price_ranges r
      LEFT JOIN (SELECT store_id, currency_code FROM conformed_sales
                 WHERE store_id IS NOT NULL AND currency_code IS NOT NULL
                 GROUP BY store_id, currency_code
                 QUALIFY row_number() OVER (PARTITION BY store_id
                                            ORDER BY count(*) DESC, currency_code) = 1) s
        ON r.store_id = s.store_id
      LEFT JOIN (SELECT upper(trim(currency_code)) AS code, any_value(usd_exchange_rate) AS usd_rate
                 FROM currency_rows GROUP BY 1 HAVING count(*) = 1) c ON s.currency_code = c.code
      LEFT JOIN item_rows i ON r.item_id = i.item_id) r
"""

CHANGE_REASONS = f"""
SELECT item_id, store_id, activation_ts, price_change_reason AS reason FROM (
  SELECT CAST(NULL AS BIGINT) AS event_id, _col0 AS item_id, _col1 AS store_id,
         timezone('UTC', _col2) AS activation_ts, _col4 AS price_change_reason,
         _col6 AS prev_price_amt, _col7 AS curr_price_amt FROM price_history
  UNION ALL
  SELECT event_id, item_id, store_id, {_ts('price_chng_activation_ts')}, price_change_reason,
         prev_price_amt, curr_price_amt FROM price_events)
WHERE curr_price_amt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, store_id, activation_ts
    ORDER BY event_id IS NOT NULL DESC, event_id DESC, curr_price_amt DESC,
             price_change_reason NULLS LAST) = 1
"""
_step("change_reasons", CHANGE_REASONS)

PRICE_CHANGE_RESPONSE = """
SELECT *, CASE WHEN units_before > 0 THEN
            100 * ((units_after / days_after) / (units_before / days_before) - 1) END AS response_pct
FROM (
  SELECT c.reason, CASE WHEN a.price > b.price THEN 'up' ELSE 'down' END AS direction,
         count(*) AS changes, sum(b.days) AS days_before, sum(b.units) AS units_before,
         sum(a.days) AS days_after, sum(a.units) AS units_after
  FROM sold_in_range a
  JOIN sold_in_range b ON a.item_id = b.item_id AND a.store_id = b.store_id AND a.valid_from = b.valid_to
  LEFT JOIN change_reasons c
    ON a.item_id = c.item_id AND a.store_id = c.store_id AND a.valid_from = c.activation_ts
  WHERE a.price <> b.price
  GROUP BY 1, 2)
"""
_step("sold_in_range", """
SELECT r.item_id, r.store_id, r.valid_from, r.valid_to, r.price,
       epoch_us(r.valid_to - r.valid_from) / 86400e6 AS days, coalesce(sum(s.quantity), 0) AS units
FROM price_ranges r LEFT JOIN conformed_sales s
  ON r.item_id = s.item_id AND r.store_id = s.store_id
 AND s.sale_ts >= r.valid_from AND s.sale_ts < r.valid_to
WHERE r.valid_from IS NOT NULL AND r.valid_to IS NOT NULL
GROUP BY r.item_id, r.store_id, r.valid_from, r.valid_to, r.price
""", "price_ranges", "conformed_sales")

PRICES_AS_OF = """
SELECT item_id, store_id,
       CASE WHEN max(activation_ts) FILTER (WHERE activation_ts <= TIMESTAMP '2020-06-01 00:00:00')
                 IS NOT NULL
            THEN arg_max(curr_price_amt, activation_ts)
                   FILTER (WHERE activation_ts <= TIMESTAMP '2020-06-01 00:00:00')
            ELSE first(prev_price_amt ORDER BY activation_ts) END AS price
FROM price_winners GROUP BY item_id, store_id
"""

# Every sale once for each pair of levels, keyed by the columns that the levels name.
SALES_ROLLUP = """
SELECT CAST(date_trunc('month', e.sale_date) AS DATE) AS month, i.level AS item_level, s.level AS store_level,
       CASE WHEN i.level >= 1 THEN e.department_number END AS department_number,
       CASE WHEN i.level >= 2 THEN e.department_category_number END AS department_category_number,
       CASE WHEN i.level >= 3 THEN c.department_sub_catg_number END AS department_sub_catg_number,
       CASE WHEN s.level >= 1 THEN r.region_number END AS region_number,
       CASE WHEN s.level >= 2 THEN r.market_number END AS market_number,
       CASE WHEN s.level >= 3 THEN e.store_id END AS store_id,
       count(*) AS sales, coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS units_sold,
       coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS units_returned,
       sum(revenue_usd) AS revenue_usd, sum(profit_usd) AS profit_usd
FROM enriched_sales e
CROSS JOIN (SELECT CAST(unnest(range(4)) AS INTEGER) AS level) i
CROSS JOIN (SELECT CAST(unnest(range(4)) AS INTEGER) AS level) s
LEFT JOIN clean_items c ON e.item_id = c.item_id
LEFT JOIN store_rows r ON e.store_id = r.store_id
WHERE e.sale_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
"""

REVENUE_BRIDGE = """
SELECT department_number, sum(r0) AS revenue_before_usd,
       coalesce(sum(u1 * (r1 / u1 - r0 / u0)) FILTER (WHERE kept), 0) AS price_effect_usd,
       coalesce(sum((u1 - u0) * r0 / u0) FILTER (WHERE kept), 0) AS volume_effect_usd,
       coalesce(sum(r1) FILTER (WHERE NOT kept), 0) AS new_usd,
       coalesce(-sum(r0) FILTER (WHERE NOT kept), 0) AS dropped_usd, sum(r1) AS revenue_after_usd
FROM (
  SELECT coalesce(a.department_number, b.department_number) AS department_number,
         coalesce(a.revenue, 0) AS r0, coalesce(b.revenue, 0) AS r1, CAST(a.units AS DOUBLE) AS u0,
         CAST(b.units AS DOUBLE) AS u1, coalesce(a.units > 0 AND b.units > 0, false) AS kept
  FROM (SELECT * FROM line_years WHERE NOT later) a FULL JOIN (SELECT * FROM line_years WHERE later) b
    ON a.item_id IS NOT DISTINCT FROM b.item_id AND a.store_id IS NOT DISTINCT FROM b.store_id)
GROUP BY department_number
"""
# Units and revenue of each item and store in two years, a row for each year.
_step("line_years", """
SELECT department_number, item_id, store_id, sale_date >= DATE '2020-02-01' AS later,
       coalesce(sum(quantity), 0) AS units, sum(revenue_usd) AS revenue
FROM enriched_sales
WHERE revenue_usd IS NOT NULL AND sale_date BETWEEN DATE '2019-02-01' AND DATE '2021-01-31' GROUP BY ALL
""", "enriched_sales")

ASSORTMENT_REVIEW = """
SELECT p.item_id, p.store_id, p.price, l.day AS last_sale_date, coalesce(e.units, 0) AS units, e.revenue AS revenue_usd,
       e.profit AS profit_usd, CASE WHEN before < 0.8 * whole THEN 'A' WHEN before < 0.95 * whole THEN 'B'
                                    WHEN whole IS NOT NULL THEN 'C' END AS sales_class
FROM priced_items p LEFT JOIN year_earned e USING (item_id, store_id) LEFT JOIN last_sales l USING (item_id, store_id)
LEFT JOIN ranked_items r USING (item_id, store_id)
"""
_step("priced_items", PRICES_AS_OF.replace("2020-06-01", "2021-01-31"), "price_winners")
_step("year_earned", """
SELECT item_id, store_id, sum(quantity) AS units, sum(revenue_usd) AS revenue, sum(profit_usd) AS profit
FROM enriched_sales WHERE sale_date > DATE '2021-01-30' - 364 AND sale_date <= DATE '2021-01-30' GROUP BY ALL
""", "enriched_sales")
_step("last_sales", """
SELECT item_id, store_id, max(sale_date) AS day
FROM conformed_sales WHERE quantity > 0 AND sale_date <= DATE '2021-01-30' GROUP BY ALL
""", "conformed_sales")
# A store's items with revenue, each with the revenue of those that rank before it.
_step("ranked_items", """
SELECT item_id, store_id, sum(revenue) OVER (PARTITION BY store_id) AS whole,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, item_id ROWS UNBOUNDED PRECEDING) - revenue AS before
FROM year_earned SEMI JOIN priced_items USING (item_id, store_id) WHERE revenue > 0
""", "year_earned", "priced_items")

USABLE_DISTINCT = """
SELECT DISTINCT source, event_id, item_id, store_id, activation_ts, prev_price_amt, curr_price_amt
FROM conformed_prices
WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND activation_ts IS NOT NULL
  AND curr_price_amt IS NOT NULL
"""
_step("usable_distinct", USABLE_DISTINCT, "conformed_prices")

PRICE_CHANGE_SUMMARY = """
SELECT item_id, store_id, count(*) AS changes, count(DISTINCT activation_ts) AS change_times,
       min(activation_ts) AS first_change, max(activation_ts) AS last_change,
       min(curr_price_amt) AS min_price, max(curr_price_amt) AS max_price,
       count(*) FILTER (WHERE source = 'live') AS live_changes
FROM usable_distinct GROUP BY item_id, store_id
"""

BROKEN_PRICE_CHAINS = """
SELECT c.item_id, c.store_id, c.activation_ts, c.source, c.event_id, c.prev_price_amt,
       c.curr_price_amt, w.curr_price_amt AS expected_prev
FROM usable_distinct c
ASOF JOIN price_winners w
  ON c.item_id = w.item_id AND c.store_id = w.store_id AND c.activation_ts > w.activation_ts
WHERE c.prev_price_amt IS NULL OR c.prev_price_amt <> w.curr_price_amt
"""

# --- data quality ------------------------------------------------------------------

UNPRICED_SALES = """
SELECT sale_date, store_id, count(*) AS sales, sum(quantity) AS units,
       count(*) FILTER (WHERE price_basis = 'none') AS no_change,
       count(*) FILTER (WHERE price_basis = 'before_first') AS before_first
FROM priced_sales WHERE sale_price IS NULL GROUP BY sale_date, store_id
"""

HISTORY_WINNERS = """
SELECT item_id, store_id, activation_ts, prev_price_amt, curr_price_amt FROM (
  SELECT *, row_number() OVER (
      PARTITION BY item_id, store_id, activation_ts
      ORDER BY curr_price_amt DESC, prev_price_amt DESC NULLS LAST) AS rn
  FROM conformed_prices
  WHERE source = 'history' AND item_id IS NOT NULL AND store_id IS NOT NULL
    AND activation_ts IS NOT NULL AND curr_price_amt IS NOT NULL)
WHERE rn = 1
"""
_step("history_winners", HISTORY_WINNERS, "conformed_prices")

# Sales priced with history changes only.
HISTORY_PRICED = """
SELECT s.source, s.sales_id,
       CASE WHEN w.curr_price_amt IS NOT NULL THEN w.curr_price_amt
            WHEN f.item_id IS NOT NULL AND s.sale_ts IS NOT NULL THEN f.prev_price_amt
       END AS sale_price
FROM conformed_sales s
ASOF LEFT JOIN history_winners w
  ON s.item_id = w.item_id AND s.store_id = w.store_id AND s.sale_ts >= w.activation_ts
LEFT JOIN (SELECT item_id, store_id, first(prev_price_amt ORDER BY activation_ts) AS prev_price_amt
           FROM history_winners GROUP BY item_id, store_id) f
  ON s.item_id = f.item_id AND s.store_id = f.store_id
"""
_step("history_priced", HISTORY_PRICED, "conformed_sales", "history_winners")

REPRICED_SALE_DAYS = """
SELECT p.sale_date, count(*) AS repriced_sales, sum(p.quantity) AS repriced_units
FROM priced_sales p JOIN history_priced b ON p.source = b.source AND p.sales_id = b.sales_id
WHERE p.sale_price IS DISTINCT FROM b.sale_price
GROUP BY p.sale_date
"""

STORE_CURRENCY_CHECK = """
SELECT store_id, list(DISTINCT currency_code ORDER BY currency_code) AS currency_codes,
       count(*) AS sales
FROM conformed_sales WHERE store_id IS NOT NULL AND currency_code IS NOT NULL
GROUP BY store_id HAVING count(DISTINCT currency_code) >= 2
"""


def _reasons(checks: list[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"concat_ws(',', {parts})"


LIVE_EVENT_REJECTS = f"""
SELECT * FROM (
  SELECT 'sale' AS kind, sales_id AS id,
         {_reasons([('bad_time', _ts('sales_timestamp') + ' IS NULL'),
                    ('no_item', 'item_id IS NULL'), ('no_store', 'store_id IS NULL'),
                    ('no_quantity', 'sold_unit_quantity IS NULL')])} AS reasons
  FROM sales_events
  UNION ALL
  SELECT 'price', event_id,
         {_reasons([('bad_time', _ts('price_chng_activation_ts') + ' IS NULL'),
                    ('no_item', 'item_id IS NULL'), ('no_store', 'store_id IS NULL'),
                    ('no_price', 'curr_price_amt IS NULL')])}
  FROM price_events)
WHERE reasons <> ''
"""

# --- the original event report chain, built literally --------------------------------

LEGACY_EXTRACT = f"""
SELECT p.item_id, s2.store_id, {_ts('p.price_chng_activation_ts')} AS start_time,
       {_ts('s1.sales_timestamp')} AS end_time,
       CAST(p.curr_price_amt AS DOUBLE) AS curr_price_amt
FROM price_events p
JOIN sales_events s1 ON p.item_id = s1.item_id
JOIN sales_events s2 ON p.item_id = s2.item_id
"""
_step("legacy_extract", LEGACY_EXTRACT)

LEGACY_PRICE_COUNT = """
SELECT item_id, CAST(start_time AS DATE) AS date, curr_price_amt, count(*) AS count,
       curr_price_amt * count(*) AS amount
FROM legacy_extract GROUP BY 1, 2, 3
"""
_step("legacy_price_count", LEGACY_PRICE_COUNT, "legacy_extract")

LEGACY_ITEM_DAY_COUNT = """
SELECT item_id, CAST(start_time AS DATE) AS date, count(*) AS count
FROM legacy_extract GROUP BY ALL
"""

LEGACY_AMOUNT_STORES = """
SELECT a.item_id, a.date, a.curr_price_amt, a.count, a.amount, x.store_id
FROM legacy_price_count a JOIN legacy_extract x ON a.item_id = x.item_id
"""
_step("legacy_amount_stores", LEGACY_AMOUNT_STORES, "legacy_price_count", "legacy_extract")

LEGACY_ITEM_TOTALS = """
SELECT item_id, count(*) AS item_count, sum(amount) AS total
FROM legacy_amount_stores GROUP BY item_id
"""
_step("legacy_item_totals", LEGACY_ITEM_TOTALS, "legacy_amount_stores")

LEGACY_STORE_TOTALS = """
SELECT DISTINCT s.item_id, s.store_id, t.item_count, t.total
FROM (SELECT DISTINCT item_id, store_id FROM legacy_amount_stores) s
JOIN legacy_item_totals t ON s.item_id = t.item_id
"""
_step("legacy_store_totals", LEGACY_STORE_TOTALS, "legacy_amount_stores", "legacy_item_totals")

LEGACY_DATED_TOTALS = """
SELECT DISTINCT t.item_id, t.store_id, t.item_count, t.total, d.date
FROM legacy_store_totals t
JOIN (SELECT DISTINCT item_id, date FROM legacy_price_count) d ON t.item_id = d.item_id
"""
_step("legacy_dated_totals", LEGACY_DATED_TOTALS, "legacy_store_totals", "legacy_price_count")

LEGACY_DAILY_TOTAL = """
SELECT date, sum(total) AS total FROM legacy_dated_totals GROUP BY date
"""

# --- dashboard measures of the extract -----------------------------------------------

PRICE_BY_MINUTE = """
SELECT CAST(hour(start_time) AS INTEGER) AS start_hour,
       CAST(minute(start_time) AS INTEGER) AS start_minute,
       CAST(hour(end_time) AS INTEGER) AS end_hour,
       CAST(minute(end_time) AS INTEGER) AS end_minute,
       avg(curr_price_amt) AS avg_price,
       CAST(sum(item_id) AS DECIMAL(38,0)) AS sum_item_id,
       avg(store_id) AS avg_store_id
FROM legacy_extract GROUP BY ALL
"""
_step("price_marks", PRICE_BY_MINUTE, "legacy_extract")

# Non-null mark values per cell and measure.
MARK_VALUES = """
SELECT start_hour, start_minute, end_minute, measure, value FROM (
  SELECT start_hour, start_minute, end_minute, 'avg_price' AS measure, avg_price AS value
  FROM price_marks
  UNION ALL
  SELECT start_hour, start_minute, end_minute, 'sum_item_id', CAST(sum_item_id AS DOUBLE)
  FROM price_marks
  UNION ALL
  SELECT start_hour, start_minute, end_minute, 'avg_store_id', avg_store_id
  FROM price_marks) WHERE value IS NOT NULL
"""
_step("mark_values", MARK_VALUES, "price_marks")

PRICE_BOX_STATS = """
SELECT q.start_hour, q.start_minute, q.end_minute, q.measure, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high
FROM (SELECT start_hour, start_minute, end_minute, measure,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM mark_values GROUP BY ALL) q
JOIN mark_values v
  ON q.start_hour IS NOT DISTINCT FROM v.start_hour
 AND q.start_minute IS NOT DISTINCT FROM v.start_minute
 AND q.end_minute IS NOT DISTINCT FROM v.end_minute AND q.measure = v.measure
GROUP BY ALL
"""

EXTRACT_MEASURES = """
SELECT CAST(year(start_time) AS INTEGER) AS start_year, CAST(year(end_time) AS INTEGER) AS end_year,
       count(*) AS record_count,
       CAST(sum(item_id) AS DECIMAL(38,0)) AS sum_item_id,
       CAST(sum(store_id) AS DECIMAL(38,0)) AS sum_store_id,
       sum(curr_price_amt) AS sum_price, avg(item_id) AS avg_item_id,
       avg(store_id) AS avg_store_id, avg(curr_price_amt) AS avg_price
FROM legacy_extract GROUP BY ALL
"""

# --- cars ------------------------------------------------------------------------------

CAR_NUMERIC_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL
                 ELSE CAST({c} AS DOUBLE) END AS v
      FROM car_specs)"""
    for c in ["mpg", "cylinders", "displacement", "weight", "acceleration", "model_year",
              "origin"])


def _kpi_refresh(kpi_sql: dict[str, str]) -> str:
    """Row counts of enriched sales and of every KPI statement."""
    parts = ["SELECT 'enriched_sales' AS table_name, "
             f"(SELECT count(*) FROM ({step_statement('enriched_sales')})) AS row_count"]
    parts += [f"SELECT '{name}', (SELECT count(*) FROM ({sql}))" for name, sql in kpi_sql.items()]
    return "\nUNION ALL\n".join(parts)


EXTRA_REPORTS: dict[str, str] = {
    "calendar_load": step_statement("calendar_rows"),
    "department_load": step_statement("department_rows"),
    "store_load": step_statement("store_rows"),
    "currency_load": step_statement("currency_rows"),
    "item_load": step_statement("item_rows"),
    "price_history_load": PRICE_HISTORY_ROWS,
    "sales_history_load": SALES_HISTORY_ROWS,
    "price_events_import": "SELECT * FROM price_events",
    "sales_events_import": "SELECT * FROM sales_events",
    "price_events_keyed_copy": "SELECT * FROM price_events",
    "sales_events_keyed_copy": "SELECT * FROM sales_events",
    "price_events_incremental_ingest": "SELECT * FROM price_events",
    "sales_events_incremental_ingest": "SELECT * FROM sales_events",
    "warehouse_audit": _warehouse_audit(),
    "dimension_warehouse_import": _dimension_import(),
    "fiscal_period_derive": statement(FISCAL_DATES, "conformed_sales"),
    "price_ranges": statement(PRICE_RANGES, "price_winners"),
    "prices_as_of": statement(PRICES_AS_OF, "price_winners"),
    "price_change_summary": statement(PRICE_CHANGE_SUMMARY, "usable_distinct"),
    "broken_price_chains": statement(BROKEN_PRICE_CHAINS, "usable_distinct", "price_winners"),
    "unpriced_sales": statement(UNPRICED_SALES, "priced_sales"),
    "repriced_sale_days": statement(REPRICED_SALE_DAYS, "priced_sales", "history_priced"),
    "store_day_profit": statement(STORE_DAY_PROFIT, "enriched_sales"),
    "comparable_store_sales": statement(COMPARABLE_STORE_SALES, "store_months", "store_rows"),
    "sales_rollup": statement(SALES_ROLLUP, "enriched_sales", "store_rows"),
    "revenue_bridge": statement(REVENUE_BRIDGE, "line_years"),
    "assortment_review": statement(ASSORTMENT_REVIEW, "last_sales", "ranked_items"),
    "price_change_margin": statement(PRICE_CHANGE_MARGIN, "price_ranges", "conformed_sales",
                                     "currency_rows", "item_rows"),
    "price_change_response": statement(PRICE_CHANGE_RESPONSE, "sold_in_range", "change_reasons"),
    "demand_forecast_accuracy": statement(DEMAND_FORECAST_ACCURACY, "item_weeks"),
    "warehouse_key_check": statement(
        WAREHOUSE_KEY_CHECK, "conformed_sales", "conformed_prices", "clean_items", "store_rows",
        "currency_rows", "calendar_rows"),
    "store_currency_check": statement(STORE_CURRENCY_CHECK, "conformed_sales"),
    "live_event_rejects": LIVE_EVENT_REJECTS,
    "legacy_item_day_count": statement(LEGACY_ITEM_DAY_COUNT, "legacy_extract"),
    "legacy_item_price_count": step_statement("legacy_price_count"),
    "legacy_item_totals": step_statement("legacy_item_totals"),
    "legacy_store_totals": step_statement("legacy_store_totals"),
    "legacy_dated_totals": step_statement("legacy_dated_totals"),
    "legacy_daily_total": statement(LEGACY_DAILY_TOTAL, "legacy_dated_totals"),
    "price_by_minute": step_statement("price_marks"),
    "price_box_stats": statement(PRICE_BOX_STATS, "mark_values"),
    "extract_measures": statement(EXTRACT_MEASURES, "legacy_extract"),
    "car_numeric_summary": CAR_NUMERIC_SUMMARY,
}
