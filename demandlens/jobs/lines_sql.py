"""DuckDB SQL stating what the order-line jobs return, over tables registered
as views under their own names. Tests compare each job with its statement."""


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s　]+|[\s　]+$', '', 'g')"


def _stripped_number(x: str) -> str:
    return _trim(rf"regexp_replace({x}, '[\\,]', '', 'g')")


def _amount(x: str) -> str:
    s = _stripped_number(x)
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST({s} AS DOUBLE) END)"


def _whole(x: str) -> str:
    s = _stripped_number(x)
    return rf"(CASE WHEN regexp_full_match({s}, '[+-]?\d+') THEN TRY_CAST({s} AS BIGINT) END)"


_DATE = r"(\d{4})[/-](\d{1,2})[/-](\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2})?)?"


def _date(x: str, pattern: str = _DATE) -> str:
    s = _trim(x)
    parts = (f"regexp_extract({s}, '{pattern}', 1) || '-' || lpad(regexp_extract({s}, '{pattern}', 2), 2, '0')"
             f" || '-' || lpad(regexp_extract({s}, '{pattern}', 3), 2, '0')")
    return f"(CASE WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST({parts} AS DATE) END)"


def _attribute(x: str, numeric: bool = False) -> str:
    s = _trim(x)
    c = f"(CASE WHEN {s} <> '' THEN {s} END)"
    if numeric:
        c = rf"regexp_replace({c}, '\.0$', '')"
    return c


def _filled(name: str, source: str | None = None) -> str:
    default = "'部品'" if name == "model" else "'-'"
    return f"COALESCE({_attribute(source or name, name in ('capacity', 'poles'))}, {default})"


ATTRS = ["model", "capacity", "poles", "contact", "connection", "voltage"]
DATES = ["due_date", "due_reply_date", "our_reply_date", "order_date", "ship_date"]

# Latest version of every order line.
CURRENT_LINES_CTE = """current_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY exported_at DESC) AS _rn
    FROM order_lines) WHERE _rn = 1)"""

# Current lines with typed values.
CLEAN_LINES_CTE = CURRENT_LINES_CTE + """,
clean_lines AS (
  SELECT order_no, line_no, customer_code, product_code,
    """ + ",\n    ".join(f"{_date(d)} AS {d}" for d in DATES) + """,
    """ + ",\n    ".join(f"{_filled(a)} AS {a}" for a in ATTRS) + f""",
    {_whole('quantity')} AS quantity,
    COALESCE({_whole('shipped_quantity')}, 0) AS shipped_quantity,
    {_amount('unit_price')} AS unit_price,
    {_amount('shipped_amount')} AS shipped_amount,
    unit_variable_cost
  FROM current_lines)"""

UPSERT_ORDER_LINES_SQL = "WITH " + CURRENT_LINES_CTE + " SELECT * FROM current_lines"

CLEAN_ORDER_LINES_SQL = "WITH " + CLEAN_LINES_CTE + " SELECT * FROM clean_lines"

QUARANTINE_ORDER_LINES_SQL = "WITH " + CURRENT_LINES_CTE + f""",
checked AS (SELECT order_no, line_no, quantity AS raw_quantity, due_date AS raw_due_date,
  {_whole('quantity')} IS NULL AS q_bad, {_date('due_date')} IS NULL AS d_bad FROM current_lines)
SELECT order_no, line_no,
  CASE WHEN q_bad AND d_bad THEN 'both' WHEN q_bad THEN 'quantity' ELSE 'due_date' END AS reason,
  raw_quantity, raw_due_date
FROM checked WHERE q_bad OR d_bad"""

PARSE_CURRENCY_SQL = "WITH " + CLEAN_LINES_CTE + \
    " SELECT order_no, line_no, unit_price, shipped_amount FROM clean_lines"

PARSE_QUANTITY_SQL = "WITH " + CLEAN_LINES_CTE + \
    " SELECT order_no, line_no, quantity, shipped_quantity FROM clean_lines"

COERCE_DATES_SQL = "WITH " + CLEAN_LINES_CTE + \
    " SELECT order_no, line_no, " + ", ".join(DATES) + " FROM clean_lines"

FILL_ATTRIBUTES_SQL = "WITH " + CLEAN_LINES_CTE + \
    " SELECT order_no, line_no, " + ", ".join(ATTRS) + " FROM clean_lines"

DERIVE_AMOUNTS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT order_no, line_no, quantity * unit_price AS order_amount,
  quantity * unit_variable_cost AS variable_cost,
  quantity * unit_price - quantity * unit_variable_cost AS gross_profit
FROM clean_lines WHERE customer_code IS NULL OR customer_code <> 9999"""

EXCLUDE_CUSTOMER_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT order_no, line_no, customer_code FROM current_lines
WHERE customer_code IS NULL OR customer_code <> 9999"""

FILTER_DATE_RANGE_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT order_no, line_no, due_date FROM clean_lines
WHERE due_date BETWEEN DATE '2016-03-01' AND DATE '2024-12-31'"""

FILTER_ATTRIBUTES_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT order_no, line_no, model, capacity FROM clean_lines WHERE model = 'RLA' AND capacity = '32'"""

ATTRIBUTE_MISMATCH_LINES_SQL = "WITH " + CLEAN_LINES_CTE + """,
catalogue AS (SELECT product_code, """ + ", ".join(f"{_filled(a)} AS {a}" for a in ATTRS) + """ FROM products),
pairs AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT l.order_no, l.line_no, '{a}' AS attribute, l.{a} AS line_value, c.{a} AS catalogue_value "
    f"FROM clean_lines l JOIN catalogue c USING (product_code)" for a in ATTRS) + """)
SELECT * FROM pairs WHERE line_value <> catalogue_value"""
