"""DuckDB SQL stating what the order-book jobs return, over tables registered as
views under their own names. Tests compare each job with its statement."""

from demandlens.jobs.lines_sql import CLEAN_LINES_CTE, _date, _whole

EXPORT_AUDIT_SQL = f"""WITH months AS (SELECT *, CAST(date_trunc('month', exported_at) AS DATE) AS export_month FROM order_lines),
latest AS (SELECT DISTINCT ON (order_no, line_no, export_month) * FROM months ORDER BY order_no, line_no, export_month, exported_at DESC),
told AS (SELECT export_month, customer_code, product_code, {_whole('quantity')} IS NULL AS no_quantity, {_date('due_date')} IS NULL AS no_due_date,
    CAST(row(*COLUMNS(* EXCLUDE (order_no, line_no, exported_at, export_month))) AS VARCHAR) AS line, order_no, line_no FROM latest),
compared AS (SELECT *, row_number() OVER w AS nth, lag(line) OVER w AS before FROM told WINDOW w AS (PARTITION BY order_no, line_no ORDER BY export_month))
SELECT export_month, (SELECT COUNT(*) FROM months m WHERE m.export_month = c.export_month) AS n_rows, COUNT(*) AS n_lines,
  COUNT(*) FILTER (nth = 1) AS new_lines, COUNT(*) FILTER (nth > 1 AND line <> before) AS changed_lines,
  COUNT(*) FILTER (no_quantity) AS no_quantity, COUNT(*) FILTER (no_due_date) AS no_due_date,
  COUNT(*) FILTER (customer_code IS NULL OR customer_code NOT IN (SELECT customer_code FROM customers)) AS unknown_customer,
  COUNT(*) FILTER (product_code IS NULL OR product_code NOT IN (SELECT product_code FROM products)) AS unknown_product
FROM compared c GROUP BY export_month"""

_ORDERED_CTE = "WITH " + CLEAN_LINES_CTE + """,
ordered AS (SELECT * FROM clean_lines WHERE (customer_code IS NULL OR customer_code <> 9999) AND order_date <= DATE '2025-12-31')"""

ORDER_BACKLOG_SQL = _ORDERED_CTE + """,
shown AS (SELECT * FROM ordered WHERE shipped_quantity = 0 OR ship_date IS NOT NULL),
months AS (SELECT CAST(range AS DATE) AS month, last_day(range) AS last FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
still_open AS (SELECT model, month, quantity, due_date <= last AS overdue FROM shown JOIN months ON order_date <= last AND (ship_date IS NULL OR ship_date > last))
SELECT m.model, month, COUNT(overdue IS NULL OR overdue OR NOT overdue) FILTER (o.model IS NOT NULL) AS open_lines,
  CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS open_quantity, CAST(COALESCE(SUM(quantity) FILTER (overdue), 0) AS DOUBLE) AS overdue_quantity
FROM (SELECT DISTINCT model, month FROM shown, months) m LEFT JOIN still_open o USING (model, month) GROUP BY m.model, month"""

ORDER_BOOK_FORECAST_SQL = _ORDERED_CTE + """,
known AS (SELECT model, quantity, date_trunc('month', due_date) AS due, datediff('month', order_date, due_date) AS early
  FROM ordered WHERE due_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-31'),
leads AS (SELECT CAST(range AS INTEGER) AS lead, CAST(DATE '2025-12-01' + to_months(CAST(range AS INTEGER)) AS DATE) AS month FROM range(1, 4)),
sums AS (SELECT model, month, lead, CAST(COALESCE(SUM(quantity) FILTER (due = month), 0) AS DOUBLE) AS booked,
  COALESCE(SUM(quantity) FILTER (due < DATE '2026-01-01'), 0) AS year,
  COALESCE(SUM(quantity) FILTER (due < DATE '2026-01-01' AND early >= lead), 0) AS booked_early FROM known, leads GROUP BY ALL),
shares AS (SELECT model, month, lead, booked, CASE WHEN year > 0 THEN booked_early / year END AS share FROM sums)
SELECT *, CASE WHEN share > 0 THEN booked / share END AS forecast FROM shares"""
