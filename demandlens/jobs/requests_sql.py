"""DuckDB SQL stating what the request jobs return, over tables registered as
views under their own names. Tests compare each job with its statement."""

from demandlens.jobs.lines_sql import CLEAN_LINES_CTE, _attribute, _date

_ENTERED = r"(\d{4})[/-](\d{1,2})[/-](\d{1,2})"


def _whole_text(x: str) -> str:
    return (f"(CASE WHEN {x} = floor({x}) THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({x} AS VARCHAR) END)")


_MONTHS = "((year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date) + 1)"

# Requests with their normalised fields and the first failed rule.
CHECKED_CTE = f"""checked_raw AS (
  SELECT *, {_date('day1', _ENTERED)} AS start_date, {_date('day2', _ENTERED)} AS end_date,
    COALESCE(feature_option, 'option1') AS opt FROM requests),
checked AS (
  SELECT request_id,
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
      WHEN start_date > end_date THEN 'reversed_range'
      WHEN test_size IS NULL OR test_size < 1 OR test_size > 48 THEN 'test_size'
      WHEN bins IS NULL OR bins < 5 THEN 'bins'
      WHEN opt NOT IN ('option1', 'option2', 'option3') THEN 'feature_option'
      WHEN {_MONTHS} <= test_size THEN 'range_too_short' END AS reason,
    start_date, end_date,
    {_attribute('model')} AS model, {_whole_text('capacity')} AS capacity, {_whole_text('poles')} AS poles,
    {_attribute('contact')} AS contact, {_attribute('connection')} AS connection,
    {_attribute('voltage')} AS voltage, CAST(test_size AS INTEGER) AS test_size, opt AS feature_option,
    CAST(bins AS INTEGER) AS bins, prompt
  FROM checked_raw),
valid AS (SELECT * FROM checked WHERE reason IS NULL)"""

_MATCH = " AND ".join(f"(v.{a} IS NULL OR l.{a} = v.{a})"
                      for a in ["model", "capacity", "poles", "contact", "connection", "voltage"])

# The gap-free monthly series of every valid request.
REQUEST_SERIES_CTE = CLEAN_LINES_CTE + ",\n" + CHECKED_CTE + f""",
req_months AS (
  SELECT request_id, CAST(unnest(generate_series(CAST(date_trunc('month', start_date) AS DATE),
    CAST(date_trunc('month', end_date) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month FROM valid),
matched AS (
  SELECT v.request_id, v.start_date, v.end_date, l.customer_code, l.due_date, l.quantity
  FROM valid v JOIN clean_lines l ON {_MATCH}),
req_totals AS (
  SELECT request_id, CAST(date_trunc('month', due_date) AS DATE) AS month,
    CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value
  FROM matched WHERE (customer_code IS NULL OR customer_code <> 9999) AND due_date BETWEEN start_date AND end_date
  GROUP BY request_id, CAST(date_trunc('month', due_date) AS DATE)),
req_series AS (
  SELECT m.request_id, m.month, COALESCE(t.value, 0.0) AS value
  FROM req_months m LEFT JOIN req_totals t ON t.request_id = m.request_id AND t.month = m.month),
req_pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY month) - 1 AS INTEGER) AS t,
    CAST(COUNT(*) OVER (PARTITION BY request_id) AS INTEGER) AS n FROM req_series)"""

VALIDATE_REQUESTS_SQL = "WITH " + CHECKED_CTE + """
SELECT request_id, reason IS NULL AS valid, reason, start_date, end_date, model, capacity, poles, contact,
  connection, voltage, test_size, feature_option, bins FROM checked"""

SERIES_LABEL_SQL = "WITH " + CHECKED_CTE + """
SELECT request_id, concat_ws('_', model, capacity, poles, contact, connection, voltage) AS label FROM valid"""

REQUEST_DEMAND_SERIES_SQL = "WITH " + REQUEST_SERIES_CTE + " SELECT request_id, month, value FROM req_series"

REQUEST_COVERAGE_SQL = "WITH " + REQUEST_SERIES_CTE + """,
cov AS (
  SELECT request_id, COUNT(*) AS matched,
    COUNT(*) FILTER (WHERE (customer_code IS NULL OR customer_code <> 9999) AND due_date BETWEEN start_date AND end_date) AS counted,
    COUNT(*) FILTER (WHERE customer_code = 9999) AS excluded_customer,
    COUNT(*) FILTER (WHERE (customer_code IS NULL OR customer_code <> 9999) AND due_date IS NULL) AS no_due_date,
    COUNT(*) FILTER (WHERE (customer_code IS NULL OR customer_code <> 9999) AND due_date IS NOT NULL
      AND NOT (due_date BETWEEN start_date AND end_date)) AS out_of_range
  FROM matched GROUP BY request_id),
act AS (SELECT request_id, COUNT(*) FILTER (WHERE value <> 0) AS active_months FROM req_series GROUP BY request_id)
SELECT v.request_id, COALESCE(matched, 0) AS matched, COALESCE(counted, 0) AS counted,
  COALESCE(excluded_customer, 0) AS excluded_customer, COALESCE(no_due_date, 0) AS no_due_date,
  COALESCE(out_of_range, 0) AS out_of_range, COALESCE(active_months, 0) AS active_months
FROM valid v LEFT JOIN cov USING (request_id) LEFT JOIN act USING (request_id)"""

OVERVIEW_REPORT_SQL = "WITH " + REQUEST_SERIES_CTE + """
SELECT request_id, COUNT(value) AS n_months, AVG(value) AS mean, stddev_samp(value) AS std,
  MIN(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, MAX(value) AS max
FROM req_series GROUP BY request_id"""

_S = "SUM(value) OVER (PARTITION BY request_id ORDER BY month ROWS BETWEEN {} AND {})"

DIFFERENCE_REPORT_SQL = "WITH " + REQUEST_SERIES_CTE + f""",
tr AS (
  SELECT *, value - LAG(value, 1) OVER w AS diff1, value - LAG(value, 12) OVER w AS diff12,
    CASE WHEN t >= 6 AND t <= n - 7 THEN ({_S.format('6 PRECEDING', '5 FOLLOWING')}
      + {_S.format('5 PRECEDING', '6 FOLLOWING')}) / 24.0 END AS trend
  FROM req_pos WINDOW w AS (PARTITION BY request_id ORDER BY month)),
ph AS (SELECT request_id, t % 12 AS phase, AVG(value - trend) AS p FROM tr GROUP BY request_id, t % 12),
ce AS (SELECT request_id, SUM(p) / 12.0 AS pbar FROM ph GROUP BY request_id)
SELECT tr.request_id, tr.month, tr.value, diff1, diff12,
  CASE WHEN n >= 24 THEN trend END AS trend,
  CASE WHEN n >= 24 THEN ph.p - ce.pbar END AS seasonal,
  CASE WHEN n >= 24 THEN (value - trend) - (ph.p - ce.pbar) END AS resid
FROM tr JOIN ph ON ph.request_id = tr.request_id AND ph.phase = tr.t % 12 JOIN ce ON ce.request_id = tr.request_id"""

INSIGHT_REPORT_SQL = "WITH " + REQUEST_SERIES_CTE + """,
txt AS (SELECT request_id, 'date value' || chr(10)
  || string_agg(strftime(month, '%Y-%m') || ' ' || printf('%.1f', value), chr(10) ORDER BY month) AS table_text
  FROM req_series GROUP BY request_id),
dir AS (SELECT request_id, round(regr_slope(value, CAST(t AS DOUBLE)), 6) + 0.0 AS slope FROM req_pos GROUP BY request_id)
SELECT v.request_id, v.prompt || chr(10) || chr(10) || txt.table_text AS prompt_text,
  CASE WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'down' ELSE 'flat' END AS direction
FROM valid v JOIN txt USING (request_id) JOIN dir USING (request_id) WHERE v.prompt IS NOT NULL"""

RUN_ALL_REQUESTS_SQL = "WITH " + CHECKED_CTE + f"""
SELECT request_id, CASE WHEN reason IS NULL THEN 'done' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN CAST({_MONTHS} AS BIGINT) END AS n_months FROM checked"""
