"""DuckDB SQL stating what the series jobs return, over tables registered as
views under their own names. Tests compare each job with its statement."""

from demandlens.jobs.lines_sql import CLEAN_LINES_CTE

# Counting lines, monthly totals and the gap-free model series with positions.
MODEL_SERIES_CTE = CLEAN_LINES_CTE + """,
counting_lines AS (
  SELECT *, CAST(date_trunc('month', due_date) AS DATE) AS month FROM clean_lines
  WHERE (customer_code IS NULL OR customer_code <> 9999)
    AND due_date BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'),
demand_months AS (
  SELECT CAST(range AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
model_totals AS (
  SELECT model, month, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value FROM counting_lines GROUP BY model, month),
model_series AS (
  SELECT k.model, m.month, COALESCE(t.value, 0.0) AS value
  FROM (SELECT DISTINCT model FROM model_totals) k CROSS JOIN demand_months m
  LEFT JOIN model_totals t ON t.model = k.model AND t.month = m.month),
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY month) - 1 AS INTEGER) AS t,
    CAST(COUNT(*) OVER (PARTITION BY model) AS INTEGER) AS n
  FROM model_series)"""


def _frame_sum(lo: int, hi: int, col: str = "value") -> str:
    def bound(k):
        if k < 0:
            return f"{-k} PRECEDING"
        if k == 0:
            return "CURRENT ROW"
        return f"{k} FOLLOWING"
    return f"SUM({col}) OVER (PARTITION BY model ORDER BY month ROWS BETWEEN {bound(lo)} AND {bound(hi)})"


def _frame_mean(lo: int, hi: int) -> str:
    return f"CASE WHEN t + ({lo}) >= 0 AND t + ({hi}) <= n - 1 THEN {_frame_sum(lo, hi)} / {float(hi - lo + 1)} END"


def _double_centered(width: int) -> str:
    h = width // 2
    return (f"CASE WHEN t - {h} >= 0 AND t + {h} <= n - 1 THEN "
            f"({_frame_sum(-h, h - 1)} + {_frame_sum(-h + 1, h)}) / {float(2 * width)} END")


# Moving averages, imputed moving averages and their logs per model month.
FEATURES_CTE = MODEL_SERIES_CTE + f""",
ma AS (
  SELECT *, {_frame_mean(-2, 2)} AS ma5_center, {_frame_mean(-2, 1)} AS ma4_center,
    {_double_centered(4)} AS true_ma4, {_double_centered(12)} AS trend
  FROM pos),
imputed AS (
  SELECT ma.*, COALESCE(trend, m.med) AS trend_f, COALESCE(true_ma4, m.med) AS true_ma4_f,
    COALESCE(ma5_center, m.med) AS ma5_center_f, COALESCE(ma4_center, m.med) AS ma4_center_f
  FROM ma JOIN (SELECT model, quantile_cont(trend, 0.5) AS med FROM ma GROUP BY model) m USING (model)),
logs AS (
  SELECT *,
    CASE WHEN value + 1e-9 > 0 THEN ln(value + 1e-9) END AS value_log,
    CASE WHEN true_ma4_f + 1e-9 > 0 THEN ln(true_ma4_f + 1e-9) END AS true_ma4_log,
    CASE WHEN trend_f + 1e-9 > 0 THEN ln(trend_f + 1e-9) END AS trend_log,
    CASE WHEN ma5_center_f + 1e-9 > 0 THEN ln(ma5_center_f + 1e-9) END AS ma5_center_log,
    CASE WHEN ma4_center_f + 1e-9 > 0 THEN ln(ma4_center_f + 1e-9) END AS ma4_center_log,
    CASE WHEN t >= n - 24 THEN 'test' ELSE 'train' END AS split,
    CAST(t + 1 AS DOUBLE) AS trend_1,
    """ + ",\n    ".join(
    f"sin(t * (2 * pi() * {k} / 24)) AS seasonal_{2 * k - 2}, cos(t * (2 * pi() * {k} / 24)) AS seasonal_{2 * k - 1}"
    for k in range(1, 7)) + """
  FROM imputed)"""

FOURIER_COLUMNS = "trend_1, " + ", ".join(f"seasonal_{i}" for i in range(12))

# Same-month-last-year stand-in predictions on the split series.
STAND_IN_CTE = MODEL_SERIES_CTE + """,
split AS (SELECT *, CASE WHEN t >= n - 24 THEN 'test' ELSE 'train' END AS split FROM pos),
stand_in AS (
  SELECT *, CASE WHEN split = 'test' THEN LAG(value, 12) OVER (PARTITION BY model ORDER BY month) END AS pred
  FROM split)"""

MONTHLY_DEMAND_SQL = "WITH " + MODEL_SERIES_CTE + " SELECT model, month, value FROM model_series"

DEMAND_BY_MODEL_CAPACITY_SQL = "WITH " + MODEL_SERIES_CTE + """,
pair_totals AS (
  SELECT model, capacity, month, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value
  FROM counting_lines GROUP BY model, capacity, month)
SELECT k.model, k.capacity, m.month, COALESCE(t.value, 0.0) AS value
FROM (SELECT DISTINCT model, capacity FROM pair_totals) k CROSS JOIN demand_months m
LEFT JOIN pair_totals t ON t.model = k.model AND t.capacity = k.capacity AND t.month = m.month"""

DAILY_DEMAND_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, capacity, due_date, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value
FROM counting_lines GROUP BY model, capacity, due_date"""

CALENDAR_SPINE_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT k.model, CAST(d.range AS DATE) AS day
FROM (SELECT DISTINCT model FROM counting_lines) k
CROSS JOIN range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 DAY) d"""

GAP_FILL_SQL = "WITH " + MODEL_SERIES_CTE + """,
day_totals AS (SELECT model, due_date AS day, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value
  FROM counting_lines GROUP BY model, due_date)
SELECT k.model, CAST(d.range AS DATE) AS day, COALESCE(t.value, 0.0) AS value
FROM (SELECT DISTINCT model FROM counting_lines) k
CROSS JOIN range(DATE '2015-01-01', DATE '2026-01-01', INTERVAL 1 DAY) d
LEFT JOIN day_totals t ON t.model = k.model AND t.day = CAST(d.range AS DATE)"""

MONTH_INDEX_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, month, strftime(month, '%Y-%m') AS month_text, t FROM pos"""

DESCRIBE_SERIES_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, COUNT(value) AS n_months, AVG(value) AS mean, stddev_samp(value) AS std,
  MIN(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, MAX(value) AS max
FROM model_series GROUP BY model"""

HISTOGRAM_SQL = "WITH " + MODEL_SERIES_CTE + """,
rng AS (
  SELECT model, CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
    CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
  FROM model_series GROUP BY model),
bins AS (
  SELECT model, lo, hi, CAST(b.range AS INTEGER) AS bin,
    (CAST(b.range AS INTEGER) - 1) * ((hi - lo) / 30.0) + lo AS lower,
    CASE WHEN b.range = 30 THEN hi ELSE CAST(b.range AS INTEGER) * ((hi - lo) / 30.0) + lo END AS upper
  FROM rng CROSS JOIN range(1, 31) b),
placed AS (
  SELECT s.model, b.bin FROM model_series s JOIN bins b ON s.model = b.model
  WHERE s.value >= b.lower AND (s.value < b.upper OR (b.bin = 30 AND s.value <= b.upper)))
SELECT b.model, b.bin, b.lower, b.upper,
  (SELECT COUNT(*) FROM placed p WHERE p.model = b.model AND p.bin = b.bin) AS count
FROM bins b"""

DIFFERENCE_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, month, value, value - LAG(value, 1) OVER (PARTITION BY model ORDER BY month) AS diff1
FROM model_series"""

SEASONAL_DIFFERENCE_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, month, value, value - LAG(value, 12) OVER (PARTITION BY model ORDER BY month) AS diff12
FROM model_series"""

DEMAND_BY_CUSTOMER_TYPE_SQL = "WITH " + MODEL_SERIES_CTE + """,
typed AS (
  SELECT COALESCE(c.customer_type, 'unknown') AS customer_type,
    CAST(date_trunc('month', l.due_date) AS DATE) AS month, l.quantity
  FROM clean_lines l LEFT JOIN customers c ON l.customer_code = c.customer_code
  WHERE l.due_date BETWEEN DATE '2015-01-01' AND DATE '2025-12-31'),
tt AS (SELECT customer_type, month, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value, COUNT(*) AS lines
  FROM typed GROUP BY customer_type, month)
SELECT k.customer_type, m.month, COALESCE(tt.value, 0.0) AS value, COALESCE(tt.lines, 0) AS lines
FROM (SELECT DISTINCT customer_type FROM tt) k CROSS JOIN demand_months m
LEFT JOIN tt ON tt.customer_type = k.customer_type AND tt.month = m.month"""

TRAILING_MEAN_SQL = "WITH " + MODEL_SERIES_CTE + f"""
SELECT model, month, {_frame_mean(-4, 0)} AS ma5 FROM pos"""

CENTERED_MEAN_SQL = "WITH " + MODEL_SERIES_CTE + f"""
SELECT model, month, {_frame_mean(-2, 2)} AS ma5_center, {_frame_mean(-2, 1)} AS ma4_center,
  {_frame_mean(-6, 5)} AS ma12_center FROM pos"""

WEIGHTED_MEAN_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, month, CASE WHEN t >= 2 AND t <= n - 3 THEN
  (LAG(value, 2) OVER w + 2 * LAG(value, 1) OVER w + 2 * value + 2 * LEAD(value, 1) OVER w
   + LEAD(value, 2) OVER w) / 8.0 END AS wma5
FROM pos WINDOW w AS (PARTITION BY model ORDER BY month)"""

DOUBLE_CENTERED_MEAN_SQL = "WITH " + FEATURES_CTE + " SELECT model, month, true_ma4, trend FROM ma"

MEDIAN_IMPUTE_SQL = "WITH " + FEATURES_CTE + \
    " SELECT model, month, trend_f, true_ma4_f, ma5_center_f, ma4_center_f FROM imputed"

SEASONAL_DECOMPOSE_SQL = "WITH " + FEATURES_CTE + """,
phases AS (SELECT model, t % 12 AS phase, AVG(value - trend) AS p FROM ma GROUP BY model, t % 12),
centre AS (SELECT model, SUM(p) / 12.0 AS pbar FROM phases GROUP BY model)
SELECT ma.model, ma.month, ma.value,
  CASE WHEN n >= 24 THEN trend END AS trend,
  CASE WHEN n >= 24 THEN ph.p - c.pbar END AS seasonal,
  CASE WHEN n >= 24 THEN (value - trend) - (ph.p - c.pbar) END AS resid
FROM ma JOIN phases ph ON ph.model = ma.model AND ph.phase = ma.t % 12 JOIN centre c ON c.model = ma.model"""

LAG_MATRIX_SQL = "WITH " + MODEL_SERIES_CTE + """,
lagged AS (SELECT model, month, t, value,
  [""" + ", ".join(f"LAG(value, {k}) OVER w" for k in range(12, 0, -1)) + """] AS lags
  FROM pos WINDOW w AS (PARTITION BY model ORDER BY month))
SELECT model, month, lags, value AS target FROM lagged WHERE t >= 12"""

TEMPORAL_SPLIT_SQL = "WITH " + STAND_IN_CTE + " SELECT model, month, split FROM split"

FUTURE_MONTHS_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, CAST(s.range AS INTEGER) AS step, CAST(last + INTERVAL (s.range) MONTH AS DATE) AS month
FROM (SELECT model, MAX(month) AS last FROM model_series GROUP BY model) CROSS JOIN range(1, 25) s"""

LINEAR_TREND_CTE = STAND_IN_CTE + """,
lines_fit AS (SELECT model, regr_slope(value, CAST(t AS DOUBLE)) AS slope,
  regr_intercept(value, CAST(t AS DOUBLE)) AS intercept FROM split WHERE split = 'train' GROUP BY model),
detrended AS (
  SELECT s.*, l.intercept + l.slope * s.t AS line,
    CASE WHEN l.intercept + l.slope * s.t <> 0 THEN s.value / (l.intercept + l.slope * s.t) END AS detrended
  FROM split s LEFT JOIN lines_fit l USING (model))"""

LINEAR_TREND_SQL = "WITH " + LINEAR_TREND_CTE + " SELECT model, slope, intercept FROM lines_fit"

DETREND_SQL = "WITH " + LINEAR_TREND_CTE + " SELECT model, month, line, detrended FROM detrended"

RETREND_SQL = "WITH " + LINEAR_TREND_CTE + """,
r AS (SELECT *, LAG(detrended, 12) OVER (PARTITION BY model ORDER BY month) AS pred_detrended FROM detrended)
SELECT model, month, pred_detrended, line, pred_detrended * line AS pred FROM r WHERE split = 'test'"""

FOURIER_FEATURES_SQL = "WITH " + FEATURES_CTE + f" SELECT model, month, {FOURIER_COLUMNS} FROM logs"

LOG_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT model, month, value_log, true_ma4_log, trend_log, ma5_center_log, ma4_center_log FROM logs"""

FEATURE_SET_SQL = "WITH " + FEATURES_CTE + f"""
SELECT model, month, split, value_log, true_ma4_log, trend_log, {FOURIER_COLUMNS} FROM logs"""

ALIGN_FEATURES_SQL = "WITH " + FEATURES_CTE + f"""
SELECT model, month, value_log, true_ma4_log, trend_log, {FOURIER_COLUMNS} FROM logs"""

EXP_INVERSE_SQL = "WITH " + FEATURES_CTE + """
SELECT model, month, exp(value_log) AS restored FROM logs WHERE value_log IS NOT NULL"""

ROUND_OUTPUT_SQL = "WITH " + FEATURES_CTE + """
SELECT model, month, round_even(true_ma4 * 100, 0) / 100 + 0.0 AS true_ma4_r,
  round_even(trend * 100, 0) / 100 + 0.0 AS trend_r FROM ma"""

SCORES_CTE = STAND_IN_CTE + """,
chg AS (SELECT *, abs(value - LAG(value, 1) OVER w) AS c, LAG(split, 1) OVER w AS prev_split
  FROM stand_in WINDOW w AS (PARTITION BY model ORDER BY month)),
scores AS (
  SELECT model, AVG(CASE WHEN split = 'test' THEN abs(value - pred) END) AS mae,
    AVG(CASE WHEN split = 'train' AND prev_split = 'train' THEN c END) AS scale
  FROM chg GROUP BY model)"""

HOLDOUT_MAE_SQL = "WITH " + SCORES_CTE + " SELECT model, mae FROM scores"

HOLDOUT_MASE_SQL = "WITH " + SCORES_CTE + """
SELECT model, mae, scale, mae / greatest(scale, 2.220446049250313e-16) AS mase FROM scores"""

FORECAST_TABLE_SQL = "WITH " + STAND_IN_CTE + """
SELECT model, month, round_even(value * 100, 0) / 100 + 0.0 AS value,
  round_even(pred * 100, 0) / 100 + 0.0 AS pred_2, CAST(NULL AS DOUBLE) AS forecast
FROM stand_in WHERE split = 'test'
UNION ALL
SELECT model, CAST(month + INTERVAL 24 MONTH AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
  round_even(pred * 100, 0) / 100 + 0.0
FROM stand_in WHERE split = 'test'"""

CHART_SERIES_SQL = "WITH " + STAND_IN_CTE + """
SELECT model, month, split AS kind, value FROM stand_in
UNION ALL SELECT model, month, 'test_pred', pred FROM stand_in WHERE split = 'test'
UNION ALL SELECT model, CAST(month + INTERVAL 24 MONTH AS DATE), 'forecast', pred FROM stand_in WHERE split = 'test'"""

SERIES_PROMPT_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, 'Describe the yearly and monthly trends, the outliers and the direction of this series.'
  || chr(10) || chr(10) || 'date value' || chr(10)
  || string_agg(strftime(month, '%Y-%m') || ' ' || printf('%.1f', value), chr(10) ORDER BY month) AS prompt_text
FROM model_series GROUP BY model"""

YEARLY_TREND_SQL = "WITH " + MODEL_SERIES_CTE + """,
y AS (SELECT model, CAST(year(month) AS INTEGER) AS year, SUM(value) AS total, COUNT(*) AS months
  FROM model_series GROUP BY model, year(month))
SELECT model, year, total, months,
  CASE WHEN LAG(total) OVER w <> 0 THEN (total - LAG(total) OVER w) / LAG(total) OVER w END AS yoy
FROM y WINDOW w AS (PARTITION BY model ORDER BY year)"""

MONTHLY_PROFILE_SQL = "WITH " + MODEL_SERIES_CTE + """,
p AS (SELECT model, CAST(month(month) AS INTEGER) AS month_of_year, AVG(value) AS mean
  FROM model_series GROUP BY model, month(month)),
o AS (SELECT model, AVG(value) AS overall FROM model_series GROUP BY model)
SELECT model, month_of_year, mean, CASE WHEN overall <> 0 THEN mean / overall END AS ratio
FROM p JOIN o USING (model)"""

ANOMALIES_SQL = "WITH " + MODEL_SERIES_CTE + """,
q AS (SELECT model, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM model_series GROUP BY model),
f AS (SELECT s.model, s.month, s.value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM model_series s JOIN q USING (model))
SELECT model, month, value, lower, upper, CASE WHEN value < lower THEN 'low' ELSE 'high' END AS side
FROM f WHERE value < lower OR value > upper"""

EXPLAIN_ANOMALIES_SQL = ANOMALIES_SQL.replace("SELECT model, month, value, lower, upper, CASE", "SELECT model, month, CASE").replace("WITH ", "WITH outliers AS (WITH ", 1) + """),
""" + MODEL_SERIES_CTE + """,
parts AS (SELECT model, month, customer_code, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value FROM counting_lines GROUP BY ALL),
now AS (SELECT o.model, o.month, side, customer_code, value FROM outliers o JOIN parts p ON p.model = o.model AND p.month = o.month),
before AS (SELECT o.model, o.month, side, customer_code, value FROM outliers o
  JOIN parts p ON p.model = o.model AND p.month = o.month - INTERVAL 1 YEAR),
both_years AS (
  SELECT COALESCE(n.model, b.model) AS model, COALESCE(n.month, b.month) AS month, COALESCE(n.side, b.side) AS side,
    COALESCE(n.customer_code, b.customer_code) AS customer_code, COALESCE(n.value, 0) AS quantity,
    CASE WHEN COALESCE(n.month, b.month) >= DATE '2016-01-01' THEN COALESCE(b.value, 0) END AS year_before
  FROM now n FULL JOIN before b ON n.model = b.model AND n.month = b.month AND n.customer_code IS NOT DISTINCT FROM b.customer_code)
SELECT model, month, side, customer_code, customer_name, quantity, year_before, quantity - year_before AS change
FROM both_years LEFT JOIN customers USING (customer_code)"""

TREND_DIRECTION_SQL = "WITH " + MODEL_SERIES_CTE + """,
s AS (SELECT model, round(regr_slope(value, CAST(t AS DOUBLE)), 6) + 0.0 AS slope FROM pos GROUP BY model)
SELECT model, slope, CASE WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'down' ELSE 'flat' END AS direction FROM s"""

SERIES_CATALOG_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, capacity, poles, contact, connection, voltage, COUNT(*) AS lines,
  CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity, MIN(month) AS first_month, MAX(month) AS last_month
FROM counting_lines GROUP BY model, capacity, poles, contact, connection, voltage"""

MONTHLY_GROSS_PROFIT_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, month, SUM(quantity * unit_price) AS order_amount, SUM(quantity * unit_variable_cost) AS variable_cost,
  SUM(quantity * unit_price - quantity * unit_variable_cost) AS gross_profit
FROM counting_lines GROUP BY model, month"""

WRITE_SERIES_RESULTS_SQL = MONTHLY_DEMAND_SQL

STREAM_DAILY_DEMAND_SQL = "WITH " + MODEL_SERIES_CTE + """
SELECT model, due_date, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS value
FROM counting_lines GROUP BY model, due_date"""
