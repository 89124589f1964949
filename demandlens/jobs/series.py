"""Jobs on the product demand series: demand tables, windows, statistics,
features, stand-in forecasts and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.jobs.base import (DEMAND_END, DEMAND_START, MODEL_KEYS, TEST_SIZE, cleaned, counting,
                                  model_series)
from demandlens.operators import features as feat
from demandlens.operators import forecast as fc
from demandlens.operators import reports as rep
from demandlens.operators import series as ser
from demandlens.operators import stats
from demandlens.operators import windows as win
from demandlens.operators.lines import derive_amounts as derive, exclude_customer as exclude
from demandlens.operators.lines import filter_date_range
from demandlens.functions.dates import month_start
from demandlens.operators.metrics import holdout_scores
from demandlens.session import cut_lineage, work_folder
from demandlens.sources.results import write_partitioned
from demandlens.sources.tables import read_table

K = MODEL_KEYS


def monthly_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free monthly demand per model; the series later jobs build on."""
    return model_series(spark, tables, materialize=False)


def demand_by_model_capacity(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free monthly demand per model and capacity pair."""
    return model_series(spark, tables, ["model", "capacity"], materialize=False)


def daily_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Summed quantity per model, capacity and due day, for days with counting lines."""
    return ser.daily_totals(counting(spark, tables, ["model", "capacity"]), ["model", "capacity"])


def calendar_spine(spark: SparkSession, tables: str) -> DataFrame:
    """Every day of the demand range for every model with demand."""
    models = counting(spark, tables, K).select(*K).distinct()
    return ser.calendar_spine(models, K, DEMAND_START, DEMAND_END, unit="day")


def gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Dense daily demand per model, 0 on days without lines."""
    return ser.daily_series(counting(spark, tables, K), K, DEMAND_START, DEMAND_END)


def month_index(spark: SparkSession, tables: str) -> DataFrame:
    """Year-month text and position of every month of the model series."""
    return ser.month_index(model_series(spark, tables), K)


def describe_series(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each model's months."""
    return stats.describe_series(model_series(spark, tables), K)


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of each model's monthly values in 30 equal-width bins."""
    return stats.histogram(model_series(spark, tables), K, bins=30)


def difference(spark: SparkSession, tables: str) -> DataFrame:
    """Month-on-month change of each model's demand."""
    return win.difference(model_series(spark, tables), K, 1, "diff1")


def seasonal_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Change of each model's demand against the same month a year earlier."""
    return win.difference(model_series(spark, tables), K, 12, "diff12")


def demand_by_customer_type(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly demand and line count per customer type, all customers included."""
    lines = filter_date_range(cleaned(spark, tables, ["customer_code", "due_date", "quantity"]),
                              DEMAND_START, DEMAND_END).withColumn("month", month_start("due_date"))
    return ser.demand_by_customer_type(lines, read_table(spark, tables, "customers"),
                                       DEMAND_START, DEMAND_END)


def trailing_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Five-month trailing mean of each model's demand."""
    return win.trailing_mean(model_series(spark, tables), K, 5).select(*K, "month", "ma5")


def centered_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Centred five-, four- and twelve-month means of each model's demand."""
    return win.centered_means(model_series(spark, tables), K) \
        .select(*K, "month", "ma5_center", "ma4_center", "ma12_center")


def weighted_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Centred 1/8, 1/4, 1/4, 1/4, 1/8 weighted mean of each model's demand."""
    return win.weighted_mean(model_series(spark, tables), K).select(*K, "month", "wma5")


def double_centered_mean(spark: SparkSession, tables: str) -> DataFrame:
    """The 2x4 and 2x12 centred moving averages; the 2x12 one is the trend."""
    return win.double_centered_means(model_series(spark, tables), K).select(*K, "month", "true_ma4", "trend")


def median_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Four moving averages with edge gaps filled by the trend's median."""
    return win.median_impute(model_series(spark, tables), K) \
        .select(*K, "month", "trend_f", "true_ma4_f", "ma5_center_f", "ma4_center_f")


def seasonal_decompose(spark: SparkSession, tables: str) -> DataFrame:
    """Additive trend, 12-month seasonal and residual parts per model."""
    return win.seasonal_decompose(model_series(spark, tables), K)


def lag_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Twelve previous values and the target for each month from the thirteenth on."""
    return win.lag_matrix(model_series(spark, tables), K, 12)


def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """The last 24 months of each model series marked as test."""
    return feat.temporal_split(model_series(spark, tables), K, TEST_SIZE).select(*K, "month", "split")


def future_months(spark: SparkSession, tables: str) -> DataFrame:
    """The 24 months after each model series, numbered as steps."""
    return feat.future_months(model_series(spark, tables), K, TEST_SIZE)


def linear_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares line through each model's training months."""
    return feat.linear_trend(feat.temporal_split(model_series(spark, tables), K, TEST_SIZE), K)


def detrend(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's demand divided by its training line, extended over the test months."""
    return feat.detrend(model_series(spark, tables), K, TEST_SIZE).select(*K, "month", "line", "detrended")


def retrend(spark: SparkSession, tables: str) -> DataFrame:
    """Same-month-last-year detrended predictions multiplied back by the line."""
    d = feat.detrend(model_series(spark, tables), K, TEST_SIZE)
    d = d.withColumn("pred_detrended", F.lag("detrended", 12).over(win.series_window(K)))
    return d.where(F.col("split") == "test").select(
        *K, "month", "pred_detrended", "line", feat.retrend("pred_detrended", "line").alias("pred"))


def fourier_features(spark: SparkSession, tables: str) -> DataFrame:
    """Linear counter and six sine-cosine pairs of period 24 per model month."""
    return feat.fourier_features(model_series(spark, tables), K).select(*K, "month", *feat.FOURIER_FEATURES)


LOG_COLUMNS = ["value_log", "true_ma4_log", "trend_log", "ma5_center_log", "ma4_center_log"]


def log_features(spark: SparkSession, tables: str) -> DataFrame:
    """Offset logs of the value and of the four imputed moving averages."""
    return feat.log_features(model_series(spark, tables), K).select(*K, "month", *LOG_COLUMNS)


def feature_set(spark: SparkSession, tables: str) -> DataFrame:
    """The full forecasting feature table (moving-average logs and Fourier terms) with the split."""
    return feat.feature_set(model_series(spark, tables), K, "option3", TEST_SIZE)


def align_features(spark: SparkSession, tables: str) -> DataFrame:
    """Moving-average log block and Fourier block side by side by month."""
    series = model_series(spark, tables)
    left = feat.log_features(series, K).select(*K, "month", *feat.MA_FEATURES)
    right = feat.fourier_features(series, K).select(*K, "month", *feat.FOURIER_FEATURES)
    return feat.align_blocks(left, right, K)


def exp_inverse(spark: SparkSession, tables: str) -> DataFrame:
    """Log values back on demand scale, the offset kept."""
    logs = feat.log_features(model_series(spark, tables), K)
    return logs.where(F.col("value_log").isNotNull()).select(
        *K, "month", feat.exp_inverse("value_log").alias("restored"))


def round_output(spark: SparkSession, tables: str) -> DataFrame:
    """The 2x4 and 2x12 moving averages rounded for display, halves to even."""
    s = win.double_centered_means(model_series(spark, tables), K)
    return s.select(*K, "month", feat.round_display("true_ma4").alias("true_ma4_r"),
                    feat.round_display("trend").alias("trend_r"))


def _stand_in(spark: SparkSession, tables: str) -> DataFrame:
    """Split model series with the same-month-last-year test prediction."""
    split = feat.temporal_split(model_series(spark, tables), K, TEST_SIZE)
    return feat.last_year_prediction(split, K)


def holdout_mae(spark: SparkSession, tables: str) -> DataFrame:
    """MAE of the same-month-last-year stand-in over each model's test months."""
    return holdout_scores(_stand_in(spark, tables), K).select(*K, "mae")


def holdout_mase(spark: SparkSession, tables: str) -> DataFrame:
    """MAE, lag-1 training scale and MASE of the stand-in prediction per model."""
    return holdout_scores(_stand_in(spark, tables), K).select(*K, "mae", "scale", "mase")


def forecast_table(spark: SparkSession, tables: str) -> DataFrame:
    """Actuals and stand-in predictions of the test months, then the relabelled forecast."""
    scored = _stand_in(spark, tables).where(F.col("split") == "test")
    return fc.forecast_table(scored, fc.relabel_forecast(scored, K, TEST_SIZE), K)


def chart_series(spark: SparkSession, tables: str) -> DataFrame:
    """Long-form rows behind the forecast chart per model and month."""
    s = _stand_in(spark, tables)
    future = fc.relabel_forecast(s.where(F.col("split") == "test"), K, TEST_SIZE)
    return fc.chart_rows(s, future, K)


def recursive_lag_mean_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """24-step forecast where each step is the mean of the twelve values before it."""
    split = feat.temporal_split(model_series(spark, tables), K, TEST_SIZE)
    return fc.recursive_lag_mean(split, K, 12, TEST_SIZE)


def series_prompt(spark: SparkSession, tables: str) -> DataFrame:
    """Per model: the fixed question, a blank line and the month-by-month values."""
    return rep.series_prompt(model_series(spark, tables), K)


def yearly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly totals, months covered and year-on-year change per model."""
    return rep.yearly_trend(model_series(spark, tables), K)


def monthly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per calendar month and its ratio to the model's overall mean."""
    return rep.monthly_profile(model_series(spark, tables), K)


def anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Months outside the 1.5-IQR fences of each model's monthly values."""
    return stats.iqr_anomalies(model_series(spark, tables), K)


def explain_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Demand of each customer in a model's outlier months and one year earlier."""
    customers = cut_lineage(ser.monthly_totals(counting(spark, tables, K), [*K, "customer_code"]))
    totals = customers.groupBy(*K, "month").agg(F.sum("value").alias("value"))
    series = ser.dense_series(totals, K, "month", ser.month_sequence(DEMAND_START, DEMAND_END))
    explained = rep.year_on_year_parts(customers, stats.iqr_anomalies(series, K), K, "customer_code", DEMAND_START)
    names = read_table(spark, tables, "customers").select("customer_code", "customer_name")
    return explained.join(names, "customer_code", "left").select(
        *K, "month", "side", "customer_code", "customer_name", "quantity", "year_before", "change")


def trend_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each model's demand rises, falls or stays flat."""
    return rep.trend_direction(model_series(spark, tables), K)


def approx_daily_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of each model's zero-filled daily demand."""
    return stats.approx_quartiles(gap_fill(spark, tables), K)


def approx_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Days outside the fences of approximate daily quartiles."""
    return stats.approx_anomalies(cut_lineage(gap_fill(spark, tables)), K)


def series_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every product selection among the counting lines, with lines, quantity and months."""
    return ser.series_catalog(counting(spark, tables))


def monthly_gross_profit(spark: SparkSession, tables: str) -> DataFrame:
    """Order amount, variable cost and gross profit per model and due month."""
    needed = ["customer_code", "due_date", "quantity", "unit_price", "unit_variable_cost", *K]
    lines = filter_date_range(exclude(cleaned(spark, tables, needed)), DEMAND_START, DEMAND_END) \
        .withColumn("month", month_start("due_date"))
    return ser.monthly_gross_profit(derive(lines), K)


def write_series_results(spark: SparkSession, tables: str) -> DataFrame:
    """Save the model series with one folder per model and read it back."""
    path = work_folder(spark, "series_results", tables)
    return write_partitioned(model_series(spark, tables), path, K)
