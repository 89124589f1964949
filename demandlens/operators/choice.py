"""Forecast each series with the method that suits it best.

The last months of a series are held out, every method predicts them from the
months before, and the one with the smallest mean error is fitted again on the
whole series to predict the months after it. Series are short (one row per month)
and independent of each other, so each is one group of ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from demandlens.operators.boosting import BoostedTrees
from demandlens.session import ship_package

LAGS = 12


def naive(known: np.ndarray, horizon: int) -> np.ndarray:
    """The last known value again and again."""
    return np.repeat(known[-1], horizon)


def seasonal(known: np.ndarray, horizon: int) -> np.ndarray:
    """The last twelve values again and again."""
    return np.resize(known[-12:], horizon)


def trend(known: np.ndarray, horizon: int) -> np.ndarray:
    """The least-squares line through all known values, extended."""
    place = np.arange(len(known)) - (len(known) - 1) / 2
    slope = place @ (known - known.mean()) / (place @ place)
    return known.mean() + slope * (place[-1] + np.arange(1, horizon + 1))


def recursive(known: np.ndarray, horizon: int) -> np.ndarray:
    """Boosted trees on the twelve months before, each prediction feeding the next."""
    model = BoostedTrees().fit(np.lib.stride_tricks.sliding_window_view(known[:-1], LAGS), known[LAGS:])
    values = list(known[-LAGS:])
    for _ in range(horizon):
        values.append(float(model.predict(np.array([values[-LAGS:]]))[0]))
    return np.array(values[LAGS:])


# Each method and the months it needs to know, simplest first: of equal errors the first wins.
METHODS: dict[str, tuple[Callable[[np.ndarray, int], np.ndarray], int]] = {
    "naive": (naive, 1), "seasonal": (seasonal, 12), "trend": (trend, 2), "recursive": (recursive, LAGS + 1)}


def held_out_errors(values: np.ndarray, horizon: int) -> dict[str, float]:
    """Mean absolute error over the last ``horizon`` values of every method that
    the values before them suffice for."""
    known, after = values[:-horizon], values[-horizon:]
    return {name: float(np.abs(after - method(known, horizon)).mean()) for name, (method, least) in METHODS.items() if len(known) >= least}


def best_forecasts(series: DataFrame, keys: Sequence[str], horizon_col: str) -> DataFrame:
    """The ``horizon_col`` months after each series, predicted by its best method:
    keys, month, step (from 1), method, mae (held-out error) and forecast.

    ``series`` has one row per month without gaps, with ``value`` and the series'
    own horizon. A series no longer than its horizon has nothing to learn from
    and gives no rows.
    """
    schema = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys) + (
        ", month date, step int, method string, mae double, forecast double")

    def forecast(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        values, horizon = rows["value"].to_numpy(float), int(rows[horizon_col].iloc[0])
        errors = held_out_errors(values, horizon) if len(values) > horizon else {}
        if not errors:
            return pd.DataFrame(columns=[*keys, "month", "step", "method", "mae", "forecast"])
        method = min(errors, key=errors.get)
        months = pd.date_range(rows["month"].iloc[-1], periods=horizon + 1, freq="MS")[1:]
        found = pd.DataFrame({"month": months.date, "step": np.arange(1, horizon + 1), "method": method, "mae": errors[method],
                              "forecast": METHODS[method][0](values, horizon)})
        return found.assign(**dict(zip(keys, key)))[[*keys, *found.columns]]

    # A fixed number of partitions keeps the small shuffle from ending in one task.
    ship_package(series.sparkSession)
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.select(*keys, "month", "value", horizon_col).repartition(parts, *keys).groupBy(*keys).applyInPandas(forecast, schema)
