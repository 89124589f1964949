"""Moving averages, differences and decomposition on closed-form series."""

import pytest
from pyspark.sql import functions as F

from demandlens.operators import windows as win
from tests.series_fixtures import SEASON, series, trend_plus_season

K = ["model"]


def col(df, name):
    return [r[name] for r in df.orderBy("month").collect()]


def test_squares_frames(spark):
    s = series(spark, [0, 1, 4, 9, 16, 25])
    assert col(win.trailing_mean(s, K), "ma5") == [None, None, None, None, 6.0, 11.0]
    c = win.centered_means(s, K)
    assert col(c, "ma5_center") == [None, None, 6.0, 11.0, None, None]
    assert col(c, "ma4_center") == [None, None, 3.5, 7.5, 13.5, None]
    assert col(win.double_centered_means(s, K), "true_ma4") == [None, None, 5.5, 10.5, None, None]


def test_weighted_mean_equals_true_ma4(spark):
    s = series(spark, [3, 8, 1, 9, 4, 4, 7, 2, 6, 5])
    assert col(win.weighted_mean(s, K), "wma5") == col(win.double_centered_means(s, K), "true_ma4")


def test_trend_plus_season_decomposes_exactly(spark):
    values = trend_plus_season(40)
    s = series(spark, values)
    d12 = col(win.difference(s, K, 12, "diff12"), "diff12")
    assert d12[:12] == [None] * 12 and d12[12:] == [24.0] * 28
    dec = win.seasonal_decompose(s, K).orderBy("month").collect()
    for t, r in enumerate(dec):
        if 6 <= t <= 33:
            assert r["trend"] == pytest.approx(100 + 2 * t)
            assert r["resid"] == pytest.approx(0.0, abs=1e-9)
        else:
            assert r["trend"] is None and r["resid"] is None
        assert r["seasonal"] == pytest.approx(SEASON[t % 12], abs=1e-9)
    imputed = win.median_impute(s, K).orderBy("month").collect()
    assert imputed[0]["trend_f"] == pytest.approx(139.0)
    assert imputed[0]["ma5_center_f"] == pytest.approx(139.0)


def test_parts_sum_to_value(spark):
    s = series(spark, [5, 9, 2, 7, 7, 1, 0, 4, 8, 3, 6, 2] * 3)
    dec = win.seasonal_decompose(s, K).where(F.col("trend").isNotNull()).collect()
    for r in dec:
        assert r["trend"] + r["seasonal"] + r["resid"] == pytest.approx(r["value"])


def test_short_series_has_no_decomposition(spark):
    s = series(spark, list(range(12)))
    dec = win.seasonal_decompose(s, K).collect()
    assert all(r["trend"] is None and r["seasonal"] is None for r in dec)
    assert all(r["trend_f"] is None for r in win.median_impute(s, K).collect())


def test_lag_matrix_rows(spark):
    s = series(spark, list(range(15)))
    rows = win.lag_matrix(s, K).orderBy("month").collect()
    assert len(rows) == 3
    assert rows[0]["lags"] == [float(v) for v in range(12)] and rows[0]["target"] == 12.0


def test_keys_are_independent(spark):
    both = series(spark, [1, 2, 3, 4, 5, 6], "a").unionByName(series(spark, [10, 0, 10, 0, 10, 0], "b"))
    alone = series(spark, [1, 2, 3, 4, 5, 6], "a")
    a1 = col(win.centered_means(both, K).where("model = 'a'"), "ma4_center")
    assert a1 == col(win.centered_means(alone, K), "ma4_center")
