"""Model invariants: constants, independence of series, no look-ahead."""

import numpy as np
from pyspark.sql import functions as F

from demandlens.operators import features as feat
from demandlens.operators import boosting, models
from demandlens.operators.boosting import BoostedTrees
from tests.series_fixtures import series

K = ["model"]


def test_learner_constant_and_fit():
    x = np.random.default_rng(0).normal(size=(60, 3))
    assert np.allclose(BoostedTrees().fit(x, np.full(60, 7.0)).predict(x), 7.0)
    y = 3 * x[:, 0]
    assert np.mean((BoostedTrees().fit(x, y).predict(x) - y) ** 2) < 0.05 * y.var()


def test_per_series_fit_is_independent(spark):
    a = series(spark, [float((7 * t) % 11) for t in range(60)], "a")
    b = series(spark, [float(t) for t in range(60)], "b")
    both = feat.feature_table(a.unionByName(b), K, 24)
    alone = feat.feature_table(a, K, 24)
    p_both = sorted(models.fit_per_group(both, K, feat.MA_FEATURES, "value").where("model = 'a'").collect())
    p_alone = sorted(models.fit_per_group(alone, K, feat.MA_FEATURES, "value").collect())
    assert [r["pred"] for r in p_both] == [r["pred"] for r in p_alone]
    assert all(np.isfinite(r["pred"]) for r in p_alone) and len(p_alone) == 24


def test_recursive_forecast_ignores_test_values(spark):
    values = [float(10 + (t % 12)) for t in range(48)]
    changed = values[:24] + [500.0] * 24
    preds = []
    for vals in (values, changed):
        split = feat.temporal_split(series(spark, vals), K, 24)
        model = models.fit_gbt(models.lag_training_rows(split, K))
        out = models.recursive_forecast(model, models.lag_seeds(split, K), K, 24)
        preds.append([r["pred"] for r in out.orderBy("step").collect()])
    assert preds[0] == preds[1] and len(preds[0]) == 24


def test_constant_series_pooled_prediction(spark):
    split = feat.feature_table(series(spark, [7.0] * 48), K, 24)
    asm, model = models.fit_pooled(split.where("split = 'train'"), feat.MA_FEATURES, "value")
    test = split.where("split = 'test'").select(*K, "month", *feat.MA_FEATURES)
    out = models.predict_rows(asm, model, test, feat.MA_FEATURES, "pred").select(F.max("pred"), F.min("pred")).first()
    assert abs(out[0] - 7.0) < 1e-9 and abs(out[1] - 7.0) < 1e-9


def test_best_split_equals_a_search_over_all_cuts():
    rng = np.random.default_rng(3)
    # Few different values, so many rows tie.
    x, r = rng.integers(0, 9, size=(40, 3)).astype(float), rng.normal(size=40)
    rows = np.arange(40)
    gain, f, threshold, left, right = boosting._best_split(x, boosting._ranks(x), r, rows, 4)

    def gain_of(side):
        return sum(r[s].sum() ** 2 / len(r[s]) for s in (side, ~side)) - r.sum() ** 2 / len(r)

    sides = [x[:, k] <= v for k in range(3) for v in np.unique(x[:, k])]
    assert np.isclose(gain, max(gain_of(s) for s in sides if 4 <= s.sum() <= 36))
    assert set(left) == set(np.flatnonzero(x[:, f] <= threshold)) and len(left) + len(right) == 40


def test_learner_predicts_its_own_rows_as_fitted():
    x, y = np.random.default_rng(4).normal(size=(50, 2)), np.arange(50.0)
    # Neighbouring floats, whose middle is one of them.
    x[:25, 0], x[25:, 0] = 1.0, np.nextafter(1.0, 2.0)
    residual = y - y.mean()
    tree, fitted = boosting._grow(x, boosting._ranks(x), residual, 60, 4)
    assert np.array_equal(tree.predict(x), fitted)
