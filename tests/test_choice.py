"""The method chosen for each series, and uploads as series of their own."""

from datetime import date

import numpy as np
import pytest

from demandlens.jobs import requests, uploads
from demandlens.operators import choice
from tests.series_fixtures import SEASON, months
from tests.test_uploads import HAND_WORKED, MALFORMED, upload_frame

SHAPES = {"flat": [7.0] * 30, "season": [100.0 + SEASON[t % 12] for t in range(48)], "line": [5.0 + 3 * t for t in range(9)],
          "one known": [4.0, 6.0], "too short": [1.0]}


def test_each_shape_gets_its_method(spark):
    rows = [(name, day, v, 1 if len(values) < 3 else 5) for name, values in SHAPES.items() for day, v in zip(months(len(values)), values)]
    series = spark.createDataFrame(rows, "name string, month date, value double, ahead int")
    found = {}
    for r in choice.best_forecasts(series, ["name"], "ahead").orderBy("name", "step").collect():
        found.setdefault(r.name, []).append(r)
    assert {name: rows[0].method for name, rows in found.items()} == {"flat": "naive", "season": "seasonal", "line": "trend", "one known": "naive"}
    assert [r.forecast for r in found["season"]] == [100.0 + SEASON[t % 12] for t in range(48, 53)]
    assert [r.forecast for r in found["line"]] == pytest.approx([5.0 + 3 * t for t in range(9, 14)])
    assert [r.month for r in found["line"]] == months(14)[9:] and found["one known"][0].mae == 2.0


def test_held_out_values_change_no_prediction(spark):
    values = np.array([50 + 10 * np.sin(t) + t % 5 for t in range(60)])
    for method, _ in choice.METHODS.values():
        assert np.isfinite(method(values, 12)).all() and len(method(values, 12)) == 12
    errors = choice.held_out_errors(values, 12)
    moved = choice.held_out_errors(np.r_[values[:-12], values[-12:] + 1000], 12)
    assert all(moved[name] == pytest.approx(1000 + np.mean(values[-12:] - choice.METHODS[name][0](values[:-12], 12))) for name in errors)


def test_every_request_has_its_forecast(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    rows = requests.request_best_forecast(spark, tables).collect()
    wanted = {r.request_id: r.test_size for r in requests.valid_requests(spark, tables).collect()}
    steps = {}
    for r in rows:
        steps.setdefault(r.request_id, []).append(r.step)
        assert np.isfinite(r.forecast) and r.mae >= 0
    assert {i: sorted(s) for i, s in steps.items()} == {i: list(range(1, n + 1)) for i, n in wanted.items()}


def test_uploads_do_not_mix(spark, tmp_path):
    # The second made-up file holds the first line twice, the third one no line that counts.
    parts = [upload_frame(spark, HAND_WORKED + MALFORMED, 1), upload_frame(spark, [HAND_WORKED[0], HAND_WORKED[1], HAND_WORKED[1]], 2),
             upload_frame(spark, [HAND_WORKED[0], HAND_WORKED[3]], 3)]
    parts[0].union(parts[1]).union(parts[2]).write.parquet(f"{tmp_path}/upload_lines.parquet")
    got = uploads.upload_demand_series(spark, str(tmp_path))
    assert {tuple(r) for r in got.groupBy("upload_id", "model").count().collect()} == {
        (1, "A", 106), (1, "部品", 106), (1, 'A,"x"', 106), (2, "A", 106)}
    filled = {(r.upload_id, r.model, r.month): r.value for r in got.where("value <> 0").collect()}
    assert filled == {(1, "A", date(2020, 1, 1)): 8, (1, "A", date(2020, 3, 1)): 18, (1, "A", date(2020, 4, 1)): -2, (1, "A", date(2020, 5, 1)): 9,
                      (1, "部品", date(2020, 1, 1)): 6, (1, 'A,"x"', date(2020, 2, 1)): 1, (2, "A", date(2020, 1, 1)): 10}
