"""Approximate quartiles and fences against exact ranks."""

from demandlens.operators import stats

K = ["model"]


def test_quartiles_and_fences_keep_the_allowed_rank_error(spark):
    values = [float(i * i % 9973) for i in range(40_000)] + [-50_000.0, 60_000.0]
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "model string, day int, value double").repartition(7)
    found = stats.approx_quartiles(rows, K).first()
    ranked, n = sorted(values), len(values)
    assert found["n_days"] == n
    for part, value in ((0.25, found["q1"]), (0.5, found["median"]), (0.75, found["q3"])):
        assert value in ranked and ranked[int((part - 0.01) * n)] <= value <= ranked[int((part + 0.01) * n)]
    odd = {(r["value"], r["side"]) for r in stats.approx_anomalies(rows, K).collect()}
    assert odd == {(-50_000.0, "low"), (60_000.0, "high")}
