"""Small monthly series built by the tests."""

from datetime import date


def months(n: int, start=(2020, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def series(spark, values, key="a", start=(2020, 1)):
    rows = [(key, d, float(v)) for d, v in zip(months(len(values), start), values)]
    return spark.createDataFrame(rows, "model string, month date, value double")


SEASON = [-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11]


def trend_plus_season(n=40):
    return [100 + 2 * t + SEASON[t % 12] for t in range(n)]
