"""Every job that has a DuckDB statement returns the same rows as it, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from demandlens.jobs import lines, lines_sql, orders, orders_sql, requests, requests_sql, series, series_sql
from tests.sqlcheck import differences, duck

CASES = {
    name: (getattr(module, name), getattr(sql_module, name.upper() + "_SQL"))
    for module, sql_module in [(lines, lines_sql), (series, series_sql), (requests, requests_sql), (orders, orders_sql)]
    for name in dir(module)
    if hasattr(sql_module, name.upper() + "_SQL") and callable(getattr(module, name))
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    tables = str(data_dir / folder)
    assert differences(job(spark, tables), duck(tables), sql) is None
