"""Jobs that write: partitioned results round-trip, reruns resume."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from demandlens.jobs import requests
from demandlens.session import work_folder
from demandlens.sources.results import write_partitioned
from demandlens.sources.tables import table_state
from tests.series_fixtures import months


def test_partitioned_write_round_trips_awkward_keys(spark):
    names = ["部品", "kmx", "KMX", "a b", "x/y", "A=B", "50%", "-"]
    rows = [(n, d, float(i)) for i, n in enumerate(names) for d in months(3)]
    df = spark.createDataFrame(rows, "model string, month date, value double")
    path = work_folder(spark, "test_partitioned", uuid4().hex)
    write_partitioned(df, path, ["model"])
    back = write_partitioned(df, path, ["model"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_request_reports_resume_after_a_stop(spark, data_dir, monkeypatch):
    tables = str(data_dir / "sf0.001")
    root = work_folder(spark, "test_run_requests", tables, uuid4().hex)

    def files(names):
        return {name: sorted(spark.read.parquet(f"{root}/{name}").inputFiles()) for name in names}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(requests.rp, "insight", stop)
        with pytest.raises(InterruptedError):
            requests.run_requests(spark, tables, root)
    finished = [name for name in requests.REPORTS if name != "commentary"]
    before = files(finished)
    outcome = requests.run_requests(spark, tables, root).collect()
    assert files(finished) == before

    done = {r["request_id"]: r["n_months"] for r in outcome if r["status"] == "done"}
    rejected = {(r["request_id"], r["reason"]) for r in outcome if r["status"] == "rejected"}
    assert rejected == set(map(tuple, spark.read.parquet(f"{root}/rejected").collect()))
    overview = [r["request_id"] for r in spark.read.parquet(f"{root}/overview").collect()]
    assert sorted(overview) == sorted(done)
    assert spark.read.parquet(f"{root}/commentary").count() > 0

    sizes = {r["request_id"]: r["test_size"] for r in requests.valid_requests(spark, tables).collect()}
    rows = {r["request_id"]: r["count"] for r in spark.read.parquet(f"{root}/forecast").groupBy("request_id").count().collect()}
    long_enough = [i for i, n in done.items() if n >= sizes[i] + requests.rp.MIN_FORECAST_MONTHS]
    assert long_enough and all(rows[i] == 2 * sizes[i] for i in long_enough)


def test_table_state_follows_the_files(spark):
    folder = work_folder(spark, "test_table_state", uuid4().hex)
    spark.range(5).write.parquet(f"{folder}/requests.parquet")
    first = table_state(spark, folder, "requests")
    assert table_state(spark, folder, "requests") == first
    spark.range(1).select(F.col("id") + 5).toDF("id").write.mode("append").parquet(f"{folder}/requests.parquet")
    assert table_state(spark, folder, "requests") != first
