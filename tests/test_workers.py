"""Grouped-map operators work when Python workers start outside the repository."""

import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def test_per_group_fit_from_other_folder(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {str(REPO)!r})
        from pyspark.sql import SparkSession
        from demandlens.operators import features as feat, models
        from tests.series_fixtures import series
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        s = feat.feature_table(series(spark, [float(t % 7) for t in range(40)]), ["model"], 12)
        print("rows", models.fit_per_group(s, ["model"], feat.MA_FEATURES, "value").count())
    """)
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True,
                          timeout=600)
    assert "rows 12" in done.stdout, done.stderr[-2000:]


def test_request_run_resumes_in_new_application(tmp_path, data_dir):
    shared = tmp_path / "shared"
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {str(REPO)!r})
        from pyspark.sql import SparkSession
        from demandlens.jobs.requests import run_all_requests
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(shared)!r}).getOrCreate())
        print("rows", run_all_requests(spark, {str(data_dir / "sf0.001")!r}).count())
    """)

    def reports():
        done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, capture_output=True, text=True, timeout=900)
        assert "rows 30" in done.stdout, done.stderr[-2000:]
        return {path: path.stat().st_mtime_ns for path in shared.rglob("run_all_requests/**/*.parquet")}

    first = reports()
    assert first and reports() == first
