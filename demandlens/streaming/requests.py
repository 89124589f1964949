"""Series of analysis requests kept current from new exports.

New order lines are merged into a log of changed lines. Each run of the log tells
what a line adds to demand now and what its earlier version added, so a revised
line leaves the months and requests that it no longer fits. Only these changes are
matched with the requests, and what they change per request and month is stored;
a series is the sum of these. Copies and older versions change nothing, and no
line is ever too late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.text import ATTRIBUTES
from demandlens.operators.lines import LINE_KEY, typed_changes
from demandlens.plans.requests import by_period, daily_line_groups, match_requests, series_changes
from demandlens.sources.line_log import LineLog, parts_done, signed_lines

COLUMNS = [*LINE_KEY, "exported_at", "customer_code", "due_date", "quantity", *ATTRIBUTES]


def store_changes(log: LineLog, valid: DataFrame, folder: str, by: Sequence[str] = ()) -> list[int]:
    """Store what the new runs of the log change in the requests' monthly values,
    as one part below ``folder``; returns the last run of every part."""
    done = parts_done(log.spark, folder)
    changes = log.changes(after=done[-1] if done else -1)
    if changes is not None:
        groups = daily_line_groups(by_period(typed_changes(signed_lines(changes), by), valid), by=by)
        done.append(log.runs()[-1])
        series_changes(match_requests(groups, valid, by=by), by).write.mode("overwrite").parquet(f"{folder}/through={done[-1]}")
    return done


def run_request_stream(spark: SparkSession, source: str, schema, valid: DataFrame, root: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Process every export file available under ``source`` and return the
    summed value per request and month.

    The checkpoint in ``root`` holds the files read, so the next run goes on from
    there. Lines of a batch replayed after a failure are not newer than those in
    the log, and changes that were not stored yet are stored then.
    """
    log, updates = LineLog(spark, f"{root}/lines"), f"{root}/updates"

    def store(batch: DataFrame, batch_id: int) -> None:
        log.merge(batch)
        store_changes(log, valid, updates)

    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source).select(*COLUMNS)
    query = (lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    parts = [f"{updates}/through={run}" for run in parts_done(spark, updates)]
    if not parts:
        return spark.createDataFrame([], "request_id long, month date, value double")
    return spark.read.parquet(*parts).groupBy("request_id", "month").agg(F.sum("change").alias("value"))
