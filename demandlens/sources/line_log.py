"""Current order lines, maintained as a log of what each export changed.

A run merges all exports that have come since the last one. It adds one folder
with the rows that changed a line: for every line and calendar month of export
the last version of that month, beside the values it replaced (``was``, null for
a new line) and whether it is the ``newest`` of its run. So a run writes as much as
the exports changed, never the lines known before, and jobs that keep totals up to
date read only the runs they have not seen. The current lines are the newest rows
that no later run has replaced, so reading them does not merge all lines again.

A run counts once its last part, the list of files it read, is complete; what a
stopped run left is overwritten by the next one. Versions that are not newer than
the known one change nothing, so exports may be read again in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import month_start
from demandlens.functions.text import ATTRIBUTES
from demandlens.operators.lines import LINE_KEY
from demandlens.session import finished_parts

# What demand depends on, kept of the version that a row replaces.
REPLACED = ["exported_at", "customer_code", "due_date", "quantity", *ATTRIBUTES]
FILE = ["file_path", "file_size", "file_modification_time"]
# What a run adds to the exported columns.
ADDED = ["export_month", "was", "newest"]
# Names of new files up to which only these are read; with more, all files are.
NAMED_FILES = 1000


class LineLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list[int]:
        """Numbers of the complete runs, in order."""
        return sorted(int(name.removeprefix("run=")) for name in finished_parts(self.spark, f"{self.root}/files"))

    def _read(self, part: str, runs: Sequence[int]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.root}/{part}").parquet(*(f"{self.root}/{part}/run={run}" for run in runs))

    def changes(self, after: int = -1) -> DataFrame | None:
        """Rows of the runs later than ``after``: the line as exported, its
        ``export_month``, the values it replaced (``was``) and the ``run``."""
        runs = [run for run in self.runs() if run > after]
        return self._read("lines", runs) if runs else None

    def exports(self) -> DataFrame | None:
        """Every export month merged so far, with its number of changed lines and
        the run that merged it."""
        changes = self.changes()
        return None if changes is None else changes.groupBy("run", "export_month").agg(F.count("*").alias("changed_lines"))

    def current(self, columns: Sequence[str] | None = None) -> DataFrame | None:
        """One row per order line in its latest version, with ``columns`` or all."""
        changes = self.changes()
        if changes is None:
            return None
        others = [c for c in changes.columns if c not in (*LINE_KEY, *ADDED, "run")] if columns is None else columns
        newest = changes.where("newest").select(*dict.fromkeys([*LINE_KEY, "exported_at", *others]))
        if later := self.runs()[1:]:
            replaced = self._read("lines", later).where("was IS NOT NULL").select(*LINE_KEY, "was.exported_at")
            newest = newest.join(replaced, [*LINE_KEY, "exported_at"], "left_anti")
        return newest

    def merge_files(self, exports: DataFrame) -> int | None:
        """Merge those files below ``exports`` (a table as read from its folder)
        that no run has read; returns the run's number, or None without new files."""
        files = exports.select(*(F.col(f"_metadata.{c}").alias(c) for c in FILE)).distinct()
        if runs := self.runs():
            files = files.join(self._read("files", runs).select(*FILE), FILE, "left_anti")
        named = [row.file_path for row in files.select("file_path").limit(NAMED_FILES + 1).collect()]
        if not named:
            return None
        if runs and len(named) <= NAMED_FILES:
            exports = exports.where(F.col("_metadata.file_path").isin(named))
        return self.merge(exports, files)

    def merge(self, exports: DataFrame, files: DataFrame | None = None) -> int:
        """Merge export rows as one run and return its number."""
        runs = self.runs()
        run = runs[-1] + 1 if runs else 0
        values = [c for c in REPLACED if c in exports.columns]
        versions = Window.partitionBy(*LINE_KEY).orderBy("exported_at")
        # Dealt and sorted by line once. Only the last version of a month has none of the same month after it.
        dealt = exports.withColumn("export_month", month_start(F.to_date("exported_at"))).repartition(*LINE_KEY)
        new = dealt.withColumn("_next", F.lead("export_month").over(versions)).where("_next IS NULL OR _next != export_month").drop("_next")
        known = F.lit(None)
        if runs:
            # Order numbers rise over time, so their range skips most older row groups.
            first, last = exports.agg(F.min("order_no"), F.max("order_no")).first()
            log = self._read("lines", runs).where(F.col("order_no").between(first, last))
            before = log.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*values), F.col("exported_at")).alias("_known"))
            new = new.join(before, LINE_KEY, "left").where("_known IS NULL OR exported_at > _known.exported_at")
            known = F.col("_known")
        changed = new.withColumns({"was": F.coalesce(F.lag(F.struct(*values)).over(versions), known),
                                   "newest": F.lead("exported_at").over(versions).isNull()}).select(*exports.columns, *ADDED)
        changed.write.mode("overwrite").parquet(f"{self.root}/lines/run={run}")
        seen = self.spark.createDataFrame([], "file_path string, file_size long, file_modification_time timestamp") if files is None else files
        seen.write.mode("overwrite").parquet(f"{self.root}/files/run={run}")
        return run


def parts_done(spark: SparkSession, folder: str) -> list[int]:
    """Runs of the line log up to which the parts in ``folder`` are complete."""
    return sorted(int(name.removeprefix("through=")) for name in finished_parts(spark, folder))


def signed_lines(changes: DataFrame) -> DataFrame:
    """What changed lines add to demand (``sign`` 1) and what their earlier
    versions take out of it (-1), with the columns that demand depends on."""
    columns = [c for c in REPLACED if c != "exported_at"]
    now = changes.select("export_month", F.lit(1).alias("sign"), *columns)
    before = changes.where("was IS NOT NULL").select("export_month", F.lit(-1).alias("sign"), *(F.col(f"was.{c}").alias(c) for c in columns))
    return now.unionByName(before)
