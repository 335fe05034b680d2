"""Append-only tables with a commit log, so readers never see half-written runs.

Every run writes its rows under its own ``run_id`` partition of each table
and, as its last step, appends one row to ``_runs``. Readers keep only the
partitions of runs listed there. Nothing is ever deleted or overwritten: a
failed run's partial files are simply never read, and replacing a table
means committing a newer run and reading the latest one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_run_id() -> str:
    """Sortable by start time; the prefix keeps partition discovery from reading it as a number."""
    return "run-" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class CommitLog:
    """Tables below ``root`` whose rows belong to committed runs only."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as failure:
            # No run has written the table yet. Any other failure must stop the
            # run: taking it for an empty table would load everything again.
            if failure.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def runs(self) -> DataFrame | None:
        """One row per committed run: run_id, kind, committed_at."""
        return self._read(f"{self.root}/_runs")

    def latest_run(self, kind: str) -> str | None:
        runs = self.runs()
        if runs is None:
            return None
        row = runs.where(F.col("kind") == kind).agg(F.max("run_id")).first()
        return row[0] if row else None

    def append(self, table: str, df: DataFrame, run_id: str, partition_by: tuple[str, ...] = ()
               ) -> None:
        (df.withColumn("run_id", F.lit(run_id))
         .write.mode("append").partitionBy("run_id", *partition_by).parquet(f"{self.root}/{table}"))

    def commit(self, run_id: str, kind: str) -> None:
        self.spark.range(1).select(
            F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"),
            F.current_timestamp().alias("committed_at"),
        ).write.mode("append").parquet(f"{self.root}/_runs")

    def read_or_empty(self, table: str, schema: StructType, run_id: str | None = None) -> DataFrame:
        """Like ``read``, but an empty table with ``schema`` when nothing was committed."""
        rows = self.read(table, run_id) if (run_id is not None or self.runs() is not None) else None
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows

    def read_with_runs(self, table: str) -> DataFrame | None:
        """Rows of ``table`` from every committed run, with their run_id."""
        rows = self._read(f"{self.root}/{table}")
        runs = self.runs()
        if rows is None or runs is None:
            return None
        return rows.join(runs.select("run_id").distinct(), "run_id", "left_semi")

    def read(self, table: str, run_id: str | None = None) -> DataFrame | None:
        """Rows of ``table`` from every committed run, or from one run only."""
        rows = self._read(f"{self.root}/{table}")
        runs = self.runs()
        if rows is None or runs is None:
            return None
        if run_id is not None:
            return rows.where(F.col("run_id") == run_id).drop("run_id")
        committed = runs.select("run_id").distinct()
        return rows.join(committed, "run_id", "left_semi").drop("run_id")
