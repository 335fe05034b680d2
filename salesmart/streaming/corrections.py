"""Corrections to closed order days, as the lines that cause them arrive.

An order day is closed from the first day of the second month after its own.
Each micro-batch of landed lines is summed per order day and arrival time and
added to the day's running revenue, which is kept as a table with one row per
order day. Where lines arrive for a closed day, the revenue before and after
them is written as a correction. A batch's commit is its last write, so a
batch that is replayed after a stop writes its corrections once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.operators.commits import CommitLog, new_run_id
from salesmart.session import ensure_checkpoint_dir
from salesmart.sources import landing as L
from salesmart.streaming.landing_stream import accepted_lines, batch_prefix, landed_stream

CORRECTION_COLUMNS = ("order_date date, loaded_at timestamp, late_lines long, revenue_before decimal(38,2), "
                      "revenue_after decimal(38,2)")


def arrivals(valid: DataFrame) -> DataFrame:
    """Typed lines summed per order day and arrival time, with ``late`` where the day was closed."""
    zone = valid.sparkSession.conf.get("spark.sql.session.timeZone")
    closes = F.add_months(F.trunc("order_date", "month"), 2).cast("timestamp")
    sums = valid.where(F.col("order_date").isNotNull()).groupBy("order_date", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(M.gross()), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    return sums.withColumn("late", F.to_utc_timestamp("loaded_at", zone) >= closes)


def correct_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add one micro-batch to the running revenue and write its corrections, unless already committed."""
    ensure_checkpoint_dir(spark)
    log = CommitLog(spark, out_dir)
    runs, prefix = log.runs(), batch_prefix(batch_id)
    if runs is not None and not runs.where(F.col("run_id").startswith(prefix)).isEmpty():
        return
    run_id = prefix + new_run_id()
    files = log.read("files")
    lines = accepted_lines(batch, files)
    checked = L.checked(lines)
    new = arrivals(L.typed_rows(checked.where(F.col("reason").isNull()), ["loaded_at"])).checkpoint()
    previous = log.latest_run("corrections")
    totals = new.groupBy("order_date").agg(F.sum("revenue").alias("revenue"))
    if previous is None:
        before = new.withColumn("stored", F.lit(0).cast("decimal(38,2)"))
    else:
        held = log.read("day_revenue", previous)
        before = new.join(held.withColumnRenamed("revenue", "stored"), "order_date", "left")
        totals = held.unionByName(totals).groupBy("order_date").agg(F.sum("revenue").alias("revenue"))
    so_far = F.sum("revenue").over(Window.partitionBy("order_date").orderBy("loaded_at"))
    after = (F.coalesce("stored", F.lit(0)) + so_far).cast("decimal(38,2)")
    corrected = before.withColumn("revenue_after", after).where("late").select(
        "order_date", "loaded_at", F.col("lines").alias("late_lines"),
        (F.col("revenue_after") - F.col("revenue")).cast("decimal(38,2)").alias("revenue_before"), "revenue_after")
    log.append("corrections", corrected, run_id)
    log.append("day_revenue", totals.select("order_date", F.col("revenue").cast("decimal(38,2)").alias("revenue")),
               run_id)
    seen = lines.select("file_name", "loaded_at").distinct()
    log.append("files", seen if files is None else seen.join(files.select("file_name"), "file_name", "left_anti"),
               run_id)
    log.commit(run_id, "corrections")


def correct_closed_days(spark: SparkSession, folder: str, out_dir: str, files_per_batch: int | None = None
                        ) -> DataFrame:
    """Process every landed file in ``folder`` that is new to the checkpoint; all corrections so far."""
    query = (landed_stream(spark, folder, files_per_batch=files_per_batch).writeStream
             .foreachBatch(lambda rows, batch_id: correct_batch(spark, rows, batch_id, out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return CommitLog(spark, out_dir).read_or_empty(
        "corrections", spark.createDataFrame([], CORRECTION_COLUMNS).schema)
