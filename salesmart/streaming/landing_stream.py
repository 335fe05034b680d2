"""Streaming load of landed lines into typed staging, and a running daily revenue.

The stream reads landed lines (``upload_lines`` rows) as files arrive. Each
micro-batch is handled by ``foreachBatch`` with the same parsing and
validation as the batch load, and writes through a commit log:

* ``staging`` and ``quarantine``: valid and rejected lines of the batch
* ``processed_files``: the delivery accepted for each new file name
* ``daily_partials``: per order day, the batch's line count and gross sum
* ``daily_revenue``: the result table, per order day, as of this batch: the
  previous committed result plus this batch's partials (one row per day,
  so its size follows the calendar, not the lines)

A batch's commit is its last write. If the query stops and restarts from
its checkpoint, Spark replays the uncommitted batch; a batch already
committed is recognized by its batch id and skipped, so nothing is lost or
counted twice, and a replayed batch starts again from the last committed
result.

A file delivered again later is ignored: only lines of the delivery first
accepted for a file name pass, whether they arrive in one batch or several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import measures as M
from salesmart.operators.commits import CommitLog, new_run_id
from salesmart.sources import landing as L
from salesmart.sources.tables import ORDER_LINE_SCHEMA, UPLOAD_LINE_SCHEMA

DAILY_REVENUE_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("gross_revenue", T.DecimalType(38, 2)),
])
from salesmart.session import ensure_checkpoint_dir


def landed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Landed lines as a stream from the Parquet files in ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(UPLOAD_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-"


def accepted_lines(batch: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Lines of the batch that belong to the accepted delivery of their file.

    Files seen before keep their registered delivery; a new file's accepted
    delivery is its earliest one in this batch, and since the stream
    delivers in arrival order, that is its earliest delivery overall.
    """
    in_batch = batch.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))
    if registry is None:
        accepted = in_batch
    else:
        known = registry.select("file_name", "loaded_at")
        accepted = in_batch.join(known.select("file_name"), "file_name", "left_anti") \
            .unionByName(known)
    return batch.join(accepted, ["file_name", "loaded_at"], "left_semi")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Load one micro-batch of landed lines; a no-op if this batch was already committed."""
    ensure_checkpoint_dir(spark)
    log = CommitLog(spark, out_dir)
    runs = log.runs()
    prefix = batch_prefix(batch_id)
    if runs is not None and runs.where(F.col("run_id").startswith(prefix)).limit(1).count() > 0:
        return
    run_id = prefix + new_run_id()
    registry = log.read("processed_files")
    lines = accepted_lines(batch, registry).checkpoint()
    checked = L.checked(lines)
    valid = L.typed_rows(checked.where(F.col("reason").isNull()))
    log.append("staging", valid, run_id)
    log.append("quarantine", L.quarantine_rows(checked.where(F.col("reason").isNotNull())), run_id)
    new_files = lines.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("lines"))
    if registry is not None:
        new_files = new_files.join(registry.select("file_name"), "file_name", "left_anti")
    log.append("processed_files", new_files, run_id)
    partials = (valid.where(F.col("order_date").isNotNull()).groupBy("order_date")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(M.gross()).cast("decimal(38,2)").alias("gross_revenue")))
    log.append("daily_partials", partials, run_id)
    previous = log.latest_run("stream_batch")
    totals = partials if previous is None else \
        log.read("daily_revenue", previous).unionByName(partials)
    log.append("daily_revenue", _per_day(totals), run_id)
    log.commit(run_id, "stream_batch")


def start_ingest(spark: SparkSession, stream: DataFrame, out_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the streaming load; its checkpoint lives in ``out_dir/_checkpoint``."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed staging rows the stream has loaded."""
    return CommitLog(spark, out_dir).read_or_empty("staging", ORDER_LINE_SCHEMA)


def _per_day(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("order_date")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("gross_revenue").cast("decimal(38,2)").alias("gross_revenue")))


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table as of the latest committed batch: lines and gross revenue per order day."""
    log = CommitLog(spark, out_dir)
    latest = log.latest_run("stream_batch")
    if latest is None:
        return spark.createDataFrame([], DAILY_REVENUE_SCHEMA)
    return log.read_or_empty("daily_revenue", DAILY_REVENUE_SCHEMA, latest)


def daily_revenue_from_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    """The same figures summed from every committed batch's partial aggregates."""
    return _per_day(CommitLog(spark, out_dir).read("daily_partials"))


def run_to_completion(spark: SparkSession, folder: str, out_dir: str, file_glob: str | None = None,
                      files_per_batch: int | None = None) -> None:
    """Process every landed file in ``folder`` (matching ``file_glob``) and stop."""
    query = start_ingest(spark, landed_stream(spark, folder, file_glob, files_per_batch), out_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
