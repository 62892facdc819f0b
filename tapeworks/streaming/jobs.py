"""Structured Streaming forms of bar landing, daily ingestion and the daily refresh.

Each job reads landed files with the file source, processes each micro-batch with
``foreachBatch`` into keyed Parquet tables, and records progress in a checkpoint
folder. Every batch write is idempotent (insert-ignore or first-arrival merge), so a
restart that replays the last batch leaves the tables as they were. Jobs run with
``trigger(availableNow=True)``: everything landed so far, then stop; a scheduler
starts them again for the next landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeworks import params
from tapeworks.operators.bars import delivery_order
from tapeworks.plans import bars as bar_jobs
from tapeworks.plans import runs
from tapeworks.sinks.first_arrival import apply_first_arrival
from tapeworks.sources import universe

CASH_KEYS = ["symbol", "ts"]
FUTURES_KEYS = ["symbol", "ts", "fut_series"]


def landed_files(spark: SparkSession, source_dir: str, schema: T.StructType,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files landed under ``source_dir``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true").parquet(source_dir))


def _run(stream: DataFrame, handle, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


# ---- idempotent bar landing ------------------------------------------------------------------

def run_bars_dedup_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target: str,
                          checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Land streamed cash bars once per ``(symbol, ts)``, the first-arriving row winning.

    Values are copied unchanged (no validation). The result does not depend on how
    the rows are cut into micro-batches, on restarts, or on replays.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f.name for f in schema.fields]).withColumn("trade_date", F.to_date("ts"))
        apply_first_arrival(spark, target, rows, CASH_KEYS, delivery_order(rows.columns), "trade_date")

    _run(landed_files(spark, source_dir, schema, max_files_per_trigger), handle, checkpoint, "bars_dedup")


# ---- streaming ingestion -----------------------------------------------------------------------

def run_ingest_stream(spark: SparkSession, payload_dir: str, payload_schema: T.StructType,
                      instruments: DataFrame, master: DataFrame, warehouse: str, checkpoint: str,
                      max_files_per_trigger: int = 1) -> None:
    """Landed payload files, incrementally, into the bar tables and archives."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        bar_jobs.land_payloads(spark, batch, instruments, master, warehouse)

    _run(landed_files(spark, payload_dir, payload_schema, max_files_per_trigger), handle, checkpoint,
         "ingest_bars")


# ---- streaming refresh -------------------------------------------------------------------------

def run_refresh_stream(spark: SparkSession, payload_dir: str, payload_schema: T.StructType,
                       instruments: DataFrame, master: DataFrame, warehouse: str, checkpoint: str,
                       span: int = params.DEFAULT_SPAN, max_files_per_trigger: int = 1) -> None:
    """Available-now refresh: each micro-batch of landed payloads is ingested, then the features
    of the symbol-days that its bars can change are computed again."""
    flagged = universe.resolve_scope(instruments, "Default")

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = bar_jobs.land_payloads(spark, batch, instruments, master, warehouse)
        runs.refresh_days(spark, warehouse, landed["changed"], flagged, span)

    _run(landed_files(spark, payload_dir, payload_schema, max_files_per_trigger), handle, checkpoint,
         "daily_refresh")
