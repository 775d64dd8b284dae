"""Structured Streaming ingestion of landed log-line files.

The stream reads log-line files (parquet, the log-lines schema) from a
landing folder in arrival order, and each micro-batch is loaded with the
same idempotent incremental load as the batch path (anti-join on stored
ids, rebuild of touched sessions, refresh of touched rollup dates).  The
checkpoint records progress, so a stopped query resumes where it left off,
and a replayed micro-batch adds nothing twice.  No watermark is used: late
events are kept whatever their event time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usagelens import schemas
from usagelens.config import BODY_PREFIX
from usagelens.plans.incremental import load_increment
from usagelens.sources.warehouse import Warehouse


def start_log_stream(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    prefix: str = BODY_PREFIX,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over ``landing``; a micro-batch takes all files that have landed.

    With ``files_per_batch`` it takes so many, oldest first; copies of an event
    in different micro-batches then count in that order.

    With ``available_now`` the query drains what has landed and stops, which
    suits scheduled runs; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(schemas.LOG_LINES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing)

    def load(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_increment(warehouse, batch, prefix)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
