"""What the jobs need of a Spark session."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


#: Times are in UTC in all tables; of a key repeated in a JSON object, the last value counts.
SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def configured(spark: SparkSession) -> SparkSession:
    """The session with the settings that the jobs' results depend on."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key) != value:
            spark.conf.set(key, value)
    return spark


#: Bytes of rows that a task hands to Python at once.
BATCH_BYTES = 8 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after the session is set to hand them to Python in small batches.

    A batch is held several times, by Spark and by Python, in each task that
    runs.  Spark's own limit lets whole texts take more memory than the work on them.
    """
    conf, key = texts.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key) != f"{BATCH_BYTES}b":
        conf.set(key, f"{BATCH_BYTES}b")
    return texts


def storage_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, which spark.checkpoint.dir names.

    Where it is unset, a session on this machine alone gets a temporary
    folder; on a cluster that is an error, since executors see only their own disks.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="usagelens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")
