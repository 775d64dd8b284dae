"""Where intermediate results go: the checkpoint folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from usagelens.session import storage_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder, which spark.checkpoint.dir names."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe when an executor is lost."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id isn't the first column of ``doc_ids``."""
    dropped = written(doc_ids.toDF("dropped_id"), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
