"""Saved dashboard filter sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens import schemas


def read_report_filters(spark: SparkSession, path: str) -> DataFrame:
    """Saved filter sets: date bounds and allowed practices, levels and models."""
    return spark.read.schema(schemas.REPORT_FILTERS).parquet(path)
