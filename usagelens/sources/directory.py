"""Staff directory exports (CSV rows, already split into cells by header name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas

EMPLOYEE_FIELDS = ("email", "full_name", "practice", "level", "location")


def read_directory_rows(spark: SparkSession, path: str) -> DataFrame:
    """The directory export rows, read with an explicit schema."""
    return spark.read.schema(schemas.DIRECTORY_ROWS).parquet(path)


def read_employees(rows: DataFrame) -> DataFrame:
    """Directory rows bound by header name; a missing cell (short CSV row) becomes ``""``.

    Nothing is trimmed and no row is dropped here.  Arrival order is ``row_id``.
    """
    return rows.select(
        "row_id",
        "source_file",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EMPLOYEE_FIELDS],
    )
