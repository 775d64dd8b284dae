"""Places of rows in an order over the whole table, without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import written

_ROW_BITS = 33


def numbered(df: DataFrame, *order: str, name: str = "ordered") -> DataFrame:
    """``df``, sorted by ``order`` (nulls first), with each row's place from 0 as ``number``.

    Rows are range-partitioned, sorted and written.  A row's number is its place
    in its partition plus the sizes of the partitions before; only these sizes,
    one a partition, meet in one task.  ``df`` is computed twice, the first time
    for the ranges, so it should be a stored table or cheap.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.select("*", F.spark_partition_id().alias("_part"), row.alias("_row")), name)
    before = F.sum("size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_part").agg(F.count("*").alias("size")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = placed.join(F.broadcast(starts), "_part")
    return joined.select(*df.columns, (F.col("_before") + F.col("_row")).alias("number"))
