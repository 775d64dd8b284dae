"""Connected components of a graph given as links, without any task or the driver holding a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import written


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node is linked to the least node among its neighbours, which keeps components whole."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    larger = both.join(least, "high").where("low > high").select(
        F.col("low").alias("high"), F.least("least", F.col("high")).alias("low")
    ).distinct()
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its least node) for every linked node that isn't the least itself.

    ``links`` has two long columns of node numbers.  Repeated links and links
    of a node to itself do no harm.  The number of rounds grows with the
    logarithm of the longest path.
    """
    a, b = links.columns
    links = written(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        links = written(_stars(links), "links")
