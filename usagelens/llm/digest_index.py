"""Exact deduplication against a stored index of text digests.

The index is a Spark table with one row for each distinct text seen so far,
bucketed and sorted by the text's digest.  New documents are grouped by digest,
so that copies meet as one row however many there are.  A sort-merge anti-join
finds the digests that the index lacks; only the new side of it is shuffled.
These are appended, and every document learns from the index which one stays.
"""

from __future__ import annotations

import hashlib
import math
import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from usagelens.llm.storage import written

#: Distinct texts in a bucket of a new index, about, and the least number of buckets.
BUCKET_TEXTS = 2_000_000
LEAST_BUCKETS = 8
#: A text with more than this share of all rows is joined apart; there are at most 1,000 such texts.
HOT_SHARE = 0.001

_COLUMNS = "digest binary, doc_id bigint, load string, place bigint"


@F.pandas_udf(BinaryType())
def _digests(texts: pd.Series) -> pd.Series:
    # Lower-casing bytes changes A to Z only.
    return pd.Series([hashlib.sha256((t or b"").lower()).digest() for t in texts])


def text_digest(column: str):
    """The SHA-256 of a text with A to Z lower-cased; a null text counts as empty."""
    return _digests(F.col(column).cast("binary"))


class DigestIndex:
    """The stored digests under ``path``, a folder that all executors share.

    A new index is created by its first load, with buckets for that load's size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = "text_digests_" + hashlib.sha256(self.path.encode()).hexdigest()[:16]

    def _buckets(self, new_texts: int) -> int:
        """The number of buckets, which the first load sets."""
        settings = f"{self.path}/settings"
        try:
            return self.spark.read.schema("buckets int").parquet(settings).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
        buckets = max(LEAST_BUCKETS, math.ceil(new_texts / BUCKET_TEXTS))
        self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(settings)
        return buckets

    def add(self, groups: DataFrame, load: str) -> DataFrame:
        """Appends the groups whose digest isn't stored yet; returns the table as it is then.

        ``groups`` has one row per digest: digest, doc_id and place of the row that stays.
        """
        buckets = self._buckets(groups.count())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}/digests'"
        )
        stored = self.spark.table(self.name).select("digest").hint("merge")
        new = groups.join(stored, "digest", "left_anti")
        # One task a bucket, so that a load adds one file to each.
        rows = new.select("digest", "doc_id", F.lit(load).alias("load"), "place").repartition(buckets, "digest")
        rows.write.insertInto(self.name)
        return self.spark.table(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, text: str = "text") -> DataFrame:
    """Which of the documents stay, given all that the index has seen.

    Texts are equal if they are identical after A to Z are lower-cased.  Of equal
    texts, the one that the index knows from an earlier load stays; if it knows
    none, the new row with the largest doc_id does.  Per row of ``docs``, dropped
    ones too: doc_id, keep_id (the doc_id of the row that stays), group_size (rows
    of this load with the text), kept, and text_sha256.

    Null texts count as empty.  A null doc_id comes before all others, and of
    rows with the same doc_id and text, one stays.  An empty table gives an empty
    result; other columns are ignored.
    """
    load = uuid.uuid4().hex
    # The number tells rows with the same doc_id apart.
    place = F.monotonically_increasing_id().alias("place")
    rows = written(docs.select("doc_id", text_digest(text).alias("digest"), place), "digests")
    last = F.max(F.struct("doc_id", "place"))
    groups = written(rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size")), "digest-groups")
    stored = index.add(groups.select("digest", "last.doc_id", "last.place"), load)

    known = stored.select("digest", F.col("doc_id").alias("keep_id"), (F.col("load") == load).alias("is_new"), F.col("place").alias("keep_place"))
    decided = written(groups.select("digest", "group_size").join(known.hint("merge"), "digest"), "digest-decisions")
    total = rows.count()
    hot = F.broadcast(decided.where(F.col("group_size") > total * HOT_SHARE))
    rest = rows.join(hot.select("digest"), "digest", "left_anti")
    joined = rest.join(decided, "digest").unionByName(rows.join(hot, "digest"))
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("is_new") & (F.col("keep_place") == F.col("place"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
