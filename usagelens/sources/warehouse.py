"""Parquet storage of the star schema, in versions that readers see whole.

Layout under a root directory (on shared storage)::

    <root>/<refresh>/<table>/load=<version>/date=YYYY-MM-DD/...   facts and the daily rollup
    <root>/<refresh>/<table>/load=<version>/bucket=N/...          sessions, their staging rows, event ids
    <root>/<refresh>/<table>/load=<version>/...                   employees, rejected events, the run's report
    <root>/_versions/version=<version>/...                        what the version consists of; written last

A refresh writes every table anew.  An increment adds its rows to the facts, the
staging rows and the event ids, and writes the session buckets and whole tables
that it changes in folders of its own.  Either becomes visible with one small
file, the version's manifest, so readers never see new facts beside an old
rollup.  What an interrupted load left is in no manifest and isn't read.
Earlier versions stay readable.  One writer at a time is assumed.

Every table is read back with its explicit schema, so an empty table keeps its
columns.  Old files are left for the owner of the storage to remove.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from usagelens import schemas
from usagelens.config import FACT_TABLES
from usagelens.operators.star import Star
from usagelens.session import storage_root

DATE_PARTITIONED = FACT_TABLES + ("daily_cost_summary",)
#: Tables stored in hash buckets, with the column that is hashed.
BUCKETED = {"sessions": "session_id", "session_meta": "session_id", "event_ids": "event_id"}
#: Tables that increments only add rows to.
APPENDED = FACT_TABLES + ("session_meta", "event_ids")
#: Least number of buckets, and the events in each from which on there are more.
LEAST_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000
#: The partition column that names the load which wrote a row.
LOAD = StructField("load", StringType(), True)


def hash_bucket(col: str, buckets: int) -> Column:
    """Stable hash bucket of an id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _stamp() -> str:
    """A name that sorts by time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/usagelens/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Snapshot:
    """What a version consists of (its manifest)."""

    version: str
    refresh: str
    session_buckets: int
    id_buckets: int
    #: The loads whose rows count in the appended tables.
    loads: tuple[str, ...]
    #: The load that last wrote each table that is replaced whole.
    whole: dict[str, str]
    #: The load that last wrote each session bucket, where that isn't the refresh.
    moved: dict[int, str]

    def buckets(self, table: str) -> int:
        return self.id_buckets if table == "event_ids" else self.session_buckets

    def only_own(self) -> Snapshot:
        """With only the rows that this version itself adds to the appended tables."""
        return replace(self, loads=(self.version,))

    def replacing(self, table: str) -> Snapshot:
        """With this version's own copy of a whole table."""
        return replace(self, whole={**self.whole, table: self.version})

    def moving(self, buckets: list[int]) -> Snapshot:
        """With this version's own copy of some session buckets."""
        return replace(self, moved={**self.moved, **dict.fromkeys(buckets, self.version)})


MANIFEST = (
    "refresh string, session_buckets int, id_buckets int, loads array<string>, whole map<string, string>, moved map<int, string>"
)


class Warehouse:
    """The stored star schema under ``root``.

    A full refresh chooses the number of buckets by the number of events, unless
    ``session_buckets`` names that of the sessions; increments keep them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        session_buckets: int | None = None,
        parallel_writes: int = 4,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.session_buckets = session_buckets
        self.parallel_writes = parallel_writes

    # Versions ----------------------------------------------------------------

    def published_version(self) -> str | None:
        """The latest published version, or None before the first refresh.  Only lists the manifests."""
        try:
            files = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/_versions").inputFiles()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return max((f.rsplit("/version=", 1)[1].split("/")[0] for f in files), default=None)

    def require_version(self) -> str:
        v = self.published_version()
        if v is None:
            raise RuntimeError(f"no published warehouse version under {self.root}")
        return v

    def snapshot(self, version: str | Snapshot | None = None) -> Snapshot:
        """The manifest of a version, by default of the latest."""
        if isinstance(version, Snapshot):
            return version
        version = version or self.require_version()
        m = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/_versions/version={version}").first()
        return Snapshot(version, m.refresh, m.session_buckets, m.id_buckets, tuple(m.loads), m.whole, m.moved)

    def next_snapshot(self, base: Snapshot) -> Snapshot:
        """A version that will add to ``base``; readers see it after :meth:`commit`."""
        version = "v" + _stamp()
        return replace(base, version=version, loads=(*base.loads, version))

    def commit(self, done: Snapshot) -> str:
        """Make a version visible, all its tables at once."""
        row = (done.refresh, done.session_buckets, done.id_buckets, list(done.loads), done.whole, done.moved)
        self.spark.createDataFrame([row], MANIFEST).coalesce(1).write.parquet(f"{self.root}/_versions/version={done.version}")
        return done.version

    # Reading -----------------------------------------------------------------

    def read(self, table: str, version: str | Snapshot | None = None) -> DataFrame:
        """A stored table with its explicit schema (partition columns restored in place)."""
        at = self.snapshot(version)
        if table in BUCKETED:
            return self.read_buckets(table, at)
        schema, path = schemas.STORED[table], f"{self.root}/{at.refresh}/{table}"
        if table in APPENDED:
            stored = self.spark.read.schema(StructType(schema.fields + [LOAD])).parquet(path)
            return stored.where(F.col("load").isin(*at.loads)).select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(f"{path}/load={at.whole[table]}").select(*schema.fieldNames())

    def read_buckets(self, table: str, version: str | Snapshot | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the given hash buckets (the others aren't read), or of all."""
        at = self.snapshot(version)
        schema = schemas.STORED[table]
        with_parts = StructType(schema.fields + [LOAD, StructField("bucket", IntegerType(), True)])
        df = self.spark.read.schema(with_parts).parquet(f"{self.root}/{at.refresh}/{table}")
        if table in APPENDED:
            df = df.where(F.col("load").isin(*at.loads))
        elif at.moved:
            place = F.concat_ws("/", "load", F.col("bucket").cast("string"))
            unmoved = (F.col("load") == at.refresh) & ~F.col("bucket").isin(*at.moved)
            df = df.where(unmoved | place.isin(*(f"{load}/{bucket}" for bucket, load in at.moved.items())))
        else:
            df = df.where(F.col("load") == at.refresh)
        if buckets is not None:
            df = df.where(F.col("bucket").isin(*buckets))
        return df.select(*schema.fieldNames())

    def star(self, version: str | Snapshot | None = None) -> Star:
        at = self.snapshot(version)
        return Star(**{n: self.read(n, at) for n in Star.__dataclass_fields__})

    # Writing -----------------------------------------------------------------

    def write(self, tables: dict[str, DataFrame], into: Snapshot) -> None:
        """Write tables, or what a load adds to them, as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=self.parallel_writes) as pool:
            futures = [pool.submit(self._write, df, name, into) for name, df in tables.items()]
            for f in futures:
                f.result()

    def _write(self, df: DataFrame, table: str, into: Snapshot) -> None:
        out = df.select(*schemas.STORED[table].fieldNames())
        # ``rebalance`` groups rows of a partition value into few files while
        # adaptive execution splits a very large date (or bucket) over several
        # writer tasks, so one busy day does not end up in a single task.
        if table in DATE_PARTITIONED:
            writer = out.hint("rebalance", "date").write.partitionBy("date")
        elif table in BUCKETED:
            out = out.withColumn("bucket", hash_bucket(BUCKETED[table], into.buckets(table)))
            writer = out.hint("rebalance", "bucket").write.partitionBy("bucket")
        else:
            writer = out.hint("rebalance").write
        writer.parquet(f"{self.root}/{into.refresh}/{table}/load={into.version}")

    def write_event_ids(self, into: Snapshot) -> None:
        """Index the ids of the facts that this version has written."""
        ids = [self.read(t, into.only_own()).select(F.lit(t).alias("fact_table"), "event_id") for t in FACT_TABLES]
        self._write(reduce(DataFrame.unionByName, ids), "event_ids", into)

    def publish(self, star: Star, session_meta: DataFrame, extra: dict[str, DataFrame] | None = None) -> str:
        """Write every table anew, then publish them as one version.

        ``extra`` adds run outputs stored beside the tables (rejected events,
        the run report).
        """
        version = "v" + _stamp()
        buckets = max(LEAST_BUCKETS, math.ceil(session_meta.count() / ROWS_PER_BUCKET))
        tables = {n: star.table(n) for n in star.names()} | {"session_meta": session_meta} | (extra or {})
        whole = {n: version for n in tables if n not in APPENDED and n not in BUCKETED}
        new = Snapshot(version, version, self.session_buckets or buckets, buckets, (version,), whole, {})
        self.write(tables, new)
        self.write_event_ids(new)
        return self.commit(new)

    def overwrite(self, table: str, rows: DataFrame) -> str:
        """Publish a version with a whole table replaced; ``rows`` may be derived from the table itself."""
        new = self.next_snapshot(self.snapshot()).replacing(table)
        self._write(rows, table, new)
        return self.commit(new)
