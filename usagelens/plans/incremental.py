"""Incremental loads into a published warehouse.

An increment is a set of log lines that arrived after everything stored.
Loading it is idempotent: each fact table keeps the first arrival per id
within the increment and adds only ids it does not already store, so
replaying an increment (or a restarted micro-batch) adds nothing twice.
Late events are never dropped.

Stored event ids are kept in an index split by their hash; a load reads only
the parts that its own ids fall into.

Facts do not store the user, so the sessions that an increment adds events to are
rebuilt from their stored staging rows (``session_meta``).  These rows also
name the days on which the sessions have events.  Only those days of the
prompts and requests are read, and only their part of the daily rollup is
computed again, since a late event can change a session's owner.

All tables of an increment become visible at once.  An interrupted load leaves
the published version as it was and can be run again.  Sessions that have
staging rows but are missing are built too.  A replay finds nothing to add or
build, so it publishes no version.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import BODY_PREFIX
from usagelens.operators import dimensions, facts
from usagelens.operators.reports import request_partials
from usagelens.operators.star import Star, attributed, daily_cost_summary
from usagelens.plans.ingestion import validate_lines
from usagelens.sources.directory import read_employees
from usagelens.sources.warehouse import Snapshot, Warehouse, hash_bucket


def initialize(warehouse: Warehouse, directory_rows: DataFrame | None) -> str:
    """Publish an empty warehouse holding only the employee dimension (empty without rows)."""
    spark = warehouse.spark
    from usagelens import schemas

    def empty(name: str) -> DataFrame:
        return spark.createDataFrame([], schemas.STORED[name])

    if directory_rows is None:
        employees = empty("employees")
    else:
        employees = dimensions.clean_employees(read_employees(directory_rows))
    star = Star(
        api_requests=empty("api_requests"),
        tool_events=empty("tool_events"),
        user_prompts=empty("user_prompts"),
        api_errors=empty("api_errors"),
        employees=employees,
        sessions=empty("sessions"),
        daily_cost_summary=empty("daily_cost_summary"),
    )
    return warehouse.publish(star, empty("session_meta"))


def load_increment(warehouse: Warehouse, lines: DataFrame, prefix: str = BODY_PREFIX) -> None:
    """Add one increment of log lines to the published warehouse, as a new version (idempotent)."""
    base = warehouse.snapshot()
    validated = validate_lines(lines, prefix).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _load(warehouse, base, validated)
    finally:
        validated.unpersist()


def unseen(rows: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows whose key is not stored yet.

    The stored keys are first narrowed to those the increment has (a semi
    join whose small side, the increment's keys, can be broadcast, so the
    stored keys are scanned but not shuffled); the anti join then runs
    against that small set.
    """
    keys = list(key)
    increment_keys = rows.select(*keys).distinct()
    already = stored.select(*keys).join(increment_keys, keys, "left_semi")
    return rows.join(already, keys, "left_anti")


def _buckets(rows: DataFrame, column: str, buckets: int) -> list[int]:
    """The hash buckets that the rows fall into."""
    return sorted(r.bucket for r in rows.select(hash_bucket(column, buckets).alias("bucket")).distinct().collect())


def _load(warehouse: Warehouse, base: Snapshot, validated: DataFrame) -> None:
    validated.count()  # materialize once; the writes below read it concurrently
    meta = dimensions.session_meta(validated)
    buckets = _buckets(meta, "session_id", base.session_buckets)
    if not buckets:
        return
    new = warehouse.next_snapshot(base)

    # 1. Facts: first arrival within the increment, then only unseen ids.
    #    Staging rows of every valid event, keyed by (line_id, position).
    events = validated.where(F.col("rejection_reason").isNull())
    stored_ids = warehouse.read_buckets("event_ids", base, _buckets(events, "event_id", base.id_buckets))
    # Those of the increment, for all tables at once, so that its rows are only deduplicated once each.
    known = stored_ids.join(events.select("event_id").distinct(), "event_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    added = {
        table: facts.first_arrival(builder(validated)).join(known.where(F.col("fact_table") == table), "event_id", "left_anti")
        for table, builder in facts.FACT_ROW_BUILDERS.items()
    }
    added["session_meta"] = unseen(meta, warehouse.read_buckets("session_meta", base, buckets), ("line_id", "position"))
    try:
        warehouse.write(added, new)
    finally:
        known.unpersist()
    warehouse.write_event_ids(new)

    # Only sessions that have new events are touched; a replay has none.
    own = new.only_own()
    staged = warehouse.read_buckets("session_meta", new, buckets).select("session_id").distinct()
    missing = staged.join(warehouse.read_buckets("sessions", base, buckets), "session_id", "left_anti")
    touched = reduce(DataFrame.union, (warehouse.read(table, own).select("session_id") for table in added), missing)
    touched = touched.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not touched.isEmpty():
            _rebuild(warehouse, base, new, touched)
    finally:
        touched.unpersist()


def _rebuild(warehouse: Warehouse, base: Snapshot, new: Snapshot, touched: DataFrame) -> None:
    """Build the touched sessions and their days of the rollup again, then publish ``new``."""
    # 2. The touched sessions; the others of their buckets stay as they are.
    buckets = _buckets(touched, "session_id", base.session_buckets)
    staged = warehouse.read_buckets("session_meta", new, buckets)
    stored = warehouse.read_buckets("sessions", base, buckets)
    staged = staged.join(touched, "session_id", "left_semi")
    dates = sorted(r.date for r in staged.select("date").distinct().collect())
    on_dates = F.col("date").isin(dates)
    prompts = warehouse.read("user_prompts", new).where(on_dates).join(touched, "session_id", "left_semi")
    others = stored.join(touched, "session_id", "left_anti")
    warehouse.write({"sessions": others.unionByName(dimensions.sessions(staged, prompts))}, new)
    new = new.moving(buckets)

    # 3. The rollup of those days. A day may have no attributed request left, so
    #    its old rows must go too. The rollup has a row per day, model and
    #    practice: small enough to be written anew.
    star = warehouse.star(new)
    rollup = daily_cost_summary(attributed(request_partials(star.api_requests.where(on_dates)), star))
    warehouse.write({"daily_cost_summary": star.daily_cost_summary.where(~on_dates).unionByName(rollup)}, new)
    warehouse.commit(new.replacing("daily_cost_summary"))


def upsert_employee_exports(warehouse: Warehouse, directory_rows: DataFrame) -> DataFrame:
    """Load directory exports one file at a time in file-name order, upserting by email.

    Each export's cleaned rows replace stored rows with the same email.
    """
    rows = read_employees(directory_rows)
    files = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    for name in files:
        merged = dimensions.upsert_employees(warehouse.read("employees"), rows.where(F.col("source_file") == name))
        warehouse.overwrite("employees", merged)
    return warehouse.read("employees")
