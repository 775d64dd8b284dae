"""Batch ingestion: raw log lines and directory exports to the star schema.

Scan, decode, explode and validate form one narrow stage whose result is
persisted, because every fact table, the session staging rows and the run
report fan out from it.  Shuffles happen only at deduplication, sessions,
the attribution joins and the rollup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import BODY_PREFIX, USED_ATTRIBUTES, USED_RESOURCE
from usagelens.operators import dimensions, facts
from usagelens.operators.reports import request_partials
from usagelens.operators.star import Star, attributed, daily_cost_summary
from usagelens.operators.validate import rejected_events, valid_events, validate_events
from usagelens.session import configured
from usagelens.sources.directory import read_employees
from usagelens.sources.logs import decode_event_messages, explode_log_events, parse_log_batches
from usagelens.sources.raw_files import read_directory_csv, read_jsonl_logs


@dataclass(frozen=True)
class Ingestion:
    """Everything one batch ingestion derives from its inputs (all lazy DataFrames)."""

    validated: DataFrame
    session_meta: DataFrame
    employee_rows: DataFrame
    star: Star

    @property
    def valid(self) -> DataFrame:
        return valid_events(self.validated)

    @property
    def rejected(self) -> DataFrame:
        return rejected_events(self.validated)


def spread(lines: DataFrame) -> DataFrame:
    """Deal the lines over tasks by their number before decoding.

    Decoding is CPU-bound, and the parts in which files are read are no measure
    of it: a large Parquet file may hold all its lines in one row group, which
    one task reads.  Only the compressed text of the lines is shuffled.
    """
    return lines if lines.isStreaming else lines.repartition("line_id")


def validate_lines(lines: DataFrame, prefix: str = BODY_PREFIX) -> DataFrame:
    """Decode and validate every event of the given log lines (one narrow stage).

    ``attributes`` and ``resource`` hold only the keys the stored tables are
    built from, so prompt text and other free text never reach storage.
    """
    events = explode_log_events(parse_log_batches(spread(lines)))
    return validate_events(decode_event_messages(events, USED_ATTRIBUTES, USED_RESOURCE), prefix).drop("scope_version")


def build_star(validated: DataFrame, meta: DataFrame, employees: DataFrame) -> Star:
    """Fact tables, dimensions and rollup from validated events and cleaned employees."""
    prompts = facts.user_prompts(validated)
    sessions = dimensions.sessions(meta, prompts)
    partial = Star(
        api_requests=facts.api_requests(validated),
        tool_events=facts.tool_events(validated),
        user_prompts=prompts,
        api_errors=facts.api_errors(validated),
        employees=employees,
        sessions=sessions,
        daily_cost_summary=None,  # filled below, it needs the other tables
    )
    rollup = daily_cost_summary(attributed(request_partials(partial.api_requests), partial))
    return Star(**{**{n: partial.table(n) for n in partial.names()}, "daily_cost_summary": rollup})


def ingest(
    lines: DataFrame,
    directory_rows: DataFrame,
    prefix: str = BODY_PREFIX,
    persist: bool = True,
) -> Ingestion:
    """The whole batch derivation, with the fan-out points persisted.

    Persisting keeps lineage, so a lost executor only recomputes its
    partitions; nothing goes through the driver.
    """
    validated = validate_lines(lines, prefix)
    if persist:
        validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    employee_rows = read_employees(directory_rows)
    employees = dimensions.clean_employees(employee_rows)
    meta = dimensions.session_meta(validated)
    star = build_star(validated, meta, employees)
    if persist:
        star = star.persist()
    return Ingestion(validated=validated, session_meta=meta, employee_rows=employee_rows, star=star)


def ingestion_report(ingestion: Ingestion) -> DataFrame:
    """One row: events parsed, loaded (valid, before deduplication) and rejected,
    employees loaded, sessions and rollup rows created.  Wall time is not included."""
    events = ingestion.validated.agg(
        F.count(F.lit(1)).alias("total_events_parsed"),
        F.count_if(F.col("rejection_reason").isNull()).alias("events_loaded"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("events_rejected"),
    )
    employees = dimensions.stripped_employees(ingestion.employee_rows).agg(
        F.count(F.lit(1)).alias("employees_loaded")
    )
    sessions = ingestion.star.sessions.agg(F.count(F.lit(1)).alias("sessions_created"))
    rollup = ingestion.star.daily_cost_summary.agg(F.count(F.lit(1)).alias("daily_summary_rows"))
    # Four one-row global aggregates side by side (each is exactly one row).
    return (
        events.crossJoin(employees)
        .crossJoin(sessions)
        .crossJoin(rollup)
        .select(
            F.col("total_events_parsed").cast("bigint"),
            F.col("events_loaded").cast("bigint"),
            F.col("events_rejected").cast("bigint"),
            F.col("employees_loaded").cast("bigint"),
            F.col("sessions_created").cast("bigint"),
            F.col("daily_summary_rows").cast("bigint"),
        )
    )


def events_per_type(ingestion: Ingestion) -> DataFrame:
    """Valid events per ``body`` value, counted before deduplication."""
    return ingestion.valid.groupBy("body").agg(F.count(F.lit(1)).alias("event_count"))


def rejection_sample(ingestion: Ingestion, limit: int = 100) -> DataFrame:
    """The first ``limit`` rejection reasons in arrival order, numbered from 1.

    A top-k: each task keeps its own first ``limit`` rows before the merge.
    """
    first = ingestion.rejected.select("arrived_at", "line_id", "position", "rejection_reason").orderBy(
        "arrived_at", "line_id", "position"
    ).limit(limit)
    from pyspark.sql import Window

    # At most ``limit`` rows reach this window.
    seq = F.row_number().over(Window.orderBy("arrived_at", "line_id", "position"))
    return first.select(seq.cast("int").alias("seq"), "rejection_reason")


def run_outputs(ingestion: Ingestion) -> dict[str, DataFrame]:
    """Outputs stored beside the tables by a batch run: rejected events and the run report."""
    rejected = ingestion.rejected.select("line_id", "position", "arrived_at", "event_id", "body", "rejection_reason")
    return {"rejected_events": rejected, "ingestion_report": ingestion_report(ingestion)}


def run_batch(warehouse, lines: DataFrame, directory_rows: DataFrame, prefix: str = BODY_PREFIX) -> str:
    """The whole batch job: ingest, then publish a complete new warehouse version."""
    ing = ingest(lines, directory_rows, prefix)
    try:
        return warehouse.publish(ing.star, ing.session_meta, run_outputs(ing))
    finally:
        ing.star.unpersist()
        ing.validated.unpersist()


def load_raw_files(warehouse, log_folder: str, directory_folder: str, prefix: str = BODY_PREFIX) -> str:
    """:func:`run_batch` over a folder of JSONL log files and one of CSV directory exports."""
    spark = configured(warehouse.spark)
    return run_batch(warehouse, read_jsonl_logs(spark, log_folder), read_directory_csv(spark, directory_folder), prefix)
