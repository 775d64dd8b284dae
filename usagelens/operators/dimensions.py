"""Employee and session dimensions.

Facts do not store the user: every event is attributed to the owner of its
session, and the owner's directory row gives practice, level and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.jsontext import strip_ws
from usagelens.operators.validate import attr, res, valid_events
from usagelens.sources.directory import EMPLOYEE_FIELDS

_LEVEL_INTEGER = r"^\s*[+-]?[0-9]+(?:_[0-9]+)*\s*$"

SESSION_ATTRIBUTES = (
    "terminal_type",
    "os_type",
    "host_arch",
    "os_version",
    "service_version",
    "organization_id",
)


def level_numeric(level):
    """The level without its leading capital L's, read as an integer, else 0.

    ``LL7`` gives 7, ``L05`` 5, ``L 4`` 4, ``7`` 7; ``l5``, ``Level3`` and
    ``""`` give 0.
    """
    rest = F.regexp_replace(level, "^L+", "")
    number = F.when(rest.rlike(_LEVEL_INTEGER), F.regexp_replace(strip_ws(rest), "_", "").try_cast("int"))
    return F.coalesce(number, F.lit(0))


def stripped_employees(employee_rows: DataFrame) -> DataFrame:
    """Directory rows with every field stripped (missing cells as ``""``) and blank emails
    dropped; repeated rows are kept."""
    stripped = employee_rows.select(
        "row_id", "source_file", *[strip_ws(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in EMPLOYEE_FIELDS]
    )
    return stripped.where(F.col("email") != "")


def clean_employees(employee_rows: DataFrame) -> DataFrame:
    """The employee dimension: stripped rows, the last row per email by ``row_id``.

    Emails are compared exactly, so a different case is a different employee.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in EMPLOYEE_FIELDS[1:]]), F.col("row_id"))
    kept = stripped_employees(employee_rows).groupBy("email").agg(latest.alias("_row"))
    return kept.select(
        "email",
        *[F.col(f"_row.{c}").alias(c) for c in EMPLOYEE_FIELDS[1:]],
        level_numeric(F.col("_row.level")).cast("int").alias("level_numeric"),
    )


def upsert_employees(stored: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Upsert cleaned incoming rows into stored employees by email; incoming rows win."""
    incoming = clean_employees(incoming_rows)
    kept = stored.join(incoming.select("email"), "email", "left_anti")
    return kept.unionByName(incoming)


def session_meta(validated: DataFrame) -> DataFrame:
    """Owner, time and client attributes of every valid event, before deduplication."""
    return valid_events(validated).select(
        "line_id",
        "position",
        "arrived_at",
        attr("session.id").alias("session_id"),
        attr("user.email").alias("user_email"),
        "timestamp",
        "date",
        attr("terminal.type").alias("terminal_type"),
        attr("organization.id").alias("organization_id"),
        res("os.type").alias("os_type"),
        res("host.arch").alias("host_arch"),
        res("os.version").alias("os_version"),
        res("service.version").alias("service_version"),
    )


def sessions(meta: DataFrame, prompts: DataFrame) -> DataFrame:
    """One row per session: bounds, exact duration, turns, owner and client attributes.

    Bounds include repeated events; ``num_turns`` counts stored (deduplicated)
    prompts.  The owner and attributes come from the earliest event by time,
    ties broken by arrival.  Both aggregations combine map-side, so a very
    busy session does not end up whole in one task.
    """
    earliest = F.min(
        F.struct(
            "timestamp", "arrived_at", "line_id", "position", "user_email", *SESSION_ATTRIBUTES
        )
    )
    bounds = meta.groupBy("session_id").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        earliest.alias("_first"),
    )
    turns = prompts.groupBy("session_id").agg(F.count(F.lit(1)).alias("num_turns"))
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return bounds.join(turns, "session_id", "left").select(
        "session_id",
        F.col("_first.user_email").alias("user_email"),
        "start_time",
        "end_time",
        duration.cast("double").alias("duration_seconds"),
        F.coalesce(F.col("num_turns"), F.lit(0)).cast("bigint").alias("num_turns"),
        *[F.col(f"_first.{c}").alias(c) for c in SESSION_ATTRIBUTES],
    )


def session_owners(sessions_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Sessions whose owner is an employee, with the owner's directory details."""
    emp = employees.withColumnRenamed("email", "user_email")
    return sessions_df.join(emp, "user_email", "inner").select(
        "session_id",
        "user_email",
        "full_name",
        "practice",
        "level",
        "level_numeric",
        "location",
        "start_time",
        "duration_seconds",
        "num_turns",
    )


def orphan_sessions(sessions_df: DataFrame, employees: DataFrame, facts: list[DataFrame]) -> DataFrame:
    """Sessions whose owner is not exactly an employee email, with their stored fact rows.

    They stay in ``sessions`` but are left out of every attributed report.
    """
    orphans = sessions_df.join(
        employees.select(F.col("email").alias("user_email")), "user_email", "left_anti"
    )
    fact_ids = None
    for f in facts:
        part = f.select("session_id")
        fact_ids = part if fact_ids is None else fact_ids.unionByName(part)
    counts = fact_ids.groupBy("session_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return orphans.join(counts, "session_id", "left").select(
        "session_id",
        "user_email",
        "start_time",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
