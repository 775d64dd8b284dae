"""Typed fact rows and first-arrival deduplication.

Each kind is projected to its stored columns with the project's defaults
(``model`` 'unknown', cost floored at 0 and kept as ``decimal(18,6)``, ...).
Deduplication keeps the first arrival per ``event_id`` separately in each
fact table.  It is a grouped ``min`` over ``struct(arrival key, payload)``,
so it is partially aggregated before the shuffle: a hot id (such as the
empty id shared by all events without one) collapses map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions.coercion import lenient_double, lenient_long
from usagelens.operators.validate import attr, valid_events

ARRIVAL = ("arrived_at", "line_id", "position")
_EVENT = ("line_id", "position", "arrived_at", "event_id")


def _event_columns() -> list[Column]:
    return [
        F.col("event_id"),
        attr("session.id").alias("session_id"),
        F.col("timestamp"),
        F.col("date"),
        F.col("hour"),
    ]


def _of_kind(validated: DataFrame, kind: str) -> DataFrame:
    return valid_events(validated).where(F.col("event_kind") == kind)


def _long_or(name: str, default):
    value = lenient_long(attr(name))
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def api_request_rows(validated: DataFrame) -> DataFrame:
    """Every valid api_request event, typed, repeats included.

    A cost is 0 if it is negative, unreadable, or too large to store (1e12 or more).
    """
    cost = F.greatest(lenient_double(attr("cost_usd")), F.lit(0.0)).try_cast("decimal(18,6)")
    return _of_kind(validated, "api_request").select(
        "line_id",
        "position",
        "arrived_at",
        *_event_columns(),
        F.coalesce(attr("model"), F.lit("unknown")).alias("model"),
        F.coalesce(cost, F.lit(0).cast("decimal(18,6)")).alias("cost_usd"),
        _long_or("duration_ms", 0).alias("duration_ms"),
        _long_or("input_tokens", 0).alias("input_tokens"),
        _long_or("output_tokens", 0).alias("output_tokens"),
        _long_or("cache_read_tokens", 0).alias("cache_read_tokens"),
        _long_or("cache_creation_tokens", 0).alias("cache_creation_tokens"),
    )


def tool_decision_rows(validated: DataFrame) -> DataFrame:
    """Every valid tool_decision event, typed; decision source comes from ``source``."""
    return _of_kind(validated, "tool_decision").select(
        "line_id",
        "position",
        "arrived_at",
        *_event_columns(),
        F.coalesce(attr("tool_name"), F.lit("unknown")).alias("tool_name"),
        attr("decision").alias("decision"),
        attr("source").alias("decision_source"),
        F.lit(None).cast("int").alias("success"),
        F.lit(None).cast("bigint").alias("duration_ms"),
        F.lit(None).cast("bigint").alias("result_size_bytes"),
    )


def tool_result_rows(validated: DataFrame) -> DataFrame:
    """Every valid tool_result event, typed; ``success`` is 1 only for exactly 'true'."""
    success = attr("success")
    return _of_kind(validated, "tool_result").select(
        "line_id",
        "position",
        "arrived_at",
        *_event_columns(),
        F.coalesce(attr("tool_name"), F.lit("unknown")).alias("tool_name"),
        attr("decision_type").alias("decision"),
        attr("decision_source").alias("decision_source"),
        F.when(success.isNull(), F.lit(None).cast("int"))
        .when(success == "true", F.lit(1))
        .otherwise(F.lit(0))
        .alias("success"),
        _long_or("duration_ms", None).alias("duration_ms"),
        _long_or("tool_result_size_bytes", None).alias("result_size_bytes"),
    )


def tool_event_rows(validated: DataFrame) -> DataFrame:
    """Decisions and results in one id space, told apart by ``event_type``."""
    decisions = tool_decision_rows(validated).withColumn("event_type", F.lit("tool_decision"))
    results = tool_result_rows(validated).withColumn("event_type", F.lit("tool_result"))
    return decisions.unionByName(results)


def user_prompt_rows(validated: DataFrame) -> DataFrame:
    """Every valid user_prompt event with its length only; the prompt text is never kept."""
    return _of_kind(validated, "user_prompt").select(
        "line_id",
        "position",
        "arrived_at",
        *_event_columns(),
        _long_or("prompt_length", 0).alias("prompt_length"),
    )


def api_error_rows(validated: DataFrame) -> DataFrame:
    """Every valid api_error event, typed; the message comes from ``error`` and is kept whole."""
    return _of_kind(validated, "api_error").select(
        "line_id",
        "position",
        "arrived_at",
        *_event_columns(),
        F.coalesce(attr("model"), F.lit("unknown")).alias("model"),
        F.coalesce(attr("error"), F.lit("unknown error")).alias("error_message"),
        attr("status_code").alias("status_code"),
        _long_or("duration_ms", 0).alias("duration_ms"),
        _long_or("attempt", 1).alias("attempt"),
    )


def first_arrival(rows: DataFrame, key: str = "event_id", keep_arrival: bool = False) -> DataFrame:
    """Keep the first row per ``key`` in arrival order ``(arrived_at, line_id, position)``.

    A later copy is dropped even when its content differs.
    """
    payload = [c for c in rows.columns if c != key and c not in ARRIVAL]
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL], *[F.col(c) for c in payload]))
    kept = rows.groupBy(key).agg(first.alias("_first"))
    arrival = [F.col(f"_first.{c}").alias(c) for c in ARRIVAL] if keep_arrival else []
    return kept.select(F.col(key), *arrival, *[F.col(f"_first.{c}").alias(c) for c in payload])


def _stored(rows: DataFrame, schema) -> DataFrame:
    return first_arrival(rows).select(*schema.fieldNames())


def api_requests(validated: DataFrame) -> DataFrame:
    return _stored(api_request_rows(validated), schemas.API_REQUESTS)


def tool_events(validated: DataFrame) -> DataFrame:
    return _stored(tool_event_rows(validated), schemas.TOOL_EVENTS)


def user_prompts(validated: DataFrame) -> DataFrame:
    return _stored(user_prompt_rows(validated), schemas.USER_PROMPTS)


def api_errors(validated: DataFrame) -> DataFrame:
    return _stored(api_error_rows(validated), schemas.API_ERRORS)


FACT_ROW_BUILDERS = {
    "api_requests": api_request_rows,
    "tool_events": tool_event_rows,
    "user_prompts": user_prompt_rows,
    "api_errors": api_error_rows,
}


def dedup_events(routed: DataFrame) -> DataFrame:
    """Which copy of each repeated id is stored: ``target_table, event_id, line_id, position``."""
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL]))
    kept = routed.groupBy("target_table", "event_id").agg(first.alias("_first"))
    return kept.select("target_table", "event_id", "_first.line_id", "_first.position")
