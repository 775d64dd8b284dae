"""Schemas of the raw inputs and of the stored star-schema tables.

Inputs are always read with these explicit schemas (never inferred), and
stored tables are read back with them, so an empty table still has its
columns and types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs -----------------------------------------------------------------

LOG_LINES = _schema(
    ("line_id", LongType()),
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("stream", StringType()),
    ("arrived_at", TimestampType()),
    ("text", StringType()),
)

DIRECTORY_ROWS = _schema(
    ("row_id", LongType()),
    ("source_file", StringType()),
    ("row_no", LongType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("practice", StringType()),
    ("level", StringType()),
    ("location", StringType()),
)

REPORT_FILTERS = _schema(
    ("filter_id", LongType()),
    ("label", StringType()),
    ("date_from", DateType()),
    ("date_to", DateType()),
    ("practices", ArrayType(StringType())),
    ("levels", ArrayType(StringType())),
    ("models", ArrayType(StringType())),
)

# Stored tables --------------------------------------------------------------

_EVENT_COLUMNS = (
    ("event_id", StringType()),
    ("session_id", StringType()),
    ("timestamp", TimestampType()),
    ("date", DateType()),
    ("hour", IntegerType()),
)

API_REQUESTS = _schema(
    *_EVENT_COLUMNS,
    ("model", StringType()),
    ("cost_usd", DecimalType(18, 6)),
    ("duration_ms", LongType()),
    ("input_tokens", LongType()),
    ("output_tokens", LongType()),
    ("cache_read_tokens", LongType()),
    ("cache_creation_tokens", LongType()),
)

TOOL_EVENTS = _schema(
    *_EVENT_COLUMNS,
    ("event_type", StringType()),
    ("tool_name", StringType()),
    ("decision", StringType()),
    ("decision_source", StringType()),
    ("success", IntegerType()),
    ("duration_ms", LongType()),
    ("result_size_bytes", LongType()),
)

USER_PROMPTS = _schema(*_EVENT_COLUMNS, ("prompt_length", LongType()))

API_ERRORS = _schema(
    *_EVENT_COLUMNS,
    ("model", StringType()),
    ("error_message", StringType()),
    ("status_code", StringType()),
    ("duration_ms", LongType()),
    ("attempt", LongType()),
)

EMPLOYEES = _schema(
    ("email", StringType()),
    ("full_name", StringType()),
    ("practice", StringType()),
    ("level", StringType()),
    ("location", StringType()),
    ("level_numeric", IntegerType()),
)

SESSIONS = _schema(
    ("session_id", StringType()),
    ("user_email", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("duration_seconds", DoubleType()),
    ("num_turns", LongType()),
    ("terminal_type", StringType()),
    ("os_type", StringType()),
    ("host_arch", StringType()),
    ("os_version", StringType()),
    ("service_version", StringType()),
    ("organization_id", StringType()),
)

DAILY_COST_SUMMARY = _schema(
    ("date", DateType()),
    ("model", StringType()),
    ("practice", StringType()),
    ("total_cost", DecimalType(28, 6)),
    ("total_requests", LongType()),
    ("total_input_tokens", LongType()),
    ("total_output_tokens", LongType()),
    ("total_cache_read", LongType()),
    ("total_cache_create", LongType()),
    ("avg_duration_ms", DoubleType()),
)

# Staging rows of every valid event, kept so that incremental loads can
# rebuild the sessions they touch (facts do not store the user).
SESSION_META = _schema(
    ("line_id", LongType()),
    ("position", IntegerType()),
    ("arrived_at", TimestampType()),
    ("session_id", StringType()),
    ("user_email", StringType()),
    ("timestamp", TimestampType()),
    ("date", DateType()),
    ("terminal_type", StringType()),
    ("organization_id", StringType()),
    ("os_type", StringType()),
    ("host_arch", StringType()),
    ("os_version", StringType()),
    ("service_version", StringType()),
)

# The ids of all stored facts, so that a load finds those it already has.
EVENT_IDS = _schema(("fact_table", StringType()), ("event_id", StringType()))

# Rejected events with the reason of their first failed check.
REJECTED_EVENTS = _schema(
    ("line_id", LongType()),
    ("position", IntegerType()),
    ("arrived_at", TimestampType()),
    ("event_id", StringType()),
    ("body", StringType()),
    ("rejection_reason", StringType()),
)

INGESTION_REPORT = _schema(
    ("total_events_parsed", LongType()),
    ("events_loaded", LongType()),
    ("events_rejected", LongType()),
    ("employees_loaded", LongType()),
    ("sessions_created", LongType()),
    ("daily_summary_rows", LongType()),
)

STORED = {
    "api_requests": API_REQUESTS,
    "tool_events": TOOL_EVENTS,
    "user_prompts": USER_PROMPTS,
    "api_errors": API_ERRORS,
    "employees": EMPLOYEES,
    "sessions": SESSIONS,
    "daily_cost_summary": DAILY_COST_SUMMARY,
    "session_meta": SESSION_META,
    "event_ids": EVENT_IDS,
    "rejected_events": REJECTED_EVENTS,
    "ingestion_report": INGESTION_REPORT,
}
