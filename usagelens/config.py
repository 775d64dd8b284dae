"""Defaults shared by the jobs.

The values that must agree with the telemetry producer and with the
dashboard's documented behaviour are kept together here.
"""

# Prefix of every event body the assistant emits; the kind follows it.
BODY_PREFIX = "devassist."

# The five event kinds and the fact table each one is stored in.
EVENT_KIND_TABLES = {
    "api_request": "api_requests",
    "tool_decision": "tool_events",
    "tool_result": "tool_events",
    "user_prompt": "user_prompts",
    "api_error": "api_errors",
}

FACT_TABLES = ("api_requests", "tool_events", "user_prompts", "api_errors")
STAR_TABLES = FACT_TABLES + ("employees", "sessions", "daily_cost_summary")

# Wire attributes that carry numbers (all sent as strings).
NUMERIC_ATTRIBUTES = (
    "duration_ms",
    "input_tokens",
    "output_tokens",
    "cache_read_tokens",
    "cache_creation_tokens",
    "tool_result_size_bytes",
    "prompt_length",
    "attempt",
    "cost_usd",
)

# Attribute and resource keys the stored tables are built from.  Validated
# events keep only these, so free text such as the prompt is dropped before
# anything is persisted.
USED_ATTRIBUTES = (
    "user.email",
    "session.id",
    "event.timestamp",
    "terminal.type",
    "organization.id",
    "model",
    "cost_usd",
    "duration_ms",
    "input_tokens",
    "output_tokens",
    "cache_read_tokens",
    "cache_creation_tokens",
    "tool_name",
    "decision",
    "source",
    "success",
    "tool_result_size_bytes",
    "decision_type",
    "decision_source",
    "prompt_length",
    "error",
    "status_code",
    "attempt",
)
USED_RESOURCE = ("os.type", "host.arch", "os.version", "service.version")

# Anomaly detection: modified z-score cut-off, the 0.6745 consistency
# constant of the modified z-score, and the IQR fence multiplier.
ZSCORE_THRESHOLD = 3.5
ZSCORE_CONSTANT = 0.6745
IQR_MULTIPLIER = 1.5

# Trend and forecast: moving-average width in rows, forecast horizon in days,
# band width in residual standard deviations, minimum series length.
MOVING_AVERAGE_ROWS = 7
FORECAST_DAYS = 7
FORECAST_BAND_SIGMAS = 1.96
FORECAST_MIN_ROWS = 8

# Dashboard day names, index 0 is Sunday.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
