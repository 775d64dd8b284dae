"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each ``.sql`` file sits beside the code of the query it checks and reads the
input tables as views named ``log_lines``, ``directory_rows`` and
``report_filters`` (the blocklist report: ``pages`` and ``url_blocklist``).  A file may refer to another query as ``{name}``;
:func:`reference_sql` fills it in.  ``validated_events`` is the shared
building block: the two JSON levels decoded with DuckDB's JSON functions and
every event validated, independently of the Spark code.  The tests compare
each Spark job with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_OPERATORS = (
    "clean_employees",
    "distinct_practices",
    "distinct_levels",
    "validated_events",
    "validate_events",
    "api_requests",
    "api_errors",
    "user_prompts",
    "tool_events",
    "sessions",
    "enrich_facts",
    "model_breakdown",
    "daily_metrics",
    "error_rate_over_time",
    "hourly_activity",
    "error_breakdown",
    "geo_distribution",
    "retry_distribution",
    "active_dates",
    "date_range",
    "distinct_models",
    "token_efficiency",
    "daily_cache_rate",
    "practice_comparison",
    "level_analysis",
    "user_leaderboard",
    "session_cost_stats",
    "tool_usage",
    "tool_mix_by_practice",
    "errors_by_type",
    "errors_by_status",
    "error_rate_by_model",
    "daily_cost_summary",
    "daily_cost_by_model",
    "orphan_sessions",
    "session_meta",
    "route_events",
    "dedup_events",
    "apply_filters",
    "events_per_type",
    "white_space",
    "tool_decisions",
    "tool_results",
    "top_users_by_cost",
    "leaderboard_table",
    "top_tools",
    "tools_by_accept_rate",
    "tools_by_success_rate",
    "tools_by_duration",
    "practice_details",
    "tool_details",
    "team_kpis",
    "model_kpis",
    "tool_kpis",
    "rejection_sample",
    "ingestion_report",
    "filtered_daily_metrics",
    "kpi_summary",
    "derive_event_time",
    "coerce_attributes",
    "activity_matrix",
    "share_of_total",
    "tool_mix_top_tools",
    "tool_mix_matrix",
    "url_blocklist_report",
)
_SOURCES = ("read_employees", "read_log_batches")
_PLANS = ("run_ingestion", "write_warehouse", "stored_facts")
FILES = {name: _HERE / "sources" / f"{name}.sql" for name in _SOURCES}
FILES.update({name: _HERE / "operators" / f"{name}.sql" for name in _OPERATORS})
FILES.update({name: _HERE / "plans" / f"{name}.sql" for name in _PLANS})
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{other}`` placeholder replaced by that query."""
    text = FILES[name].read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines)
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), body)


def all_reference_sql() -> dict[str, str]:
    """Every query's reference SQL except the shared building block of validated events."""
    return {name: reference_sql(name) for name in FILES if name not in ("validated_events", "white_space")}
