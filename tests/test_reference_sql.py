"""The Spark jobs against their reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from test_reports_vs_brute_force import assert_same
from usagelens.plans import catalog
from usagelens.sql import all_reference_sql

KEYS = {
    "read_employees": ["row_id"],
    "clean_employees": ["email"],
    "distinct_practices": ["practice"],
    "distinct_levels": ["level"],
    "validate_events": ["line_id", "position"],
    "api_requests": ["event_id"],
    "api_errors": ["event_id"],
    "user_prompts": ["event_id"],
    "tool_events": ["event_id"],
    "sessions": ["session_id"],
    "enrich_facts": ["event_id"],
    "model_breakdown": ["model"],
    "daily_metrics": ["date"],
    "error_rate_over_time": ["date"],
    "hourly_activity": ["day_of_week", "hour"],
    "error_breakdown": ["error_message", "status_code", "model"],
    "geo_distribution": ["location"],
    "retry_distribution": ["attempt"],
    "active_dates": ["date"],
    "date_range": ["min_date"],
    "distinct_models": ["model"],
    "token_efficiency": ["model"],
    "daily_cache_rate": ["date"],
    "practice_comparison": ["practice"],
    "level_analysis": ["level", "level_numeric"],
    "user_leaderboard": ["email"],
    "session_cost_stats": ["session_id"],
    "tool_usage": ["tool_name"],
    "tool_mix_by_practice": ["practice", "tool_name"],
    "errors_by_type": ["error_message"],
    "errors_by_status": ["status_code"],
    "error_rate_by_model": ["model"],
    "daily_cost_summary": ["date", "model", "practice"],
    "daily_cost_by_model": ["date", "model"],
    "orphan_sessions": ["session_id"],
    "session_meta": ["line_id", "position"],
    "route_events": ["line_id", "position"],
    "dedup_events": ["target_table", "event_id"],
    "apply_filters": ["filter_id", "event_id"],
    "events_per_type": ["body"],
    "tool_decisions": ["line_id", "position"],
    "tool_results": ["line_id", "position"],
    "top_users_by_cost": ["rank"],
    "leaderboard_table": ["rank"],
    "top_tools": ["rank"],
    "tools_by_accept_rate": ["seq"],
    "tools_by_success_rate": ["seq"],
    "tools_by_duration": ["seq"],
    "practice_details": ["practice"],
    "tool_details": ["tool_name"],
    "team_kpis": ["practice_count"],
    "model_kpis": ["model_count"],
    "tool_kpis": ["total_decisions"],
    "rejection_sample": ["seq"],
    "ingestion_report": ["total_events_parsed"],
    "filtered_daily_metrics": ["filter_id", "date"],
    "kpi_summary": ["filter_id"],
    "read_log_batches": ["line_id"],
    "derive_event_time": ["line_id", "position"],
    "coerce_attributes": ["line_id", "position", "attribute"],
    "activity_matrix": ["day_of_week"],
    "share_of_total": ["breakdown", "label"],
    "tool_mix_top_tools": ["practice", "tool_name"],
    "tool_mix_matrix": ["practice", "tool_name"],
    "run_ingestion": ["table_name"],
    "write_warehouse": ["table_name"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("log_lines", "directory_rows", "report_filters"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    rel = con.sql(all_reference_sql()[name])
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    assert_same(getattr(catalog, name)(spark, path), rows, KEYS[name])
