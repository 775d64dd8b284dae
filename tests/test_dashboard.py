"""The dashboard snapshot on rows whose results are plain. All names and values are made up for the tests."""

import datetime as dt

from builders import batch, directory_df, filters_df, lines_df, message
from usagelens.operators import reports
from usagelens.plans.dashboard import dashboard_snapshot
from usagelens.plans.ingestion import ingest

EMPLOYEES = [("ana@example.com", "Ana", "Core", "L3", "North"), ("bo@example.com", "Bo", "Pay|ments", "L7", "South")]


def _request(name, day, cost, **attrs):
    usage = dict(cost_usd=str(cost), model="m1", input_tokens="10", output_tokens="5", duration_ms="100")
    return name, message("api_request", ts=f"2026-10-{day:02d}T09:00:00Z", **{**usage, **attrs})


def test_every_report_of_every_filter_set(spark):
    bo = dict(email="bo@example.com", session="s2")
    events = [_request(f"a{day}", day, 100 if day == 9 else 1 + day % 2 / 10) for day in range(1, 13)]
    events += [_request("b1", 1, 3, model="m2", **bo)]
    events += [
        ("e1", message("api_error", ts="2026-10-01T10:00:00Z", error="a|b", status_code="500", attempt="2", model="m1")),
        ("e2", message("api_error", ts="2026-10-02T10:00:00Z", error="a|b", status_code="500", attempt="10", model="m1", **bo)),
        ("t1", message("tool_decision", ts="2026-10-01T10:00:00Z", tool_name="Bash", decision="accept")),
    ]
    star = ingest(lines_df(spark, [batch(*events)]), directory_df(spark, EMPLOYEES)).star
    first_day = dt.date(2026, 10, 1)
    filters = filters_df(spark, [(1, None, None, None, None, None), (2, first_day, first_day, ["Pay|ments"], None, None)])
    partials = reports.attributed_requests(star), reports.attributed_errors(star), reports.attributed_tools(star)
    rows = dashboard_snapshot(star, *partials, filters).collect()
    found = {(r.filter_id, r.report, r.item, r.metric): r.value for r in rows}
    assert len(found) == len(rows)

    assert found[1, "model_breakdown", '["m2"]', "request_count"] == 1
    assert found[1, "model_kpis", "[]", "total_requests"] == 13
    assert found[2, "model_kpis", "[]", "total_cost"] == 3
    assert found[1, "team_kpis", "[]", "practice_count"] == 2
    assert found[2, "practice_comparison", '["Pay|ments"]', "total_cost"] == 3
    assert found[1, "tool_kpis", "[]", "accept_rate"] == 100
    assert found[1, "errors_by_type", '["a|b"]', "count"] == 2
    assert found[1, "errors_by_status", '["500"]', "count"] == 2
    assert found[1, "error_rate_by_model", '["m1"]', "requests"] == 12
    assert (2, "errors_by_type", '["a|b"]', "count") not in found
    assert found[2, "error_rate_over_time", '["2026-10-01"]', "request_count"] == 2
    attempts = {key[2]: value for key, value in found.items() if key[:2] == (1, "retry_distribution")}
    assert attempts == {'["2"]': 1, '["10"]': 1}
    odd_days = {key[2] for key, v in found.items() if key[:2] == (1, "daily_cost_anomalies") and key[3] == "is_anomaly" and v}
    assert odd_days == {'["2026-10-01"]', '["2026-10-09"]'}
    forecast = {key[2] for key in found if key[:2] == (1, "forecasts")}
    assert len(forecast) == 14 and '["cost","2026-10-13"]' in forecast
    assert not any(key[:2] == (2, "forecasts") for key in found)
