"""Report semantics on small star tables built here (all names and ids are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import filters_df
from usagelens import schemas
from usagelens.operators import reports as R
from usagelens.operators.star import Star, daily_cost_summary, enrich_facts

D = dt.date(2026, 10, 5)


def ts(day=D, h=9, m=0, s=0, ms=0):
    return dt.datetime(day.year, day.month, day.day, h, m, s, ms * 1000)


def table(spark, name, rows):
    schema = schemas.STORED[name]
    full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(full, schema)


def request(eid, session, cost="0.5", model="m1", day=D, hour=9, duration=100, **kw):
    r = dict(event_id=eid, session_id=session, timestamp=ts(day, hour), date=day, hour=hour, model=model,
             cost_usd=Decimal(cost), duration_ms=duration, input_tokens=10, output_tokens=5,
             cache_read_tokens=0, cache_creation_tokens=0)
    r.update(kw)
    return r


def error(eid, session, model="m1", status="500", day=D, message="boom", attempt=1):
    return dict(event_id=eid, session_id=session, timestamp=ts(day), date=day, hour=9, model=model,
                error_message=message, status_code=status, duration_ms=10, attempt=attempt)


def tool(eid, session, name, kind, decision=None, success=None, duration=None, day=D):
    return dict(event_id=eid, session_id=session, timestamp=ts(day), date=day, hour=9, event_type=kind,
                tool_name=name, decision=decision, decision_source=None, success=success, duration_ms=duration,
                result_size_bytes=None)


def session(sid, email, start, seconds, turns=0):
    return dict(session_id=sid, user_email=email, start_time=start, end_time=start + dt.timedelta(seconds=seconds),
                duration_seconds=float(seconds), num_turns=turns)


def employee(email, practice="Core", level="L3", location="North"):
    return dict(email=email, full_name=email.split("@")[0], practice=practice, level=level, location=location,
                level_numeric=int(level[1:]) if level[1:].isdigit() else 0)


def star(spark, requests=(), errors=(), tools=(), sessions=(), employees=()):
    base = Star(
        api_requests=table(spark, "api_requests", requests),
        tool_events=table(spark, "tool_events", tools),
        user_prompts=table(spark, "user_prompts", []),
        api_errors=table(spark, "api_errors", errors),
        employees=table(spark, "employees", employees),
        sessions=table(spark, "sessions", sessions),
        daily_cost_summary=table(spark, "daily_cost_summary", []),
    )
    return Star(**{**{n: base.table(n) for n in base.names()}, "daily_cost_summary": daily_cost_summary(enrich_facts(base))})


def test_weighted_and_unweighted_session_duration(spark):
    s = star(
        spark,
        requests=[request("a", "s10"), request("b", "s10"), request("c", "s10"), request("d", "s50")],
        sessions=[session("s10", "ana@example.com", ts(), 10), session("s50", "ana@example.com", ts(), 50)],
        employees=[employee("ana@example.com")],
    )
    assert R.practice_comparison(R.attributed_requests(s)).first().avg_session_duration == 20.0
    f = filters_df(spark, [(1, None, None, None, None, None)])
    assert R.kpi_summary(s, f).first().avg_session_duration == 30.0


def test_session_start_bound_is_strict_before_end_of_day(spark):
    s = star(
        spark,
        sessions=[
            session("early", "ana@example.com", ts(D, 23, 59, 58, 999), 10),
            session("late", "ana@example.com", ts(D, 23, 59, 59), 30),
        ],
        employees=[employee("ana@example.com")],
    )
    f = filters_df(spark, [(1, D, D, None, None, None)])
    assert R.kpi_summary(s, f).first().avg_session_duration == 10.0


def test_tool_rates_count_exact_values(spark):
    tools = [tool(f"d{i}", "s", "Bash", "tool_decision", decision="accept" if i == 0 else "accepted") for i in range(16)]
    tools += [tool("r1", "s", "Bash", "tool_result", success=1, duration=3),
              tool("r2", "s", "Bash", "tool_result", success=0, duration=4),
              tool("r3", "s", "Bash", "tool_result", success=None)]
    s = star(spark, tools=tools, sessions=[session("s", "ana@example.com", ts(), 5)], employees=[employee("ana@example.com")])
    u = R.tool_usage(R.attributed_tools(s)).first()
    assert (u.total_decisions, u.accepted, u.accept_rate) == (16, 1, 6.2)
    assert (u.total_results, u.succeeded, u.failed, u.success_rate, u.avg_duration_ms) == (3, 1, 1, 33.3, 3.5)
    assert R.tool_details(R.tool_usage(R.attributed_tools(s))).first().avg_duration_ms == 4.0


def test_top_k_ties_go_to_smaller_name(spark):
    tools = [tool(f"{n}{i}", "s", n, "tool_decision", decision="accept") for n in ("zeta", "alpha", "mid") for i in range(2)]
    tools.append(tool("x", "s", "mid", "tool_decision"))
    s = star(spark, tools=tools, sessions=[session("s", "ana@example.com", ts(), 5)], employees=[employee("ana@example.com")])
    top = R.top_tools(R.tool_usage(R.attributed_tools(s)), k=2).collect()
    assert [(r.rank, r.tool_name) for r in top] == [(1, "mid"), (2, "alpha")]


def test_empty_filter_gives_zero_row_and_empty_reports(spark):
    s = star(
        spark,
        requests=[request("a", "s1")],
        errors=[error("e", "s1")],
        sessions=[session("s1", "ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    f = filters_df(spark, [(9, dt.date(2030, 1, 1), dt.date(2030, 1, 2), None, None, None),
                           (8, dt.date(2026, 10, 9), dt.date(2026, 10, 1), None, None, None)])
    rows = {r.filter_id: r for r in R.kpi_summary(s, f).collect()}
    for fid in (8, 9):
        r = rows[fid]
        assert (r.total_cost, r.total_requests, r.total_sessions, r.active_users, r.avg_latency_ms,
                r.error_rate, r.total_errors, r.avg_session_duration) == (0.0, 0, 0, 0, 0.0, 0.0, 0, 0.0)
    assert R.filtered_daily_metrics(s, f).count() == 0
    empty = star(spark, employees=[employee("ana@example.com")])
    assert R.model_kpis(R.attributed_requests(empty)).first().asDict() == {
        "total_cost": 0.0, "total_requests": 0, "model_count": 0, "avg_latency_ms": None}
    assert R.team_kpis(R.practice_comparison(R.attributed_requests(empty))).first().asDict() == {
        "practice_count": 0, "total_users": 0, "total_sessions": 0, "total_cost": 0.0}
    assert R.tool_kpis(R.tool_usage(R.attributed_tools(empty))).first().asDict() == {
        "total_decisions": 0, "total_results": 0, "accept_rate": 0.0, "success_rate": 0.0}


def test_error_only_day_and_orphans(spark):
    d2 = D + dt.timedelta(days=1)
    s = star(
        spark,
        requests=[request("a", "s1"), request("o", "orphan")],
        errors=[error("e1", "s1", day=d2), error("e2", "orphan", day=d2, status=None, model="ghost")],
        sessions=[session("s1", "ana@example.com", ts(), 5), session("orphan", "Ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    daily = R.daily_metrics(R.attributed_requests(s), R.attributed_errors(s)).collect()
    assert [(r.date, r.total_requests, r.total_errors) for r in daily] == [(D, 1, 0)]
    rates = {r.date: r for r in R.error_rate_over_time(s.api_requests, s.api_errors).collect()}
    assert rates[d2].error_rate == 100.0 and rates[D].request_count == 2
    assert R.model_breakdown(R.attributed_requests(s)).first().request_count == 1


def test_null_status_and_model_without_requests(spark):
    s = star(
        spark,
        requests=[request("a", "s1", model="m1")],
        errors=[error("e1", "s1", model="ghost", status=None), error("e2", "s1", model="m1", status="undefined")],
        sessions=[session("s1", "ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    b = R.error_breakdown(R.attributed_errors(s))
    assert b.count() == 2
    assert [(r.status_code, r["count"]) for r in R.errors_by_status(b).collect()] == [("undefined", 1)]
    rates = {r.model: r for r in R.error_rate_by_model(b, s.api_requests).collect()}
    assert rates["ghost"].requests is None and rates["ghost"].error_rate is None
    assert rates["m1"].error_rate == 50.0


def test_token_ratio_zero_denominator(spark):
    s = star(
        spark,
        requests=[request("a", "s1", input_tokens=0, output_tokens=40, cache_read_tokens=0, cache_creation_tokens=0)],
        sessions=[session("s1", "ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    t = R.token_efficiency(R.attributed_requests(s)).first()
    assert t.output_input_ratio == 40.0 and t.cache_hit_rate == 0.0


def test_activity_matrix_has_all_hours(spark):
    s = star(
        spark,
        requests=[request("a", "s1", hour=3), request("b", "s1", hour=3), request("c", "s1", day=D + dt.timedelta(days=1), hour=22)],
        sessions=[session("s1", "ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    m = R.activity_matrix(R.hourly_activity(R.attributed_requests(s)))
    assert m.columns == ["day_of_week", "day_name"] + [f"h{h:02d}" for h in range(24)]
    rows = {r.day_name: r for r in m.collect()}
    assert rows["Mon"].h03 == 2 and rows["Mon"].h04 == 0 and rows["Tue"].h22 == 1 and rows["Mon"].day_of_week == 1


def test_tool_mix_matrix_full_grid(spark):
    tools = [tool("1", "s1", "Bash", "tool_decision"), tool("2", "s2", "Read", "tool_decision"),
             tool("3", "s2", "Read", "tool_result")]
    s = star(
        spark,
        tools=tools,
        sessions=[session("s1", "ana@example.com", ts(), 5), session("s2", "bo@example.com", ts(), 5)],
        employees=[employee("ana@example.com", practice="Core"), employee("bo@example.com", practice="Payments")],
    )
    t = R.attributed_tools(s)
    mix = R.tool_mix_top_tools(R.tool_mix_by_practice(t), R.tool_usage(t))
    grid = sorted((r.practice, r.tool_name, r.cnt) for r in R.tool_mix_matrix(mix).collect())
    assert grid == [("Core", "Bash", 1), ("Core", "Read", 0), ("Payments", "Bash", 0), ("Payments", "Read", 1)]


def test_share_of_total(spark):
    s = star(
        spark,
        requests=[request("a", "s1", cost="1", model="m1"), request("b", "s1", cost="3", model="m2")],
        sessions=[session("s1", "ana@example.com", ts(), 5)],
        employees=[employee("ana@example.com")],
    )
    req = R.attributed_requests(s)
    status = R.errors_by_status(R.error_breakdown(R.attributed_errors(s)))
    rows = {(r.breakdown, r.label): r.share_pct for r in R.share_of_total(R.model_breakdown(req), R.geo_distribution(req), status).collect()}
    assert rows == {("cost_by_model", "m1"): 25.0, ("cost_by_model", "m2"): 75.0, ("cost_by_location", "North"): 100.0}


def test_retry_distribution_numeric_order(spark):
    s = star(spark, errors=[error(str(i), "s1", attempt=a) for i, a in enumerate([10, 2, 2, -2, 1])])
    got = [(r.seq, r.attempt, r["count"]) for r in R.retry_distribution(s.api_errors).orderBy("seq").collect()]
    assert got == [(1, "-2", 1), (2, "1", 1), (3, "2", 2), (4, "10", 1)]


def test_distinct_levels_numeric_order(spark):
    emp = table(spark, "employees", [employee("a@x.org", level="L10"), employee("b@x.org", level="L2"), dict(employee("c@x.org"), level="", level_numeric=0)])
    got = [(r.seq, r.level) for r in R.distinct_levels(emp).orderBy("seq").collect()]
    assert got == [(1, ""), (2, "L2"), (3, "L10")]


@pytest.mark.parametrize("k", [8, 10, 15])
def test_leaderboards_are_ranked(spark, k):
    reqs = [request(f"r{i}", f"s{i % 4}", cost=str(i % 4 + 1)) for i in range(12)]
    sess = [session(f"s{i}", f"u{i}@example.com", ts(), 5) for i in range(4)]
    emps = [employee(f"u{i}@example.com") for i in range(4)]
    s = star(spark, requests=reqs, sessions=sess, employees=emps)
    lb = R.user_leaderboard(R.attributed_requests(s))
    top = R.top_users_by_cost(lb, k=min(k, 3)).orderBy("rank").collect()
    assert [r.email for r in top] == ["u3@example.com", "u2@example.com", "u1@example.com"][: min(k, 3)]
