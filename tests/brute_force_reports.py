"""Plain-Python versions of the reports over the brute-force tables (test-sized data only)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np

from brute_force import attributed


def pround(x, n):
    return None if x is None else float(np.rint(x * 10.0**n) / 10.0**n)


def ratio(a, b):
    return a / (1 if b == 0 else b)


def _groups(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def model_breakdown(t):
    out = []
    for model, rows in _groups(attributed(t["api_requests"], t), lambda r: r["model"]).items():
        n = len(rows)
        cost = float(sum((r["cost_usd"] for r in rows), Decimal(0)))
        out.append(dict(
            model=model, request_count=n, total_cost=cost, avg_cost=cost / n,
            avg_duration_ms=sum(r["duration_ms"] for r in rows) / n,
            total_input_tokens=sum(r["input_tokens"] for r in rows),
            total_output_tokens=sum(r["output_tokens"] for r in rows),
            total_cache_read=sum(r["cache_read_tokens"] for r in rows),
            total_cache_create=sum(r["cache_creation_tokens"] for r in rows),
        ))
    return out


def daily_metrics(t):
    req = attributed(t["api_requests"], t)
    err = _groups(attributed(t["api_errors"], t), lambda r: r["date"])
    out = []
    for date, rows in _groups(req, lambda r: r["date"]).items():
        out.append(dict(
            date=date, total_cost=float(sum((r["cost_usd"] for r in rows), Decimal(0))), total_requests=len(rows),
            total_input_tokens=sum(r["input_tokens"] for r in rows), total_output_tokens=sum(r["output_tokens"] for r in rows),
            active_users=len({r["user_email"] for r in rows}), sessions=len({r["session_id"] for r in rows}),
            total_errors=len(err.get(date, [])),
        ))
    return out


def _keeps(f, r, honor):
    if "date" in honor:
        if f["date_from"] is not None and r["date"] < f["date_from"]:
            return False
        if f["date_to"] is not None and r["date"] > f["date_to"]:
            return False
    for dim, lst in (("practice", "practices"), ("level", "levels"), ("model", "models")):
        if dim in honor and f[lst] and r[dim] not in f[lst]:
            return False
    return True


def kpi_summary(t, filters):
    req = attributed(t["api_requests"], t)
    owners = {s["session_id"]: s for s in t["sessions"]}
    emp = {e["email"]: e for e in t["employees"]}
    out = []
    for f in filters:
        rows = [r for r in req if _keeps(f, r, ("date", "practice", "level", "model"))]
        errs = sum(1 for e in t["api_errors"] if _keeps(f, e, ("date",)))
        durs = []
        for s in t["sessions"]:
            e = emp.get(s["user_email"])
            if e is None:
                continue
            if f["date_from"] is not None and s["start_time"] < dt.datetime.combine(f["date_from"], dt.time()):
                continue
            if f["date_to"] is not None and not s["start_time"] < dt.datetime.combine(f["date_to"], dt.time(23, 59, 59)):
                continue
            if f["practices"] and e["practice"] not in f["practices"]:
                continue
            durs.append(s["duration_seconds"])
        n = len(rows)
        out.append(dict(
            filter_id=f["filter_id"],
            total_cost=float(sum((r["cost_usd"] for r in rows), Decimal(0))),
            total_requests=n,
            total_sessions=len({r["session_id"] for r in rows}),
            active_users=len({r["user_email"] for r in rows}),
            avg_latency_ms=sum(r["duration_ms"] for r in rows) / n if n else 0.0,
            error_rate=pround(errs / (errs + n) * 100, 2) if errs + n else 0.0,
            total_errors=errs,
            avg_session_duration=pround(sum(durs) / len(durs), 1) if durs else 0.0,
        ))
    return out


def tool_usage(t):
    out = []
    for tool, rows in _groups(attributed(t["tool_events"], t), lambda r: r["tool_name"]).items():
        dec = [r for r in rows if r["event_type"] == "tool_decision"]
        res = [r for r in rows if r["event_type"] == "tool_result"]
        acc = sum(1 for r in dec if r["decision"] == "accept")
        ok = sum(1 for r in res if r["success"] == 1)
        timed = [r["duration_ms"] for r in res if r["duration_ms"] is not None]
        out.append(dict(
            tool_name=tool, total_decisions=len(dec), accepted=acc,
            rejected=sum(1 for r in dec if r["decision"] == "reject"),
            accept_rate=pround(ratio(acc, len(dec)) * 100, 1), total_results=len(res), succeeded=ok,
            failed=sum(1 for r in res if r["success"] == 0), success_rate=pround(ratio(ok, len(res)) * 100, 1),
            avg_duration_ms=sum(timed) / len(timed) if timed else None,
        ))
    return out


def practice_comparison(t):
    dur = {s["session_id"]: s["duration_seconds"] for s in t["sessions"]}
    out = []
    for p, rows in _groups(attributed(t["api_requests"], t), lambda r: r["practice"]).items():
        cost = float(sum((r["cost_usd"] for r in rows), Decimal(0)))
        users = len({r["user_email"] for r in rows})
        out.append(dict(
            practice=p, total_cost=cost, total_sessions=len({r["session_id"] for r in rows}), active_users=users,
            total_requests=len(rows), avg_session_duration=sum(dur[r["session_id"]] for r in rows) / len(rows),
            avg_cost_per_user=pround(ratio(cost, users), 2),
        ))
    return out


def user_leaderboard(t):
    out = []
    for email, rows in _groups(attributed(t["api_requests"], t), lambda r: r["user_email"]).items():
        cost = float(sum((r["cost_usd"] for r in rows), Decimal(0)))
        sessions = len({r["session_id"] for r in rows})
        r0 = rows[0]
        out.append(dict(
            email=email, full_name=r0["full_name"], practice=r0["practice"], level=r0["level"], location=r0["location"],
            total_cost=cost, total_sessions=sessions, total_requests=len(rows),
            avg_cost_per_session=pround(ratio(cost, sessions), 4),
        ))
    return out


def error_rate_over_time(t):
    e = _groups(t["api_errors"], lambda r: r["date"])
    q = _groups(t["api_requests"], lambda r: r["date"])
    out = []
    for d in set(e) | set(q):
        ne, nq = len(e.get(d, [])), len(q.get(d, []))
        out.append(dict(date=d, error_count=ne, request_count=nq, error_rate=pround(ne / (ne + nq) * 100, 2)))
    return out


def session_cost_stats(t):
    s = {x["session_id"]: x for x in t["sessions"]}
    out = []
    for sid, rows in _groups(attributed(t["api_requests"], t), lambda r: r["session_id"]).items():
        out.append(dict(
            session_id=sid, user_email=rows[0]["user_email"], practice=rows[0]["practice"],
            start_date=min(r["date"] for r in rows), total_cost=float(sum((r["cost_usd"] for r in rows), Decimal(0))),
            duration_seconds=s[sid]["duration_seconds"], num_turns=s[sid]["num_turns"],
        ))
    return out
