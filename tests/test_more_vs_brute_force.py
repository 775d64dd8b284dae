"""More queries on the given tables against plain-Python versions."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

import brute_force as B
import brute_force_reports as R
from test_reports_vs_brute_force import _load, assert_same
from usagelens.plans import catalog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    tables, validated, filters = _load(folder)
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    lines = [
        dict(line_id=r[0], arrived_at=r[1], text=r[2])
        for r in con.sql(f"select line_id, arrived_at, text from '{folder}/log_lines.parquet'").fetchall()
    ]
    directory = con.sql(f"select row_id, email from '{folder}/directory_rows.parquet'").fetchall()
    return folder, tables, validated, filters, lines, directory


def test_read_log_batches(spark, case):
    folder, _, _, _, lines, _ = case
    want = []
    for line in lines:
        obj = B.one_object(line["text"])
        if obj is None:
            continue
        events = obj.get("logEvents")
        count = sum(isinstance(e, dict) for e in events) if isinstance(events, list) else 0
        stream = obj.get("logStream")
        want.append(dict(line_id=line["line_id"], arrived_at=line["arrived_at"],
                         log_stream=stream if isinstance(stream, str) else None, event_count=count))
    assert_same(catalog.read_log_batches(spark, folder), want, ["line_id"])


def test_coerce_attributes_and_event_time(spark, case):
    folder, _, _, _, lines, _ = case
    names = {"duration_ms", "input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens",
             "tool_result_size_bytes", "prompt_length", "attempt", "cost_usd"}
    coerced, timed = [], []
    for e in B.decode(lines):
        for k, v in e["attributes"].items():
            if k in names:
                coerced.append(dict(line_id=e["line_id"], position=e["position"], attribute=k, raw=v,
                                    as_double=B.lenient_double(v), as_long=B.lenient_long(v)))
        raw = e["attributes"].get("event.timestamp")
        if raw is not None:
            t = B.event_time(raw)
            timed.append(dict(line_id=e["line_id"], position=e["position"], raw=raw, valid=t is not None,
                              timestamp=t and t[0], date=t and t[1], hour=t and t[2]))
    assert_same(catalog.coerce_attributes(spark, folder), coerced, ["line_id", "position", "attribute"])
    assert_same(catalog.derive_event_time(spark, folder), timed, ["line_id", "position"])


def test_run_report_and_samples(spark, case):
    folder, tables, validated, _, _, directory = case
    valid = [v for v in validated if v["rejection_reason"] is None]
    rejected = sorted((v for v in validated if v["rejection_reason"] is not None),
                      key=lambda v: (v["arrived_at"], v["line_id"], v["position"]))
    rollup = catalog.daily_cost_summary(spark, folder).count()
    report = catalog.ingestion_report(spark, folder).first().asDict()
    assert report == dict(
        total_events_parsed=len(validated), events_loaded=len(valid), events_rejected=len(rejected),
        employees_loaded=sum(1 for _, email in directory if B.strip(email or "")),
        sessions_created=len(tables["sessions"]), daily_summary_rows=rollup,
    )
    per_type = Counter(v["body"] for v in valid)
    assert {r.body: r.event_count for r in catalog.events_per_type(spark, folder).collect()} == dict(per_type)
    sample = catalog.rejection_sample(spark, folder).orderBy("seq").collect()
    assert [(r.seq, r.rejection_reason) for r in sample] == [
        (i + 1, v["rejection_reason"]) for i, v in enumerate(rejected[:100])
    ]


def test_orphans_and_rollup(spark, case):
    folder, tables, _, _, _, _ = case
    emails = {e["email"] for e in tables["employees"]}
    facts = Counter(f["session_id"] for t in ("api_requests", "tool_events", "user_prompts", "api_errors") for f in tables[t])
    want = [dict(session_id=s["session_id"], user_email=s["user_email"], start_time=s["start_time"],
                 fact_rows=facts.get(s["session_id"], 0)) for s in tables["sessions"] if s["user_email"] not in emails]
    assert_same(catalog.orphan_sessions(spark, folder), want, ["session_id"])
    groups = defaultdict(list)
    for r in B.attributed(tables["api_requests"], tables):
        groups[(r["date"], r["model"], r["practice"])].append(r)
    rollup = [dict(date=d, model=m, practice=p, total_cost=sum((r["cost_usd"] for r in rows), Decimal(0)),
                   total_requests=len(rows), total_input_tokens=sum(r["input_tokens"] for r in rows),
                   total_output_tokens=sum(r["output_tokens"] for r in rows),
                   total_cache_read=sum(r["cache_read_tokens"] for r in rows),
                   total_cache_create=sum(r["cache_creation_tokens"] for r in rows),
                   avg_duration_ms=sum(r["duration_ms"] for r in rows) / len(rows))
              for (d, m, p), rows in groups.items()]
    assert_same(catalog.daily_cost_summary(spark, folder), rollup, ["date", "model", "practice"])


def test_session_meta_and_dedup(spark, case):
    folder, tables, validated, _, _, _ = case
    valid = [v for v in validated if v["rejection_reason"] is None]
    meta = [dict(line_id=v["line_id"], position=v["position"], session_id=v["attributes"]["session.id"],
                 user_email=v["attributes"]["user.email"], timestamp=v["time"][0],
                 terminal_type=v["attributes"].get("terminal.type"), organization_id=v["attributes"].get("organization.id"),
                 os_type=v["resource"].get("os.type"), host_arch=v["resource"].get("host.arch"),
                 os_version=v["resource"].get("os.version"), service_version=v["resource"].get("service.version"))
            for v in valid]
    assert_same(catalog.session_meta(spark, folder), meta, ["line_id", "position"])
    kept = {}
    for v in sorted(valid, key=lambda v: (v["arrived_at"], v["line_id"], v["position"])):
        kept.setdefault((B.TABLE[v["event_kind"]], v["event_id"]), (v["line_id"], v["position"]))
    want = [dict(target_table=t, event_id=e, line_id=l, position=p) for (t, e), (l, p) in kept.items()]
    assert_same(catalog.dedup_events(spark, folder), want, ["target_table", "event_id"])


def test_daily_statistics(spark, case):
    folder, tables, _, _, _, _ = case
    daily = pd.DataFrame(R.daily_metrics(tables)).sort_values("date").reset_index(drop=True)
    cost = daily["total_cost"]
    ma = catalog.moving_average(spark, folder).toPandas().sort_values("date").reset_index(drop=True)
    assert np.allclose(ma["moving_avg"], cost.rolling(7, min_periods=1).mean())
    med = cost.median()
    mad = (cost - med).abs().median()
    z = (0.6745 * (cost - med) / mad) if mad else cost * 0
    zs = catalog.modified_zscore(spark, folder).toPandas().sort_values("date").reset_index(drop=True)
    assert np.allclose(zs["zscore"], z)
    if len(daily) >= 2:
        x = np.arange(len(daily))
        for series, y in (("cost", cost), ("tokens", daily["total_input_tokens"] + daily["total_output_tokens"])):
            slope, intercept = np.polyfit(x, y.astype(float), 1)
            resid = y - (slope * x + intercept)
            got = catalog.linear_trend(spark, folder).where(f"series = '{series}'").first()
            assert got.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
            assert got.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
            assert got.residual_std == pytest.approx(np.std(resid, ddof=1), rel=1e-6, abs=1e-9)
    sessions = pd.DataFrame(R.session_cost_stats(tables))
    if len(sessions):
        q1, q3 = np.quantile(sessions["total_cost"], [0.25, 0.75])
        got = catalog.iqr_outliers(spark, folder).first()
        assert got.q1 == pytest.approx(q1) and got.q3 == pytest.approx(q3)
