"""Reports on the given tables against the plain-Python versions."""

import datetime as dt
from decimal import Decimal
import os

import duckdb
import pytest

import brute_force as B
import brute_force_reports as R
from usagelens.plans import catalog

FOLDERS = ["sf0.001", "odd"]


def _load(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    lines = [
        dict(line_id=r[0], arrived_at=r[1], text=r[2])
        for r in con.sql(f"select line_id, arrived_at, text from '{folder}/log_lines.parquet'").fetchall()
    ]
    cols = ["row_id", "email", "full_name", "practice", "level", "location"]
    directory = [dict(zip(cols, r)) for r in con.sql(f"select {','.join(cols)} from '{folder}/directory_rows.parquet'").fetchall()]
    fcols = ["filter_id", "date_from", "date_to", "practices", "levels", "models"]
    filters = [dict(zip(fcols, r)) for r in con.sql(f"select {','.join(fcols)} from '{folder}/report_filters.parquet'").fetchall()]
    tables, validated = B.ingest(lines, directory)
    return tables, validated, filters


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    tables, validated, filters = _load(folder)
    return folder, tables, validated, filters


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def assert_same(df, rows, key):
    cols = df.columns
    got = {tuple(_norm(r[c]) for c in key): {c: _norm(r[c]) for c in cols} for r in df.collect()}
    want = {tuple(_norm(r[c]) for c in key): {c: _norm(r.get(c)) for c in cols} for r in rows}
    assert got == want


TABLE_KEYS = {
    "api_requests": ["event_id"],
    "tool_events": ["event_id"],
    "user_prompts": ["event_id"],
    "api_errors": ["event_id"],
    "employees": ["email"],
    "sessions": ["session_id"],
}


@pytest.mark.parametrize("table", sorted(TABLE_KEYS))
def test_star_tables(spark, case, table):
    folder, tables, _, _ = case
    df = catalog.clean_employees(spark, folder) if table == "employees" else getattr(catalog, table)(spark, folder)
    assert_same(df, tables[table], TABLE_KEYS[table])


def test_validation(spark, case):
    folder, _, validated, _ = case
    rows = [{k: v[k] for k in ("line_id", "position", "event_id", "body", "event_kind", "rejection_reason")} for v in validated]
    assert_same(catalog.validate_events(spark, folder), rows, ["line_id", "position"])


@pytest.mark.parametrize(
    "name, key",
    [
        ("model_breakdown", ["model"]),
        ("daily_metrics", ["date"]),
        ("tool_usage", ["tool_name"]),
        ("practice_comparison", ["practice"]),
        ("user_leaderboard", ["email"]),
        ("error_rate_over_time", ["date"]),
        ("session_cost_stats", ["session_id"]),
    ],
)
def test_reports(spark, case, name, key):
    folder, tables, _, _ = case
    assert_same(getattr(catalog, name)(spark, folder), getattr(R, name)(tables), key)


def test_kpi_summary_per_filter(spark, case):
    folder, tables, _, filters = case
    assert_same(catalog.kpi_summary(spark, folder), R.kpi_summary(tables, filters), ["filter_id"])


def test_apply_filters(spark, case):
    folder, tables, _, filters = case
    req = B.attributed(tables["api_requests"], tables)
    want = [
        dict(filter_id=f["filter_id"], event_id=r["event_id"])
        for f in filters
        for r in req
        if R._keeps(f, r, ("date", "practice", "level", "model"))
    ]
    assert_same(catalog.apply_filters(spark, folder), want, ["filter_id", "event_id"])


def test_filtered_daily_metrics(spark, case):
    folder, tables, _, filters = case
    req = B.attributed(tables["api_requests"], tables)
    err = B.attributed(tables["api_errors"], tables)
    want = []
    for f in filters:
        rows = [r for r in req if R._keeps(f, r, ("date", "practice", "level", "model"))]
        errs = [e for e in err if R._keeps(f, e, ("date", "practice", "level"))]
        by_date = {}
        for r in rows:
            by_date.setdefault(r["date"], []).append(r)
        for d, rs in by_date.items():
            want.append(dict(
                filter_id=f["filter_id"], date=d,
                total_cost=float(sum((r["cost_usd"] for r in rs), Decimal(0))), total_requests=len(rs),
                total_input_tokens=sum(r["input_tokens"] for r in rs),
                total_output_tokens=sum(r["output_tokens"] for r in rs),
                active_users=len({r["user_email"] for r in rs}), sessions=len({r["session_id"] for r in rs}),
                total_errors=sum(1 for e in errs if e["date"] == d),
            ))
    assert_same(catalog.filtered_daily_metrics(spark, folder), want, ["filter_id", "date"])


def test_partitioning_does_not_change_results(spark, data_root):
    from usagelens.plans.ingestion import ingest

    folder = os.path.join(data_root, "sf0.001")
    lines = catalog.log_lines(spark, folder)
    directory = catalog.directory_rows(spark, folder)
    one = ingest(lines.coalesce(1), directory, persist=False).star
    many = ingest(lines.repartition(7, "line_no"), directory.repartition(3), persist=False).star
    for name in one.names():
        cols = one.table(name).columns
        a = sorted(tuple(r) for r in one.table(name).select(*cols).collect())
        b = sorted(tuple(r) for r in many.table(name).select(*cols).collect())
        assert a == b, name
