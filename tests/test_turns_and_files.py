"""Turns, user groups, filtered statistics, reconciliation and raw files against plain Python."""

import collections
import math

import numpy as np
import pytest
from builders import batch, lines_df, message
from pyspark.sql import functions as F

from usagelens.operators.clusters import user_clusters
from usagelens.operators.statistics import grouped_quantiles
from usagelens.plans import catalog
from usagelens.plans.ingestion import validate_lines
from usagelens.plans.reconciliation import reconcile


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_turns_hold_every_fact_once(spark, folder):
    prompts = collections.defaultdict(list)
    for p in catalog.user_prompts(spark, folder).collect():
        prompts[p.session_id].append((p.timestamp, p.event_id))
    want = {(s, i): [e, t, 0, 0, 0, 0.0, 0.0] for s, ps in prompts.items() for i, (t, e) in enumerate(sorted(ps), 1)}
    for place, table in enumerate((catalog.api_requests, catalog.tool_events, catalog.api_errors), 2):
        for f in table(spark, folder).collect():
            turn = sum(t <= f.timestamp for t, _ in prompts.get(f.session_id, []))
            row = want.setdefault((f.session_id, turn), [None, None, 0, 0, 0, 0.0, None])
            row[place] += 1
            row[5] += float(f.cost_usd) if place == 2 else 0.0
            if turn:
                row[6] = max(row[6], (f.timestamp - row[1]).total_seconds())
    got = {(r.session_id, r.turn): list(r[2:]) for r in catalog.prompt_turns(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:5] == row[:5]
        assert got[key][5] == pytest.approx(row[5])
        assert got[key][6] == (None if row[6] is None else pytest.approx(row[6]))


def test_filtered_anomalies(spark, folder):
    series = collections.defaultdict(list)
    for r in catalog.filtered_anomalies(spark, folder).collect():
        series[r.filter_id, r.scope].append((r.total_cost, r.is_anomaly))
    for rows in series.values():
        x = np.array([cost for cost, _ in rows])
        away = np.abs(x - np.median(x))
        mad = np.median(away)
        q1, q3 = np.percentile(x, [25, 75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        flags = (0.6745 * away > 3.5 * mad) & (mad > 0) | (x < low) | (x > high)
        assert flags.tolist() == [flag for _, flag in rows]


def test_filters_without_conditions_give_the_plain_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    free = [
        f.filter_id for f in catalog.report_filters(spark, folder).collect()
        if not (f.date_from or f.date_to or f.practices or f.levels or f.models)
    ]
    assert free
    days = {str(r.date): r.is_anomaly for r in catalog.daily_cost_anomalies(spark, folder).collect()}
    flags = catalog.filtered_anomalies(spark, folder).where(f"filter_id = {free[0]}").collect()
    assert {r["item"]: r.is_anomaly for r in flags if r.scope == "day"} == days
    sessions = {r.session_id: r.is_anomaly for r in catalog.session_cost_anomalies(spark, folder).collect()}
    assert {r["item"]: r.is_anomaly for r in flags if r.scope == "session"} == sessions
    found = catalog.filtered_forecasts(spark, folder).where(f"filter_id = {free[0]}").collect()
    for series, plain in (("cost", catalog.cost_forecast), ("tokens", catalog.token_forecast)):
        want = sorted(tuple(r) for r in plain(spark, folder).collect())
        got = sorted(tuple(r[2:]) for r in found if r.series == series)
        assert len(got) == 7
        for a, b in zip(got, want):
            assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])


def test_grouped_quantiles_are_exact(spark):
    random = np.random.default_rng(5)
    groups = {"many": random.normal(size=3000).round(2), "equal": np.full(50, 0.1), "two": np.array([1.0, 4.0]), "one": np.array([7.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r._q for r in grouped_quantiles(df, "v", ["g"], [0.0, 0.25, 0.5, 0.9, 1.0], splits=16).collect()}
    assert got.keys() == groups.keys()
    for g, q in got.items():
        assert q == pytest.approx(np.percentile(groups[g], [0, 25, 50, 90, 100]).tolist())


def test_user_clusters_are_settled(spark):
    random = np.random.default_rng(3)
    points = np.concatenate([random.normal(c, 0.5, size=(40, 3)) for c in (0, 5, 10, 15)])
    rows = [(f"user{i}@example.com", p.tolist()) for i, p in enumerate([*points, points[0]])]
    found = user_clusters(spark.createDataFrame(rows, "email string, features array<double>"), k=4).collect()
    where, by_email = dict(rows), {r.email: r for r in found}
    assert len(by_email) == len(rows) and {r.cluster for r in found} == {0, 1, 2, 3}
    means = [np.mean([where[r.email] for r in found if r.cluster == c], axis=0) for c in range(4)]
    for r in found:
        away = [math.dist(where[r.email], m) for m in means]
        assert r.distance == pytest.approx(away[r.cluster], abs=1e-6) and r.distance <= 1.01 * min(away)
    few = spark.createDataFrame([("a", [1.0]), ("b", [1.0]), ("c", [2.0])], "email string, features array<double>")
    a, b, c = (r.cluster for r in user_clusters(few, k=4).orderBy("email").collect())
    assert a == b != c and {a, c} == {0, 1}


def test_reconciliation_accounts_for_every_line_and_event(spark, tmp_path):
    texts = [
        batch(("e1", message("user_prompt")), ("e2", "not json"), ("e3", message("user_prompt", email=None)), 5),
        batch(("e1", message("user_prompt"))),
        " \t ", "", "{broken", "[]", "{}",
    ]
    lines = lines_df(spark, texts)
    found = reconcile(lines, validate_lines(lines), f"{tmp_path}/run").collect()
    got = {int(r.source_file[8]): tuple(r[1:]) for r in found}
    assert got == {
        0: (1, 0, 0, 1, 3, 1, 1, 0, 1), 1: (1, 0, 0, 1, 1, 0, 0, 1, 0),
        2: (1, 1, 0, 0, 0, 0, 0, 0, 0), 3: (1, 1, 0, 0, 0, 0, 0, 0, 0),
        4: (1, 0, 1, 0, 0, 0, 0, 0, 0), 5: (1, 0, 1, 0, 0, 0, 0, 0, 0), 6: (1, 0, 0, 1, 0, 0, 0, 0, 0),
    }
    refused = spark.read.parquet(f"{tmp_path}/run/quarantine").collect()
    assert sorted((r.line_id, r.position) for r in refused if r.position is not None) == [(0, 1), (0, 2)]
    assert sorted(r.line_id for r in refused if r.position is None) == [4, 5]


def test_reconciliation_judges_each_event_once(spark, tmp_path):
    judged = spark.sparkContext.accumulator(0)

    def counted(reason):
        judged.add(1)
        return reason

    lines = lines_df(spark, [batch(("e1", message("user_prompt")), ("e2", message("user_prompt"))), batch(("e1", message("user_prompt")))])
    reason = F.udf(counted, "string").asNondeterministic()("rejection_reason")
    rows = reconcile(lines, validate_lines(lines).withColumn("rejection_reason", reason), f"{tmp_path}/run").collect()
    assert judged.value == 3
    assert sorted((r.stored_events, r.repeated_events) for r in rows) == [(0, 1), (2, 0)]


def test_reconciliation_of_a_folder_adds_up(spark, folder):
    rows = catalog.load_reconciliation(spark, folder).collect()
    for r in rows:
        assert r.lines == r.blank_lines + r.bad_lines + r.batches
        assert r.events == r.bad_messages + r.rejected_events + r.repeated_events + r.stored_events
    assert sum(r.lines for r in rows) == catalog.log_lines(spark, folder).count()
    tables = (catalog.api_requests, catalog.tool_events, catalog.user_prompts, catalog.api_errors)
    assert sum(r.stored_events for r in rows) == sum(t(spark, folder).count() for t in tables)
