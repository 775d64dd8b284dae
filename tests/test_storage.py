"""Warehouse round trip, incremental loads, streaming and plan checks on built rows.

All log lines, emails and ids are made up for the tests.
"""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from builders import T0, batch, directory_df, lines_df, message
from usagelens.config import FACT_TABLES
from usagelens.plans import incremental
from usagelens.plans.ingestion import ingest
from usagelens.sources.warehouse import Warehouse
from usagelens.streaming import start_log_stream

EMPLOYEES = [("ana@example.com", "Ana", "Core", "L3", "North"), ("bo@example.com", "Bo", "Payments", "L7", "South")]


def _lines():
    day = "2026-10-05T"
    return [
        batch(("p1", message("user_prompt", session="s1", ts=day + "09:00:00Z")),
              ("r1", message("api_request", session="s1", ts=day + "09:01:00Z", cost_usd="1.5"))),
        batch(("r2", message("api_request", session="s2", email="bo@example.com", ts=day + "10:00:00Z", cost_usd="2"))),
        "not json",
        batch(("e1", message("api_error", session="s1", ts=day + "09:02:00Z", error="boom"))),
        # second half: a replayed id, a late event of s1 from the day before, a new session
        batch(("r1", message("api_request", session="s1", ts=day + "09:01:00Z", cost_usd="9"))),
        batch(("r0", message("api_request", session="s1", ts="2026-10-04T23:00:00Z", cost_usd="0.25")),
              ("t1", message("tool_decision", session="s1", ts=day + "09:03:00Z", tool_name="Bash", decision="accept"))),
        batch(("r3", message("api_request", session="s3", email="ghost@example.com", ts=day + "11:00:00Z", cost_usd="3"))),
        batch(("p2", message("user_prompt", session="s2", email="bo@example.com", ts=day + "10:05:00Z"))),
    ]


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


def _same_star(a, b):
    for name in FACT_TABLES:
        cols = a.table(name).columns
        assert _rows(a.table(name), cols) == _rows(b.table(name), cols), name
    assert _rows(a.sessions, a.sessions.columns) == _rows(b.sessions, b.sessions.columns)
    assert _rows(a.daily_cost_summary, a.daily_cost_summary.columns) == _rows(
        b.daily_cost_summary, b.daily_cost_summary.columns
    )
    assert _rows(a.employees, a.employees.columns) == _rows(b.employees, b.employees.columns)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="usagelens-wh-")


def test_publish_and_read_back(spark, root):
    lines, directory = lines_df(spark, _lines()), directory_df(spark, EMPLOYEES)
    full = ingest(lines, directory, persist=False)
    wh = Warehouse(spark, root)
    assert wh.published_version() is None
    v1 = wh.publish(full.star, full.session_meta)
    _same_star(wh.star(), full.star)
    def types(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    for name in full.star.names():
        assert types(wh.read(name)) == types(full.star.table(name)), name
    v2 = wh.publish(full.star, full.session_meta)
    assert wh.published_version() == v2 > v1
    _same_star(wh.star(), full.star)
    empty = Warehouse(spark, tempfile.mkdtemp(prefix="usagelens-wh-"))
    incremental.initialize(empty, None)
    assert empty.read("sessions").count() == 0 and empty.read("api_requests").columns == full.star.api_requests.columns


def test_increments_equal_one_full_load(spark, root):
    texts = _lines()
    lines, directory = lines_df(spark, texts), directory_df(spark, EMPLOYEES)
    full = ingest(lines, directory, persist=False)
    cut = T0 + dt.timedelta(seconds=60 * 4)
    wh = Warehouse(spark, root, session_buckets=4)
    first = ingest(lines.where(F.col("arrived_at") < F.lit(cut)), directory, persist=False)
    wh.publish(first.star, first.session_meta)
    rest = lines.where(F.col("arrived_at") >= F.lit(cut))
    incremental.load_increment(wh, rest)
    _same_star(wh.star(), full.star)
    incremental.load_increment(wh, rest)
    _same_star(wh.star(), full.star)
    assert float(wh.read("api_requests").where("event_id = 'r1'").first().cost_usd) == 1.5


def test_a_replayed_increment_builds_nothing_again(spark, root):
    lines = lines_df(spark, _lines())
    wh = Warehouse(spark, root, session_buckets=4)
    incremental.initialize(wh, directory_df(spark, EMPLOYEES))
    incremental.load_increment(wh, lines)
    loaded = wh.published_version()
    incremental.load_increment(wh, lines)
    assert wh.published_version() == loaded


def test_stream_with_restart_equals_batch(spark, root):
    texts = _lines()
    lines, directory = lines_df(spark, texts), directory_df(spark, EMPLOYEES)
    full = ingest(lines, directory, persist=False)
    landing = os.path.join(root, "landing")
    wh = Warehouse(spark, os.path.join(root, "wh"), session_buckets=4)
    incremental.initialize(wh, directory)
    checkpoint = os.path.join(root, "checkpoint")

    def land(i, lo, hi):
        lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).coalesce(1).write.parquet(f"{landing}/part-{i}")
        time.sleep(1.1)

    land(0, 0, 3)
    land(1, 3, 5)
    start_log_stream(spark, f"{landing}/*", wh, checkpoint).awaitTermination()
    land(2, 5, 8)
    # restart from the same checkpoint: only the new file is read
    start_log_stream(spark, f"{landing}/*", wh, checkpoint).awaitTermination()
    start_log_stream(spark, f"{landing}/*", wh, checkpoint).awaitTermination()
    _same_star(wh.star(), full.star)


def test_upsert_employees_last_export_wins(spark, root):
    rows = [
        (0, "hr/export-2026-09-01.csv", 1, "ana@example.com", "Ana", "Core", "L3", "North"),
        (1, "hr/export-2026-09-01.csv", 2, "bo@example.com", "Bo", "Core", "L2", "North"),
        (2, "hr/export-2026-10-01.csv", 1, " ana@example.com", "Ana", "Payments", "L4", "North"),
        (3, "hr/export-2026-10-01.csv", 2, "", "Nobody", "Core", "L1", "North"),
    ]
    from usagelens import schemas

    directory = spark.createDataFrame(rows, schemas.DIRECTORY_ROWS)
    wh = Warehouse(spark, root)
    incremental.initialize(wh, None)
    out = {r.email: r for r in incremental.upsert_employee_exports(wh, directory).collect()}
    assert sorted(out) == ["ana@example.com", "bo@example.com"]
    assert (out["ana@example.com"].practice, out["ana@example.com"].level_numeric) == ("Payments", 4)


def test_plans_prune_and_stay_on_the_jvm(spark, root):
    lines, directory = lines_df(spark, _lines()), directory_df(spark, EMPLOYEES)
    full = ingest(lines, directory, persist=False)
    wh = Warehouse(spark, root)
    wh.publish(full.star, full.session_meta)
    stored = wh.read("api_requests").where(F.col("date") == F.lit(dt.date(2026, 10, 5))).select("event_id", "cost_usd")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    partitions = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "isnotnull(date" in partitions and "ReadSchema: struct<event_id:string,cost_usd:decimal(18,6)>" in plan
    from usagelens.operators import reports as R

    star = wh.star()
    for df in (R.model_breakdown(R.attributed_requests(star)), R.tool_usage(R.attributed_tools(star)), full.validated):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_an_increment_is_visible_whole_or_not_at_all(spark, root, monkeypatch):
    lines, directory = lines_df(spark, _lines()), directory_df(spark, EMPLOYEES)
    full = ingest(lines, directory, persist=False)
    before = ingest(lines.where("line_id < 4"), directory, persist=False)
    wh = Warehouse(spark, root, session_buckets=4)
    first = wh.publish(before.star, before.session_meta)
    rest = lines.where("line_id >= 4")

    def lost(*_):
        raise RuntimeError("executors lost")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "daily_cost_summary", lost)
        with pytest.raises(RuntimeError):
            incremental.load_increment(wh, rest)
    # The facts were written, but no reader sees them.
    _same_star(wh.star(), before.star)
    incremental.load_increment(wh, rest)
    _same_star(wh.star(), full.star)
    # A report that started on the earlier version ends on it.
    _same_star(wh.star(first), before.star)


def test_a_load_reads_only_the_id_files_of_its_own_ids(spark, root):
    done = ingest(lines_df(spark, _lines()), directory_df(spark, EMPLOYEES), persist=False)
    wh = Warehouse(spark, root)
    wh.publish(done.star, done.session_meta)
    ids = wh.read("event_ids")
    assert {(r.fact_table, r.event_id) for r in ids.collect()} == {
        (t, r.event_id) for t in FACT_TABLES for r in wh.read(t).collect()
    }
    [bucket] = incremental._buckets(ids.where("event_id = 'r1'"), "event_id", wh.snapshot().id_buckets)
    part = wh.read_buckets("event_ids", None, [bucket])
    assert "r1" in {r.event_id for r in part.collect()}
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
