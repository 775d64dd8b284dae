"""Single odd values must not stop a job or go unseen. All values are made up for the tests."""

import dataclasses
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from builders import T0, batch, directory_df, lines_df, message
from usagelens.functions.coercion import lenient_long
from usagelens.functions.timestamps import event_time
from usagelens.operators import reports
from usagelens.plans import incremental
from usagelens.plans.ingestion import ingest, spread, validate_lines
from usagelens.sources.logs import decode_event_messages, explode_log_events, parse_log_batches
from usagelens.sources.warehouse import Warehouse

EMPLOYEES = [("ana@example.com", "Ana", "Core", "L3", "North")]


def one_event(spark, text):
    return explode_log_events(parse_log_batches(lines_df(spark, [batch(("m", text))])))


def test_repeated_keys_keep_the_last_value(spark):
    line = '{"logEvents": [], "logEvents": [{"id": "a", "id": "b", "message": "{}"}]}'
    events = explode_log_events(parse_log_batches(lines_df(spark, [line]))).collect()
    assert [e.event_id for e in events] == ["b"]


def test_values_that_are_no_strings_keep_their_json_text(spark):
    attributes = '{"a": 100.0, "b": {"z": 1, "a": [true]}, "c": "x", "d": null, "e": 1, "e": 7.0}'
    line = batch(("m", '{"attributes": %s, "resource": {"r": "100.0"}}' % attributes))
    event = decode_event_messages(explode_log_events(parse_log_batches(lines_df(spark, [line])))).first()
    assert event.attributes == {"a": "100.0", "b": '{"z":1,"a":[true]}', "c": "x", "e": "7.0"}
    assert event.resource == {"r": "100.0"}


def test_numbers_stay_as_they_were_written(spark):
    numbers = '{"a": 1.50, "b": 1e3, "c": 12345678901234567890.10, "d": "1.50", "e": [1.50, "2.0", {"f": -0.0}], "g": "\\\\\\" 1.0"}'
    line = batch(("i", '{"attributes": %s}' % numbers)).replace('"id": "i"', '"id": 100.0')
    line = line.replace("[{", '[7.0, {"id": "s"}, {"id": null}, {}, {"id": {"k": 1.50}}, {', 1)
    events = explode_log_events(parse_log_batches(lines_df(spark, [line])))
    assert [(e.position, e.event_id) for e in events.collect()] == [(1, "s"), (2, ""), (3, ""), (4, '{"k":1.50}'), (5, "100.0")]
    assert decode_event_messages(events).first().attributes == {
        "a": "1.50", "b": "1e3", "c": "12345678901234567890.10", "d": "1.50", "e": '[1.50,"2.0",{"f":-0.0}]', "g": '\\" 1.0',
    }


def test_strings_and_numbers_of_any_size_are_kept(spark):
    digits, deep = "1" * 2000, "[" * 400 + "]" * 400
    event = decode_event_messages(one_event(spark, '{"attributes": {"n": %s, "deep": %s}}' % (digits, deep))).first()
    assert event.attributes == {"n": digits, "deep": deep}
    event = decode_event_messages(one_event(spark, '{"attributes": {"prompt": "%s"}}' % ("x" * 21_000_000)))
    assert event.select(F.length(F.col("attributes")["prompt"])).first()[0] == 21_000_000


def test_text_that_is_almost_json_is_no_batch(spark):
    bad = ["{'a': 1}", '{"a": NaN}', '{"a": 1} {}', '{"a": 1', "[1]", "null", "", '{"a": %s}' % ("[" * 5000 + "]" * 5000), '{"a": 01}', '{"a": "tab\there"}']
    assert parse_log_batches(lines_df(spark, bad)).count() == 0


def test_a_replay_restores_sessions_that_an_interrupted_load_lost(spark):
    lines = lines_df(spark, [batch(("r1", message("api_request"))), batch(("r2", message("api_request", session="s2")))])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="usagelens-lost-"), session_buckets=1)
    done = ingest(lines, directory_df(spark, EMPLOYEES))
    without_sessions = dataclasses.replace(done.star, sessions=done.star.sessions.limit(0))
    warehouse.publish(without_sessions, done.session_meta)
    incremental.load_increment(warehouse, lines.where("line_id = 1"))
    assert sorted(r.session_id for r in warehouse.read("sessions").collect()) == ["s1", "s2"]


def test_numbers_and_times_at_the_edge(spark):
    rows = spark.createDataFrame([("9223372036854775808",), ("-9223372036854775808",)], "raw string")
    assert [r[0] for r in rows.select(lenient_long(F.col("raw"))).collect()] == [None, -(2**63)]
    times = spark.createDataFrame([("2026-10-05T09:30:00Z",), ("2026-10-05T09:30:00Z\n",)], "raw string")
    assert [r[0] for r in times.select(event_time(F.col("raw"))["valid"]).collect()] == [True, False]


def test_a_cost_too_large_to_store_counts_as_none(spark):
    lines = lines_df(spark, [batch(("a", message("api_request", cost_usd="1e12")), ("b", message("api_request", cost_usd="2")))])
    star = ingest(lines, directory_df(spark, EMPLOYEES)).star
    assert {r.event_id: float(r.cost_usd) for r in star.api_requests.collect()} == {"a": 0.0, "b": 2.0}


def test_tool_matrix_tells_names_apart(spark):
    rows = [("Core", "Bash", 2), ("Core", "bash", 3), ("Pay", "a`b", 1)]
    grid = reports.tool_mix_matrix(spark.createDataFrame(rows, "practice string, tool_name string, cnt bigint")).collect()
    assert {(r.practice, r.tool_name): r.cnt for r in grid} == {
        ("Core", "Bash"): 2, ("Core", "bash"): 3, ("Core", "a`b"): 0, ("Pay", "Bash"): 0, ("Pay", "bash"): 0, ("Pay", "a`b"): 1,
    }


def test_rollup_loses_a_session_that_moves_to_an_unknown_owner(spark):
    first = lines_df(spark, [batch(("r1", message("api_request", cost_usd="1.5")))])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="usagelens-moved-"))
    done = ingest(first, directory_df(spark, EMPLOYEES))
    warehouse.publish(done.star, done.session_meta)
    assert warehouse.read("daily_cost_summary").count() == 1
    earlier = message("user_prompt", email="ghost@example.com", ts="2026-10-05T08:00:00Z")
    late = lines_df(spark, [batch(("p0", earlier))], start=T0 + dt.timedelta(days=1)).withColumn("line_id", F.lit(99).cast("bigint"))
    incremental.load_increment(warehouse, late)
    assert warehouse.read("daily_cost_summary").count() == 0


def test_weeks_prompts_clients_and_retention(spark):
    days = [(dt.date(2026, 12, 31), "Core", 1.0, 1), (dt.date(2027, 1, 1), "Core", 2.0, 3), (dt.date(2027, 1, 4), "Core", 4.0, 1)]
    daily = spark.createDataFrame(days, "date date, practice string, total_cost double, total_requests bigint")
    weeks = {tuple(r) for r in reports.weekly_cost_by_practice(daily).collect()}
    assert weeks == {(dt.date(2026, 12, 28), 2026, 53, "Core", 3.0, 4), (dt.date(2027, 1, 4), 2027, 1, "Core", 4.0, 1)}
    prompts = spark.createDataFrame([("s", 1), ("s", 2), ("s", 3), ("s", 10)], "session_id string, prompt_length bigint")
    assert tuple(reports.session_prompt_stats(prompts).first()) == ("s", 4, 1, 1.75, 2.5, 4.75, 10, 4.0)
    at = [dt.datetime(2026, 10, d, 12) for d in (5, 6, 12, 13)]
    sessions = spark.createDataFrame(
        [("a", "u", "tty", None, "1", at[0]), ("b", "v", "tty", None, "1", at[1]), ("c", "u", "tty", "", "1", at[2]), ("d", "x", "t", "", "1", at[3])],
        "session_id string, user_email string, terminal_type string, os_type string, service_version string, start_time timestamp",
    )
    requests = spark.createDataFrame([("a",), ("a",), ("c",)], "session_id string")
    assert {tuple(r) for r in reports.client_mix(sessions, requests).collect()} == {
        ("tty", None, "1", 2, 2), ("tty", "", "1", 1, 1), ("t", "", "1", 1, 0),
    }
    staff = spark.createDataFrame([("u",), ("v",)], "email string")
    monday = dt.date(2026, 10, 5)
    assert {tuple(r) for r in reports.user_retention(sessions, staff).collect()} == {(monday, 0, 2, 2, 100.0), (monday, 1, 1, 2, 50.0)}


def test_plain_messages_read_in_one_step_are_read_as_all_others(spark):
    # Made up for the test: the last member of each second message sends it the general way.
    plain = [
        '{"body": "a\\n\\u00e9\\ud83d\\ude00", "attributes": {"k": "1", "": "x\\"y"}, "resource": {}, "scope": {"version": "2"}',
        '{"attributes": {"k": "1", "k": "2"}, "resource": {"r": "s"}, "other": {"a": "b"}', '{"body": ""', '{"scope": {"name": "n"}',
    ]
    odd = ['{"body": {"a": "b"}}', '{"attributes": "text"}', '{"scope": "text"}', '{"body": "a"} {}', '{"body": "\t"}', '{"body": "\\x"}', '{"body": "a",}']
    texts = [text for start in plain for text in (start + "}", start + ', "n": 1}')] + odd
    events = spark.createDataFrame([(k, 0, None, "", t) for k, t in enumerate(texts)], "line_id long, position int, arrived_at timestamp, event_id string, message string")
    found = {r.line_id: r[4:] for r in decode_event_messages(events).collect()}
    for k in range(0, 2 * len(plain), 2):
        assert found[k] == found[k + 1]
    assert found[2][1] == {"k": "2"}
    assert {k - 2 * len(plain): found[k] for k in found if k >= 2 * len(plain)} == {
        0: ('{"a":"b"}', {}, {}, ""), 1: ("", {}, {}, ""), 2: ("", {}, {}, ""),
    }


def test_named_keys_are_read_as_in_the_whole_maps(spark):
    # Made up for the test: messages of strings, then others, faulty ones too.
    texts = [
        '{"body": "b", "attributes": {"a.b": "1", "a.b": "x\\u00e9", "c": ""}, "resource": {"r": "s"}, "scope": {}}', '{"body": "b"}',
        '{"attributes": {"a.b": 1.50, "c": null}, "resource": {"r": {"s": [1]}}}', '{"attributes": {"a.b": {"c": "d"}}, "resource": "r"}',
        '{"attributes": {"z": "\\x", "a.b": "1"}}', '{"attributes": {"z": "\t", "a.b": "1"}}', '{"attributes": {"a.b": "1"}} {}',
    ]
    events = spark.createDataFrame([(k, 0, None, "", t) for k, t in enumerate(texts)], "line_id long, position int, arrived_at timestamp, event_id string, message string")
    whole = {r.line_id: (r.body, r.attributes.get("a.b"), r.attributes.get("c"), r.resource.get("r")) for r in decode_event_messages(events).collect()}
    named = decode_event_messages(events, ("a.b", "c"), ("r",)).collect()
    assert {r.line_id: (r.body, *r.attributes, *r.resource) for r in named} == whole
    assert sorted(whole) == [0, 1, 2, 3] and whole[0] == ("b", "xé", "", "s") and whole[2][1] == "1.50"


def test_lines_of_one_row_group_are_decoded_by_many_tasks(spark):
    text = F.concat(*(F.sha2(F.concat("line_id", F.lit(f"-{k}")), 512) for k in range(10)))
    lines = spark.range(20_000).withColumnRenamed("id", "line_id").coalesce(1).withColumn("text", text)
    # As many parts as there are tasks, nearly all empty.
    lines = lines.union(spark.range(100).select("id", F.lit("")).limit(0).repartition(64))
    parts = spread(lines).groupBy(F.spark_partition_id()).agg(F.count("*").alias("lines"), F.max("text")).collect()
    assert max(r.lines for r in parts) < 20_000


def test_json_is_read_before_rows_are_exploded(spark):
    """Spark doesn't compile the expressions of an explode, so decoding inside one is slow."""
    plan = validate_lines(lines_df(spark, [batch(("e1", message("user_prompt")))]))._jdf.queryExecution().optimizedPlan().toString()
    exploded = [line for line in plan.splitlines() if "Generate " in line]
    assert len(exploded) == 3
    assert not [line for line in exploded if "from_json" in line or "variant_get" in line]
