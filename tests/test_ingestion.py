"""Decoding, validation, typing, deduplication and dimensions on hand-built rows.

Every log line, email and id below is made up for the tests.
"""

import datetime as dt

from builders import batch, directory_df, lines_df, message
from usagelens.operators import dimensions, facts, validate
from usagelens.plans.ingestion import ingest, ingestion_report, validate_lines
from usagelens.sources import logs


def test_read_log_batches_skips_non_objects(spark):
    good = batch(("a", message("user_prompt")), 5, ("b", message("user_prompt")))
    texts = [
        "",
        "   ",
        "[1]",
        "null",
        "42",
        '"text"',
        "{}",
        good[:-10],
        good + " trailing",
        good + "}",
        '{"logEvents": null}',
        '{"logEvents": "x", "logStream": 7}',
        "  " + good + "\t",
        good,
    ]
    got = logs.read_log_batches(lines_df(spark, texts)).orderBy("line_id").collect()
    assert [(r.line_id, r.event_count, r.log_stream) for r in got] == [
        (6, 0, None),
        (10, 0, None),
        (11, 0, None),
        (12, 2, "collector-01"),
        (13, 2, "collector-01"),
    ]


def test_explode_keeps_positions_and_ids(spark):
    line = batch(
        ("a", message("user_prompt")),
        "not an object",
        {"id": 17, "message": message("user_prompt")},
        {"id": None, "message": message("user_prompt")},
        {"message": 3},
    )
    ev = logs.explode_log_events(logs.parse_log_batches(lines_df(spark, [line]))).orderBy("position").collect()
    assert [(r.position, r.event_id, r.message is None) for r in ev] == [
        (0, "a", False),
        (2, "17", False),
        (3, "", False),
        (4, "", True),
    ]


def test_decode_skips_bad_messages_only(spark):
    ok = message("api_request", model="m", cost_usd=1, flag=True, nested={"x": [1, 2]}, gone=None)
    line = batch(
        ("1", ok),
        ("2", ""),
        ("3", "not json"),
        ("4", "[1, 2]"),
        ("5", ok[:-5]),
        ("6", ok + " extra"),
        ("7", "{}"),
        {"id": "8", "message": None},
    )
    dec = logs.decode_event_messages(logs.explode_log_events(logs.parse_log_batches(lines_df(spark, [line]))))
    rows = {r.event_id: r for r in dec.collect()}
    assert sorted(rows) == ["1", "7"]
    a = rows["1"].attributes
    assert a["model"] == "m" and a["cost_usd"] == "1" and a["flag"] == "true"
    assert a["nested"] == '{"x":[1,2]}' and "gone" not in a
    assert rows["1"].scope_version == "2.0" and rows["1"].resource["os.type"] == "linux"
    assert (rows["7"].body, rows["7"].attributes, rows["7"].scope_version) == ("", {}, "")


def test_validation_order_and_wording(spark):
    line = batch(
        ("u", message("heartbeat")),
        ("case", message("api_request", prefix="DevAssist.")),
        ("e", message("api_request", email="")),
        ("n", message("api_request", email=None)),
        ("sp", message("api_request", email="   ")),
        ("s", message("api_request", session="")),
        ("t", message("api_request", ts="2026-10-05")),
        ("t2", message("api_request", ts=None)),
        ("v", message("api_request")),
    )
    v = validate_lines(lines_df(spark, [line]))
    got = {r.event_id: r.rejection_reason for r in v.collect()}
    assert got == {
        "u": "Unknown event type: devassist.heartbeat",
        "case": "Unknown event type: DevAssist.api_request",
        "e": "Missing user.email in event e",
        "n": "Missing user.email in event n",
        "sp": None,
        "s": "Missing session.id in event s",
        "t": "Unparseable timestamp '2026-10-05' in event t",
        "t2": "Unparseable timestamp '' in event t2",
        "v": None,
    }


def test_typing_defaults(spark):
    line = batch(
        ("r1", message("api_request", model=None, cost_usd="-1", input_tokens="-2.7", output_tokens="1e3", duration_ms="inf")),
        ("r2", message("api_request", cost_usd="nan", cache_read_tokens=" 42", cache_creation_tokens="0x1F")),
        ("r3", message("api_request", model=" vega", cost_usd="0.0000005")),
        ("d1", message("tool_decision", tool_name=None, decision="accepted", source="auto", decision_type="x")),
        ("x1", message("tool_result", tool_name="Bash", success="True", duration_ms="12.9", decision_type="accept", decision_source="cfg")),
        ("x2", message("tool_result", tool_name="Bash", success="true", tool_result_size_bytes="n/a")),
        ("x3", message("tool_result", tool_name="Bash")),
        ("p1", message("user_prompt", prompt_length="50", prompt="secret text")),
        ("e1", message("api_error", error=None, status_code="undefined", attempt="n/a")),
        ("e2", message("api_error", model="m", error="boom", attempt="2")),
    )
    v = validate_lines(lines_df(spark, [line]))
    req = {r.event_id: r for r in facts.api_requests(v).collect()}
    assert req["r1"].model == "unknown" and float(req["r1"].cost_usd) == 0.0
    assert (req["r1"].input_tokens, req["r1"].output_tokens, req["r1"].duration_ms) == (-2, 1000, 0)
    assert float(req["r2"].cost_usd) == 0.0 and req["r2"].cache_read_tokens == 42 and req["r2"].cache_creation_tokens == 0
    assert req["r3"].model == " vega" and str(req["r3"].cost_usd) in ("0.000001", "0.000000", "1E-6")
    tools = {r.event_id: r for r in facts.tool_events(v).collect()}
    d = tools["d1"]
    assert (d.event_type, d.tool_name, d.decision, d.decision_source, d.success) == ("tool_decision", "unknown", "accepted", "auto", None)
    x = tools["x1"]
    assert (x.decision, x.decision_source, x.success, x.duration_ms, x.result_size_bytes) == ("accept", "cfg", 0, 12, None)
    assert tools["x2"].success == 1 and tools["x2"].result_size_bytes is None
    assert tools["x3"].success is None and tools["x3"].duration_ms is None
    prompts = facts.user_prompts(v)
    assert "prompt" not in prompts.columns and prompts.first().prompt_length == 50
    err = {r.event_id: r for r in facts.api_errors(v).collect()}
    assert (err["e1"].model, err["e1"].error_message, err["e1"].status_code, err["e1"].attempt) == ("unknown", "unknown error", "undefined", 1)
    assert (err["e2"].error_message, err["e2"].status_code, err["e2"].attempt) == ("boom", None, 2)


def test_first_arrival_per_table(spark):
    l1 = batch(("dup", message("api_request", cost_usd="1")), ("dup", message("user_prompt")))
    l2 = batch(("dup", message("api_request", cost_usd="2")), ("", message("api_request", cost_usd="3")))
    l3 = batch(("", message("api_request", cost_usd="4")))
    v = validate_lines(lines_df(spark, [l1, l2, l3]))
    req = {r.event_id: float(r.cost_usd) for r in facts.api_requests(v).collect()}
    assert req == {"dup": 1.0, "": 3.0}
    assert facts.user_prompts(v).count() == 1
    kept = facts.dedup_events(validate.route_events(v)).collect()
    assert sorted((r.target_table, r.event_id, r.line_id, r.position) for r in kept) == [
        ("api_requests", "", 1, 1),
        ("api_requests", "dup", 0, 0),
        ("user_prompts", "dup", 0, 1),
    ]


def test_arrival_order_not_event_time(spark):
    # The later-arriving copy has the earlier event time; the first arrival still wins.
    early = batch(("x", message("api_request", cost_usd="1", ts="2026-10-05T10:00:00Z")))
    late = batch(("x", message("api_request", cost_usd="2", ts="2026-10-05T09:00:00Z")))
    v = validate_lines(lines_df(spark, [early, late]))
    assert float(facts.api_requests(v).first().cost_usd) == 1.0


def test_sessions_bounds_turns_and_owner(spark):
    l1 = batch(
        ("p", message("user_prompt", session="s1", ts="2026-10-05T09:00:00Z", email="bo@example.com")),
        ("r", message("api_request", session="s1", ts="2026-10-05T09:02:00Z", email="other@example.com")),
    )
    l2 = batch(("p", message("user_prompt", session="s1", ts="2026-10-05T09:05:00Z", email="bo@example.com")))
    v = validate_lines(lines_df(spark, [l1, l2]))
    meta = dimensions.session_meta(v)
    s = dimensions.sessions(meta, facts.user_prompts(v)).first()
    assert s.duration_seconds == 300.0 and s.num_turns == 1 and s.user_email == "bo@example.com"
    assert s.start_time == dt.datetime(2026, 10, 5, 9, 0) and s.os_type == "linux"


def test_clean_employees(spark):
    rows = [
        ("a@example.com", "A", "Core", "LL7", "North"),
        ("b@example.com", "B", "Core", "l5", "North"),
        ("c@example.com", "C", "Core", "", "North"),
        ("d@example.com", "D", "Core", "L05", "North"),
        ("e@example.com", "E", "Core", "L 4", "North"),
        ("f@example.com", "F", "Core", "7", "North"),
        ("g@example.com", "G", "Core", "Level3", "North"),
        ("h@example.com", "H", "Core", None, None),
        ("   ", "Nobody", "Core", "L1", "North"),
        ("\ta@example.com ", " A2 ", "\tPayments", "L8", "South "),
        ("A@example.com", "Upper", "Core", "L2", "North"),
    ]
    emp = {r.email: r for r in dimensions.clean_employees(directory_df(spark, rows)).collect()}
    assert sorted(emp) == ["A@example.com"] + [f"{c}@example.com" for c in "abcdefgh"]
    assert (emp["a@example.com"].full_name, emp["a@example.com"].practice, emp["a@example.com"].level_numeric) == ("A2", "Payments", 8)
    assert emp["a@example.com"].location == "South"
    assert [emp[f"{c}@example.com"].level_numeric for c in "bcdefgh"] == [0, 0, 5, 4, 7, 0, 0]
    assert emp["h@example.com"].level == "" and emp["h@example.com"].location == ""


def test_ingestion_report_counts(spark):
    good = batch(("v", message("api_request")), ("v", message("api_request")), ("u", message("heartbeat")))
    texts = ["not json", good]
    ing = ingest(lines_df(spark, texts), directory_df(spark, [("ana@example.com", "Ana", "Core", "L3", "North")]), persist=False)
    r = ingestion_report(ing).first()
    assert (r.total_events_parsed, r.events_loaded, r.events_rejected, r.employees_loaded) == (3, 2, 1, 1)
    assert ing.star.api_requests.count() == 1 and r.sessions_created == 1 and r.daily_summary_rows == 1


def test_prompt_text_is_dropped_before_persisting(spark):
    # The prompt below is made up for the test.
    line = batch(("p", message("user_prompt", prompt_length="11", prompt="made-up prompt")))
    v = validate_lines(lines_df(spark, [line])).first()
    assert "prompt" not in v.attributes and v.attributes["prompt_length"] == "11"
    assert all("made-up prompt" not in str(x) for x in v)
