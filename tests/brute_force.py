"""A small, obviously-correct Python model of ingestion, used to check the Spark jobs.

It follows the documented rules one row at a time with the standard
library's ``json`` module and plain dicts, so it shares no code with the
library.  Only suitable for test-sized inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

PREFIX = "devassist."
KINDS = ("api_request", "tool_decision", "tool_result", "user_prompt", "api_error")
TABLE = {
    "api_request": "api_requests",
    "tool_decision": "tool_events",
    "tool_result": "tool_events",
    "user_prompt": "user_prompts",
    "api_error": "api_errors",
}
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_NUM = re.compile(r"^[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?$")
_TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})$")


def strip(s: str) -> str:
    return s.strip(_WS)


def _reject_constant(_name):
    raise ValueError("non-standard number")


def one_object(text):
    """The object when ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(strip(text), parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_text(v):
    """Strings as is, other values as compact JSON text, None for null."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def as_map(v):
    if not isinstance(v, dict):
        return {}
    return {k: json_text(x) for k, x in v.items() if x is not None}


def lenient_double(raw):
    if raw is None:
        return None
    s = strip(raw)
    if not _NUM.match(s):
        return None
    d = float(s.replace("_", ""))
    return d if math.isfinite(d) else None


def lenient_long(raw):
    d = lenient_double(raw)
    if d is None:
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def event_time(raw):
    if raw is None:
        return None
    m = _TS.match(raw)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micro = int((frac or "")[:6].ljust(6, "0"))
    try:
        tz = dt.timezone.utc
        if zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro, tzinfo=tz)
    except ValueError:
        return None
    instant = local.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return instant, dt.date(int(y), int(mo), int(d)), int(h)


def decode(lines):
    """``lines``: iterable of dicts with line_id, arrived_at, text.  Returns decoded event dicts."""
    out = []
    for line in lines:
        batch = one_object(line["text"])
        if batch is None:
            continue
        events = batch.get("logEvents")
        if not isinstance(events, list):
            continue
        for pos, e in enumerate(events):
            if not isinstance(e, dict):
                continue
            eid = e.get("id")
            event_id = "" if eid is None else json_text(eid)
            msg = e.get("message")
            m = one_object(msg) if isinstance(msg, str) else None
            if m is None:
                continue
            body = m.get("body")
            scope = m.get("scope")
            version = scope.get("version") if isinstance(scope, dict) else None
            out.append(
                dict(
                    line_id=line["line_id"],
                    position=pos,
                    arrived_at=line["arrived_at"],
                    event_id=event_id,
                    body="" if body is None else json_text(body),
                    attributes=as_map(m.get("attributes")),
                    resource=as_map(m.get("resource")),
                    scope_version="" if version is None else json_text(version),
                )
            )
    return out


def validate(ev):
    body = ev["body"]
    kind = next((k for k in KINDS if body == PREFIX + k), None)
    a = ev["attributes"]
    t = event_time(a.get("event.timestamp"))
    if kind is None:
        reason = f"Unknown event type: {body}"
    elif not a.get("user.email"):
        reason = f"Missing user.email in event {ev['event_id']}"
    elif not a.get("session.id"):
        reason = f"Missing session.id in event {ev['event_id']}"
    elif t is None:
        reason = f"Unparseable timestamp '{a.get('event.timestamp') or ''}' in event {ev['event_id']}"
    else:
        reason = None
    return dict(ev, event_kind=kind, rejection_reason=reason, time=t)


def _cost(raw):
    d = lenient_double(raw)
    d = 0.0 if d is None or d < 0 else d
    return Decimal(repr(d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def typed(ev):
    a = ev["attributes"]
    ts, date, hour = ev["time"]
    row = dict(event_id=ev["event_id"], session_id=a["session.id"], timestamp=ts, date=date, hour=hour)
    kind = ev["event_kind"]

    def long_or(name, default):
        v = lenient_long(a.get(name))
        return default if v is None else v

    if kind == "api_request":
        row.update(
            model=a.get("model", "unknown"),
            cost_usd=_cost(a.get("cost_usd")),
            duration_ms=long_or("duration_ms", 0),
            input_tokens=long_or("input_tokens", 0),
            output_tokens=long_or("output_tokens", 0),
            cache_read_tokens=long_or("cache_read_tokens", 0),
            cache_creation_tokens=long_or("cache_creation_tokens", 0),
        )
    elif kind == "tool_decision":
        row.update(
            event_type=kind, tool_name=a.get("tool_name", "unknown"), decision=a.get("decision"),
            decision_source=a.get("source"), success=None, duration_ms=None, result_size_bytes=None,
        )
    elif kind == "tool_result":
        s = a.get("success")
        row.update(
            event_type=kind, tool_name=a.get("tool_name", "unknown"), decision=a.get("decision_type"),
            decision_source=a.get("decision_source"), success=None if s is None else int(s == "true"),
            duration_ms=long_or("duration_ms", None), result_size_bytes=long_or("tool_result_size_bytes", None),
        )
    elif kind == "user_prompt":
        row.update(prompt_length=long_or("prompt_length", 0))
    else:
        row.update(
            model=a.get("model", "unknown"), error_message=a.get("error", "unknown error"),
            status_code=a.get("status_code"), duration_ms=long_or("duration_ms", 0), attempt=long_or("attempt", 1),
        )
    return row


def ingest(lines, directory):
    """Returns a dict of tables (lists of dicts) and the validated events."""
    validated = [validate(e) for e in decode(lines)]
    valid = [e for e in validated if e["rejection_reason"] is None]
    order = sorted(valid, key=lambda e: (e["arrived_at"], e["line_id"], e["position"]))
    tables = {t: {} for t in ("api_requests", "tool_events", "user_prompts", "api_errors")}
    for e in order:
        t = TABLE[e["event_kind"]]
        if e["event_id"] not in tables[t]:
            tables[t][e["event_id"]] = typed(e)
    out = {t: list(rows.values()) for t, rows in tables.items()}

    emp = {}
    for r in sorted(directory, key=lambda r: r["row_id"]):
        cells = {c: strip(r[c] or "") for c in ("email", "full_name", "practice", "level", "location")}
        if cells["email"]:
            emp[cells["email"]] = cells
    for cells in emp.values():
        rest = cells["level"].lstrip("L")
        try:
            n = int(rest) if re.fullmatch(r"\s*[+-]?[0-9]+(?:_[0-9]+)*\s*", rest) else 0
        except ValueError:
            n = 0
        cells["level_numeric"] = n
    out["employees"] = list(emp.values())

    turns = {}
    for p in out["user_prompts"]:
        turns[p["session_id"]] = turns.get(p["session_id"], 0) + 1
    sess = {}
    for e in valid:
        a, r = e["attributes"], e["resource"]
        sid = a["session.id"]
        key = (e["time"][0], e["arrived_at"], e["line_id"], e["position"])
        s = sess.setdefault(sid, dict(start=e["time"][0], end=e["time"][0], first=None, key=None))
        s["start"] = min(s["start"], e["time"][0])
        s["end"] = max(s["end"], e["time"][0])
        if s["key"] is None or key < s["key"]:
            s["key"] = key
            s["first"] = dict(
                user_email=a.get("user.email"), terminal_type=a.get("terminal.type"), os_type=r.get("os.type"),
                host_arch=r.get("host.arch"), os_version=r.get("os.version"),
                service_version=r.get("service.version"), organization_id=a.get("organization.id"),
            )
    out["sessions"] = [
        dict(
            session_id=sid, start_time=s["start"], end_time=s["end"],
            duration_seconds=(s["end"] - s["start"]).total_seconds(), num_turns=turns.get(sid, 0), **s["first"],
        )
        for sid, s in sess.items()
    ]
    return out, validated


def attributed(fact_rows, tables):
    owner = {s["session_id"]: s["user_email"] for s in tables["sessions"]}
    emp = {e["email"]: e for e in tables["employees"]}
    out = []
    for f in fact_rows:
        email = owner.get(f["session_id"])
        if email in emp:
            e = emp[email]
            out.append(dict(f, user_email=email, full_name=e["full_name"], practice=e["practice"],
                            level=e["level"], level_numeric=e["level_numeric"], location=e["location"]))
    return out
