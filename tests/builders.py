"""Builders of small input tables for tests.

All names, emails, sessions and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from usagelens import schemas

T0 = dt.datetime(2026, 10, 5, 12, 0, 0)


def message(kind, email="ana@example.com", session="s1", ts="2026-10-05T09:30:00.000Z", prefix="devassist.", **attrs):
    a = {}
    if email is not None:
        a["user.email"] = email
    if session is not None:
        a["session.id"] = session
    if ts is not None:
        a["event.timestamp"] = ts
    a.update(attrs)
    return json.dumps(
        {
            "body": prefix + kind,
            "attributes": a,
            "resource": {"os.type": "linux", "host.arch": "x86_64", "os.version": "6.1", "service.version": "2.0"},
            "scope": {"name": "devassist.events", "version": "2.0"},
        }
    )


def batch(*events, stream="collector-01"):
    """A log batch line; each event is (id, message text) or a raw element."""
    elems = []
    for e in events:
        if isinstance(e, tuple):
            elems.append({"id": e[0], "timestamp": 0, "message": e[1]})
        else:
            elems.append(e)
    return json.dumps({"messageType": "DATA_MESSAGE", "logStream": stream, "logEvents": elems})


def lines_df(spark, texts, start=T0, step_seconds=60):
    """Log-lines rows from texts, arriving in list order one step apart."""
    rows = [
        (i, f"landing/{i}.jsonl", 1, "collector-01", start + dt.timedelta(seconds=step_seconds * i), t)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def directory_df(spark, rows):
    """Directory rows: tuples (email, full_name, practice, level, location), row_id in order."""
    data = [(i, "hr/export-2026-09-28.csv", i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schemas.DIRECTORY_ROWS)


def filters_df(spark, rows):
    """Filter sets: tuples (filter_id, date_from, date_to, practices, levels, models)."""
    data = [(fid, f"view {fid}", a, b, p, lv, m) for fid, a, b, p, lv, m in rows]
    return spark.createDataFrame(data, schemas.REPORT_FILTERS)
