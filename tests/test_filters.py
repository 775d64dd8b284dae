"""Saved filter sets against a plain comparison of each row with each set, on made-up rows."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators.star import DIMENSIONS, with_filters

LISTED = (("practice", "practices"), ("level", "levels"), ("model", "models"))


def _keeps(row, f, honor):
    if "date" in honor and (f["date_from"] or f["date_to"]):
        if row["date"] is None or (f["date_from"] and row["date"] < f["date_from"]) or (f["date_to"] and row["date"] > f["date_to"]):
            return False
    return all(d not in honor or not f[listed] or row[d] in [v for v in f[listed] if v is not None] for d, listed in LISTED)


@pytest.fixture(scope="module")
def rows_and_sets(spark):
    days = [None, dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2026, 2, 28), dt.date(2029, 7, 4)]
    grid = itertools.product(days, (None, "Core", "Payments"), ("L1", "L2"), (None, "", "small", "large"))
    rows = [dict(n=n, date=d, practice=p, level=lv, model=m) for n, (d, p, lv, m) in enumerate(grid)]
    rng = random.Random(5)
    bounds = days + [dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    options = {
        "practices": (None, [], ["Core"], ["Core", "Core", None, "any"], ["Nowhere"]),
        "levels": (None, [], ["L1", "L2"]),
        "models": (None, [], [""], [None], ["small", "large"]),
    }
    sets = [
        dict(filter_id=i, date_from=rng.choice(bounds), date_to=rng.choice(bounds), **{k: rng.choice(v) for k, v in options.items()})
        for i in range(10_001)
    ]
    fields = schemas.REPORT_FILTERS.fieldNames()
    filters = spark.createDataFrame([tuple(s.get(f) for f in fields) for s in sets], schemas.REPORT_FILTERS)
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "n int, date date, practice string, level string, model string")
    return rows, table, sets, filters


@pytest.mark.parametrize("honor", [DIMENSIONS, ("date",), ("practice",), ("date", "practice", "level")])
def test_each_set_keeps_its_rows_once(rows_and_sets, honor):
    rows, table, sets, filters = rows_and_sets
    got = with_filters(table, filters, honor).groupBy("filter_id").agg(F.sort_array(F.collect_list("n")).alias("kept"))
    want = {s["filter_id"]: [r["n"] for r in rows if _keeps(r, s, honor)] for s in sets}
    assert {r.filter_id: r.kept for r in got.collect()} == {i: kept for i, kept in want.items() if kept}


def test_rows_meet_sets_by_equality(rows_and_sets):
    _, table, _, filters = rows_and_sets
    plan = with_filters(table, filters, ("date",))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
