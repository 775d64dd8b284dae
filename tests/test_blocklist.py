"""The blocklist report against SQL that tries every rule on every url."""

import os

import duckdb
import pytest

from usagelens.operators.blocklist import url_blocklist_report
from usagelens.sql import reference_sql

# Made-up urls and patterns.
URLS = [
    "https://bets.example.com/en/1", "http://user:pw@www.Bets.example.com:8080/en?x", "https://mybets.example.com/", "https://example.org",
    "https://example.org/english", "https://example.org/en/", "https://example.org/EN", "ftp://a.b.example.org/en/5#x://y", "no host", "https:///en", None, "",
]
PATTERNS = [
    ("spam", "bets.example.com"), ("spam", " BETS.example.com/\t"), ("spam", "bets.example.com/en"), ("adult", "example.org/en/"),
    ("adult", "example.org/En"), ("trackers", ""), ("trackers", "# reviewed"), ("gambling", "com"), ("gambling", "org/en"), ("gambling", "/en"),
]


def reference(pages, url_blocklist):
    con = duckdb.connect()
    con.register("pages", pages)
    con.register("url_blocklist", url_blocklist)
    return sorted(con.sql(reference_sql("url_blocklist_report")).fetchall(), key=str)


def test_rules_and_lists_of_built_rows(spark):
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(URLS * 2)], "page_id bigint, url string")
    rules = spark.createDataFrame([(k, name, p) for k, (name, p) in enumerate(PATTERNS)], "rule_id bigint, list_name string, pattern string")
    got = sorted(map(tuple, url_blocklist_report(pages, rules).collect()), key=str)
    assert got == reference(pages.toPandas(), rules.toPandas())
    assert ("rule", "spam", 1, 4, 2) in got and ("list", "trackers", None, 0, 0) in got
    assert url_blocklist_report(pages.limit(0), rules.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, folder):
    pages, rules = (spark.read.parquet(os.path.join(data_root, folder, f"{t}.parquet")) for t in ("pages", "url_blocklist"))
    got = sorted(map(tuple, url_blocklist_report(pages, rules).collect()), key=str)
    assert got == reference(pages.select("page_id", "url").toPandas(), rules.toPandas()) and len(got) > 6
