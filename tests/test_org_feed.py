"""Permissive profile loading and strict-read reasons on lines built here (made up)."""

from __future__ import annotations

import datetime as dt
import decimal

from stakeflow.sources import org_feed

LINES = [
    (1, '{"company_name": "Alder", "founded_on": "2011-04", "funding_total_usd": "1,000", "funding_rounds": 3}'),
    (2, '{"company_name": "Birch", "founded_on": "", "funding_total_usd": 12345678901, "city": null}'),
    (3, '{"company_name": "Cedar", "last_funding_on": 2011, "funding_total_usd": 2.5'),
    (4, '{"city": "Lund", "founded_on": " 2011 "}'),
    (5, '{"company_name": 7, "description": "caf\\u00e9"}'),
]


def feed(spark):
    return spark.createDataFrame([(i, "f.json", s) for i, s in LINES], "line_id long, source_file string, line string")


def test_load(spark):
    rows = {r["line_id"]: r for r in org_feed.load_org_profiles(feed(spark)).collect()}
    assert rows[1]["founded_on"] == dt.date(2011, 4, 1)
    assert rows[1]["funding_total_usd"] == decimal.Decimal(1000)
    assert rows[1]["funding_rounds"] == "3"
    assert rows[2]["founded_on"] is None and rows[2]["funding_total_usd"] is None
    assert rows[2]["company_name"] == "Birch"
    assert all(rows[3][c] is None for c in org_feed.PROFILE_COLUMNS)
    assert rows[4]["founded_on"] is None and rows[4]["city"] == "Lund"
    assert rows[5]["company_name"] == "7" and rows[5]["description"] == "café"


def test_validate(spark):
    got = {(r["line_id"], r["reason"], r["field"]) for r in org_feed.validate_org_feed(feed(spark)).collect()}
    assert got == {(2, "bad_value", "founded_on"), (3, "malformed", None),
                   (4, "missing_name", None), (5, "missing_name", None)}


def test_text_after_the_object_is_malformed(spark):
    lines = ['{"company_name": "A"} xyz}', '{"company_name": "A"}{"city": "B"}', '{"company_name": "A"}, {"city": "B"}',
             ' {"company_name": "A"} ']
    table = spark.createDataFrame([(i, "f.json", s) for i, s in enumerate(lines)],
                                  "line_id long, source_file string, line string")
    assert {r["line_id"] for r in org_feed.malformed_org_lines(table).collect()} == {0, 1, 2}
