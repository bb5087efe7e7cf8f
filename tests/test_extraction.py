"""Extraction of listing pages built here; all companies and funds are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from stakeflow.plans import extraction
from stakeflow.plans.extraction import DEFAULT_SITE, OTHER_ROUTES, ROUTES


def _holding(name, country="Norway", entry="Dec 2020", last=""):
    return (f"<tr><td><span><a>{name}</a></span></td><td><span>Tech</span></td><td><span>{country}</span></td>"
            f"<td><div><a>Fund I</a></div></td><td><div><div>{entry}</div></div></td><td>{last}</td></tr>")


def _table(*rows):
    return f"<table><thead><tr><th>Head</th></tr></thead><tbody>{''.join(rows)}</tbody></table>"


def _fund(name, year="2019"):
    return f"<tr><td><a>{name}</a></td><td>{year}</td><td>EUR 5m</td><td>Invested</td></tr>"


GOALS, SOLD = "<span>Goal 3,Goal 9, Goal 5</span>", "<div><div> May 2022 </div></div>"
PAGES = [
    # id, path, day of the fetch, status, html
    (1, ROUTES["current"], 1, 200, _table(_holding("Old", last=GOALS))),
    (2, ROUTES["current"], 2, 200, _table(_holding("Alder", " Norway", " Mar 2021 ", GOALS), _holding("Birch &amp; Co", entry="", last=GOALS))),
    (3, ROUTES["current"], 3, 500, _table(_holding("Failed", last=GOALS))),
    (4, ROUTES["current"] + "?page=2", 2, 200, _table(_holding("Cedar", last=GOALS), _holding("Elm"), "<tr><td>x</td></tr>")),
    (5, ROUTES["current"] + "?page=3", 2, 200, _table(_holding("Fir", entry="March 2021", last=GOALS))),
    (6, ROUTES["divested"], 2, 200, _table(_holding("Hazel", last=SOLD), _holding("Alder", entry="", last="<div><div></div></div>"))),
    (7, ROUTES["divested"] + "?page=2", 2, 200, _table(_holding("Ivy", last=SOLD), "<tr><td>x</td></tr>")),
    (8, ROUTES["divested"] + "?page=3", 2, 200, _table(_holding("Juniper", last="<div><div>may 2022</div></div>"))),
    (9, ROUTES["active_funds"], 2, 200, _table(_fund("Fund I"), _fund("Fund II", "2021"))),
    (10, ROUTES["active_funds"] + "?page=2", 2, 200, _table(_fund("Fund III", "soon"))),
    (11, OTHER_ROUTES["realized_funds"], 2, 200, _table(_fund("Fund 0", "2001"))),
    (12, "/contact/", 2, 200, _table(_holding("Elsewhere", last=GOALS))),
    (13, ROUTES["current"] + "?page=4", 2, 200, None),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, DEFAULT_SITE + path, dt.datetime(2027, 1, day), status, html) for i, path, day, status, html in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, http_status int, html string")


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_current_holdings(pages):
    goals = ["Goal 3", "Goal 9", " Goal 5"]
    assert _rows(extraction.extract_current_holdings(pages)) == [
        (2, 0, "Alder", "Tech", " Norway", "Fund I", dt.date(2021, 3, 1), goals),
        (2, 1, "Birch & Co", "Tech", "Norway", "Fund I", None, goals)]


def test_divestments(pages):
    assert _rows(extraction.extract_divestments(pages)) == [
        (6, 0, "Hazel", "Tech", "Norway", "Fund I", dt.date(2020, 12, 1), dt.date(2022, 5, 1)),
        (6, 1, "Alder", "Tech", "Norway", "Fund I", None, None)]


def test_active_funds(pages):
    assert _rows(extraction.extract_active_funds(pages)) == [
        (9, 0, "Fund I", dt.date(2019, 1, 1), "EUR 5m", "Invested"), (9, 1, "Fund II", dt.date(2021, 1, 1), "EUR 5m", "Invested")]


def test_rejected_pages_name_their_first_failing_row(pages):
    found = [(r["page_id"], r["kind"], r["row_idx"], r["reason"]) for r in extraction.extraction_quarantine(pages).collect()]
    assert sorted(found) == [(4, "current", 1, "no_tags"), (5, "current", 0, "bad_date"), (7, "divested", 1, "short_row"),
                             (8, "divested", 0, "bad_date"), (10, "active_funds", 0, "bad_date")]


def test_table_rows_of_selected_pages(pages):
    rows = _rows(extraction.listing_table_rows(pages))
    assert [r[:1] + r[2:] for r in rows] == [
        (2, 0, 6), (2, 1, 6), (4, 0, 6), (4, 1, 6), (4, 2, 1), (5, 0, 6), (6, 0, 6), (6, 1, 6), (7, 0, 6), (7, 1, 1),
        (8, 0, 6), (9, 0, 4), (9, 1, 4), (10, 0, 4)]


def test_staged_against_extracted(spark, pages):
    staged = spark.createDataFrame([("Alder", "Fund I", "current"), ("Alder", "Fund I", "current"), ("Gone", "Fund I", "current"),
                                    ("hazel", "Fund I", "divested"), (None, "Fund I", "current")],
                                   "company_name string, fund string, listing string")
    assert _rows(extraction.staged_vs_extracted_diff(staged, pages)) == [
        ("Alder", "Fund I", "current", "both"), ("Alder", "Fund I", "divested", "extracted_only"),
        ("Birch & Co", "Fund I", "current", "extracted_only"), ("Gone", "Fund I", "current", "staged_only"),
        ("Hazel", "Fund I", "divested", "extracted_only"), ("hazel", "Fund I", "divested", "staged_only")]
