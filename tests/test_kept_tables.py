"""Tables kept between runs: spells of holdings and staged records.  All companies are made up."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

from stakeflow import jobs
from stakeflow.plans.extraction import DEFAULT_SITE

CRAWLS = [dt.date(2026, month, 1) for month in (3, 6, 9, 12)]


def _spells(rows):
    """Runs of consecutive crawls in which each pair is listed."""
    crawls = sorted({row[3] for row in rows})
    found = []
    for key in {row[:3] for row in rows if row[0] and row[1]}:
        since = None
        for crawl in crawls:
            listed = (*key, crawl) in rows
            if listed and not since:
                since = crawl
            if since and not listed:
                found.append((*key, since, crawl))
                since = None
        if since:
            found.append((*key, since, None))
    return sorted(found, key=str)


def _listed(seed):
    """Random rows of the crawls, with repeated rows and missing names."""
    rng = random.Random(seed)
    rows = [(name, fund, listing, rng.choice(["Tech", "Health", None]), rng.choice([" Norway", "Finland ", None]), crawl)
            for crawl in CRAWLS for name in ("A", "B", "C", "D", "E", None) for fund in ("F", "G", None)
            for listing in ("current", "divested", "current") if rng.random() < 0.4]
    return rows + rows[::4]


LISTED = "company_name string, fund string, listing string, sector string, country string, crawl_date date"


def _snapshot(rows):
    found = []
    for pair in {r[:2] for r in rows if r[0] and r[1]}:
        mine = [r for r in rows if r[:2] == pair]
        last = max(r[5] for r in mine)
        now = [r for r in mine if r[5] == last]
        found.append((*pair, "divested" if any(r[2] == "divested" for r in now) else "current",
                      min((r[3] for r in now if r[3]), default=None), min((r[4].strip() for r in now if r[4]), default=None),
                      min(r[5] for r in mine), last, last == max(r[5] for r in rows)))
    return sorted(found, key=str)


@pytest.fixture
def inputs(spark, tmp_path):
    """Two input folders, of which only the first has a page of funds."""
    def page(page_id, path, body):
        return (page_id, f"{DEFAULT_SITE}{path}", dt.datetime(2027, 1, 1), 200, f"<table><tbody>{body}</tbody></table>")
    cells = "<td><span><a>{}</a></span></td><td><span>Tech</span></td><td><span>Norway</span></td><td><div><a>F</a></div></td>"
    months = "<td><div><div>Dec 2020</div></div></td>" * 2
    holding = page(1, "/investments/divestments/", f"<tr>{cells.format('Alder')}{months}</tr>")
    fund = page(2, "/about/funds/active-funds/", "<tr><td><a>F</a></td><td>2019</td><td>1m</td><td>Invested</td></tr>")
    for name, pages in (("with", [holding, fund]), ("without", [holding])):
        folder = tmp_path / name
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string").write.parquet(
            str(folder / "listing_pages.parquet"))
        spark.createDataFrame([], "round_id long, company_name string, announced_on date, investment_type string, investor_count string, "
                                  "investor_names string, raised_amount_usd decimal(18,0), ingested_at timestamp").write.parquet(
            str(folder / "funding_rounds.parquet"))
        spark.createDataFrame([], "line_id long, source_file string, line string").write.parquet(str(folder / "org_feed.parquet"))
    return tmp_path


def test_staging_of_other_inputs_is_not_used(spark, inputs: Path):
    def refreshed(name, **options):
        return [(r["company_name"], r["exit"], r["status"]) for r in jobs.refresh_portfolio(
            spark, str(inputs / name), output_root=str(inputs / "output"), **options).collect()]
    exit_month = dt.date(2020, 12, 1)
    assert refreshed("with") == [("Alder", exit_month, "Invested")]
    assert refreshed("without") == [("Alder", exit_month, None)]
    assert refreshed("with", reuse_staged=True) == [("Alder", exit_month, "Invested")]
    # The same holds for what an earlier run staged in a folder that both share.
    shared = str(inputs / "staging")
    assert refreshed("with", staging_root=shared) == [("Alder", exit_month, "Invested")]
    assert refreshed("without", staging_root=shared) == [("Alder", exit_month, None)]
    assert {r["dataset"] for r in jobs.stage_extracted_records(spark, str(inputs / "without"), shared).collect()} == {"divested"}
