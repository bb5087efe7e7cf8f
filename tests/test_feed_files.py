"""Loading gzip and array files; all records are made up for these tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from decimal import Decimal

import pytest

from stakeflow.sources import feed_files

GOOD = [
    {"company_name": "Alder ", "announced_on": "2020-05-06", "investment_type": "seed", "investor_count": "2",
     "investor_names": "A, B", "raised_amount_usd": 1200000, "round_id": 1, "other": {"x": [1]}},
    {"company_name": None, "raised_amount_usd": None},
    {"company_name": "Birch", "announced_on": "2020", "raised_amount_usd": "1,000"},
    {"company_name": "Birch", "announced_on": "2020", "raised_amount_usd": "1,000"},
]


def _write(path, *lines):
    path.mkdir(parents=True, exist_ok=True)
    with gzip.open(path / "part.json.gz", "wt") as file:
        file.write("\n".join(lines) + "\n")
    return str(path)


def test_each_text_is_parsed_and_each_value_converted_once(spark, tmp_path):
    rounds = _write(tmp_path / "rounds", *map(json.dumps, GOOD))
    plan = feed_files.read_rounds(spark, rounds)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for work in ("parseJson", "try_to_date", "try_cast"):
        steps = [step for step in plan if work in step]
        # A projection evaluates an expression that it uses in several places only once.
        assert len(steps) == 1 and "Project" in steps[0], work


def _stage(root, crawl, listing, text):
    folder = root / f"crawl_date={crawl}" / f"listing={listing}"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text(text)


def test_staged_arrays(spark, tmp_path):
    record = {"SDG": ["a", " b", ""], "company_name": "Alder ", "country": " Norway", "entry": "2020-05", "new": 1}
    _stage(tmp_path, "2026-03-01", "current", json.dumps([record, record, {}], indent=1))
    _stage(tmp_path, "2026-06-01", "divested", '[{"fund": "F", "entry": null, "exit": "2021"}]')
    _stage(tmp_path, "2026-06-01", "current", "[]")
    alder = (["a", " b", ""], "Alder ", None, " Norway", None, dt.date(2020, 5, 1), None, "current", dt.date(2026, 3, 1))
    got = feed_files.read_staged_holdings(spark, str(tmp_path))
    assert got.columns == [name for name, _ in feed_files.HOLDING_FIELDS] + ["listing", "crawl_date"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [alder, alder, (None,) * 7 + ("current", dt.date(2026, 3, 1)),
         (None, None, None, None, "F", None, dt.date(2021, 1, 1), "divested", dt.date(2026, 6, 1))], key=str)
