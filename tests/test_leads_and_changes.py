"""Leads, portfolio changes and fund vintages on companies made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from stakeflow.plans import leads
from stakeflow.plans.extraction import DEFAULT_SITE, fund_directory
from stakeflow.plans.funds import fund_vintage_performance
from stakeflow.plans.portfolio_changes import enriched_portfolio_changes
from stakeflow.sources.org_feed import PROFILE_FIELDS

HOLDING = ("company_name string, sector string, country string, fund string, entry string, exit string, "
           "sdg array<string>, listing string, crawl_date date")
ROUND = ("round_id long, company_name string, announced_on date, investment_type string, investor_count string, "
         "investor_names string, raised_amount_usd decimal(18,0), ingested_at timestamp")
MARCH, JUNE, SEPTEMBER = (dt.date(2026, month, 1) for month in (3, 6, 9))


def _holding(name, fund, crawl, entry="2020-05", listing="current", sector="Tech", sdg=None):
    return (name, sector, " Norway", fund, entry, None, sdg, listing, crawl)


def _round(round_id, name, day, raised=None, arrived=dt.datetime(2026, 1, 1)):
    return (round_id, name, day and dt.date.fromisoformat(day), "seed", "1", "A", None if raised is None else Decimal(raised), arrived)


def _profiles(spark, rows):
    filled = [tuple({"company_name": name, "description": text}.get(c) for c, _ in PROFILE_FIELDS) for name, text in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {t}" for c, t in PROFILE_FIELDS))


def _cosines(texts):
    counts = {name: Counter(text.lower().split()) for name, text in texts.items()}
    holders = Counter(word for words in counts.values() for word in words)
    vectors = {name: {w: k * math.log(len(texts) / holders[w]) for w, k in words.items()} for name, words in counts.items()}
    length = {name: math.sqrt(sum(x * x for x in v.values())) for name, v in vectors.items()}

    def cosine(a, b):
        dot = sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items())
        return dot / (length[a] * length[b]) if dot else 0.0
    return cosine


@pytest.mark.parametrize("block, dense", [(2048, 1 / 64), (7, 0.3), (7, 2)])
def test_leads_equal_all_cosines(spark, monkeypatch, block, dense):
    monkeypatch.setattr(leads, "BLOCK", block)
    monkeypatch.setattr(leads, "HELD", 2 * block)
    monkeypatch.setattr(leads, "DENSE", dense)
    monkeypatch.setattr(leads, "WORDS", 4)
    rng = random.Random(5)
    words = [f"word{i}" for i in range(40)]
    texts = {f"c{i}": " ".join(rng.choices(words, weights=range(1, 41), k=rng.choice([1, 4, 15]))) + " The" for i in range(90)}
    texts |= {"blank": " ", "usual": "the the", "x": "unheard the"}
    current, past = [f"c{i}" for i in range(20)] + ["blank", "usual"], ["c20", "c21"]
    staged = ([_holding(name, "F", JUNE) for name in current] + [_holding("c22", "F", JUNE, listing="divested"), _holding(None, "F", JUNE)]
              + [_holding(name, "F", MARCH) for name in past])
    rows = [*texts.items(), ("c0", None), ("none", None), (None, "word1")]
    got = leads.similar_outside_companies(spark.createDataFrame(staged, HOLDING), _profiles(spark, rows)).collect()

    cosine = _cosines(texts)
    outside = set(texts) - set(current) - set(past) - {"c22"}
    want = {(name, i): s for name in current for i, s in enumerate(
        sorted((s for s in (cosine(name, other) for other in outside) if s > 0), reverse=True)[:10], 1)}
    assert {(r["company_name"], r["rank"]) for r in got} == set(want) and len(got) == len(want)
    assert len({(r["company_name"], r["outside_company"]) for r in got}) == len(got)
    for r in got:
        assert r["similarity"] == pytest.approx(want[r["company_name"], r["rank"]], rel=1e-9)
        assert r["outside_company"] in outside
        assert r["similarity"] == pytest.approx(cosine(r["company_name"], r["outside_company"]), rel=1e-9)


def test_companies_are_sent_to_few_tasks():
    def sent(inside, outside):
        ours, theirs = leads._parts(inside, outside)
        return inside * theirs + outside * ours
    assert sent(300_000, 1_200_000) <= 10 * sent(30_000, 120_000)
    assert leads._parts(0, 5)[0] == 0 and leads._parts(5, 0)[1] == 0 and leads._parts(5, 5) == (1, 1)


def test_no_leads_without_profiles(spark):
    assert leads.similar_outside_companies(spark.createDataFrame([], HOLDING), _profiles(spark, [("a", "b")])).collect() == []


def test_each_kind_of_change(spark):
    staged = spark.createDataFrame([
        _holding("Old", "F", MARCH), _holding("Same", "F", MARCH),
        *(_holding(name, "F", JUNE, sdg=["a"]) for name in ("Same", "Gone", "Moved", "Grown ")),
        _holding("Same", "F", SEPTEMBER, sdg=["a", " "]), _holding("New", "G", SEPTEMBER), _holding(None, "G", SEPTEMBER),
        _holding("Moved", "F", SEPTEMBER, entry="2020-06", sector="Health", sdg=["a"]), _holding("Grown", "F", SEPTEMBER, sdg=["a"])], HOLDING)
    late = dt.datetime(2026, 6, 1)
    rounds = spark.createDataFrame([
        _round(1, "Grown", "2020-01-01", 5), _round(2, "Grown", "2019-01-01", 5, late), _round(2, "Grown", "2019-01-01", 5, late),
        _round(3, "New", None, 1), _round(4, "Grown", "2020-01-01", 5, dt.datetime(2026, 9, 1))], ROUND)
    funds = spark.createDataFrame([("F", "1m", "Investing", "2019", JUNE), ("F", "1m", "Investing", "2019", SEPTEMBER)],
                                  "fund string, size string, status string, launch_year string, crawl_date date")
    got = enriched_portfolio_changes(staged, rounds, _profiles(spark, [("Same", "x")]), funds)
    assert sorted(map(tuple, got.collect())) == [
        ("Gone", "F", "removed", None, 0, None),
        ("Grown", "F", "changed", ["fund_rounds"], 1, 2),
        ("Moved", "F", "changed", ["sector", "entry"], 0, 0),
        ("New", "G", "added", None, None, 1)]


def _fund_page(page_id, path, rows, status=200):
    body = "".join(f"<tr><td><a>{f}</a></td><td>{y}</td><td>{s}</td><td>{t}</td></tr>" for f, y, s, t in rows)
    return (page_id, f"{DEFAULT_SITE}/about/funds/{path}", dt.datetime(2027, 1, page_id), status, f"<table><tbody>{body}</tbody></table>")


def test_directory_and_vintages(spark):
    pages = spark.createDataFrame([
        _fund_page(1, "active-funds/", [("A", "2020", "9m", "Investing"), ("A", "2019", "1m", "Invested"), ("B ", "2015", "2m", "Invested")]),
        _fund_page(2, "realized-funds/", [("A", "1999", "0m", "Realised"), ("B", "2015", "3m", "Realised")]),
        _fund_page(3, "realized-funds/?page=2", [("C", "soon", "3m", "Realised")]),
        _fund_page(4, "realized-funds/", [("D", "2001", "3m", "Realised")], status=503),
    ], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    directory = fund_directory(pages)
    assert sorted(map(tuple, directory.collect())) == [
        ("A", dt.date(2019, 1, 1), "1m", "Invested", False), ("B", dt.date(2015, 1, 1), "3m", "Realised", True),
        ("B ", dt.date(2015, 1, 1), "2m", "Invested", False)]

    holdings = [_holding("X", "B", JUNE, "2020-05"), _holding("X", "B ", JUNE, "2018-01"), _holding("Y", "B", JUNE, None),
                _holding("X", "A", JUNE, "2021-01"), _holding("Z", "Q", JUNE), _holding("X", "A", MARCH, "2000-01"), _holding(None, "A", JUNE)]
    rounds = spark.createDataFrame([
        _round(1, "X", "2018-01-01", 10), _round(1, "X", "2018-01-01", 10), _round(2, "X", "2017-12-31", 100), _round(3, "X", "2021-02-01"),
        _round(4, "X", None, 7), _round(5, "Y", "2022-01-01", 7), _round(6, None, "2022-01-01", 7)], ROUND)
    want = [(None, 1, 1, 0, None), (2015, 2, 2, 2, Decimal(10)), (2019, 1, 1, 1, None)]
    for copies in (1, 3):
        got = fund_vintage_performance(spark.createDataFrame(holdings * copies, HOLDING), rounds, directory)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
