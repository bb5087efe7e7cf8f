"""Approximate results against exact ones, over made-up rounds with repeated rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from stakeflow.plans import approx


@pytest.fixture(scope="module")
def rounds():
    rng = random.Random(9)
    found = []
    for i in range(6000):
        names = {f"I{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randint(0, 4))}
        found.append((f"r{i}", dt.date(2020 + i % 3, 5, 1) if i % 50 else None, f"type {i % 4}", ", ".join(sorted(names)) or None,
                      rng.randint(1, 10**7) if i % 9 else None))
    return found


@pytest.fixture(scope="module")
def feed(spark, rounds):
    return spark.createDataFrame(rounds + rounds[::3], "round_id string, announced_on date, investment_type string, "
                                                       "investor_names string, raised_amount_usd long").repartition(5)


def _names(text):
    return set((text or "").split(", ")) - {""}


def test_distinct_investors(rounds, feed):
    exact = defaultdict(set)
    for _, day, _, names, _ in rounds:
        if day:
            exact[day.year] |= _names(names)
    found = {r["year"]: r["investors_estimate"] for r in approx.approx_distinct_investors_by_year(feed).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[year] - len(names)) <= 0.05 * len(names) for year, names in exact.items())


def test_quantiles(rounds, feed):
    amounts = defaultdict(list)
    for _, _, kind, _, amount in rounds:
        if amount is not None:
            amounts[kind].append(amount)
    for r in approx.approx_round_size_quantiles(feed).collect():
        mine = sorted(amounts.pop(r["investment_type"]))
        assert r["n"] == len(mine)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert abs(mine.index(int(value)) + 1 - math.ceil(share * len(mine))) <= 1
    assert not amounts


@pytest.mark.parametrize("counters", [50_000, 2_000])
def test_heavy_investors(rounds, feed, counters):
    exact = Counter(name for r in rounds for name in _names(r[3]))
    found = {r["investor"]: r["est_rounds"] for r in approx.approx_heavy_investors(feed, counters=counters).collect()}
    assert {name for name, n in exact.items() if n >= 0.005 * len(rounds)} <= found.keys()
    assert all(exact[name] >= 0.004 * len(rounds) for name in found)
    most = sum(exact.values()) / (counters + 1)
    assert all(0 <= exact[name] - n <= most for name, n in found.items())
