"""Companies outside the portfolio, with copies of rounds removed in parts; rows are made up."""

from __future__ import annotations

from decimal import Decimal

from stakeflow.plans import rounds


def test_parts_grow_with_the_feed(spark, monkeypatch, capsys):
    monkeypatch.setattr(rounds, "PART_ROWS", 4)
    rows = [(i, f"c{i % 5}" if i % 7 else None, Decimal(i) if i % 2 else None) for i in range(90)]
    feed = spark.createDataFrame(rows + rows[:30], "round_id long, company_name string, raised_amount_usd decimal(18,0)")
    held = spark.createDataFrame([("c1",), (None,)], "company_name string")
    found = rounds.orphan_round_companies(feed, held)
    found.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    want = {}
    for _, name, raised in rows:
        if name not in (None, "c1"):
            count, total = want.get(name, (0, 0))
            want[name] = (count + 1, total + (raised or 0))
    assert {r.company_name: (r.rounds, r.raised_total) for r in found.collect()} == want
