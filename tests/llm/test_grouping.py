"""Sets that share a key are connected in a fixed number of steps."""

from __future__ import annotations

from stakeflow.llm import grouping


def test_long_row_of_alike_sets_is_one_component(spark, monkeypatch):
    calls = []
    link = grouping.link_components
    monkeypatch.setattr(grouping, "link_components", lambda *args: calls.append(args) or link(*args))
    # Each set is like its next two neighbours only; the last one is like no other.
    rows = [(i, list(range(i, i + 20))) for i in range(40)] + [(99, list(range(500, 520)))]
    sets = spark.createDataFrame(rows, "id long, shingles array<long>").coalesce(1)
    members = sets.selectExpr("id", "20 as n", "1L as band", "0 as pos")
    found = {r.node: r.component for r in grouping.connect(members, sets, 80).collect()}
    assert found.pop(99, 99) == 99
    assert found == dict.fromkeys(range(40), 0)
    assert len(calls) == 2
