"""Components and PageRank run until they are done, whatever the chain length."""

from __future__ import annotations

from stakeflow.operators import graph
from stakeflow.operators.graph import connected_components, link_components, weighted_pagerank
from stakeflow.sources.stored import stored_by


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950), (None, 3)],
                                  "src long, dst long")
    found = {r.node: r.component for r in link_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 950: 950}


def test_chain_of_investors_is_one_component(spark):
    rows = [(f"i{i:03}", g) for i in range(120) for g in (i, i + 1)] + [("alone", 999)]
    found = {r["item"]: r.component for r in connected_components(
        spark.createDataFrame(rows, "item string, group long")).collect()}
    assert found.pop("alone") == "alone"
    assert set(found.values()) == {"i000"} and len(found) == 120


def test_pagerank_sums_to_one_and_is_symmetric(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("z", 3)]
    ranks = {r["item"]: r["rank"] for r in weighted_pagerank(
        spark.createDataFrame(rows, "item string, group long")).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert abs(ranks["a"] - ranks["c"]) < 1e-9 and ranks["b"] > ranks["a"]


def test_pagerank_of_small_and_large_groups(spark):
    groups = ["ab", "ab", "bc", "abcdefg", "efghij", "k", "a", "cdefg", "mn"]
    items = sorted(set("".join(groups)))
    weight = {(a, b): sum(a in g and b in g for g in groups) for a in items for b in items if a != b}
    total = {a: sum(weight[a, b] for b in items if b != a) for a in items}
    want = dict.fromkeys(items, 1 / len(items))
    for _ in range(300):
        lost = sum(want[a] for a in items if not total[a])
        want = {a: 0.15 / len(items) + 0.85 * (lost / len(items) + sum(
            want[b] * weight[b, a] / total[b] for b in items if b != a and total[b])) for a in items}
    rows = [(item, g) for g, members in enumerate(groups) for item in members]
    got = {r["item"]: r["rank"] for r in weighted_pagerank(spark.createDataFrame(rows, "item string, group long")).collect()}
    assert set(got) == set(want) and all(abs(got[a] - want[a]) < 1e-9 for a in items)


def test_pagerank_steps_read_each_pair_once(spark, monkeypatch):
    kept = []

    def counted(table, key):
        kept.append(stored_by(table, key))
        return kept[-1]
    monkeypatch.setattr(graph, "stored_by", counted, raising=False)
    rows = [("a", g) for g in range(50)] + [(item, g) for g in range(50, 90) for item in "ab"]
    weighted_pagerank(spark.createDataFrame(rows, "item string, group long"))
    assert [sorted(map(tuple, table.collect())) for table in kept] == [[("a", "b", 40), ("b", "a", 40)]]
