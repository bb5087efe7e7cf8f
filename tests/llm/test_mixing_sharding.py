"""Mixing keeps every prefix at its weights; sharding finds the smallest capacity."""

from __future__ import annotations

import itertools
import random
import zlib
from fractions import Fraction

from stakeflow.llm.mixing import mix_sources, schedule
from stakeflow.llm.sharding import contiguous_cuts, shard_texts, smallest_capacity


def _largest_deviation(weights, slots, length):
    """Of any source in any prefix of the mix, in blocks, from the weights as given."""
    total, worst = sum(map(Fraction, weights.values())), 0
    for s, mine in slots.items():
        share = Fraction(weights[s]) / total
        for k, slot in enumerate(x for x in mine if x < length):
            worst = max(worst, abs(k - slot * share), abs(k + 1 - (slot + 1) * share))
    return worst


def test_sources_stay_within_one_block_of_their_weight():
    rng = random.Random(2)
    cases = [({f"s{i}": rng.random() ** 3 + 1e-4 for i in range(rng.randint(1, 12))}, 200) for _ in range(30)]
    cases = [(weights, dict.fromkeys(weights, n)) for weights, n in [*cases, ({"a": .5, "b": .3, "c": .15, "d": .05}, 20_000)]]
    many = {f"s{i}": 1 + i % 7 for i in range(1500)}
    for weights, blocks in [*cases, (many, {s: 4 * w for s, w in many.items()})]:
        slots = schedule(blocks, weights)
        together = min(mine[-1] for mine in slots.values())     # until the first source runs out
        assert _largest_deviation(weights, slots, together) < 1


def test_schedule_runs_every_block_once():
    blocks = {"a": 700, "b": 33, "c": 1, "d": 5, "e": 0}
    slots = schedule(blocks, {"a": 1, "b": 2, "c": 1, "d": 0, "e": 1})
    assert {s: len(mine) for s, mine in slots.items()} == blocks
    assert sorted(itertools.chain(*slots.values())) == list(range(739))
    assert all(list(mine) == sorted(mine) for mine in slots.values()) and list(slots["d"]) == list(range(734, 739))


def test_mix_keeps_all_rows(spark):
    rows = [(i, "big" if i % 3 else "small", i, 0) for i in range(500)] + [(None, None, 1, 1), (3, "big", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, part int, mix_slot int")
    found = mix_sources(docs, weights={"big": 1, "small": 1}, block_rows=2).collect()
    assert sorted((r.doc_id, r.source, r.part) for r in found if r.doc_id is not None) == sorted(
        r[:3] for r in rows if r[0] is not None)
    assert len({r.mix_position for r in found}) == len(rows)
    early = [r.source for r in found if r.mix_slot < 100]
    assert abs(early.count("big") - early.count("small")) <= 4
    assert mix_sources(docs.limit(0)).count() == 0
    coarse = mix_sources(docs, weights={"big": 1, "small": 1}, block_rows=2, most_blocks=50).collect()
    assert len({r.mix_position for r in coarse}) == len(rows) and len({r.mix_slot for r in coarse}) <= 50 + 3


def _brute(sizes, shards):
    if shards == 1:
        return sum(sizes)
    return min(max(sum(sizes[:i]), _brute(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))


def test_capacity_is_the_smallest():
    rng = random.Random(4)
    for _ in range(60):
        sizes, shards = [rng.randint(0, 30) for _ in range(rng.randint(0, 8))], rng.randint(1, 4)
        best = _brute(sizes, shards)
        assert smallest_capacity(sizes, shards) == best
        cuts = [0, *contiguous_cuts(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts)) <= best


def test_shards_hold_every_row(spark):
    rows = [(i, f"text é {i % 150} " + "x" * (i % 90), i) for i in range(600)] + [(None, None, 1), (5, "", 1)]
    found = shard_texts(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=7).collect()
    assert len(found) == len(rows)
    home, slots, load = {}, {}, [0] * 7
    texts = {r[0]: r[1] for r in rows[:600]}
    for r in found:
        assert home.setdefault(r.text_crc32, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        load[r.shard] += r.size
        if r.doc_id is not None and r.doc_id != 5:
            data = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load) - min(load) < 1500
    assert shard_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
