"""Leaks equal those of comparing every item with every document."""

from __future__ import annotations

import random

from stakeflow.llm.decontamination import find_leaks


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _holds(doc, item):
    """Whether the words of a short item stand together in the document."""
    words, few = (doc or "").lower().split(), (item or "").lower().split()
    return any(words[i:i + len(few)] == few for i in range(len(words)))


def test_leaks_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([5, 6, 12, 40, 130])))) for i in range(60)]
    items += [(60, "a b c d"), (63, "V7"), (64, "v8 v9"), (65, "v8  v9"), (66, " "), (61, None), (62, items[3][1]), (None, items[4][1])]
    docs = [(0, None), (1, ""), (2, "a b c d"), (None, items[0][1].upper())]
    for _ in range(150):
        text = rng.choices(words, k=rng.randint(0, 2000))
        for _ in range(rng.randint(0, 3)):
            leak = (rng.choice(items)[1] or "").split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                if leak:
                    leak[rng.randrange(len(leak))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = leak
        docs.append((len(docs), " ".join(text)))
    found = sorted(((r.doc_id, r.item_id, r.item_shingles, r.shared_shingles) for r in find_leaks(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item long"),
        spark.createDataFrame(items, "item_id int, text string"), items_per_block=30).collect()), key=str)
    sets, expected = {d: _set(t) for d, t in docs}, []
    for i, t in items:
        s = _set(t)
        if 0 < len((t or "").split()) < 5:
            expected += [(d, i, 1, 1) for d, text in docs if _holds(text, t)]
        expected += [(d, i, len(s), len(s & own)) for d, own in sets.items() if s and 100 * len(s & own) >= 80 * len(s)]
    assert found == sorted(expected, key=str)


def test_items_in_blocks_by_their_bytes(spark):
    docs = spark.createDataFrame([(i, f"x{i} a b c d e f{i} y") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a b c d e f{i}") for i in range(20)], "item_id long, text string")
    found = find_leaks(docs, items, percent=100, bytes_per_block=50).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
