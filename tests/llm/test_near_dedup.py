"""Near-duplicate groups equal those of comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from stakeflow.llm.near_dedup import near_duplicates
from stakeflow.llm.words import find_words, slices


def _set(text, size):
    words = tuple((text or "").encode().lower().split())
    if len(words) < size:
        return {words} if words else set()
    return {words[i:i + size] for i in range(len(words) - size + 1)}


def _expected(rows, size, percent):
    ids = sorted({i for i, _ in rows})
    sets = {i: _set(t, size) for i, t in rows}
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            a, b = sets[i], sets[j]
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_words_match_split():
    texts = ["Ab c\x0bd", None, "", " x ", "É A\x1cB\n", "last", "ab"]
    part = next(slices(pa.array(texts)))
    words = find_words(part)
    assert np.diff(words.bounds).tolist() == [len((t or "").encode().split()) for t in texts]
    assert words.hashes[0] == words.hashes[-1] and len(set(words.hashes.tolist())) == len(words.hashes) - 1


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "ONE two"), (5, "one  two three")]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([8, 20, 60, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    order = list(range(len(rows)))
    rng.shuffle(order)
    rows = [(order[i], t) for i, (_, t) in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, a int, band int")
    for size, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(
            docs, shingle_words=size, percent=percent).collect()}
        assert found == _expected(rows, size, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, "A b c d")],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
