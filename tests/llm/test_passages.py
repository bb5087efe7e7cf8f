"""Removed bytes equal those of looking up every string of the length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from stakeflow.llm.passages import remove_repeats

LENGTH = 40


def _expected(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p:p + LENGTH] for _, d in data for p in range(len(d) - LENGTH + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for p in range(len(d) - LENGTH + 1):
            if seen[d[p:p + LENGTH]] > 1:
                gone[p:p + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_removal_matches_brute_force(spark):
    rng = random.Random(6)

    def letters(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passages = [letters(n) for n in (30, 39, 41, 60, 100, 400)] + ["ab" * 60, "z" * 90]
    rows = [(0, None), (1, ""), (2, "short"), (3, "y" * 100), (4, "y" * 40), (None, "q" * 41)]
    for _ in range(120):
        text = letters(rng.randint(0, 200))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            text += p[rng.randint(0, 10):len(p) - rng.randint(0, 10)] + letters(rng.randint(0, 80))
        rows.append((len(rows), text))
    rows += [(500, rows[10][1]), (501, rows[10][1]), (12, rows[12][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    found = remove_repeats(docs, length=LENGTH, gram=12).collect()
    assert sorted((tuple(r) for r in found), key=str) == _expected(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_text_that_is_left(spark):
    shared = "é" + "".join(chr(97 + i * i % 23) for i in range(60))
    docs = spark.createDataFrame([(1, "one " + shared), (2, shared + " two"), (3, "three"), (4, None)], "doc_id long, text string")
    found = remove_repeats(docs, length=LENGTH, gram=12, with_text=True).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: "one ", 2: " two", 3: "three", 4: ""}
