"""Repetition counts equal those of plain loops over the words."""

from __future__ import annotations

import random
from collections import Counter

from stakeflow.llm.repetition import Rules, repetition_quality


def _plain(text, shortest):
    words = (text or "").encode().split()
    n = len(words)
    grams = Counter(tuple(words[i:i + 3]) for i in range(n - 2))
    recurring = {j for i in range(n - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    covered, longest = set(), 0
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        if best >= shortest:
            covered.update(range(i, i + best))
            longest = max(longest, best)
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            again += line in seen
            seen.add(line)
    return (n, sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), again,
            len(recurring), len(covered), longest)


def test_counts_match_plain_loops(spark):
    rng = random.Random(5)
    texts = [None, "", "\n \n", "a", "a b c\na b c\n a b c\n\n", "é# é| ß<>\x0bq", "x " * 70]
    for _ in range(40):
        passage = [rng.choice("abcdeéf") * rng.randint(1, 3) for _ in range(rng.randint(3, 40))]
        body = []
        for _ in range(rng.randint(1, 5)):
            body += [f"u{rng.randint(0, 300)}" for _ in range(rng.randint(0, 30))] + passage[:rng.randint(1, 40)]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n"]) for w in body))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rules = Rules(passage_words=4)
    for row in repetition_quality(docs, rules=rules).collect():
        assert tuple(row[1:8]) == _plain(texts[row.doc_id], 4), texts[row.doc_id]


def test_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(200))
    looped = " ".join(f"w{i % 60}" for i in range(200))
    docs = spark.createDataFrame([(1, clean), (2, looped), (3, "too short"), (None, clean)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in repetition_quality(docs).collect()} == {1: True, 2: False, 3: False, None: True}
    assert repetition_quality(docs.limit(0)).count() == 0
