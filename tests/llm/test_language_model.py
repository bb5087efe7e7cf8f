"""The forward recursion is exact, training learns, and base scores follow from counts."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stakeflow.llm.language_model import Model, expected_counts, log_likelihoods, score_texts


def _random_model(rng, states, symbols):
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states),
                 np.ascontiguousarray(rng.dirichlet(np.ones(symbols), states).T))


def test_forward_and_counts_match_all_paths():
    rng = np.random.default_rng(1)
    model = _random_model(rng, 3, 5)
    texts = [rng.integers(0, 5, n).astype(np.uint16) for n in (1, 4, 6, 2)]
    for text, found in zip(texts, log_likelihoods(model, texts)):
        total, moves, emits = 0.0, np.zeros((3, 3)), np.zeros((5, 3))
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.emits[x, s] for x, s in zip(text, path)]) * np.prod(
                [model.moves[a, b] for a, b in itertools.pairwise(path)])
            total += p
            for a, b in itertools.pairwise(path):
                moves[a, b] += p
            for x, s in zip(text, path):
                emits[x, s] += p
        assert math.isclose(found, math.log10(total), rel_tol=1e-9)
        padded = np.concatenate((text, np.zeros(7 - len(text), np.uint16)))[None]
        _, got_moves, got_emits = expected_counts(model, padded, np.array([len(text)]), np.array([True]))
        assert np.allclose(got_moves, moves / total) and np.allclose(got_emits, emits / total)


def test_scores(spark):
    rng = random.Random(4)
    languages = [[f"{p}{i}" for i in range(60)] for p in "ab"]
    rows = [(0, None), (1, ""), (None, "a1 A2")]
    rows += [(i, " ".join(rng.choices(rng.choice(languages), k=rng.randint(0, 300))) + f" rare{i % 90}") for i in range(3, 400)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    for sent, symbols in ((1000, 1000), (60, 20)):
        found = {r.doc_id: r for r in score_texts(docs, held, sent_words=sent, symbols=symbols, states=3).collect()}
        split = {i: [*(t or "").lower().split(), None] for i, t in rows}
        out = {i for i in split if i is not None and zlib.crc32(str(i).encode()) % 5 == 1}
        counts = Counter(w for i, t in split.items() if i not in out for w in t)
        total, size = sum(counts.values()), len(counts)
        for i, words in split.items():
            row = found[i]
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
            assert (row.held_out, row.n_tokens, row.train_tokens) == (i in out, len(words), total)
            assert row.n_known == sum(counts[w] > 0 for w in words)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert row.score < 0
        assert sum(found[i].score for i in out) > sum(found[i].base_score for i in out) + 100
    assert score_texts(docs.limit(0), held).count() == 0
