"""Components of alike documents equal those of comparing every pair."""

from __future__ import annotations

import random

import pytest

from stakeflow.llm import set_join
from stakeflow.llm.set_join import join_documents


def _components(texts, size, percent):
    """Smallest row number that each text reaches, by comparing all pairs."""
    sets = []
    for text in texts:
        words = tuple((text or "").encode().lower().split())
        sets.append({words[i:i + size] for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def _family(rng, vocabulary, words, copies, edits):
    base = rng.choices(vocabulary, k=words)
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.choice(edits)):
            copy[rng.randrange(words)] = rng.choice(vocabulary)
        yield " ".join(copy)


def _texts(rng):
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "one two", "ONE two", "one  two three", "one two"]
    for _ in range(20):
        texts += _family(rng, vocabulary, rng.choice([8, 20, 60, 300]), rng.choice([1, 2, 9]), [0, 1, 2, 4])
    # A family whose members are mostly too far from each other, and texts that share a long passage.
    texts += _family(rng, vocabulary, 80, 60, [0, 2, 3, 4, 6])
    passage = " ".join(rng.choices(vocabulary, k=50))
    texts += [f"{passage} {' '.join(rng.choices(vocabulary, k=rng.choice([5, 7, 9, 12])))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small, block_sets, size, percent", [(64, 2048, 4, 85), (3, 7, 2, 60)])
def test_components_match_brute_force(spark, monkeypatch, small, block_sets, size, percent):
    monkeypatch.setattr(set_join, "SMALL", small)
    monkeypatch.setattr(set_join, "BLOCK_SETS", block_sets)
    texts = _texts(random.Random(small))
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, component string")
    got = join_documents(docs.repartition(5), ngram_words=size, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == _components(texts, size, percent)


def test_repeated_and_null_ids(spark):
    a, b = "a b c d e f g", "h i j k l m n"
    rows = [(5, a), (5, b), (3, b), (7, a), (7, a), (None, a), (None, "alone here"), (None, None)]
    got = join_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 3, 5), (5, 3, 3), (3, 3, 3), (7, 3, 5), (7, 3, 5), (None, 3, 5), (None, 1, None), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert join_documents(spark.createDataFrame([], "doc_id string, text string")).collect() == []
