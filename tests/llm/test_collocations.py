"""Collocations equal those of counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stakeflow.llm import collocations as mining


def _expected(rows, least, longest, top):
    uses, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            uses[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in uses.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def _rows(rng):
    words = ["a", "B", "b", "é", "the", "x-y", "of", "Zz", "\xa0", "k"]
    fixed = ["new york city", "the end of the", "a a a a a a", "one two three four five six", "é of"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "fr"), ("word", "fr")]
    for _ in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(1, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", ";"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "fr", None, "und"])))
    return rows + rows[5:9] * 3


@pytest.mark.parametrize("share", [1 / 8, 0.0])
def test_equals_plain_counts(spark, monkeypatch, share):
    """Also if the sample proposes nothing, so that the border fails again and again."""
    monkeypatch.setattr(mining, "SAMPLE_SHARE", share)
    monkeypatch.setattr(mining, "FLUSH", 500)
    rows = _rows(random.Random(4))
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as key", "2 as uses").repartition(6)
    for least, top in ((8, 2000), (20, 7)):
        got = mining.collocations(docs, least=least, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == _expected(rows, least, 5, top)


def test_products_beyond_64_bits(spark):
    big = spark.createDataFrame([(10**12, 3 * 10**13, 10**12, 7 * 10**12)], "a long, n long, l long, r long")
    score = big.select(mining._cut_score(big.l, big.r)).first()[0]
    assert score == 1000 * 10**12 * 3 * 10**13 // (10**12 * 7 * 10**12)


def test_no_texts(spark):
    assert mining.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_few_tasks_describe_a_phrase(spark, monkeypatch):
    """A phrase in every task is looked for in some; one that these lack is found in the end."""
    described = []
    monkeypatch.setattr(mining, "DESCRIBERS", 2, raising=False)
    found = mining._described

    def noted(*args):
        described.append(args)
        return found(*args)
    monkeypatch.setattr(mining, "_described", noted)
    docs = spark.createDataFrame([("big apple pie", "en")] * 400 + [("rare find", "en")] * 40, "text string, lang string").coalesce(1)
    docs = docs.repartitionByRange(40, "text").union(docs.repartition(20))
    got = {r["phrase"]: r["a"] for r in mining.collocations(docs, least=10).collect()}
    assert got == {"big apple pie": 800, "rare find": 80}
    longest, wanted, share = described[0]
    texts = docs.select("lang", "text")
    assert texts.mapInArrow(found(longest, wanted, share), mining._PHRASES).count() < texts.mapInArrow(found(longest, wanted, 1.0), mining._PHRASES).count() / 2
