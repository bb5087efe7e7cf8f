"""Patterns find what they should, and the network finds held-out secrets.

All credentials here are random strings made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import string
import time

import numpy as np

from stakeflow.llm.secrets import apart, candidate_spans, find_secrets, parts, pattern_spans, train, view


def test_patterns():
    text = 'é Password = "abc.de" token:ab12 secret=token:abcdefgh AKIA' + "A1" * 8 + " " + "0f" * 12 + " AKIA123"
    found = [(text[s:e], k) for s, e, k in pattern_spans(text)]
    assert found == [('Password = "abc.de', 0), ("AKIA" + "A1" * 8, 1), ("0f" * 12, 2)]
    assert pattern_spans("ſecret=abcdefgh toKen=abcdefgh") == []


def test_spans_apart_match_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        spans, others = (sorted((s, s + rng.randint(1, 12)) for s in rng.choices(range(80), k=rng.randint(0, 9))) for _ in "ab")
        assert apart(spans, others) == [(s, e) for s, e in spans if not any(s < f and b < e for b, f in others)]


def test_long_texts_take_linear_time():
    text = "key: abcdefgh1 0123456789abcdefX " * 60_000
    started = time.process_time()
    assert len(apart(candidate_spans(text), pattern_spans(text))) == 120_000
    assert time.process_time() - started < 20


def _made_up(rng, n):
    """Views of random keys and of harmless long runs, with labels."""
    views, labels = [], []
    for i in range(n):
        if i % 2:
            key = "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40)))
        else:
            key = rng.choice(["4" + "".join(rng.choices(string.digits, k=15)), "chapter-" + "-".join(
                rng.choices(["one", "two", "part", "7", "12"], k=5))])
        text = rng.choice(["see the ", "", "value "]) + key + " and"
        start = text.index(key)
        views.append(view(text, start, start + len(key)))
        labels.append(i % 2)
    return np.array(views), np.array(labels, np.float32)


def test_network_keeps_its_recall_on_new_findings():
    net = train(*_made_up(random.Random(1), 2000), recall=0.97)
    views, labels = _made_up(random.Random(2), 1000)
    found = net.probability(views) >= net.threshold
    assert found[labels > 0].mean() > 0.93
    assert found[labels == 0].mean() < 0.05


def test_spans_of_documents(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (None, "password=abcdef1")]
    for i in range(400):
        key = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((len(rows), f"word {i} token = {key} end" if i % 2 else f"paid with 4{key.translate(str.maketrans('abcdef', '123456'))[:15]} on"))
    found = {r.doc_id: r for r in find_secrets(
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")).collect()}
    assert len(found) == len(rows)
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest() and found[0].spans == ""
    assert found[None].spans == "assign:0:16" and found[None].base_sha256 == hashlib.sha256(b"assign:0:16").hexdigest()
    assert sum(r.n_assign for r in found.values()) == 201 and sum(r.n_hex for r in found.values()) == 200
    assert sum(r.n_model for r in found.values()) < 10
    assert candidate_spans("no digits in thislongrunofletters") == []
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(empty).count() == 0


def test_candidates_are_seen_whole():
    text = "post to hooks.example/com/services/T00000000/B00000000/aB3dE5gH7jK9mN1pQ3sT5vX7 or use pwd: hunter.x"
    (start, end), short = candidate_spans(text)
    assert text[slice(*short)] == "hunter.x"
    assert any(s <= end - 24 and e == end for s, e in parts(start, end))
    assert parts(5, 20) == [(5, 20)] and parts(0, 55) == [(0, 40), (10, 50), (15, 55)]


def test_unlabelled_keys_of_other_formats(spark):
    rng = random.Random(8)
    chars = string.ascii_letters + string.digits
    leads = ["ghp_", "", "com/services/T00000000/B00000000/", "pwd: "]
    rows = []
    for i in range(400):
        lead = leads[i % 4]
        key = "".join(rng.choices(chars, k=10 if lead == "pwd: " else 24)) + "7"
        rows.append((i, f"send it to {lead}{key} before noon"))
        rows.append((1000 + i, f"see page-{i}-of-the-long-report-from-part-{i % 7} before noon, login: required"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for kind in range(4):
        assert sum(r.n_model > 0 for r in found if r.doc_id < 1000 and r.doc_id % 4 == kind) >= 90
    flagged = [r.spans for r in found if r.doc_id >= 1000 and r.n_model]
    assert len(flagged) < 20, flagged[:5]
