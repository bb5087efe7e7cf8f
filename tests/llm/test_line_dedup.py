"""Removed lines equal those of comparing every pair of lines."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stakeflow.llm import line_dedup
from stakeflow.llm.line_dedup import similar_lines, without_lines
from stakeflow.llm.storage import shuffles_removed, stored


def _set(line, size):
    words = tuple(line.encode().lower().split())
    return ({words} if words else set()) if len(words) < size else {words[i:i + size] for i in range(len(words) - size + 1)}


def _expected(rows, size, percent):
    lines = sorted(((i, k, _set(line, size)) for i, t in rows for k, line in enumerate((t or "").split("\n"))),
                   key=lambda x: x[:2])
    lines = [x for x in lines if x[2]]
    group = list(range(len(lines)))
    for j, (_, _, b) in enumerate(lines):
        for i in range(j):
            a = lines[i][2]
            if group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    out = {i: (0, []) for i, _ in rows}
    for j, (i, k, _) in enumerate(lines):
        out[i] = (out[i][0] + 1, out[i][1] + [k] * (group[j] != j))
    return out


def test_lines_match_brute_force(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    stock = [rng.choices(words, k=rng.choice([1, 3, 5, 8, 25, 60])) for _ in range(30)]
    rows = [(0, None), (1, ""), (2, "\n \n"), (3, "one two\nOne  two\n\none two three\n")]
    for i in range(4, 70):
        body = []
        for _ in range(rng.randint(0, 9)):
            line = list(rng.choice(stock)) if rng.random() < 0.6 else rng.choices(words, k=rng.randint(0, 40))
            for _ in range(rng.choice([0, 0, 1, 2])):
                if line:
                    line[rng.randrange(len(line))] = rng.choice(words)
            body.append(" ".join(line))
        rows.append((i, "\n".join(body)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int")
    for size, percent in ((5, 80), (1, 70)):
        found = similar_lines(docs, shingle_words=size, percent=percent)
        assert {r.doc_id: (r.n_lines, r.removed) for r in found.collect()} == _expected(rows, size, percent)
    cut = docs.join(similar_lines(docs), "doc_id").select("doc_id", without_lines(F.col("text"), F.col("removed")).alias("text"))
    assert {r.doc_id: r.text for r in cut.collect()}[3] == "one two\n\none two three\n"


def test_alike_lines_among_many_unlike_ones_with_the_same_words(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    lines = [rng.sample(words, rng.choice([9, 9, 9, 12, 20])) for _ in range(900)]
    for line in lines[:12]:
        lines.append([*line[1:], rng.choice([w for w in words if w not in line])])
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    found = similar_lines(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    expected = _expected(rows, 1, 80)
    assert sum(len(removed) for _, removed in expected.values()) >= 12
    assert {r.doc_id: (r.n_lines, r.removed) for r in found.collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b\nc"), (2, "a b\nc"), (5, "c")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.removed) for r in similar_lines(docs).collect()), key=str)
    assert found == [(2, []), (2, []), (5, [0]), (None, [0])]
    assert similar_lines(docs.limit(0)).count() == 0


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle")}


def _left_files(spark, before, most):
    """Shuffle files that stay; Spark removes them in the background."""
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if len(left) <= most:
            break
        time.sleep(0.2)
    return left


def test_shuffle_files_go_once_a_table_is_stored(spark):
    before = _shuffle_files(spark)
    with shuffles_removed(spark):
        table = stored(spark.range(1000).groupBy("id").count())
    assert not _left_files(spark, before, 0)
    assert table.count() == 1000


def test_shuffle_files_go_while_the_result_is_prepared(spark):
    before = _shuffle_files(spark)
    rows = [(i, f"one two three four five six seven {i % 7}\nline {i % 5}") for i in range(60)]
    found = similar_lines(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    # A task that Spark no longer needs may still write its files after the others are gone.
    assert len(_left_files(spark, before, 4)) <= 4
    assert found.count() == found.count() == 60


def test_shared_tokens_are_found_whatever_a_task_holds(monkeypatch):
    rng = np.random.default_rng(3)
    rows = np.empty(6000, line_dedup._PREFIX)
    rows["band"] = np.where(rng.random(6000) < 0.3, rng.integers(0, 4, 6000), rng.integers(4, 9000, 6000))
    rows["id"] = rng.integers(0, 3000, 6000)
    rows["n"], rows["pos"] = 5 + rows["id"] % 40, rows["id"] % 5
    batches = [pa.record_batch([pa.array([part.tobytes()], pa.binary())], names=["rows"]) for part in np.array_split(rows, 40)]
    bands = {}
    for row in rows.tolist():
        bands.setdefault(row[2], set()).add(row)
    expected = set()
    for group in bands.values():
        for a in group:
            most = [min(a[3], b[3]) + min(a[1] - a[3], b[1] - b[3]) for b in group if b != a]
            sizes = [a[1] + b[1] for b in group if b != a]
            if len(group) > line_dedup.SMALL or any(180 * m >= 80 * n for m, n in zip(most, sizes)):
                expected.add(a)
    for held in (1 << 20, 500):
        monkeypatch.setattr(line_dedup, "HELD_ROWS", held)
        found = {tuple(r.values()) for b in line_dedup._shared_keys(80)(iter(batches)) for r in b.to_pylist()}
        assert found == expected
