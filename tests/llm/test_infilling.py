"""Rearranged texts equal those of plain string operations, and are rebuilt exactly."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stakeflow.llm.infilling import infilling_digests, infilling_texts


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(_sha(f"1:{'' if doc_id is None else doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(tokens)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    form, out = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20
                 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return (doc_id, n, form, len(prefix), len(middle), out)


def _rows():
    rng = random.Random(8)
    rows = [(None, None), (None, "no id"), (1, None), (2, ""), (3, "a <P> b"), (4, "<M>"), (5, "é"), (6, "<"), (6, "<"), (6, "other text")]
    alphabet = ["abc", "X", " ", "\n", "é", "漢", "😀", "<", ">", "P>", "S", "9", "\x00"]
    for i in range(10, 250):
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 2, 5, 30, 400])))
        rows.append((i, text))
    return rows + [(1000, "word " * 300_000), (1001, "z" * 2_000_000)]


@pytest.mark.parametrize("piece_tokens", [3, 4096])
def test_texts_and_digests(spark, piece_tokens):
    rows = _rows()
    if piece_tokens == 3:
        rows = rows[:-2]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "1 as n", "2 as row").repartition(4)
    want = sorted((_expected(*row) for row in rows), key=repr)
    texts = infilling_texts(docs, piece_tokens=piece_tokens)
    assert texts.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    assert sorted(map(tuple, texts.collect()), key=repr) == want
    digests = infilling_digests(docs, piece_tokens=piece_tokens)
    assert digests.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    want = [(*_expected(*row)[:-1], _sha(_expected(*row)[-1]), _sha(row[1] or "")) for row in rows]
    assert sorted(map(tuple, digests.collect()), key=repr) == sorted(want, key=repr)


def test_other_ids_and_no_rows(spark):
    rows = [("x", "one two three"), ("y", "four, five")]
    assert sorted(map(tuple, infilling_texts(spark.createDataFrame(rows, "key string, body string"), "key", "body").collect())) == [
        _expected(*row) for row in rows]
    assert infilling_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
