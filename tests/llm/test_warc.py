"""Pages survive the round trip through archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from stakeflow.llm.warc import archive_pages, merged_ranges, read_records, write_archives


def test_round_trip(spark, tmp_path):
    pages = [(5, "http://a.test/x y\n", "<p>é\r\n\r\nWARC/1.1</p>"), (3, None, "<p>é\r\n\r\nWARC/1.1</p>"), (9, "u", None),
             (7, "u", ""), (1, "http://b.test", "z" * 300_000), (None, "n", "only"), (8, "n", "z" * 300_000)]
    pages += [(i, f"http://c.test/{i}", f"page {i % 40}") for i in range(100, 200)]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, first string")
    firsts = {}
    for i, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        firsts.setdefault(html or "", i)
    expected = set()
    for i, _, html in pages:
        data, first = (html or "").encode(), firsts.get(html or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first is not None and first != i
        expected.add((i, len(data), digest, "revisit" if again else "response", first if again else None))
    found = [tuple(r) for r in archive_pages(frame).collect()]
    assert len(found) == len(pages) and set(found) == expected

    index = write_archives(frame, str(tmp_path / "archives"))
    chosen = read_records(index.where("url like '%c.test/1_5'"), str(tmp_path / "archives")).collect()
    assert {r.record: r.html for r in chosen} == {
        str(i): f"page {i % 40}" if i < 140 else None for i in range(105, 200, 10)}
    names = os.listdir(tmp_path / "archives")
    whole = b"".join(gzip.open(tmp_path / "archives" / n).read() for n in names if n.endswith(".gz"))
    assert whole.count(b"WARC-Record-ID") == len(pages)
    assert archive_pages(frame.limit(0)).count() == 0


def test_neighbouring_ranges_are_read_at_once():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 200_000, 5), ("b", 0, 9 << 20), ("b", 9 << 20, 1)]
    assert [(f, a, b, len(r)) for f, a, b, r in merged_ranges(rows)] == [
        ("a", 0, 15, 2), ("a", 200_000, 200_005, 1), ("b", 0, 9 << 20, 1), ("b", 9 << 20, (9 << 20) + 1, 1)]
