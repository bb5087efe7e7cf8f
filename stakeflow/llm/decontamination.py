"""Find test items inside documents by MinHash containment.

A short item inside a long document has a tiny Jaccard similarity to it, so
signatures of whole documents would miss it.  Items are therefore partitioned
by size, and for each partition the document is seen through windows of about
that size.  A partition for items of up to W shingles uses windows of 2W
shingles that start every W, so an item lies inside one of them.  A window and
an item that share the smallest hash in a bin are a candidate pair.  Candidates
are verified by the exact share of the item's shingles that the document holds.

Items that are shorter than a shingle have a partition for each number of words.
Their window is as long as they are, and they have to be in it word for word.

Only windows that hold a shingle of some item's signature can share a bin with
it, so signatures are worked out for these alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.words import Words, find_words, shingle_hashes, shingle_sets, slices

BIN_BITS = 12
ITEMS_PER_BLOCK = 20_000
BYTES_PER_BLOCK = 64 << 20

_SHIFT = np.uint64(64 - BIN_BITS)
_FILTER_BITS = 20


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of every filled bin, for sorted shingle hashes."""
    bins = shingles >> _SHIFT
    return shingles[np.concatenate(([True], bins[1:] != bins[:-1]))] if len(shingles) else shingles


class ItemIndex:
    """Signatures and shingle sets of one block of items, partitioned by size."""

    def __init__(self, ids: list, texts: list[str | None], size: int):
        self.ids, self.size = ids, size
        self.sets: list[np.ndarray] = []
        self.by_minimum: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for part in slices(pa.array(texts, pa.string())):
            self.sets += shingle_sets(part, size)
            words = find_words(part)
            count = np.diff(words.bounds)
            for i in np.flatnonzero(count >= size).tolist():
                s = self.sets[part.first + i]
                for value in minima(s).tolist():
                    self.by_minimum[1 << (len(s) - 1).bit_length()][value].append(part.first + i)
            for n in range(1, size):
                whole = shingle_hashes(words, n)
                for i in np.flatnonzero(count == n).tolist():
                    short[n][int(whole[words.bounds[i]])].append(part.first + i)
        self.short = {n: (np.array(sorted(found), np.uint64), [found[value] for value in sorted(found)]) for n, found in short.items()}
        self.by_minimum = {w: dict(v) for w, v in self.by_minimum.items()}
        values = [np.fromiter(v, np.uint64, len(v)) for v in self.by_minimum.values()]
        self.values = np.unique(np.concatenate(values)) if values else np.zeros(0, np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.values & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that belong to a signature."""
        maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self.values, hashes[maybe]), len(self.values) - 1)
        return maybe[self.values[at] == hashes[maybe]]

    def short_hits(self, words: Words) -> Iterator[tuple[int, int]]:
        """Each text with each item below the size of a shingle that is in it."""
        for n, (values, owners) in self.short.items():
            whole = shingle_hashes(words, n)
            value = np.minimum(np.searchsorted(values, whole), len(values) - 1)
            place = np.flatnonzero(values[value] == whole)
            text = np.searchsorted(words.bounds, place, "right") - 1
            inside = place + n <= words.bounds[text + 1]
            for pair in np.unique(text[inside] * len(values) + value[place[inside]]).tolist():
                for i in owners[pair % len(values)]:
                    yield pair // len(values), i

    def candidates(self, shingles: np.ndarray, hits: np.ndarray) -> set[int]:
        """Items that share a bin with a window of this document."""
        found: set[int] = set()
        for width, items in self.by_minimum.items():
            last = hits // width
            for w in np.unique(np.concatenate((last, np.maximum(last - 1, 0)))).tolist():
                window = np.sort(shingles[w * width:(w + 2) * width])
                for value in minima(window).tolist():
                    found.update(items.get(value, ()))
        return found


def _search(index, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            rows, item, shared = [], [], []
            for part in slices(batch.column(1)):
                words = find_words(part)
                for t, i in items.short_hits(words):
                    rows.append(part.first + t)
                    item.append(i)
                    shared.append((1, 1))
                rolled = shingle_hashes(words, items.size)
                hits = items.hits(rolled)
                text = np.searchsorted(words.bounds, hits, "right") - 1
                for t in np.unique(text).tolist():
                    lo, hi = words.bounds[t], words.bounds[t + 1] - items.size + 1
                    mine = hits[(text == t) & (hits < hi)] - lo
                    if not len(mine):
                        continue
                    own = np.unique(rolled[lo:hi])
                    for i in sorted(items.candidates(rolled[lo:hi], mine)):
                        s = items.sets[i]
                        both = int((own[np.minimum(np.searchsorted(own, s), len(own) - 1)] == s).sum())
                        if 100 * both >= percent * len(s):
                            rows.append(part.first + t)
                            item.append(i)
                            shared.append((len(s), both))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array([items.ids[i] for i in item], pa.string()),
                pa.array([s[0] for s in shared], pa.int64()), pa.array([s[1] for s in shared], pa.int64())],
                names=["id", "item", "item_shingles", "shared_shingles"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               shingle_words: int = 5, percent: int = 80, items_per_block: int = ITEMS_PER_BLOCK,
               bytes_per_block: int = BYTES_PER_BLOCK) -> DataFrame:
    """Documents that hold at least ``percent`` of the distinct shingles of a test item.

    Words are compared with A to Z in lower case.  Returns one row per pair:
    (id_col, item_col, item_shingles, shared_shingles, containment).  An item of
    fewer than ``shingle_words`` words is one shingle, found wherever its words stand
    together.  Items without words and null texts match nothing.  A null or
    repeated id is reported as it is; other columns are ignored.

    Items are the query set.  They are sent to all executors in blocks of
    about ``items_per_block`` and ``bytes_per_block`` at most; each block is one more scan of the documents.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(1, math.ceil(size["n"] / items_per_block), math.ceil(size["bytes"] / bytes_per_block))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        index = ItemIndex([r["id"] for r in rows], [r["text"] for r in rows], shingle_words)
        found.append(texts.mapInArrow(
            _search(spark.sparkContext.broadcast(index), percent),
            f"id {id_type}, item string, item_shingles bigint, shared_shingles bigint"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("id").alias(id_col), F.col("item").cast(item_type).alias(item_col), "item_shingles", "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"))
