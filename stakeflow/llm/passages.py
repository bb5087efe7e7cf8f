"""Remove passages that occur more than once, exactly, by sorting suffixes.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else.  Sorting the suffix at every byte would move each text hundreds
of times, so places that cannot repeat are ruled out first:

1. Every string of ``length`` bytes has an anchor, the short gram with the
   smallest hash in it.  Equal strings have equal anchors at equal places, so a
   string whose anchor is unique is unique.  Neighbouring strings share their
   anchor and form a run.
2. Runs that are equal as a whole repeat as a whole.  This covers the inside
   of repeated passages, and a passage of many copies is counted before it is
   shuffled.
3. What is left are the runs at the ends of passages.  The suffixes in them are
   range-partitioned by their leading bytes with sampled splitters, sorted in
   each partition by leading bytes and then by the rest, and compared with their
   neighbours, also across partition boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.storage import stored
from stakeflow.llm.words import Slice, gram_hashes, run_hash, running_hash, signed, slices

PLACE_BITS = 31      # of a byte in its slice, enough for the longest text that Spark can hold
_PLACE = np.uint64((1 << PLACE_BITS) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[p:p + width] for each p that has so many."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def find_runs(part: Slice, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: (text, start, strings, anchor hash, run hash)."""
    n = len(part.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    prefix = running_hash(part.data)
    at = np.arange(n - gram + 1)
    grams = gram_hashes(prefix, gram)
    lowest = _sliding_minimum((grams & ~_PLACE) | at.astype(np.uint64), length - gram + 1)
    anchor = (lowest & _PLACE).astype(np.int64)
    starts = np.arange(n - length + 1)
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:len(starts)]
    inside = starts + length <= part.offsets[text + 1]
    starts, anchor, text = starts[inside], anchor[inside], text[inside]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    count = np.diff(np.append(first, len(starts)))
    lo, anchor, text = starts[first], anchor[first], text[first]
    whole = run_hash(prefix, lo, lo + count + length - 1) + (anchor - lo).astype(np.uint64)
    return text, lo - part.offsets[text], count, grams[anchor], whole


def _runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                text, start, count, anchor, whole = find_runs(part, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first + text)), pa.array(start, pa.int32()),
                     pa.array(count, pa.int32()), pa.array(signed(anchor)), pa.array(signed(whole))],
                    names=["key", "start", "strings", "anchor", "whole"])
    return run


def _suffixes(length: int):
    """Leading bytes and digest of the strings in the wanted runs of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            for part in slices(batch.column(1)):
                prefix = running_hash(part.data)
                wanted = runs.slice(part.first, len(part))
                text = np.repeat(np.arange(len(part)), pc.list_value_length(wanted).to_numpy(zero_copy_only=False))
                start, count = (wanted.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                text = np.repeat(text, count)
                start = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = start + part.offsets[text]
                lead = np.zeros(len(at), np.int64)
                for k in range(4):
                    lead = lead * 256 + part.data[at + k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((lead - (1 << 31)).astype(np.int32)), pa.array(signed(run_hash(prefix, at, at + length))),
                     batch.column(0).take(pa.array(part.first + text)), pa.array(start.astype(np.int32))],
                    names=["lead", "rest", "key", "start"])
    return run


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes, those equal to a neighbour; also the first and last, marked as edges."""
    held, begun = None, False

    def chosen(table: pa.Table, last: bool) -> pa.RecordBatch:
        nonlocal begun
        lead, rest = table["lead"].to_numpy(), table["rest"].to_numpy()
        same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
        equal = np.append(same, False) | np.append(False, same)
        edge = np.zeros(len(lead), bool)
        edge[0], edge[-1] = not begun, last
        begun = True
        out = table.append_column("equal", pa.array(equal)).append_column("edge", pa.array(edge))
        return out.filter(pa.array(equal | edge)).combine_chunks()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        # The last two rows wait for the next batch: one to be compared, one for what it equals.
        if table.num_rows > 2:
            yield from chosen(table, False).to_batches()
        held = table.slice(max(0, table.num_rows - 2))
    if held is not None:
        yield from chosen(held, True).to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the given spans from each text and describe what is left."""
    for batch in batches:
        total, removed, spans, digests, texts = [], [], [], [], []
        found = batch.column(2)
        for part in slices(batch.column(1)):
            for t in range(len(part)):
                data = part.data[part.offsets[t]:part.offsets[t + 1]]
                mine = found[part.first + t]
                gone = 0
                runs = 0
                if mine.is_valid:
                    steps = np.zeros(len(data) + 1, np.int64)
                    marks = mine.values
                    np.add.at(steps, marks.field(0).to_numpy(), 1)
                    np.add.at(steps, marks.field(1).to_numpy(), -1)
                    covered = np.cumsum(steps[:-1]) > 0
                    gone = int(covered.sum())
                    runs = int((covered & ~np.append(False, covered[:-1])).sum())
                    data = data[~covered]
                total.append(int(part.offsets[t + 1] - part.offsets[t]))
                removed.append(gone)
                spans.append(runs)
                left = data.tobytes()
                digests.append(hashlib.sha256(left).hexdigest())
                texts.append(left.decode(errors="ignore"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, gram: int = 200) -> DataFrame:
    """Spans of every distinct text to remove: (key, spans array<struct<start, stop>>).

    ``key`` is the text's 64-bit hash, the same for all its copies.  Spans are
    in bytes and may overlap.
    """
    spark = docs.sparkSession
    texts = (docs.select(F.xxhash64(id_col).alias("copy"), F.col(text_col).cast("string").alias("text"))
             .where(F.octet_length("text") >= length)
             .select(_text_key(F.col("text")).alias("key"), "text", "copy"))
    runs = stored(texts.select("key", "text").mapInArrow(
        _runs(length, gram), "key bigint, start int, strings int, anchor bigint, whole bigint"))

    # Stored first, so that the join can split an anchor that very many places share.
    shared = stored(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    places = stored(runs.join(shared, "anchor"))
    wholes = places.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "strings")).alias("place"))
    mixed = wholes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    again = places.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    open_runs = (wholes.join(mixed, "anchor").groupBy("place.key")
                 .agg(F.collect_list(F.struct("place.start", "place.strings")).alias("runs")))

    one_copy = texts.groupBy("key").agg(F.min("copy").alias("copy"))
    one_each = texts.join(open_runs.join(one_copy, "key"), ["key", "copy"]).select("key", "text", "runs")
    suffixes = one_each.mapInArrow(_suffixes(length), "lead int, rest bigint, key bigint, start int")
    ordered = (suffixes.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "lead", "rest", "key", "start")
               .sortWithinPartitions("lead", "rest"))
    compared = stored(ordered.mapInArrow(
        _equal_neighbours, "lead int, rest bigint, key bigint, start int, equal boolean, edge boolean"))
    edges = compared.where("edge").select("lead", "rest", "key", "start").distinct()
    across = edges.groupBy("lead", "rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = (compared.where("equal").select("key", "start")
               .unionByName(edges.join(across, ["lead", "rest"]).select("key", "start")))

    return (again.select("key", "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))
            .unionByName(repeats.select("key", "start", (F.col("start") + length).alias("stop")))
            .groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 400, gram: int = 200, with_text: bool = False) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts elsewhere in any text.

    Overlapping strings count, all copies go, and strings are judged on the
    input.  Returns one row per input row: (id_col, n_bytes, n_removed, n_spans,
    kept_sha256), where n_spans counts maximal removed runs.  ``with_text`` adds what is left as ``text``, without
    characters that were cut in two.  Null texts are
    empty.  Null and repeated ids are returned as they are; a repeated row is
    one more place where its text occurs.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    spans = repeated_spans(docs, id_col, text_col, length, gram)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), _text_key(text).alias("key"))
    left = (rows.join(spans, "key", "left").select("id", "text", "spans")
            .mapInArrow(_cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
            .withColumnRenamed("id", id_col))
    return left if with_text else left.drop("text")
