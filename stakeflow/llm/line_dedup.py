"""Find lines that repeat an earlier line, nearly or exactly.

This is an exact set-similarity join over the distinct five-word shingles of
each line.  The tokens of a line are ordered by rarity.  Two lines can only
reach the wanted similarity if they share one of their rarest tokens (prefix
filter), if their sizes are close (length filter), and if enough tokens are
left after the shared one (positional filter).  Candidates are verified on the
full sets.  Lines with the same words in the same order are one before the join.
Only lines with a possible match have their full sets shuffled, and texts never are.

Rarity comes from counts over all lines in a table of fixed size.  It only
decides the order of tokens, for which any order gives right results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stakeflow.llm.bitmaps import BITS, bitmap_of, has, packed, unpacked
from stakeflow.llm.grouping import SMALL, connect
from stakeflow.llm.storage import shuffles_removed, stored, stored_by
from stakeflow.llm.words import Slice, Words, find_words, mix, powers, shingle_hashes, signed, slices

RARITY_BITS = 18
COUNT_BLOCKS = 16     # the table of counts is summed in so many parts
BLOCK_TOKENS = 1 << 22    # tokens of the lines whose prefixes one task compares, on average
HELD_ROWS = 1 << 20       # prefix rows that a task collects before it hands them on
_PREFIX = np.dtype([("id", np.int64), ("n", np.int32), ("band", np.int64), ("pos", np.int32)])
_ORDER = 0xA0761D6478BD642F
_ORDER_INVERSE = pow(_ORDER, -1, 1 << 64)
_RARITY = np.uint64((1 << RARITY_BITS) - 1)


@dataclass
class Lines:
    """Lines with a word of one slice, and their distinct tokens, rarest first."""

    text: np.ndarray       # index of the text in the slice
    number: np.ndarray     # of the line in its text, from 0
    key: np.ndarray        # hash of its words in order
    size: np.ndarray       # distinct tokens
    first: np.ndarray      # place of the first token
    tokens: np.ndarray


def _split_lines(part: Slice) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words by line; then for each line with a word its index, text, number and key."""
    breaks = np.flatnonzero(part.data == 10) + 1
    offsets = np.union1d(part.offsets, breaks[breaks < len(part.data)])
    words = find_words(Slice(0, part.data, offsets))
    line = np.flatnonzero(np.diff(words.bounds))
    text = np.searchsorted(part.offsets, offsets[line], "right") - 1
    number = line - np.searchsorted(offsets[:-1], part.offsets[text])
    n = len(words.hashes)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(_ORDER, n))))
    lo, hi = words.bounds[line], words.bounds[line + 1]
    key = mix((total[hi] - total[lo]) * powers(_ORDER_INVERSE, n + 1)[lo] + (hi - lo).astype(np.uint64))
    return words, line, text, number, key


def read_lines(part: Slice, shingle_words: int, rarity: np.ndarray) -> Lines:
    words, lines, text, number, key = _split_lines(part)
    length = np.diff(words.bounds)[lines]
    line = np.repeat(np.arange(len(lines)), length)
    whole = np.arange(len(line)) + shingle_words <= words.bounds[1:][lines][line]
    short = np.flatnonzero(length < shingle_words)      # such a line has one token, all of it
    line = np.concatenate((line[whole], short))
    tokens = np.concatenate((shingle_hashes(words, shingle_words)[whole], key[short]))
    # By line, then rarity, then token: the rarity's logarithm and the token's leading bits make one key.
    rank = rarity[tokens & _RARITY]
    if len(lines) < 1 << 20:
        order = np.argsort((line.astype(np.uint64) << np.uint64(44)) | (rank << np.uint64(38)) | (tokens >> np.uint64(26)))
    else:
        order = np.lexsort((tokens, rank, line))
    line, tokens = line[order], tokens[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (tokens[1:] != tokens[:-1])
    line, tokens = line[new], tokens[new]
    size = np.bincount(line, minlength=len(lines))
    return Lines(text, number, key, size, np.cumsum(size) - size, tokens)


def _count_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [blocks[k] for k in blocks]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(blocks), pa.int32()), pa.array(counts, pa.list_(pa.int64()))], names=["block", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the counts of each block; all blocks together have a fixed size."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[block] = total.get(block, 0) + counts.values.to_numpy()
    yield _count_blocks(total)


def _with_partner(rows: np.ndarray, percent: int) -> np.ndarray:
    """From rows sorted by band, those that share it with a line they may match; all rows of large groups stay."""
    band, n, pos = rows["band"], rows["n"].astype(np.int64), rows["pos"].astype(np.int64)
    kept = np.zeros(len(rows), bool)
    for step in range(1, SMALL + 1):
        low = np.flatnonzero(band[step:] == band[:-step])
        high = low + step
        most = np.minimum(pos[low], pos[high]) + np.minimum(n[low] - pos[low], n[high] - pos[high])
        possible = (100 + percent) * most >= percent * (n[low] + n[high])
        if step == SMALL:       # more than SMALL rows: all from the first to the last of them
            marks = np.zeros(len(rows) + 1, np.int64)
            np.add.at(marks, low, 1)
            np.add.at(marks, high + 1, -1)
            kept |= np.cumsum(marks[:-1]) > 0
        else:
            kept[low[possible]] = kept[high[possible]] = True
    return rows[kept]


def _shared_keys(percent: int):
    """From packed prefixes, the rows whose band a possible match has too; a few may come twice."""
    def distinct(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows["id"], rows["band"]))]
        new = np.ones(len(rows), bool)
        new[1:] = (rows["band"][1:] != rows["band"][:-1]) | (rows["id"][1:] != rows["id"][:-1])
        return rows[new]

    def batches_of(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(rows), HELD_ROWS):
            part = rows[start:start + HELD_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(part[name].copy()) for name in _PREFIX.names], names=_PREFIX.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, limit = [np.zeros(0, _PREFIX)], 0, HELD_ROWS
        for batch in batches:
            for packed_rows in batch["rows"]:
                parts.append(np.frombuffer(packed_rows.as_buffer(), _PREFIX))
                held += len(parts[-1])
                if held > limit:
                    # Of a band that many lines share, enough rows stay to show this to later ones.
                    rows = distinct(parts)
                    large = np.zeros(len(rows), bool)
                    large[SMALL:] = rows["band"][SMALL:] == rows["band"][:-SMALL]
                    yield from batches_of(rows[large])
                    parts, held = [rows[~large]], int((~large).sum())
                    limit = max(HELD_ROWS, 2 * held)
        yield from batches_of(_with_partner(distinct(parts), percent))
    return run


def _line_rows(id_type: pa.DataType, shingle_words: int):
    """The lines of each text, then the token counts of all texts in rows of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(1)):
                words, _, text, number, key = _split_lines(part)
                tokens = shingle_hashes(words, shingle_words) & _RARITY
                total += np.bincount(tokens.astype(np.int64), minlength=len(total))
                place = np.searchsorted(text, np.arange(len(part) + 1))
                lines = pa.ListArray.from_arrays(pa.array(place, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(number, pa.int32()), pa.array(signed(key))], names=["line", "key"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), lines,
                     pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.list_(pa.int64()))],
                    names=["id", "lines", "block", "counts"])
        counts = _count_blocks(dict(enumerate(total.reshape(COUNT_BLOCKS, -1))))
        no_lines = pa.nulls(len(counts), pa.list_(pa.struct([("line", pa.int32()), ("key", pa.int64())])))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(counts), id_type), no_lines, *counts.columns],
                                         names=["id", "lines", "block", "counts"])
    return run


def _pack(parts: list[np.ndarray], blocks: int) -> pa.RecordBatch:
    """Rows of equal bands in the same block, one value per block."""
    rows = np.concatenate(parts)
    block = (rows["band"].view(np.uint64) % np.uint64(blocks)).astype(np.int64)
    rows = rows[np.argsort(block, kind="stable")]
    ends = np.concatenate(([0], np.cumsum(np.bincount(block, minlength=blocks))))
    used = np.flatnonzero(np.diff(ends))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([rows[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary())],
        names=["block", "rows"])


def _prefixes(shingle_words: int, percent: int, blocks: int, shared):
    """The rarest tokens of each line, as many as two matching lines need to share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                lines = read_lines(part, shingle_words, shared.value)
                once = np.unique(lines.key, return_index=True)[1]
                size = lines.size[once]
                prefix = size - -(-percent * size // 100) + 1
                pos = np.arange(prefix.sum()) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                line = np.repeat(once, prefix)
                rows = np.empty(len(line), _PREFIX)
                rows["id"], rows["n"] = signed(lines.key)[line], lines.size[line]
                rows["band"], rows["pos"] = signed(lines.tokens)[lines.first[line] + pos], pos
                parts.append(rows)
                held += len(rows)
                if held > HELD_ROWS:
                    yield _pack(parts, blocks)
                    parts, held = [], 0
        if held:
            yield _pack(parts, blocks)
    return run


def _wanted_sets(shingle_words: int, shared, wanted: list[bytes]):
    """Tokens of the lines that ``wanted`` lets through, by the hashes of the text's id and of the line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [unpacked(data) for data in wanted]
        for batch in batches:
            holder = batch["holder"].to_numpy().view(np.uint64)
            for part in slices(batch["text"]):
                lines = read_lines(part, shingle_words, shared.value)
                place = lines.key ^ holder[part.first + lines.text]
                chosen = np.flatnonzero(has(bitmaps[0], place) & has(bitmaps[1], place << np.uint64(BITS)))
                size = lines.size[chosen]
                ends = np.concatenate(([0], np.cumsum(size)))
                at = np.repeat(lines.first[chosen] - ends[:-1], size) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(lines.key)[chosen]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(lines.tokens)[at]))],
                    names=["id", "shingles"])
    return run


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Lines of each text that match an earlier line, of any text.

    Lines are split at line feeds and compared with A to Z in lower case.  Two
    lines match when their token sets meet 100 * |A & B| >= percent * |A | B|.  Of
    lines that match, directly or through others, the first stays: the one with
    the smallest id and then the smallest number.

    Returns one row per input row: (id_col, n_lines, n_removed, removed), where
    n_lines counts lines with a word and removed lists the numbers, from 0, of
    lines to remove.  Null and empty texts have no lines.  A null id comes after
    all others; rows with the same id and text keep the same lines.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(
        _line_rows(to_arrow_type(docs.schema[id_col].dataType), shingle_words),
        f"id {id_type}, lines array<struct<line int, key bigint>>, block int, counts array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))
    keyed = found.where("block is null").select("row", "id", "lines")
    counts = found.where("block is not null").select("block", "counts")
    with shuffles_removed(spark):
        counts = counts.repartition(COUNT_BLOCKS, "block").mapInArrow(_add_counts, counts.schema).collect()
        total = np.zeros((COUNT_BLOCKS, (1 << RARITY_BITS) // COUNT_BLOCKS))
        for row in counts:
            total[row.block] = row.counts
        rarity = np.log2(total.ravel() + 1).astype(np.uint64)
        shared = spark.sparkContext.broadcast(rarity)

        # Tasks compare prefixes of a bounded number of tokens, so there are more of them for more text.
        blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total.sum()) // BLOCK_TOKENS)
        prefixes = texts.select("text").mapInArrow(_prefixes(shingle_words, percent, blocks, shared), "block int, rows binary")
        members = stored(prefixes.repartition(blocks, "block")
                         .mapInArrow(_shared_keys(percent), "id bigint, n int, band bigint, pos int").distinct())

        # Each wanted line is read again from one text that has it.  Bitmaps name the places, so no text is shuffled.
        places = stored(keyed.select(F.xxhash64("id").alias("holder"), F.explode("lines.key").alias("id"))
                        .join(members.select("id").distinct(), "id", "left_semi")
                        .groupBy("id").agg(F.min("holder").alias("holder"))
                        .select(F.col("id").bitwiseXOR(F.col("holder")).alias("key")))
        wanted = [packed(bitmap_of(places.select(key.alias("key")))) for key in (F.col("key"), F.shiftleft("key", BITS))]
        sets = (texts.select(F.xxhash64("id").alias("holder"), "text")
                .mapInArrow(_wanted_sets(shingle_words, shared, wanted), "id bigint, shingles array<bigint>")
                .dropDuplicates(["id"]))
        sets = stored_by(sets, "id")
        components = connect(members, sets, percent)

    lines = keyed.select("row", "id", F.explode("lines").alias("line")).select("row", "id", "line.*")
    lines = (lines.join(components.withColumnRenamed("node", "key"), "key", "left")
             .select("row", "id", "line", F.coalesce("component", "key").alias("group")))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "line")
    firsts = lines.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    removed = (lines.join(firsts, "group").where(~F.col("first").eqNullSafe(place))
               .groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("removed")))
    none = F.array().cast("array<int>")
    return (keyed.select("row", "id", F.size("lines").cast("bigint").alias("n_lines")).join(removed, "row", "left")
            .select(F.col("id").alias(id_col), "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
                    F.coalesce("removed", none).alias("removed")))


def without_lines(text, removed):
    """``text`` without the lines whose numbers are in ``removed``, as a column."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
