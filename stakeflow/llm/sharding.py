"""Cut a corpus into shards of nearly equal size without splitting a group.

The rows are put in order as packs, each an atomic run of that order.  The
smallest capacity for which the packs fit into the given number of contiguous
shards is found by binary search, with a greedy check of each guess.  The
cuts are then placed, within that capacity, as evenly as the packs allow.
Only one size per pack reaches Spark's driver, and callers bound their number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.numbering import number_rows

PACK_BITS = 16
ROW_OVERHEAD = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least largest shard over all contiguous partitions of ``sizes``."""
    ends = list(accumulate(sizes, initial=0))

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        guess = (low + high) // 2
        low, high = (low, guess) if fits(guess) else (guess + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First pack of shards 1, 2, ...: no shard exceeds the smallest capacity."""
    capacity, ends = smallest_capacity(sizes, shards), list(accumulate(sizes, initial=0))
    latest = [len(sizes)]                  # from latest[k] on, k shards hold the rest
    for _ in range(shards - 1):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        goal = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, goal)
        if near > at and near <= len(sizes) and goal - ends[near - 1] < ends[min(near, len(sizes))] - goal:
            near -= 1
        at = min(max(near, latest[left], at), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def shard_by_size(rows: DataFrame, pack: Column, size: Column, order: list[Column], shards: int,
                  keep_order: bool = False) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Rows with the same ``pack`` stay together and shards follow its order; a
    null pack comes first.  The number of distinct packs must be bounded.
    ``order`` decides the slots; with ``keep_order`` they also follow the packs,
    which then must be not null and hold a bounded number of rows each.  Existing columns named shard or slot are
    replaced.
    """
    rows = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), pack.alias("pack"), size.alias("bytes"),
        *(c.alias(f"order_{i}") for i, c in enumerate(order)))
    packs = (rows.groupBy("pack").agg(F.sum("bytes").alias("bytes"))
             .orderBy(F.asc_nulls_first("pack")).collect())
    cuts = contiguous_cuts([p["bytes"] for p in packs], shards)
    firsts = [F.coalesce(F.col("pack") >= packs[c]["pack"], F.lit(False)).cast("int") if c else F.lit(1)
              for c in cuts if c < len(packs)]
    placed = rows.withColumn("shard", reduce(add, firsts, F.lit(0)))
    numbered = number_rows(placed, "shard", [F.col(f"order_{i}") for i in range(len(order))], "slot",
                           F.col("pack") if keep_order else None)
    return numbered.select("row.*", "shard", "slot")


def shard_in_order(docs: DataFrame, text_col: str = "text", shards: int = 40) -> DataFrame:
    """Cut documents read from files into shards that follow the order of the files.

    Packs are runs of consecutive rows of a file, as many rows long as it takes
    to have about 65,536 of them.  All columns are kept; shard and slot are
    added, replacing any of the same name, and the slots of a shard follow the order of its rows.
    """
    run = max(1, docs.count() >> PACK_BITS)
    kept = [name for name in docs.columns if name not in ("shard", "slot")]
    place = docs.select(F.struct(*kept).alias("doc"), F.col("_metadata.file_name").alias("file"),
                        F.col("_metadata.row_index").alias("at"))
    pack = F.concat("file", F.lpad(F.floor(F.col("at") / run).cast("string"), 12, "0"))
    size = F.coalesce(F.octet_length(F.col("doc")[text_col]), F.lit(0)).cast("bigint") + ROW_OVERHEAD
    placed = shard_by_size(place, pack, size, [F.col("at")], shards, keep_order=True)
    return placed.select("doc.*", "shard", "slot")


def shard_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40) -> DataFrame:
    """Spread documents over shards with nearly equal bytes; equal texts share a shard.

    A row counts as the UTF-8 bytes of its text plus 16, a null text as an
    empty one.  Texts are ordered by their hash, whose leading bits name the
    pack, so there are at most 65,536 packs whatever the input.

    Returns one row per input row: (id_col, size, text_crc32, shard, slot).
    Other columns are ignored; null and repeated ids are placed like others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - PACK_BITS).alias("pack")).checkpoint(eager=True)
    placed = shard_by_size(narrow, F.col("pack"), F.col("size"), [F.col("id"), F.col("text_crc32")], shards)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("bigint"))
