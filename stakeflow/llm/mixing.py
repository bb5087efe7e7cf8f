"""Interleave sources so that every prefix of the corpus has their target weights.

Each source is a task of a proportionate-fair schedule.  Its k-th block may not
run before floor(k / weight) and must be done by ceil((k + 1) / weight).  In
every slot, the released block with the earliest deadline runs.  Each source
is then always less than one block away from its share.

Weights are taken as exact fractions, so the share holds however long the mix
is.  When a source runs out, the others go on with their weights in proportion,
in a schedule of their own.  No row is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.numbering import number_rows

BLOCK_ROWS = 8
MOST_BLOCKS = 1 << 20   # of the whole mix; larger inputs get larger blocks
SLOTS_A_ROW = 4096      # slots sent to Spark in one row


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, array]:
    """The slot of each block of each source, by earliest deadline first.

    A source of weight 0 runs after all others.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    left, start = {s: n for s, n in blocks.items() if n}, 0
    slots = {s: array("q") for s in blocks}
    while left:
        units = {s: int(exact[s] * scale) for s in left if exact[s]} or dict.fromkeys(left, 1)
        total, slot = sum(units.values()), start
        waiting = [(0, s, 0) for s in units]
        heapq.heapify(waiting)
        ready: list[tuple[int, str, int]] = []
        while True:
            while waiting and waiting[0][0] <= slot - start:
                _, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(k + 1) * total // units[s]), s, k))
            _, s, k = heapq.heappop(ready)
            slots[s].append(slot)
            slot += 1
            left[s] -= 1
            if not left[s]:
                del left[s]
                break
            heapq.heappush(waiting, ((k + 1) * total // units[s], s, k + 1))
        start = slot
    return slots


def _slot_rows(slots: Mapping[str, array]) -> pa.Table:
    """Runs of slots: the source, the first block and the slots from it on."""
    runs = [(s, k, np.frombuffer(mine, np.int64)[k:k + SLOTS_A_ROW])
            for s, mine in slots.items() for k in range(0, len(mine), SLOTS_A_ROW)]
    return pa.table({"source": pa.array([r[0] for r in runs], pa.string()), "first": pa.array([r[1] for r in runs], pa.int64()),
                     "slots": pa.array([r[2] for r in runs], pa.list_(pa.int64()))})


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                weights: Mapping[str, float] | None = None, smoothing: float = 0.7,
                block_rows: int = BLOCK_ROWS, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add the place of each row in the mix.

    ``weights`` maps each source to its target weight (a source it lacks gets
    the smallest one).  Without it, weights are row counts to the power
    ``smoothing``, which lifts small sources.  Rows of a source are taken in a
    fixed shuffled order, in blocks of ``block_rows``, or of more where the mix
    would have over ``most_blocks`` of them.

    All columns are kept and three are added, replacing any of the same name:
    mix_block (of the source), mix_slot (of the schedule) and mix_position
    (unique, rising with the slot; partly filled last blocks leave gaps).  A
    null source counts as the empty name; null and repeated ids are allowed.
    Spark's driver gets a row count per source and computes the slots, 8 bytes
    for each block, so its work doesn't grow beyond ``most_blocks``.
    """
    rows = docs.drop("mix_block", "mix_slot", "mix_position").select(
        F.struct("*").alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(id_col).alias("id"))
    counts = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    block_rows = max(block_rows, -(-sum(counts.values()) // most_blocks))
    if weights is None:
        weights = {s: n ** smoothing for s, n in counts.items()}
    least = min(weights.values(), default=1.0)
    slots = schedule({s: -(-n // block_rows) for s, n in counts.items()}, {s: weights.get(s, least) for s in counts})
    places = (docs.sparkSession.createDataFrame(_slot_rows(slots))
              .select("source", "first", F.posexplode("slots").alias("at", "slot"))
              .select("source", (F.col("first") + F.col("at")).alias("block"), "slot"))
    numbered = number_rows(rows, "source", [F.xxhash64("id"), F.col("id")], "rank")
    return (numbered.withColumn("block", F.floor(F.col("rank") / block_rows)).join(places, ["source", "block"])
            .select("row.*", F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot"),
                    (F.col("slot") * block_rows + F.col("rank") % block_rows).alias("mix_position")))
