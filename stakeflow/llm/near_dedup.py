"""Near-duplicate documents by MinHash.

Signatures come from one permutation hash: the shingle hashes of a document
fall into bins by their leading bits and each bin keeps its smallest value.
An empty bin copies the first filled one on a fixed random walk of its own
(optimal densification), so that two documents agree in a bin with a
probability equal to their similarity.  Bins are joined into bands, and
documents that share a band are candidates.

Pair counts stay bounded in two ways:

* documents with equal shingle sets are one before any band is formed;
* within a shared band, families of copies are connected along star-shaped edges
  before the sets still apart are compared, see ``grouping``.

Each candidate pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.grouping import connect
from stakeflow.llm.storage import stored_by
from stakeflow.llm.words import mix, shingle_sets, signed, slices

BINS = 128
BAND_ROWS = 5

_rng = np.random.default_rng(7)
_WALKS = np.array([_rng.permutation(BINS) for _ in range(BINS)])
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)
_BANDS = BINS // BAND_ROWS
_ROW_FACTORS = _rng.integers(1, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_MARKS = _rng.integers(1, 2**63, _BANDS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty set; empty bins are densified."""
    at = np.searchsorted(shingles, _EDGES)
    after = np.append(at[1:], len(shingles))
    filled = after > at
    sig = shingles[np.minimum(at, len(shingles) - 1)]
    if not filled.all():
        walks = _WALKS[~filled]
        steps = filled[walks].argmax(axis=1)
        sig[~filled] = sig[walks[np.arange(len(walks)), steps]]
    return sig


def band_keys(sig: np.ndarray) -> np.ndarray:
    rows = sig[:_BANDS * BAND_ROWS].reshape(_BANDS, BAND_ROWS)
    return mix((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_MARKS)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, key_a, key_b, bands, lengths = [], [], [], [], [0]
            for part in slices(batch.column(1)):
                for s in shingle_sets(part, size):
                    count.append(len(s))
                    key_a.append(s.sum(dtype=np.uint64))
                    key_b.append(np.bitwise_xor.reduce(mix(s)) if len(s) else np.uint64(0))
                    if len(s):
                        bands.append(band_keys(signature(s)))
                    lengths.append(lengths[-1] + (_BANDS if len(s) else 0))
            flat = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(count, pa.int64()),
                pa.array(signed(np.array(key_a, np.uint64))), pa.array(signed(np.array(key_b, np.uint64))),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(signed(flat)))],
                names=["id", "n", "key_a", "key_b", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = list(shingle_sets(part, size))
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(np.concatenate(found))))],
                    names=["id", "shingles"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are alike, directly or through others.

    Two documents are linked when their sets of distinct shingles meet
    100 * |A & B| >= percent * |A | B|.  Words are compared with A to Z in
    lower case.

    Returns one row per input row: (id_col, n_shingles, component_id, kept).
    component_id is the smallest id that can be reached over links, and kept
    says that the document is that one.  Null and empty texts, and texts
    without words, have no shingles and stand alone.  Rows with the same id
    share its component; a row with a null id has a null component and is kept.
    Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed_docs = texts.mapInArrow(
        _signatures(shingle_words),
        f"id {id_type}, n bigint, key_a bigint, key_b bigint, bands array<bigint>").checkpoint(eager=True)

    # Equal sets: one representative stands for all of them.
    usable = signed_docs.where("n > 0 and id is not null")
    same = usable.groupBy("key_a", "key_b", "n").agg(F.min("id").alias("rep"))
    reps = same.select(F.col("rep").alias("id"), "key_a", "key_b", "n")
    members = (usable.join(reps, ["id", "key_a", "key_b", "n"], "left_semi")
               .select("id", "n", F.explode("bands").alias("band")).distinct())
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("band")
    members = members.join(crowded, "band").withColumn("pos", F.lit(0)).checkpoint(eager=True)

    wanted = members.select("id").distinct()
    sets = stored_by(texts.join(wanted, "id", "left_semi")
                     .mapInArrow(_sets(shingle_words), f"id {id_type}, shingles array<bigint>"), "id")
    components = connect(members, sets, percent)

    reps = same.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "key_a", "key_b", "n", F.coalesce("component", "rep").alias("component"))
    return (signed_docs.join(reps, ["key_a", "key_b", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component")))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
