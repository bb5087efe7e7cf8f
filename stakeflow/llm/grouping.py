"""Connect sets that are alike, from keys that alike sets share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.set_join import links_in_groups
from stakeflow.llm.words import mix
from stakeflow.operators.graph import link_components

SMALL = 16      # sets sharing a key that are all compared with each other


def _alike(percent: int):
    """Keeps the pairs whose sets ``sa`` and ``sb`` are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(batch[name].offsets.to_numpy()) for name in ("sa", "sb")]
            pair = np.concatenate([np.repeat(np.arange(len(batch)), size) for size in sizes])
            tokens = np.concatenate([batch[name].flatten().to_numpy() for name in ("sa", "sb")]).view(np.uint64)
            # Tokens are hashes; shifted by their pair's own amount, only those of one pair can be equal.
            tokens = tokens + mix(pair.astype(np.uint64) + np.uint64(1))
            order = np.argsort(tokens)
            tokens = tokens[order]
            both = np.bincount(pair[order[1:][tokens[1:] == tokens[:-1]]], minlength=len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes[0] + sizes[1] - both)))
    return run


def overlap_at_least(left: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A check of candidate pairs (a, b) on the full sets of ``left``: (id, shingles), without repeats."""
    def confirm(pairs: DataFrame) -> DataFrame:
        return (pairs.join(left.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
                .join(left.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
                .select("a", "b", "sa", "sb").mapInArrow(_alike(percent), pairs.select("a", "b").schema))
    return confirm


def connect(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of sets whose similarity is at least ``percent``: (node, component).

    ``members`` has a row per set and key: (id, n, band, pos), with n the size of
    the set and pos the place of the key in its sorted tokens, 0 if they have no
    order.  Pairs whose sizes and places rule the similarity out are not checked.
    ``sets`` has the tokens of each: (id, shingles), without repeats.

    Keys with at most ``SMALL`` sets have all their pairs checked.  In larger ones
    all sets are first checked against one, the set that shares keys with the most
    others.  Families of copies were mostly copied from it, so this connects them.
    Where a key still has sets of several components, these are compared in blocks, so
    that every alike pair that shares a key ends up connected.
    """
    confirm = overlap_at_least(sets, percent)
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(sizes, "band").checkpoint(eager=True)
    large = members.where(F.col("size") > SMALL)
    fame = members.groupBy("id").agg(F.sum("size").alias("fame"))
    hubs = (large.join(fame, "id").groupBy("band")
            .agg(F.min(F.struct(-F.col("fame"), "id", "n", "pos")).alias("other")))
    small = members.where(F.col("size") <= SMALL)
    others = small.select("band", F.struct("id", "n", "pos").alias("other"))
    edges = (large.join(hubs, "band").where("id != other.id").select("id", "n", "pos", "other.id", "other.n", "other.pos")
             .union(small.join(others, "band").where("id < other.id").select("id", "n", "pos", "other.id", "other.n", "other.pos"))
             .toDF("id", "n", "pos", "other", "other_n", "other_pos"))
    most = F.least("pos", "other_pos") + F.least(F.col("n") - F.col("pos"), F.col("other_n") - F.col("other_pos"))
    pairs = (edges.where((100 + percent) * most >= percent * (F.col("n") + F.col("other_n")))
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    links = confirm(pairs).checkpoint(eager=True)

    components = link_components(links, "a", "b").checkpoint(eager=True)
    placed = (large.select(F.col("band").alias("token"), F.col("id").alias("node"), "n").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("token"))
    apart = placed.join(apart, "token", "left_semi").checkpoint(eager=True)
    more = links_in_groups(apart, sets.select(F.col("id").alias("node"), F.col("shingles").alias("tokens")), percent).checkpoint(eager=True)
    return components if more.isEmpty() else link_components(links.union(more), "a", "b").checkpoint(eager=True)
