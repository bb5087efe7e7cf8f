"""Documents that share most of their word n-grams, by a vertically partitioned set join.

All n-grams get one global order, rarest first.  The order is cut into
fragments, and every set is cut with it into one segment per fragment.  The
overlap of two sets is counted fragment by fragment and summed per pair, so that no
task needs a whole long document.

Which pairs are counted follows from the same order.  Two alike sets must share one of
the first n-grams of both, and as those are the rarest, few sets meet there:

* equal sets are one set before anything is compared;
* a set with too many n-grams of its own can't be like any other, which a fixed part
  of all n-grams shows for most sets, so only the others are ordered;
* sets that share a first n-gram are compared with one of them, which connects
  families of copies with one pair per member;
* only sets still apart are then compared with each other, in blocks where many meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.bitmaps import bitmap_of, has, packed, unpacked
from stakeflow.llm.storage import stored
from stakeflow.llm.words import mix, shingle_sets, signed, slices
from stakeflow.operators.graph import link_components

FRAGMENTS = 16            # cuts of the global order
PROBE = 4                 # one n-gram in so many shows which sets can't have a partner
SMALL = 64                # sets sharing an n-gram that are compared pair by pair
BLOCK_SETS = 2048         # sets and n-grams of one block of a larger group
BLOCK_TOKENS = 1 << 20
COLUMNS = 1024            # n-grams compared at once within a block


def _sets(size: int, probe: int, wanted: bytes | None = None):
    """Rows (id, key, text) with the size of each text's set, two hashes of the set and its n-grams that are 0 modulo ``probe``.

    With ``wanted``, only rows whose key has its bit there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = wanted and unpacked(wanted)
        for batch in batches:
            if wanted:
                batch = batch.filter(pa.array(has(bitmap, batch["key"].to_numpy().view(np.uint64))))
            for part in slices(batch["text"]):
                sets = list(shingle_sets(part, size))
                keys = np.array([(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s), initial=np.uint64(0)))
                                 for s in sets], np.uint64).reshape(-1, 2)
                picked = [s[s % np.uint64(probe) == 0] for s in sets] if probe > 1 else sets
                ends = np.cumsum([0, *map(len, picked)])
                yield pa.RecordBatch.from_arrays([
                    *(batch[c].slice(part.first, len(part)) for c in ("id", "key")), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signed(keys[:, 0].copy())), pa.array(signed(keys[:, 1].copy())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(np.concatenate(picked))))],
                    names=["id", "key", "n", "key_a", "key_b", "tokens"])
    return run


def _with_partners(sets: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """``sets`` (node, n, ...) without those that have too many of ``tokens`` (node, token) alone to be like another."""
    own = (tokens.groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
           .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    return (sets.join(own, "node", "left")
            .where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n")).drop("own"))


def _ordered(sets: DataFrame) -> DataFrame:
    """The n-grams that several sets have, rare ones first: (node, n, grams), with grams an array of (rank, token)."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    uses = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    rank = F.shiftleft(F.least("uses", F.lit(2**30)), 32) + F.shiftrightunsigned("token", 32)
    grams = (tokens.join(uses, "token").groupBy("node")
             .agg(F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "token"))).alias("grams")))
    return stored(sets.select("node", "n").join(grams, "node"))


def _segments(ordered: DataFrame) -> DataFrame:
    """The sets cut along the global order: (node, fragment, segment)."""
    ranks = ordered.select(F.explode("grams.rank").alias("rank"))
    cuts = ranks.agg(F.percentile_approx("rank", [i / FRAGMENTS for i in range(1, FRAGMENTS)], 1000)).first()[0] or []
    ends = [-1, *cuts, 2**63 - 1]
    segments = [F.expr(f"struct({i} as fragment, filter(grams, g -> g.rank > {low} and g.rank <= {high}).token as segment)")
                for i, (low, high) in enumerate(zip(ends, ends[1:]))]
    return stored(ordered.select("node", F.inline(F.array(*segments))).where(F.size("segment") > 0))


def _prefixes(ordered: DataFrame, percent: int) -> DataFrame:
    """The n-grams of which alike sets share at least one: (node, n, token, pos).

    ``pos`` is the place in the set's whole order, where n-grams of its own come first.
    """
    shared = F.size("grams")
    least = F.expr(f"({percent} * n + 99) div 100")
    first = F.slice("grams", F.lit(1), F.greatest(F.lit(0), shared - least + 1).cast("int"))
    return (ordered.select("node", "n", (F.col("n") - shared).alias("own"), F.posexplode(first).alias("at", "gram"))
            .select("node", "n", F.col("gram.token").alias("token"), (F.col("own") + F.col("at")).alias("pos")))


def _possible(percent: int) -> Column:
    """Whether sizes and places of a shared n-gram allow ``node`` and ``other`` to be alike."""
    most = F.least("pos", "other.pos") + F.least(F.col("n") - F.col("pos"), F.col("other.n") - F.col("other.pos"))
    return (100 + percent) * most >= percent * (F.col("n") + F.col("other.n"))


def _alike(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, na, b, nb) whose overlaps, summed over all fragments, are large enough."""
    left = segments.select(F.col("node").alias("a"), "fragment", F.col("segment").alias("left"))
    right = segments.select(F.col("node").alias("b"), "fragment", F.col("segment").alias("right"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "na", "nb", F.size(F.array_intersect("left", "right")).alias("both")))
    return (partial.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
            .where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b"))


def _pairs(edges: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of edges (node, n, pos, other) that may be alike."""
    ends = F.array_sort(F.array(F.struct("node", "n"), F.struct("other.node", "other.n")))
    return (edges.where(_possible(percent)).select(ends.alias("ends"))
            .select(F.col("ends")[0]["node"].alias("a"), F.col("ends")[0]["n"].alias("na"),
                    F.col("ends")[1]["node"].alias("b"), F.col("ends")[1]["n"].alias("nb")).distinct())


def _links_in_block(percent: int):
    """Connects the alike sets of a block, or of two blocks of a group, with one link per set at most."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, n, component, block = (table[c].to_numpy() for c in ("node", "n", "component", "block"))
        lists = table["tokens"].combine_chunks()
        own = np.repeat(np.arange(len(node)), np.diff(lists.offsets.to_numpy()))
        grams, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(column, kind="stable")
        own, column = own[order], column[order]
        low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        # Sets of the largest component are only compared with the others.
        names, counts = np.unique(component, return_counts=True)
        main = component == names[counts.argmax()]
        sides = [(low[~main[low]], high), (low[main[low]], high[~main[high]])]
        shared = [np.zeros((len(x), len(y)), np.float32) for x, y in sides]
        for start in range(0, len(grams), COLUMNS):
            here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            has = np.zeros((len(node), COLUMNS), np.float32)
            has[own[here], column[here] - start] = 1
            for both, (x, y) in zip(shared, sides):
                if both.size:
                    both += has[x] @ has[y].T
        found = []
        for both, (x, y) in zip(shared, sides):
            alike = (100 + percent) * both.astype(np.int64) >= percent * (n[x][:, None] + n[y])
            i, j = np.nonzero(alike & (component[x][:, None] != component[y]))
            found.append((x[i], y[j]))
        a, b = map(np.concatenate, zip(*found))
        label = np.arange(len(node))
        while (label[a] != label[b]).any():
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
        linked = label != np.arange(len(node))
        return pa.table({"a": node[label[linked]], "b": node[linked]})
    return run


def links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each group, which connect all that are alike.

    ``members`` is (token, node, n, component), with a group per token, and ``sets`` is (node, tokens).
    Groups are cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_TOKENS))
    groups = members.groupBy("token").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    copies = (members.join(groups, "token").withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .select("token", "node", "n", "component", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (copies.join(sets, "node").groupBy("token", "low", "high")
            .applyInArrow(_links_in_block(percent), "a {0}, b {0}".format(members.schema["node"].dataType.simpleString())))


def alike_components(sets: DataFrame, percent: int) -> DataFrame:
    """Components of alike sets: (node, component); sets without a partner are missing.

    ``sets`` is (node, n, tokens), with n the number of tokens, which don't repeat.
    """
    ordered = _ordered(_with_partners(sets, sets.select("node", F.explode("tokens").alias("token")), percent))
    segments = _segments(ordered)
    members = _prefixes(ordered, percent)
    sizes = members.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(sizes, "token"))
    fame = members.groupBy("node").agg(F.sum("size").alias("fame"))
    # The set that meets the most others is the one a family was copied from.
    hubs = (members.join(fame, "node").groupBy("token")
            .agg(F.max(F.struct("fame", "node", "n", "pos")).alias("other")))
    stars = members.join(hubs, "token").where("node != other.node")
    links = _alike(_pairs(stars, percent), segments, percent).checkpoint(eager=True)

    components = link_components(links, "a", "b")
    placed = (members.join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = (placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("token"))
    placed = placed.join(apart, "token", "left_semi").checkpoint(eager=True)
    small = placed.where(F.col("size") <= SMALL)
    others = small.select("token", F.struct("node", "n", "pos", "component").alias("other"))
    pairs = small.join(others, "token").where("node < other.node and component != other.component")
    more = _alike(_pairs(pairs, percent), segments, percent)
    large = links_in_groups(placed.where(F.col("size") > SMALL), ordered.select("node", F.col("grams.token").alias("tokens")), percent)
    return link_components(links.union(more).union(large), "a", "b")


def join_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   ngram_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of distinct word n-grams are alike.

    Two documents are linked when 100 * |A & B| >= percent * |A | B|.  No such link is
    missed.  Words are compared with A to Z in lower case.  A text with fewer
    words than an n-gram has its whole sequence as the only one.

    Returns one row per input row: (id_col, n_shingles, component_id), where
    component_id is the smallest id that can be reached over links.  Null and
    empty texts and texts without words have no n-grams and stand alone.  Rows that repeat an
    id are compared by their own texts.  A row with a null id takes part in links, and
    its component is null if it has no other id.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.select("id", F.xxhash64("id", "text").alias("key"), "text")
    columns = f"id {docs.schema[id_col].dataType.simpleString()}, key bigint, n bigint, key_a bigint, key_b bigint, tokens array<bigint>"
    marked = stored(texts.mapInArrow(_sets(ngram_words, PROBE), columns))

    # Equal sets are one node; one of their texts stands for all.
    keys = ["key_a", "key_b", "n"]
    sets = stored(marked.where("n > 0").groupBy(*keys).agg(F.min("id").alias("low"), F.min("key").alias("key"))
                  .withColumn("node", F.monotonically_increasing_id()))
    probes = marked.select(F.col("key_a").alias("node"), F.explode("tokens").alias("token"))
    likely = stored(_with_partners(sets.select("key", F.col("node").alias("of"), F.col("key_a").alias("node"), "n"), probes, percent)
                    .select("key", F.col("of").alias("node")))
    whole = stored(texts.mapInArrow(_sets(ngram_words, 1, packed(bitmap_of(likely))), columns)
                   .join(likely, "key").select("node", "n", "tokens").dropDuplicates(["node"]))
    components = alike_components(whole, percent)

    sets = sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = sets.groupBy("component").agg(F.min("low").alias("component_id"))
    sets = sets.join(lowest, "component").select(*keys, "component_id")
    return (marked.join(sets, keys, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
