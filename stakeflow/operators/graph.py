"""Graph algorithms over membership tables, as iterated joins and aggregates.

Co-investment and name-link graphs are given as memberships: an item (an
investor, a company name) belongs to groups (rounds, normalised names,
homepages); two items are linked when they share a group.  Working on the
bipartite membership table avoids materialising every pair inside a group,
which would be quadratic in the group size.  Only PageRank turns small
groups into pairs.

Iteration results are checkpointed to the session's checkpoint folder, so
the lineage stays short and a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.sources.stored import stored_by

PAIRED = 5      # items of a group up to which PageRank counts its pairs


def _nearest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours: (src, low)."""
    return links.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down at most, to a node that has none itself."""
    ends = (links.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
            .unionByName(links.select(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))))
    return (ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .where("down > 1 or (down = 1 and up = 1)").isEmpty())


def link_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of a link table with the smallest node it can reach.

    Alternates two steps until every node is linked to the smallest one.  First each node
    hands its larger neighbours to its smallest neighbour, then it hands over
    its smaller ones.  Every pass shortens chains by a constant factor, so a
    path of n nodes needs about log n passes and no pass limit is set.  The
    minimum is combined before the shuffle, and the join back can be split
    by adaptive execution, so one node may have any number of links.
    Returns (node, component); links with a null end are ignored.
    """
    kept = links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = _both_ways(kept).select(F.col("src").alias("node")).distinct()
    links = (kept.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint(eager=True))
    while not _settled(links):
        both = _both_ways(links)
        large = (both.join(_nearest(both), "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        lows = _nearest(large)
        links = (large.join(lows, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(lows.select("src", F.col("low").alias("dst")))
                 .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    return (nodes.join(links.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))


def connected_components(memberships: DataFrame, item: str = "item", group: str = "group") -> DataFrame:
    """Label each item with the smallest item of its connected component.

    Each group links its items to its smallest item, which keeps them
    connected with one link per membership.  An item alone in all its groups
    keeps its own name.  Returns (item, component).
    """
    edges = memberships.select(F.col(item).alias("item"), F.col(group).alias("group"))
    heads = edges.groupBy("group").agg(F.min("item").alias("head"))
    links = edges.join(heads, edges["group"].eqNullSafe(heads["group"])).select("item", "head")
    return (link_components(links, "item", "head")
            .withColumnRenamed("node", "item"))


def with_component_size(components: DataFrame) -> DataFrame:
    """Add the number of items sharing each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")


def weighted_pagerank(memberships: DataFrame, item: str = "item", group: str = "group",
                      damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank on the co-membership graph weighted by shared groups.

    Edge weight w(a, b) = groups holding both a and b, and W(u) = sum over
    u's groups of (group size - 1).  With x(u) = rank(u) / W(u), the in-flow of v
    is the sum of w(u, v) * x(u).  Groups of up to ``PAIRED`` items have no more pairs
    than links to and from the group, so their pairs are counted once, before the first step.  Larger
    groups aren't turned into pairs: with S(g) = sum of x over the group's
    items, they give v the sum over its groups of S(g) - x(v).  Groups of one item give nothing.  Items
    with W = 0 are dangling; their rank is spread evenly.  Iterates until the
    L1 change is below ``tol``; each step shrinks the change by ``damping``, so
    that point is always reached.  Returns (item, rank), ranks summing to 1.
    """
    edges = memberships.select(F.col(item).alias("item"), F.col(group).alias("group")).distinct()
    gsize = edges.groupBy("group").agg(F.count(F.lit(1)).alias("gsize"))
    edges = edges.join(gsize, "group").checkpoint(eager=True)
    degree = (edges.groupBy("item")
              .agg((F.sum("gsize") - F.count(F.lit(1))).alias("W"),
                   F.count_if(F.col("gsize") > PAIRED).alias("ngroups")))
    stats = degree.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("W") == 0).alias("d")).first()
    n = stats["n"]
    if n == 0:
        return degree.select("item", F.lit(0.0).alias("rank"))
    ranks = degree.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    items = F.col("items")
    pairs = F.flatten(F.transform(items, lambda a: F.transform(
        F.filter(items, lambda b: b != a), lambda b: F.struct(a.alias("item"), b.alias("to")))))
    pairs = (edges.where(F.col("gsize").between(2, PAIRED)).groupBy("group").agg(F.collect_list("item").alias("items"))
             .select(F.inline(pairs)).groupBy("item", "to").agg(F.count(F.lit(1)).alias("w")))
    # Each step joins them with new ranks, and only these are shuffled.
    pairs = stored_by(pairs, "item")
    large = edges.where(F.col("gsize") > PAIRED).select("item", "group").checkpoint(eager=True)
    any_large = not large.isEmpty()
    dangling = stats["d"] / n
    while True:
        x = F.when(F.col("W") > 0, F.col("rank") / F.col("W")).otherwise(F.lit(0.0))
        xs = ranks.select("item", x.alias("x"))
        inflow = pairs.join(xs, "item").select(F.col("to").alias("item"), (F.col("w") * F.col("x")).alias("S"))
        if any_large:
            s = large.join(xs, "item").groupBy("group").agg(F.sum("x").alias("S"))
            inflow = inflow.unionByName(large.join(s, "group").select("item", "S"))
        inflow = inflow.groupBy("item").agg(F.sum("S").alias("sumS"))
        new_rank = (F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("sumS"), F.lit(0.0))
                                        - F.col("ngroups") * x + F.lit(dangling / n)))
        new = (ranks.join(inflow, "item", "left")
               .select("item", "W", "ngroups", F.col("rank").alias("old"), new_rank.alias("rank"))
               .checkpoint(eager=True))
        check = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("W") == 0, F.col("rank"))).alias("d")).first()
        ranks = new.drop("old")
        dangling = check["d"] or 0.0
        if check["delta"] is not None and check["delta"] < tol:
            break
    return ranks.select("item", "rank")
