"""Investor analytics: rankings, co-investment, networks and portfolio reach.

A round's investors come from its investor_names text: comma pieces,
trimmed, empty ones dropped, each name once per round (names compare
exactly).  Rounds are first reduced to one row per round_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.text import investor_list
from stakeflow.operators.graph import connected_components, weighted_pagerank, with_component_size
from stakeflow.plans.common import distinct_rounds, latest_crawl, round_investors


def investor_rounds(funding_rounds: DataFrame) -> DataFrame:
    """(round_id, investor) memberships over distinct rounds."""
    return round_investors(distinct_rounds(funding_rounds, ["investor_names"]))


def investor_round_counts(funding_rounds: DataFrame) -> DataFrame:
    """Rounds naming each investor."""
    return investor_rounds(funding_rounds).groupBy("investor").agg(F.count(F.lit(1)).alias("rounds"))


def top_investors(funding_rounds: DataFrame, k: int = 100) -> DataFrame:
    """The k investors in most rounds, ranked (ties by name, code point order).

    The top-k is taken per partition before the merge, so only k rows per
    partition reach the final ranking.
    """
    top = investor_round_counts(funding_rounds).orderBy(F.desc("rounds"), F.asc("investor")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rounds"), F.asc("investor")))
    return top.select(rank.cast("int").alias("rank"), "investor", "rounds")


def _with_pairs(rounds: DataFrame, names: str = "names") -> DataFrame:
    """One row per round and pair of its sorted ``names``: the round's other columns, investor_a < investor_b.

    Pairs are generated inside each round's own (small) list, in the row, without a join.
    """
    others = [c for c in rounds.columns if c != names]
    names = F.col(names)
    pairs = F.flatten(F.transform(names, lambda a, i: F.transform(
        F.slice(names, i + 2, F.greatest(F.size(names) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("investor_a"), b.alias("investor_b")))))
    return rounds.select(*others, F.inline(pairs))


def co_investor_pairs(funding_rounds: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of investors named together in at least ``min_shared`` rounds.

    Investors in fewer rounds can't be in such a pair and are left out before pairs are made.
    """
    named = investor_rounds(funding_rounds)
    often = named.groupBy("investor").agg(F.count(F.lit(1)).alias("rounds")).where(F.col("rounds") >= min_shared)
    rounds = (named.join(often.select("investor"), "investor").groupBy("round_id")
              .agg(F.array_sort(F.collect_list("investor")).alias("names")))
    return (_with_pairs(rounds).groupBy("investor_a", "investor_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= min_shared))


def investor_pair_growth(funding_rounds: DataFrame, first_year: int = 2025, second_year: int = 2026,
                         k: int = 100) -> DataFrame:
    """The k pairs of investors whose shared rounds grew most from one year to the other.

    Only pairs with growth take part.  Ties go by the names, in code point order.
    """
    year = F.year("announced_on")
    rounds = distinct_rounds(funding_rounds.where(year.isin(first_year, second_year)),
                             ["announced_on", "investor_names"])
    rounds = rounds.select("announced_on", F.explode(F.array(F.array_sort(investor_list("investor_names")))).alias("names"))
    counts = (_with_pairs(rounds).groupBy("investor_a", "investor_b")
              .agg(F.count_if(year == first_year).alias("rounds_first"),
                   F.count_if(year == second_year).alias("rounds_second"))
              .withColumn("growth", F.col("rounds_second") - F.col("rounds_first")).where("growth > 0"))
    order = [F.desc("growth"), F.asc("investor_a"), F.asc("investor_b")]
    rank = F.row_number().over(Window.orderBy(*order))
    return counts.orderBy(*order).limit(k).select(rank.cast("int").alias("rank"), *counts.columns)


def investor_portfolio_reach(funding_rounds: DataFrame, staged_holdings: DataFrame) -> DataFrame:
    """Per investor: portfolio companies funded and rounds, over portfolio rounds only."""
    names = (latest_crawl(staged_holdings).select("company_name")
             .where(F.col("company_name").isNotNull()).distinct())
    rounds = (distinct_rounds(funding_rounds, ["company_name", "investor_names"])
              .join(names, "company_name", "left_semi"))
    pairs = rounds.select("company_name", F.explode(investor_list("investor_names")).alias("investor"))
    return (pairs.groupBy("investor")
            .agg(F.count_distinct("company_name").alias("companies"),
                 F.count(F.lit(1)).alias("rounds")))


def investor_components(funding_rounds: DataFrame) -> DataFrame:
    """Syndicate networks: connected components of investors sharing rounds."""
    comps = connected_components(investor_rounds(funding_rounds), item="investor", group="round_id")
    return (with_component_size(comps)
            .select(F.col("item").alias("investor"), "component", "component_size"))


def investor_pagerank(funding_rounds: DataFrame, tol: float = 1e-10) -> DataFrame:
    """PageRank of investors over the co-investment network (weights: shared rounds)."""
    ranks = weighted_pagerank(investor_rounds(funding_rounds), item="investor", group="round_id",
                              tol=tol)
    return ranks.select(F.col("item").alias("investor"), "rank")
