"""Approximate analytics with stated error bounds, in one pass over the feed.

* distinct investors per year: HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation, far inside a 5% bound;
* round-size quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  at accuracy 10,000, a rank error of at most 0.01% of the group;
* heavy investors: mergeable Misra-Gries summaries of bounded size per
  partition, so the shuffle carries at most ``counters`` rows per partition
  however many distinct investors there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import investor_list
from stakeflow.plans.common import distinct_rounds, round_investors

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summary (rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_investors_by_year(funding_rounds: DataFrame) -> DataFrame:
    """Estimated distinct investors named in each announcement year's rounds."""
    # Copies of a round name the same investors, so they change no distinct count.
    pairs = funding_rounds.where(F.col("announced_on").isNotNull()).select(F.year("announced_on").alias("year"),
                          F.explode(investor_list("investor_names")).alias("investor"))
    return (pairs.groupBy("year")
            .agg(F.approx_count_distinct("investor", DISTINCT_RSD).cast("double")
                 .alias("investors_estimate")))


def approx_round_size_quantiles(funding_rounds: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile round size per round type."""
    rounds = (distinct_rounds(funding_rounds, ["investment_type", "raised_amount_usd"])
              .where(F.col("raised_amount_usd").isNotNull()))
    q = F.percentile_approx("raised_amount_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rounds.groupBy("investment_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("investment_type", "n",
                      *[F.col("q")[i].cast("decimal(18,0)").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary from exact partition counts."""
    import pandas as pd

    def summarise(batches):
        parts = [b["investor"] for b in batches]
        if not parts:
            return
        counts = pd.concat(parts).value_counts()
        if len(counts) > counters:
            cut = counts.iloc[counters]
            counts = counts[counts > cut] - cut
        yield pd.DataFrame({"investor": counts.index.astype(object), "c": counts.values.astype("int64")})

    return summarise


def approx_heavy_investors(funding_rounds: DataFrame, share: float = 0.005,
                           slack: float = 0.004, counters: int = 50_000) -> DataFrame:
    """Investors named in at least ``share`` of all rounds, with estimated counts.

    Misra-Gries under-counts by at most N / (counters + 1) for N names in all
    rounds.  With 50,000 counters and up to five names a round, every investor at
    ``share`` is listed (cut-off halfway between ``slack`` and ``share``), none
    below ``slack`` is, and the estimates are within 2% of the true counts.
    """
    pairs = round_investors(distinct_rounds(funding_rounds, ["investor_names"]))
    total_rounds = distinct_rounds(funding_rounds, []).count()
    summaries = pairs.select("investor").mapInPandas(_misra_gries(counters), "investor string, c long")
    merged = summaries.groupBy("investor").agg(F.sum("c").alias("c"))
    cut_row = merged.orderBy(F.desc("c")).offset(counters).limit(1).first()
    cut = cut_row["c"] if cut_row else 0
    threshold = (share + slack) / 2 * total_rounds
    return (merged.select("investor", (F.col("c") - F.lit(cut)).cast("double").alias("est_rounds"))
            .where(F.col("est_rounds") >= threshold))
