"""What changed in the enriched portfolio from one crawl to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.timeutil import day_start_micros, utc_micros
from stakeflow.plans.common import latest_funds, latest_holdings
from stakeflow.plans.enrichment import CLEAN, OUTPUT_COLUMNS, ROUND_FIELDS, enrich

KEY = ("company_name", "fund")


def enriched_as_of(crawl_date: dt.date, staged_holdings: DataFrame, funding_rounds: DataFrame,
                   org_profiles: DataFrame, staged_funds: DataFrame) -> DataFrame:
    """The clean enrichment as it was on the day of a crawl: its holdings and funds, and the rounds known by then."""
    known = funding_rounds.where(utc_micros(funding_rounds, "ingested_at") < day_start_micros(F.lit(crawl_date)))
    on_day = F.col("crawl_date") == F.lit(crawl_date)
    return enrich(latest_holdings(staged_holdings.where(on_day)).drop("listing"),
                  known.select("company_name", *ROUND_FIELDS, "round_id"), org_profiles,
                  latest_funds(staged_funds.where(on_day)), CLEAN)


def compare_enriched(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that differ between two enrichment results.

    ``change`` is ``added``, ``removed`` or ``changed``.  ``changed_columns`` names the differing
    columns of a changed key in output order.  Null equals null, and lists are equal if all their
    elements are.  ``rounds_before`` and ``rounds_after`` are the lengths of the funding histories.
    """
    columns = [c for c in OUTPUT_COLUMNS if c not in KEY]
    old = before.select(*KEY, F.struct(*columns).alias("old"))
    new = after.select(*KEY, F.struct(*columns).alias("new"))
    differing = F.filter(
        F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns)), lambda c: c.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (old.join(new, list(KEY), "full").withColumn("change", change).where("change is not null")
            .select(*KEY, "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"),
                    F.when(F.col("old").isNotNull(), F.size("old.fund_rounds")).alias("rounds_before"),
                    F.when(F.col("new").isNotNull(), F.size("new.fund_rounds")).alias("rounds_after")))


def enriched_portfolio_changes(staged_holdings: DataFrame, funding_rounds: DataFrame, org_profiles: DataFrame,
                               staged_funds: DataFrame) -> DataFrame:
    """Differences between the enrichments of the last two crawls; with a single crawl, all its keys are added."""
    crawls = staged_holdings.select("crawl_date").distinct().orderBy(F.desc("crawl_date")).limit(2).collect()
    inputs = staged_holdings, funding_rounds, org_profiles, staged_funds
    runs = [enriched_as_of(row["crawl_date"], *inputs) for row in crawls]
    if not runs:
        runs = [enriched_as_of(dt.date.min, *inputs)]
    return compare_enriched(runs[1] if len(runs) > 1 else runs[0].limit(0), runs[0])
