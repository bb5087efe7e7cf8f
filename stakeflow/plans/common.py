"""Inputs shared by many jobs: latest crawl, distinct rounds, investors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import investor_list, year_month_to_date, year_start
from stakeflow.operators.relational import asc, keep_first, latest_rows

# Round fields nested into a company's funding history, in output order.
ROUND_FIELDS = ("announced_on", "investment_type", "investor_count",
                "investor_names", "raised_amount_usd")


def latest_crawl(staged_holdings: DataFrame) -> DataFrame:
    """Staged holdings rows of the greatest crawl_date."""
    return latest_rows(staged_holdings, "crawl_date")


def latest_holdings(staged_holdings: DataFrame) -> DataFrame:
    """Latest crawl with typed months: entry and exit as the month's first day."""
    return (latest_crawl(staged_holdings)
            .select("company_name", "sector", "country", "fund",
                    year_month_to_date("entry").alias("entry"),
                    year_month_to_date("exit").alias("exit"),
                    F.col("sdg").alias("SDG"),
                    "listing"))


def holding_key_rows(holdings: DataFrame, payload=("sector", "country", "entry", "exit", "SDG"),
                     count_as: str | None = None) -> DataFrame:
    """One row per (company_name, fund): the first by exit (nulls first),
    then entry, sector, country and goal tags (nulls last)."""
    order = [asc("exit", nulls_first=True), asc("entry"), asc("sector"), asc("country")]
    if "SDG" in payload:
        order.append(asc("SDG"))
    return keep_first(holdings, ["company_name", "fund"], order, payload=list(payload),
                      count_as=count_as)


def latest_funds(staged_funds: DataFrame) -> DataFrame:
    """Latest staged fund list with launch_year as 1 January of the year."""
    return (latest_rows(staged_funds, "crawl_date")
            .select("fund", "size", "status", year_start("launch_year").alias("launch_year")))


def distinct_rounds(funding_rounds: DataFrame, columns=None) -> DataFrame:
    """One row per round_id.

    Copies of a round are identical in every column, so a hash distinct over
    the needed columns removes re-deliveries with map-side combining and no
    sort; the shuffle is keyed by the whole row, which spreads a hot company
    across all partitions.
    """
    cols = list(columns) if columns is not None else funding_rounds.columns
    if "round_id" not in cols:
        cols = ["round_id"] + cols
    return funding_rounds.select(*cols).distinct()


def round_investors(rounds: DataFrame) -> DataFrame:
    """(round_id, investor) pairs: each named investor once per round."""
    return (rounds.select("round_id", F.explode(investor_list("investor_names")).alias("investor")))
