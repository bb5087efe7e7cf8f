"""Fund list analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import trim_ws
from stakeflow.operators.relational import latest_rows, null_safe_join
from stakeflow.plans.common import distinct_rounds, latest_holdings

# Size text: a three-letter currency code, one space, a number with optional
# thousands commas and decimal point, then 'm' (millions) or 'bn' (billions).
SIZE_PATTERN = r"^([A-Z]{3}) ([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]+)?(m|bn)$"


def parse_fund_sizes(staged_funds: DataFrame) -> DataFrame:
    """Currency and amount in millions for each (fund, size) of the latest list."""
    funds = latest_rows(staged_funds, "crawl_date").select("fund", "size").distinct()
    s = trim_ws("size")
    ok = s.rlike(SIZE_PATTERN)
    number = F.concat(F.regexp_replace(F.regexp_extract(s, SIZE_PATTERN, 2), ",", ""),
                      F.regexp_extract(s, SIZE_PATTERN, 3)).cast("decimal(30,6)")
    scale = F.when(F.regexp_extract(s, SIZE_PATTERN, 4) == "bn", F.lit(1000)).otherwise(F.lit(1))
    return funds.select(
        "fund", "size",
        F.when(ok, F.regexp_extract(s, SIZE_PATTERN, 1)).alias("currency"),
        F.when(ok, (number * scale).cast("decimal(18,3)")).alias("amount_millions"))


def fund_vintage_performance(staged_holdings: DataFrame, funding_rounds: DataFrame, directory: DataFrame) -> DataFrame:
    """What the companies of each fund vintage raised after the firm's entry.

    ``directory`` has the launch year of each fund; funds that it lacks are the null vintage.  A round
    belongs to a vintage from the earliest entry on that any of its funds made into the company.  It
    counts once there, however many holdings match.
    """
    holdings = (latest_holdings(staged_holdings).where("company_name is not null and fund is not null")
                .select("company_name", "fund", "entry")
                .join(directory.select("fund", F.year("launch_year").alias("vintage")), "fund", "left"))
    sizes = holdings.groupBy("vintage").agg(F.countDistinct("fund").alias("funds"), F.countDistinct("company_name").alias("companies"))
    since = holdings.where("entry is not null").groupBy("company_name", "vintage").agg(F.min("entry").alias("since"))
    # One row per company and day, so that a company with very many rounds is no more than its days.
    days = (distinct_rounds(funding_rounds, ["company_name", "announced_on", "raised_amount_usd"])
            .where("company_name is not null and announced_on is not null").groupBy("company_name", "announced_on")
            .agg(F.count(F.lit(1)).alias("rounds"), F.sum("raised_amount_usd").alias("raised")))
    raised = (days.join(since, "company_name").where("announced_on >= since").groupBy("vintage")
              .agg(F.sum("rounds").alias("rounds"), F.sum("raised").alias("raised_total")))
    return null_safe_join(sizes, raised, ["vintage"], "left").select(
        "vintage", "funds", "companies", F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds"),
        F.col("raised_total").cast("decimal(38,0)").alias("raised_total"))
