"""Analytics over the funding-round feed.

Re-delivered rounds are identical copies, so every job first reduces the
feed to one row per round_id with a hash distinct over just the columns it
needs (the Parquet scan reads only those).  Aggregates by company then run
with map-side partial aggregation, which keeps a company that owns a large
share of the feed from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import trim_ws
from stakeflow.functions.timeutil import MICROS_PER_DAY, day_start_micros, utc_day_of, utc_micros
from stakeflow.operators.windows import days_since_previous, running_total
from stakeflow.plans.common import distinct_rounds

PART_ROWS = 500_000       # rounds of a part in which copies are removed


def dedup_funding_rounds(funding_rounds: DataFrame) -> DataFrame:
    """One row per round_id with its columns and the number of copies."""
    cols = funding_rounds.columns
    return funding_rounds.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def company_round_history(funding_rounds: DataFrame) -> DataFrame:
    """Per exact company_name: ordered list of its rounds, count and total."""
    rounds = distinct_rounds(funding_rounds, ["company_name", "announced_on",
                                              "investment_type", "raised_amount_usd"])
    item = F.struct("announced_on", "round_id", "investment_type", "raised_amount_usd")
    ordered = F.transform(F.sort_array(F.collect_list(item)), lambda r: F.struct(
        r["round_id"].alias("round_id"), r["announced_on"].alias("announced_on"),
        r["investment_type"].alias("investment_type"),
        r["raised_amount_usd"].alias("raised_amount_usd")))
    return (rounds.groupBy("company_name")
            .agg(ordered.alias("rounds"),
                 F.count(F.lit(1)).alias("n_rounds"),
                 F.sum("raised_amount_usd").cast("decimal(38,0)").alias("raised_total")))


def company_funding_totals(funding_rounds: DataFrame) -> DataFrame:
    """Per exact company_name: rounds, total raised, first and last announcement."""
    rounds = distinct_rounds(funding_rounds, ["company_name", "announced_on", "raised_amount_usd"])
    return (rounds.groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("rounds"),
                 F.sum("raised_amount_usd").cast("decimal(38,0)").alias("raised_total"),
                 F.min("announced_on").alias("first_announced"),
                 F.max("announced_on").alias("last_announced")))


def funding_by_year_type(funding_rounds: DataFrame) -> DataFrame:
    """Rounds, rounds with an amount, and total raised per year and round type."""
    rounds = distinct_rounds(funding_rounds, ["announced_on", "investment_type", "raised_amount_usd"])
    return (rounds.groupBy(F.year("announced_on").alias("year"), "investment_type")
            .agg(F.count(F.lit(1)).alias("rounds"),
                 F.count("raised_amount_usd").alias("with_amount"),
                 F.sum("raised_amount_usd").cast("decimal(38,0)").alias("raised_total")))


def _dated_rounds(funding_rounds: DataFrame, cols) -> DataFrame:
    return (distinct_rounds(funding_rounds, cols)
            .where(F.col("company_name").isNotNull() & F.col("announced_on").isNotNull()))


def round_gaps(funding_rounds: DataFrame) -> DataFrame:
    """Days since the same company's previous round (order: date, round_id)."""
    rounds = _dated_rounds(funding_rounds, ["company_name", "announced_on"])
    return days_since_previous(rounds, "company_name", "announced_on", "round_id").select(
        "round_id", "company_name", "announced_on", "days_since_prev")


def cumulative_company_funding(funding_rounds: DataFrame) -> DataFrame:
    """Running total raised per company, round by round in date order."""
    rounds = _dated_rounds(funding_rounds, ["company_name", "announced_on", "raised_amount_usd"])
    return running_total(rounds, "company_name", "announced_on", "round_id", "raised_amount_usd",
                         out="cumulative_raised").select(
        "round_id", "company_name", "announced_on", "cumulative_raised")


def investor_count_check(funding_rounds: DataFrame) -> DataFrame:
    """Rounds whose stated investor count disagrees with the names listed."""
    rounds = (distinct_rounds(funding_rounds, ["investor_count", "investor_names"])
              .where(F.col("investor_names").isNotNull()))
    stated_text = trim_ws("investor_count")
    stated = F.when(stated_text.rlike(r"^[0-9]+$"), stated_text.try_cast("int"))
    pieces = F.filter(F.transform(F.split("investor_names", ",", -1), lambda x: trim_ws(x)),
                      lambda x: x != "")
    out = rounds.select("round_id", "investor_count", stated.alias("stated"),
                        F.size(pieces).cast("int").alias("listed"))
    return out.where(F.col("stated").isNull() | (F.col("stated") != F.col("listed")))


def ingestion_volume_daily(funding_rounds: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC arrival day: rows, new rounds, re-deliveries and late rows.

    Aggregated in two levels, first by (day, round_id) and then by day, so
    the back-fill day that carries most of the feed is combined map-side.
    """
    arrived = utc_micros(funding_rounds, "ingested_at")
    late = (F.col("announced_on").isNotNull()
            & (arrived > day_start_micros("announced_on") + F.lit(late_after_days * MICROS_PER_DAY)))
    per_round = (funding_rounds
                 .groupBy(utc_day_of(arrived).alias("day"), "round_id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(late).alias("_late")))
    return (per_round.groupBy("day")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("new_rounds"),
                 (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("redeliveries"),
                 F.sum("_late").cast("bigint").alias("late_rows")))


def orphan_round_companies(funding_rounds: DataFrame, staged_holdings: DataFrame) -> DataFrame:
    """Round-feed companies never listed in any crawl, with counts and totals."""
    held = staged_holdings.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    outside = (funding_rounds.where(F.col("company_name").isNotNull())
               .join(held, "company_name", "left_anti"))
    # Copies are removed in parts of limited size, so that a task needs no more memory for a longer feed.
    parts = max(int(funding_rounds.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-funding_rounds.count() // PART_ROWS))
    rounds = distinct_rounds(outside.select("round_id", "company_name", "raised_amount_usd").repartition(parts, "round_id"),
                             ["company_name", "raised_amount_usd"])
    return (rounds.groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("rounds"),
                 F.sum("raised_amount_usd").cast("decimal(38,0)").alias("raised_total")))


STAGES = ("seed", "series_a", "series_b", "series_c", "series_d")


def stage_progression_by_cohort(funding_rounds: DataFrame) -> DataFrame:
    """Companies per stage and year of entering it, and how many reached the next stage.

    A company enters a stage on its first day of such a round.  It progressed
    if it has a round of the next stage on that day or later; median_days is
    the lower median of the days until the first one.  Rounds are reduced to
    distinct days per company and stage first, which the calendar bounds.
    """
    kind = F.replace(F.lower(trim_ws("investment_type")), F.lit(" "), F.lit("_"))
    stage = F.array_position(F.array(*map(F.lit, STAGES)), kind).cast("int")
    days = (funding_rounds.select("company_name", stage.alias("stage"), F.col("announced_on").alias("day"))
            .where("stage > 0 and company_name is not null and day is not null").distinct())
    entered = (days.where(F.col("stage") < len(STAGES)).groupBy("company_name", "stage")
               .agg(F.min("day").alias("entered")))
    later = days.select("company_name", (F.col("stage") - 1).alias("stage"), "day")
    reached = (entered.join(later, ["company_name", "stage"]).where("day >= entered")
               .groupBy("company_name", "stage").agg(F.min("day").alias("reached")))
    return (entered.join(reached, ["company_name", "stage"], "left")
            .groupBy("stage", F.year("entered").alias("year"))
            .agg(F.count(F.lit(1)).alias("companies"), F.count("reached").alias("progressed"),
                 F.expr("percentile_disc(0.5) within group (order by date_diff(reached, entered))")
                 .cast("int").alias("median_days"))
            .withColumn("stage", F.element_at(F.array(*map(F.lit, STAGES)), F.col("stage"))))
