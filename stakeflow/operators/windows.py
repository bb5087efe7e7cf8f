"""Ordered per-key computations that stay balanced when one key is huge.

A window partitioned by company alone sends every row of a company to one
task; if one name holds a third of the feed, that task holds a third of the
data.  These operators split the order into two levels instead:

* per (key, day) the rows are small groups, handled by aggregates or by
  windows over (key, day);
* per key only one summary row per distinct day remains, which is bounded
  by the calendar (about 11,700 days for 32 years) whatever the row count.

The day-level results are joined back on (key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_since_previous(df: DataFrame, key: str, day: str, tie: str) -> DataFrame:
    """Add ``days_since_prev`` to rows ordered per key by (day, tie).

    The first row of a key gets null; later rows of the same day get 0; the
    first row of a later day gets the gap to the previous distinct day.
    ``key`` and ``day`` must be non-null; ``tie`` must be unique per key.
    """
    days = (df.groupBy(key, day).agg(F.min(tie).alias("_first_tie"))
            .withColumn("_prev_day", F.lag(day).over(Window.partitionBy(key).orderBy(day))))
    joined = df.join(days, [key, day], "inner")
    gap = F.when(F.col(tie) == F.col("_first_tie"), F.datediff(F.col(day), F.col("_prev_day"))) \
        .otherwise(F.lit(0))
    return joined.withColumn("days_since_prev", gap.cast("int")).drop("_first_tie", "_prev_day")


def running_total(df: DataFrame, key: str, day: str, tie: str, value: str,
                  out: str = "running_total") -> DataFrame:
    """Add the running sum of ``value`` (nulls as 0) per key in (day, tie) order."""
    v = F.coalesce(F.col(value), F.lit(0)).cast("decimal(38,0)")
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = (df.groupBy(key, day).agg(F.sum(v).alias("_day_total"))
            .withColumn("_before", F.coalesce(F.sum("_day_total").over(before),
                                              F.lit(0).cast("decimal(38,0)")))
            .drop("_day_total"))
    within = Window.partitionBy(key, day).orderBy(tie).rowsBetween(Window.unboundedPreceding, 0)
    detail = df.withColumn("_within", F.sum(v).over(within))
    return (detail.join(days, [key, day], "inner")
            .withColumn(out, (F.col("_before") + F.col("_within")).cast("decimal(38,0)"))
            .drop("_before", "_within"))
