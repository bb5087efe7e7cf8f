"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def number_rows(rows: DataFrame, group: str, order: list[Column], name: str,
                part: Column | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (not null).

    Rows of a group are spread over ``PARTS`` parts by a hash of ``order``,
    counted per part, and numbered inside the parts from the sum of the parts
    before.  With ``part`` given, its values are the parts, in their order, so
    the numbers rise with it; each must hold a bounded number of rows.  The order is the same in every run unless rows tie in all of
    ``order``.  The columns ``part`` and ``before`` must be free.
    """
    spread = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    rows = rows.withColumn("part", spread if part is None else part)
    counts = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return (rows.join(starts, [group, "part"])
            .withColumn(name, F.col("before") + inside - 1).drop("part", "before"))
