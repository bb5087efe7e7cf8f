"""Relational operators: unions, projections, keep-first, joins on null-safe keys.

Keep-first is written as an aggregate (``min``/``max`` of a struct whose
leading fields are the ordering) rather than as ``row_number`` over a window:
the aggregate combines rows map-side before the shuffle, so a key that holds
a third of all rows still sends only one partial row per map task, while a
window would pull every row of that key into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One ordering term: column name, null placement and direction."""
    column: str
    nulls_first: bool = False
    descending: bool = False


def asc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, nulls_first, False)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, nulls_first, True)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column position; duplicates stay."""
    return a.union(b)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing on one side becomes null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def pack_struct(df: DataFrame, keys: Sequence[str], fields: Sequence[str], alias: str) -> DataFrame:
    """Keep the key columns and pack ``fields`` into one struct column."""
    return df.select(*keys, F.struct(*fields).alias(alias))


def project_columns(df: DataFrame, *groups: Sequence[str]) -> DataFrame:
    """Select and order columns from several named column lists."""
    cols: list[str] = []
    for g in groups:
        cols.extend(g)
    return df.select(*cols)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the table's row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _ordering_fields(order: Sequence[Order], use_max: bool) -> list[Column]:
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        # A boolean placed before each term decides where nulls sort: the
        # aggregate picks the smallest (min) or greatest (max) struct.
        null_small = o.nulls_first != use_max
        flag = c.isNotNull() if null_small else c.isNull()
        fields.append(flag.alias(f"_k{i}n"))
        fields.append(c.alias(f"_k{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
               payload: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """One row per key: the first by ``order``; remaining ties by payload.

    All ordering terms must share one direction.  Rows equal in every field
    are interchangeable, so the result is deterministic.  ``count_as`` adds
    the number of input rows per key.
    """
    directions = {o.descending for o in order}
    if len(directions) > 1:
        raise ValueError("keep_first needs all ordering terms in one direction")
    use_max = directions == {True}
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    best = F.struct(*_ordering_fields(order, use_max),
                    *[F.col(p).alias(f"_p_{p}") for p in payload])
    agg = [(F.max(best) if use_max else F.min(best)).alias("_best")]
    if count_as:
        agg.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*agg)
    cols = [F.col(k) for k in keys] + [F.col(f"_best._p_{p}").alias(p) for p in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest value (a scalar subquery)."""
    latest = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == latest)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null; the right key columns are dropped."""
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])
