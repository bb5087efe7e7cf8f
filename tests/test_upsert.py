"""Merging later rounds gives the same table as a full rebuild."""

from __future__ import annotations

from stakeflow import jobs
from tests.compare import bag


def test_merge_equals_rebuild(spark, sf0001):
    merged, rebuilt = jobs.upsert_enriched_portfolio(spark, sf0001), jobs.enriched_portfolio(spark, sf0001)
    assert merged.columns == rebuilt.columns
    assert bag(merged.collect()) == bag(rebuilt.collect())
