"""Readers for the project's Parquet tables.

Each reader returns the table lazily; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeflow.session import shared_dir

# The five tables the jobs read, by file name without extension.
LISTING_PAGES = "listing_pages"
STAGED_HOLDINGS = "staged_holdings"
STAGED_FUNDS = "staged_funds"
FUNDING_ROUNDS = "funding_rounds"
ORG_FEED = "org_feed"

PROJECT_TABLES = (LISTING_PAGES, STAGED_HOLDINGS, STAGED_FUNDS, FUNDING_ROUNDS, ORG_FEED)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; also makes sure that jobs on it can checkpoint."""
    shared_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_PAGES)


def staged_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_HOLDINGS)


def staged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_FUNDS)


def funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FUNDING_ROUNDS)


def org_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORG_FEED)
