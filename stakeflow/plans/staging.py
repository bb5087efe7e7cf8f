"""Staging of extracted records as JSON lines, and reading them back.

Each dataset (current, divested, funds) is published into its own folder as
a whole, so a later run can reuse the records without parsing pages.  A
dataset is replaced only when at least one page of its kind was fetched
successfully; otherwise the previous staging stays in place.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.functions.text import year_month_to_date, year_start
from stakeflow.plans import extraction
from stakeflow.sources.sinks import publish, published_version, read_published

DATASETS = {"current": "current", "divested": "divested", "funds": "active_funds"}

STAGED_DDL = ("page_id long, row_idx int, company_name string, sector string, country string, "
              "fund string, entry string, exit string, sdg array<string>, launch_year string, "
              "size string, status string")


def _as_records(rows: DataFrame) -> DataFrame:
    return rows.select(
        "page_id", "row_idx", "company_name", "sector", "country", "fund",
        F.date_format("entry", "yyyy-MM").alias("entry"),
        F.date_format("exit", "yyyy-MM").alias("exit"),
        F.col("SDG").alias("sdg"),
        F.date_format("launch_year", "yyyy").alias("launch_year"),
        "size", "status")


def stage_records(listing_pages: DataFrame, root: str) -> dict:
    """Publish each dataset's extracted records under ``root``/<dataset>."""
    rows = extraction.extracted_rows(listing_pages).persist()
    written = {}
    try:
        # A kind without any accepted page keeps the records staged before.
        kinds_present = {r["kind"] for r in rows.select("kind").distinct().collect()}
        for dataset, kind in DATASETS.items():
            if kind not in kinds_present:
                continue
            records = _as_records(rows.where(F.col("kind") == kind))
            written[dataset] = publish(records, f"{root}/{dataset}", fmt="json")
    finally:
        rows.unpersist()
    return written


def read_dataset(spark: SparkSession, root: str, dataset: str) -> DataFrame | None:
    path = f"{root}/{dataset}"
    if published_version(spark, path) is None:
        return None
    return read_published(spark, path, fmt="json", schema=STAGED_DDL)


def staged_view(spark: SparkSession, root: str, datasets: Collection[str] = tuple(DATASETS)) -> DataFrame:
    """Records of the staged ``datasets`` as strings, one row per extracted row."""
    frames = []
    for dataset in DATASETS:
        df = read_dataset(spark, root, dataset)
        if df is not None and dataset in datasets:
            frames.append(df.select(F.lit(dataset).alias("dataset"), "page_id", "row_idx",
                                    "company_name", "sector", "country", "fund", "entry", "exit",
                                    F.array_join("sdg", "|").alias("sdg"),
                                    "launch_year", "size", "status"))
    if not frames:
        return spark.createDataFrame([], "dataset string, page_id long, row_idx int, company_name string, "
                                         "sector string, country string, fund string, entry string, "
                                         "exit string, sdg string, launch_year string, size string, "
                                         "status string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staged_inputs(spark: SparkSession, root: str, datasets: Collection[str] = tuple(DATASETS)) -> tuple[DataFrame, DataFrame]:
    """Holdings (current with exit null, divested with SDG null) and funds for enrichment.

    Only the given ``datasets`` are read, so that a run can leave out what earlier runs staged.
    """
    nothing = spark.createDataFrame([], STAGED_DDL)

    def records(dataset: str) -> DataFrame:
        found = read_dataset(spark, root, dataset) if dataset in datasets else None
        return nothing if found is None else found

    shared = ["company_name", "sector", "country", "fund", year_month_to_date("entry").alias("entry")]
    current = records("current").select(*shared, F.lit(None).cast("date").alias("exit"), F.col("sdg").alias("SDG"))
    divested = records("divested").select(*shared, year_month_to_date("exit").alias("exit"), F.lit(None).cast("array<string>").alias("SDG"))
    funds = records("funds").select("fund", "size", "status", year_start("launch_year").alias("launch_year"))
    return current.unionByName(divested), funds
