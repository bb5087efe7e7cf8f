"""Loading the feeds and the staged holdings from the JSON files they arrive in.

Funding rounds and staged holdings are read strictly: one damaged line, file or value stops the load before
any table changes, since nulls in their place would go unnoticed in everything computed from them.  Organisation
profiles come from many hands and are read permissively; their malformed lines are kept for review.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.sources.json_values import read_strictly
from stakeflow.sources.org_feed import load_org_profiles, malformed_org_lines
from stakeflow.sources.sinks import publish, read_published

ROUND_FIELDS = (
    ("company_name", "string"),
    ("announced_on", "date"),
    ("investment_type", "string"),
    ("investor_count", "string"),
    ("investor_names", "string"),
    ("raised_amount_usd", "decimal(18,0)"),
)
HOLDING_FIELDS = (
    ("SDG", "array<string>"),
    ("company_name", "string"),
    ("sector", "string"),
    ("country", "string"),
    ("fund", "string"),
    ("entry", "date"),
    ("exit", "date"),
)


def feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON-lines files: (line, source_file).

    A gzip file can only be read by one task.  Its lines are dealt out to all tasks
    right after that, before they are parsed.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("source_file"))
    return lines.hint("rebalance")


def read_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Funding rounds from JSON-lines files, one row per line; an unreadable line or value is an error."""
    return read_strictly(feed_lines(spark, path).drop("source_file"), ROUND_FIELDS)


def load_feeds(spark: SparkSession, rounds_path: str, profiles_path: str, root: str) -> DataFrame:
    """Load both feeds into tables under ``root`` and return the rounds.

    ``rounds`` comes first, so a damaged round file leaves all tables as they were.  Then follow
    ``profiles`` and ``malformed_profiles``, the profile lines set aside with their file.
    """
    publish(read_rounds(spark, rounds_path), f"{root}/rounds")
    lines = feed_lines(spark, profiles_path)
    publish(load_org_profiles(lines), f"{root}/profiles")
    publish(malformed_org_lines(lines), f"{root}/malformed_profiles")
    return read_published(spark, f"{root}/rounds")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, text in zip(*(column.to_pylist() for column in batch.columns)):
            try:
                found = json.loads(text)
            except ValueError as error:
                raise ValueError(f"{path} is not complete JSON: {error}") from error
            if not isinstance(found, list):
                raise ValueError(f"{path} does not hold a JSON array")
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(found), pa.string()), pa.array([json.dumps(x) for x in found], pa.string())], names=["path", "line"])


def _refuse_empty(spark: SparkSession, paths: list[str]) -> None:
    """Spark's readers pass over files without content, which here are damaged."""
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen() == 0:
            raise ValueError(f"{name} is empty and not a JSON array")


def read_staged_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Staged holdings of all crawls: the fields of each record, its listing and its crawl date.

    A crawl leaves one file per listing, ``crawl_date=<date>/listing=<listing>/<file>``, that holds all its
    records in one JSON array.  Such a file can't be cut, so a task reads it whole; its records are
    dealt out before they are typed.  A file that isn't one complete array, and a value that does not
    convert, is an error.  Missing and null fields are null, and texts stay as they are.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    _refuse_empty(spark, files.inputFiles())
    files = files.select(F.col("_metadata.file_path").alias("path"), "value")
    records = files.mapInArrow(_elements, "path string, line string").hint("rebalance")
    rows = read_strictly(records, HOLDING_FIELDS)
    listing = F.regexp_extract("path", "/listing=([^/]+)/", 1)
    crawl_date = F.regexp_extract("path", "/crawl_date=([^/]+)/", 1).cast("date")
    return rows.select(*(name for name, _ in HOLDING_FIELDS), listing.alias("listing"), crawl_date.alias("crawl_date"))


def load_staged_holdings(spark: SparkSession, files: str, root: str) -> DataFrame:
    """Load the staged holdings of all crawls into a table under ``root``, all or nothing."""
    publish(read_staged_holdings(spark, files), root)
    return read_published(spark, root)
