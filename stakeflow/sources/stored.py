"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stakeflow.session import shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame) -> DataFrame:
    """Write a table as Parquet to the shared folder and read it from there.

    Like a checkpoint it cuts the lineage and survives lost executors, but it
    is compressed and column-wise.  It goes when the Spark application ends.
    """
    spark = table.sparkSession
    path = _new_folder(spark)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stored_by(table: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, in buckets by ``key``, so that joins on it don't shuffle the table again.

    The table is known to the catalog only while it is written; its files stay.
    """
    spark = table.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    (table.repartition(buckets, key).write.bucketBy(buckets, key).format("parquet")
     .option("path", _new_folder(spark)).saveAsTable(name))
    read = spark.table(name)
    read.schema     # resolves the files before the name goes
    spark.sql(f"DROP TABLE {name}")
    return read


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each table as soon as it is written or checkpointed.

    Otherwise they stay until Spark's driver collects garbage.  Tables made inside should be stored
    or checkpointed there: used again later, they would have to be computed anew.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def _new_folder(spark: SparkSession) -> str:
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path
