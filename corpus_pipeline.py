"""From raw documents to shards for training: filter, deduplicate, decontaminate, mix, cut.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm.decontamination import find_leaks
from stakeflow.llm.mixing import mix_sources
from stakeflow.llm.near_dedup import near_duplicates
from stakeflow.llm.repetition import passing_documents
from stakeflow.llm.sharding import shard_in_order
from stakeflow.llm.storage import stored
from stakeflow.session import shared_dir
from stakeflow.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and short texts go."""
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents are told apart by id and text, so one that only shares its id with a duplicate stays.  Of
    rows with the same id and text, one stays.  A document without an id stays only if none of its group has one.
    """
    shared_dir(spark)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("node"))
    groups = near_duplicates(rows.select("node", "doc.text"), id_col="node")
    others = stored(groups.where("not kept").select("node", "component_id").distinct())
    members = others.unionByName(others.select(F.col("component_id").alias("node"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    first = (rows.select("node", "doc.doc_id").join(members, "node").groupBy("component_id")
             .agg(F.min(order)["node"].alias("node")))
    again = members.join(first, "node", "left_anti").select("node", F.lit(False).alias("stays"))
    repeated = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node", F.lit(True).alias("stays"))
    marks = stored(again.unionByName(repeated).groupBy("node").agg(F.min("stays").alias("stays")))
    marked = rows.join(marks, "node", "left")
    return (marked.where("stays is null").select("doc.*")
            .unionByName(marked.where("stays").groupBy("node").agg(F.first("doc").alias("doc")).select("doc.*")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    text = F.xxhash64("text")
    leaks = find_leaks(docs.select(text.alias("key"), "text"), read_table(spark, data_dir, "benchmark"), id_col="key")
    leaked = leaks.select("key").distinct()
    return docs.join(leaked, text == leaked["key"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, written in an order that keeps sources at their target weights."""
    packed = docs.select(F.struct("*").alias("doc"), "source", "doc_id")
    return mix_sources(packed).orderBy("mix_position").select("doc.*")


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and slot; shards are consecutive cuts of the mix."""
    return shard_in_order(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_weights),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is kept in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    root = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
