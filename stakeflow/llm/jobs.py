"""One entry point per text-corpus job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm.collocations import collocations
from stakeflow.llm.decontamination import find_leaks
from stakeflow.llm.infilling import infilling_digests
from stakeflow.llm.language_model import score_texts
from stakeflow.llm.line_dedup import similar_lines
from stakeflow.llm.mixing import mix_sources
from stakeflow.llm.near_dedup import near_duplicates
from stakeflow.llm.passages import remove_repeats
from stakeflow.llm.repetition import repetition_quality
from stakeflow.llm.secrets import find_secrets
from stakeflow.llm.set_join import join_documents
from stakeflow.llm.sharding import shard_texts
from stakeflow.llm.warc import archive_pages
from stakeflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets have a similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix where small sources weigh more than their size."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=True)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes."""
    return shard_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return repetition_quality(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    return archive_pages(read_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return score_texts(read_table(spark, data_dir, "documents"), held_out)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that match an earlier line."""
    return similar_lines(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest 2,000 collocations of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def documents_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document in its form for fill-in-the-middle training, and as rebuilt from it."""
    return infilling_digests(read_table(spark, data_dir, "documents"))


def documents_joined_by_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word n-gram sets have a similarity of at least 0.85."""
    return join_documents(read_table(spark, data_dir, "documents"), ngram_words=4, percent=85)
