"""Session construction and the shared work folder.

Jobs that write files (published outputs, staging folders, checkpoints,
streaming state) put them under one shared folder that every executor can
reach.  That folder is the one named by ``spark.checkpoint.dir``; only sessions
that run on one machine may leave it unset.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job is written for: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# converts a shuffle join to a broadcast only when a side is measured small.
# Streams keep their state on disk, not in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "stakeflow",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from the session: the SparkContext checkpoint directory if one was
    set, else ``spark.checkpoint.dir``.  Where neither is set, a session with a
    local master gets a new folder under the system's temporary one, since all
    its tasks run on this machine.  On a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.fullmatch(r"local(\[.*\])?", context.master):
            folder = tempfile.mkdtemp(prefix="run-")
        if not folder:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all "
                "executors (for example an HDFS or object-store path)")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared folder reserved for one named job."""
    return f"{shared_dir(spark)}/stakeflow/{job}"


def run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex
