"""Session settings and the shared working folder.

Jobs that write intermediate or output folders of their own choosing put them
under the session's checkpoint folder (``spark.checkpoint.dir`` or the one set
with ``SparkContext.setCheckpointDir``), which on a cluster is a shared,
fault-tolerant file system that every executor can reach. A machine-local
temporary folder is used only when the session runs in local mode and no
checkpoint folder is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a harvest reporting job is meant to run with. Adaptive execution
# re-plans joins and shuffles from run-time sizes and splits skewed
# partitions; the time zone pins the month of timestamp inputs; RocksDB keeps
# streaming state off the JVM heap, so running totals for many gatherers do
# not press on executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's working files.

    Uses the session's checkpoint folder. When none is set and the session
    runs in local mode, a fresh local folder is made and set as the
    checkpoint folder; on a cluster an unset folder is an error.
    """
    current = checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job on a cluster")
    folder = tempfile.mkdtemp(prefix="pomona-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A path, not yet existing, for one job's files under :func:`work_dir`."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
