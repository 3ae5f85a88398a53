"""Spark session settings the library is tuned for, and the shared working folder.

Jobs that write tables or keep streaming state put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session. Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """A session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Uses the session's checkpoint folder. A local session without one gets a new
    scratch folder; a cluster session without one is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    scratch = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(scratch)
    return (sc.getCheckpointDir() or scratch).rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for state that later sessions go on from.

    Spark gives every session a folder of its own below ``spark.checkpoint.dir``, so this is the
    configured folder itself. Without that setting there is only the session's folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else work_dir(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared working folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()
