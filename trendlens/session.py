"""Session settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Times are epoch based and reported in UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution size the stages of cached plans too (streaming state is cached per batch).
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (UTC session time, AQE).

    Also ships this package's Python code with the tasks that need it
    (pandas functions, sink writers) by pickling it by value, so executors
    need no installed copy of the package.
    """
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _ship_package_code()
    return spark


def _ship_package_code() -> None:
    import trendlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(trendlens)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state snapshots and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh scratch folder of its own; a
    cluster session without it is refused, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) before running stateful or checkpointed jobs"
        )
    root = tempfile.mkdtemp(prefix="trendlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the checkpoint root and read back, so that several later steps compute it once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
