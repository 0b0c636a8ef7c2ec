"""Session helpers: a local session for development and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for development runs and tests.

    On a cluster, build the session with the cluster's own settings instead; the jobs
    only rely on ``spark.checkpoint.dir`` naming a folder every executor can reach.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ludex")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Keep small CPU-heavy stages (text scoring) spread over all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not shared_dir_setting(spark):
        # Local runs only: a fresh private folder stands in for the cluster's shared one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-shared-"))
    return spark


def shared_dir_setting(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    # Set on the running context (a core setting cannot change on the session).
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables.

    On a cluster it must be named by ``spark.checkpoint.dir``.  Only a ``local[...]``
    session without the setting gets a fresh private folder (set on the session), as
    every task there runs on the same machine.
    """
    folder = shared_dir_setting(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-shared-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return os.path.join(shared_dir(spark), "ludex", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back.

    For steps that are read several times: each use scans the written Parquet, and after a
    lost executor nothing before this step is computed again.
    """
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
