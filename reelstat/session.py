"""Session-level helpers: shared folders for lineage cuts and job outputs.

Jobs that persist intermediate tables or checkpoints write them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real cluster). The
library never changes session settings, with one exception: when no checkpoint folder is
configured and Spark runs in local mode, a fresh local folder is used, since a local
session has no shared storage to point at.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _runs_in_one_process(spark: SparkSession) -> bool:
    """Whether the master is ``local`` or ``local[n]``; ``local-cluster`` has executors of its own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if _runs_in_one_process(spark):
        local = tempfile.mkdtemp(prefix="reelstat-checkpoints-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS "
        "or object storage) so that jobs can cut lineage and survive executor loss"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root, for one run's outputs.

    Nothing is created here: Spark's writers create the folder on the shared file system.
    """
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return the table read back.

    For results that several later steps read: the work is done once, and a lost executor
    costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def publish_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Give every executor a local copy of a small file; ``SparkFiles.get`` finds it by the
    name returned. The file itself lies in the shared folder, where new executors fetch it."""
    folder = fresh_folder(spark, name)
    path = f"{folder}/{os.path.basename(folder)}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the reloaded frame.

    Used by iterative jobs so that the plan does not grow with every iteration and a lost
    executor only recomputes from the last checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def executor_count(spark: SparkSession) -> int:
    """Number of executors serving the session; one process counts as one."""
    if _runs_in_one_process(spark):
        return 1
    return count_executors(spark)


def count_executors(spark: SparkSession) -> int:
    """Executors registered with the scheduler, which lists the driver among them."""
    infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return max(1, len(infos) - 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark resolves it against."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory())
