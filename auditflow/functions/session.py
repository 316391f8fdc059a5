"""Session settings the jobs rely on: the shared checkpoint folder and how many tasks list files.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, S3, ...). Jobs read it from the session; when it is unset they use a
folder in the session's warehouse, which executors reach as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Tasks that list the files of a table together.
LISTING_TASKS = 64
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task list many folders, unless the session says how many tasks there are.

    Otherwise Spark starts one task for each folder or file, which takes longer than the listing itself where a
    table has thousands of days or a stream thousands of files.
    """
    if spark.conf.get(LISTING_SETTING, None) is None:
        spark.conf.set(LISTING_SETTING, str(LISTING_TASKS))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When ``spark.checkpoint.dir`` is unset this is a new folder in the warehouse.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints-{uuid.uuid4().hex[:12]}"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Unlike a local checkpoint this survives the loss of an executor: the data
    lives in the shared folder, not in executor storage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def staged_tables(spark: SparkSession, root: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a table in a new folder under ``root`` and reads it back.

    The folder is deleted at the end, so a job that runs every hour leaves no
    copies. Use it where everything that reads the tables is written before then.
    """
    folder = f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}"

    def stage(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's intermediate tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster ``df`` by the partition ``columns`` of a coming partitioned write.

    Without it every task writes one file per partition value it holds, so a
    table partitioned by day gets tasks x days small files. The ``REBALANCE``
    hint shuffles rows by the columns, and adaptive execution then splits a
    partition that holds a hot value (a busy day) and merges small ones, so
    files come out of a sensible size either way.
    """
    return df.hint("rebalance", *columns)
