"""Execution helpers shared by every job: lineage cuts, scratch space, joins.

Level-wise mining runs a loop whose every level reuses the previous one, so
plans would grow without bound. Each level is therefore materialised with a
reliable ``checkpoint()`` into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which survives the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the session names (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only when none is named does it name one itself,
    below ``spark.sql.warehouse.dir``, the cluster's shared table location.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/basketlab-checkpoints")
        root = sc.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder.

    Jobs that must write tables (reports, stream sinks, stream checkpoints)
    and were given no output path put them here.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/basketlab/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint is written to the shared checkpoint folder, so it survives
    the loss of the executor that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as files in the shared checkpoint folder whose size the planner knows.

    A checkpoint keeps the size that was estimated for it, for a join the product of both
    sides. In a loop that joins each round's result with itself, the estimate's digits double
    every round, until planning takes longer than the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers at most ``rows`` rows at a time in all that runs inside.

    For rows that hold whole texts or long arrays, of which the usual 10,000 take
    much memory. Results that are only planned inside keep the session's setting.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    with _setting(spark, name, min(rows, before) if before > 0 else rows):
        yield


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each step inside as soon as that step has ended.

    Otherwise they stay on the executors' disks until the driver happens to collect
    its garbage, so a job of many steps holds the files of all of them.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def bucketed(df: DataFrame, keys: list[str], name: str, buckets: int) -> tuple[DataFrame, str]:
    """Write ``df`` once as a table bucketed and sorted on ``keys``.

    Later sort-merge joins on exactly ``keys`` read the buckets in place and
    shuffle only the other side. Rows are first hash-partitioned the way the
    buckets are, so each bucket is one sorted file. Returns the table and its
    name; drop it with ``drop_table`` when done.
    """
    spark = df.sparkSession
    table = f"basketlab_{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", scratch_path(spark, name)).saveAsTable(table))
    return spark.table(table), table


def drop_table(spark: SparkSession, table: str) -> None:
    """Forget a table this library made for one job."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def release(df: DataFrame) -> None:
    """Drop a persisted intermediate once the next level no longer needs it."""
    if df.storageLevel != StorageLevel.NONE:
        df.unpersist()


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 small_rows: int | None = None,
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when its row count is known to fit.

    ``small_rows`` is the already-measured row count of ``small`` (typically a
    materialised level). Above ``max_rows``, or when unknown, the join is left
    to the planner, which shuffles both sides (and AQE may still broadcast at
    run time, or split skewed partitions).
    """
    if small_rows is not None and small_rows <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
