"""Global row numbering without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here
rows are range-partitioned on the sort key (Spark samples the key to pick the
bounds), sorted within each range, numbered locally, and shifted by the sizes
of all earlier ranges. Only the per-range size table (one row per range) is
brought together, so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import materialize


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return int(num_ranges)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(df: DataFrame, order_cols: list[str], name: str = "position",
                start: int = 1, num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the row's place in ascending ``order_cols`` order.

    ``order_cols`` must order the rows totally (no two rows equal on them), so
    the numbering is deterministic.
    """
    n = _num_ranges(df, num_ranges)
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_cols])
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    # Partition ids and sequence numbers depend on placement: fix them once.
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per range: the broadcast is bounded by the number of ranges.
    numbered = ranged.join(F.broadcast(offsets), "_range")
    value = F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(start)
    return numbered.withColumn(name, value.cast("long")).drop("_range", "_seq", "_first", "_offset")


def rank_keys(df: DataFrame, key_col: str, name: str = "rank",
              num_ranges: int | None = None) -> DataFrame:
    """Distinct values of ``key_col`` with their 0-based ascending rank."""
    keys = df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    return number_rows(keys, [key_col], name=name, start=0, num_ranges=num_ranges)
