"""Daily batch jobs over arriving rows, grouped by the UTC date of ``ingest_ts``.

A store holds a log, whose rows say on which days they hold, and a table with a row
for each committed day. A run writes one folder of the log, named after the last committed
day, then commits its days. If it stops before that, the next run writes the same folder
again, so a day is never applied in part. A run a day makes a folder a day; catching up on
many days takes one pass over the rows and adds the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlab.functions.itemsets import ceil_div
from basketlab.functions.time import utc_date
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators.dated import frequent_by_day
from basketlab.session import materialize

DAY = "batch_date"
BASKETS_DDL = "user_id string, items array<string>"
ITEMSETS_DDL = "itemset array<string>, k bigint, support bigint"
LOG_DDL = f"{ITEMSETS_DDL}, supports array<struct<day: date, support: bigint>>, {DAY} date"
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _commits(spark: SparkSession, store_dir: str) -> DataFrame:
    """The committed days and what was noted with them."""
    path = f"{store_dir}/commits"
    return spark.read.parquet(path) if _exists(spark, f"{path}/_SUCCESS") else spark.createDataFrame([], f"{DAY} date, threshold bigint")


def committed_dates(spark: SparkSession, store_dir: str) -> list[dt.date]:
    """Committed days of a store, oldest first."""
    return sorted(r[DAY] for r in _commits(spark, store_dir).select(DAY).distinct().collect())


def _log(spark: SparkSession, store_dir: str, ddl: str, last: dt.date | None) -> DataFrame:
    """Rows of all committed days up to ``last``; a stopped run may have left others."""
    if last is None or not _exists(spark, f"{store_dir}/log"):
        return spark.createDataFrame([], f"{ddl}, {DAY} date")
    # One row for each day of arrival.
    days = _commits(spark, store_dir).where(F.col(DAY) <= F.lit(last)).select(DAY).distinct()
    return spark.read.schema(f"{ddl}, {DAY} date").parquet(f"{store_dir}/log").drop("after").join(F.broadcast(days), DAY, "left_semi")


def _write_days(rows: DataFrame, days: DataFrame, store_dir: str, last: dt.date | None) -> None:
    """Add the rows of the days after ``last``, in place of what a stopped run left, then commit the ``days``."""
    rows.write.mode("overwrite").parquet(f"{store_dir}/log/after={last or 'start'}")
    days.coalesce(1).write.mode("append").parquet(f"{store_dir}/commits")


def first_days(rows: DataFrame) -> DataFrame:
    """Each pair of ``user_id`` and ``business_id``, both known, with the day on which it first arrived."""
    return (rows.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .groupBy("user_id", "business_id").agg(F.min(utc_date("ingest_ts")).alias(DAY)))


def _pending(spark: SparkSession, rows: DataFrame, store_dir: str, until: dt.date | None) -> tuple[dt.date | None, DataFrame]:
    """The last committed day, and the later days on which rows arrived."""
    last = _commits(spark, store_dir).agg(F.max(DAY)).first()[0]
    days = rows.select(utc_date("ingest_ts").alias(DAY)).distinct()
    days = days if last is None else days.where(F.col(DAY) > F.lit(last))
    return last, materialize(days if until is None else days.where(F.col(DAY) <= F.lit(until)))


# ---------------------------------------------------------------- baskets

def upsert_basket_batches(spark: SparkSession, rows: DataFrame, store_dir: str, until: dt.date | None = None) -> DataFrame:
    """Merge the days that are not in the store yet, up to ``until``, and return the basket table.

    A day adds the pairs that first arrived on it. A day that is delivered again adds none,
    so the table stays as it is.
    """
    last, days = _pending(spark, rows, store_dir, until)
    if not days.isEmpty():
        new = first_days(rows.join(F.broadcast(days), utc_date("ingest_ts") == days[DAY], "left_semi"))
        known = stored_pairs(spark, store_dir, last)
        new = new.join(known, ["user_id", "business_id"], "left_anti").repartitionByRange(DAY).sortWithinPartitions(DAY)
        _write_days(new, days.withColumn("threshold", F.lit(None).cast("long")), store_dir, last)
    return stored_baskets(spark, store_dir)


def _compacted(spark: SparkSession, store_dir: str) -> dt.date | None:
    """The day up to which the newest complete compaction goes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store_dir}/compact/through=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((dt.date.fromisoformat(f.getPath().getParent().getName()[8:]) for f in found), default=None)


def stored_pairs(spark: SparkSession, store_dir: str, last: dt.date | None) -> DataFrame:
    """All pairs of the committed days up to ``last``: those of the last compaction and of the days after it."""
    log, through = _log(spark, store_dir, "user_id string, business_id string", last), _compacted(spark, store_dir)
    if through is None or last is None or through > last:
        return log.select("user_id", "business_id")
    old = spark.read.parquet(f"{store_dir}/compact/through={through}").select("user_id", "business_id")
    return old.unionByName(log.where(F.col(DAY) > F.lit(through)).select("user_id", "business_id"))


def compact_baskets(spark: SparkSession, store_dir: str) -> None:
    """Write the pairs of all committed days as one table, so that readers open few files."""
    last = _commits(spark, store_dir).agg(F.max(DAY)).first()[0]
    if last is not None and last != _compacted(spark, store_dir):
        stored_pairs(spark, store_dir, last).write.mode("overwrite").parquet(f"{store_dir}/compact/through={last}")


def stored_baskets(spark: SparkSession, store_dir: str) -> DataFrame:
    """The basket table after the last committed day: ``user_id``, sorted ``items`` and ``n_items``."""
    pairs = stored_pairs(spark, store_dir, _commits(spark, store_dir).agg(F.max(DAY)).first()[0])
    items = pairs.groupBy("user_id").agg(F.array_sort(F.collect_set("business_id")).alias("items"))
    return items.select("user_id", "items", F.size("items").cast("long").alias("n_items"))


# ---------------------------------------------------------------- frequent itemsets

def _thresholds(first: DataFrame, days: DataFrame, divisor: int, minimum: int) -> DataFrame:
    """For each day the support that an itemset needs: it follows the number of baskets so far."""
    new = first.groupBy("user_id").agg(F.min(DAY).alias(DAY)).groupBy(DAY).agg(F.count(F.lit(1)).alias("n"))
    # One row for each day of arrival, so the running total is over a small table.
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy(DAY).rowsBetween(*SO_FAR))
    return days.join(new, DAY, "left").select(DAY, F.greatest(F.lit(minimum).cast("long"), ceil_div(so_far, F.lit(divisor))).alias("threshold"))


def refresh_itemset_batches(spark: SparkSession, rows: DataFrame, store_dir: str, until: dt.date | None = None,
                            divisor: int = 1000, minimum: int = 5) -> DataFrame:
    """Store the frequent itemsets after each day that is not in the store yet, up to ``until``.

    An itemset is frequent after a day if max(``minimum``, N / ``divisor``) of the N baskets so
    far hold it. One search answers all days: each basket holds an itemset from the day
    its last item arrived. A run adds a row for each itemset that was frequent on one of its
    days, with its supports after them. Returns the result after the last day.
    """
    last, days = _pending(spark, rows, store_dir, until)
    if days.isEmpty():
        return stored_itemsets(spark, store_dir)
    newest = days.agg(F.max(DAY)).first()[0]
    dated = rows.where(utc_date("ingest_ts") <= F.lit(newest))
    first = materialize(first_days(dated))
    every = dated.select(utc_date("ingest_ts").alias(DAY)).distinct()
    needed = materialize(_thresholds(first, every, divisor, minimum).join(days, DAY, "left_semi"))
    pairs = first.select(F.col("user_id").alias(B.BASKET), F.col("business_id").alias(B.ITEM), DAY)
    _write_days(frequent_by_day(pairs, DAY, needed), needed, store_dir, last)
    return stored_itemsets(spark, store_dir)


def stored_itemsets(spark: SparkSession, store_dir: str, day: dt.date | None = None) -> DataFrame:
    """The frequent itemsets after ``day``, or after the last committed day: ``itemset``, ``k``, ``support``."""
    commits = _commits(spark, store_dir)
    known = commits if day is None else commits.where(F.col(DAY) <= F.lit(day))
    last = known.orderBy(F.desc(DAY)).first()
    if last is None:
        return spark.createDataFrame([], ITEMSETS_DDL)
    log = spark.read.schema(LOG_DDL).parquet(f"{store_dir}/log")
    # Stores may hold rows of a single day, as they were written before.
    supports = F.coalesce("supports", F.array(F.struct(F.col(DAY).alias("day"), M.SUPPORT)))
    # A stopped run may have left later days. Supports only rise, so the latest is the largest.
    latest = F.array_max(F.transform(F.filter(supports, lambda s: s["day"] <= F.lit(last[DAY])), lambda s: s[M.SUPPORT]))
    held = log.select(M.ITEMSET, "k", latest.alias(M.SUPPORT)).groupBy(M.ITEMSET, "k").agg(F.max(M.SUPPORT).alias(M.SUPPORT))
    return held.where(F.col(M.SUPPORT) >= last.threshold)
