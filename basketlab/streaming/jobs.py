"""Structured Streaming jobs over the review and check-in streams.

Every job reads a folder of arriving parquet files with ``readStream``, keeps
its progress and operator state in a checkpoint folder, and writes with a
sink that is exactly-once across restarts:

* logs (deduplicated pairs, deduplicated events, late events) use the
  parquet file sink, whose commit log never lists a batch twice;
* running aggregates (support per business, basket per user) run as
  state-store aggregations in complete mode; each trigger writes the whole
  result to ``<out>/epoch=<batch id>``, so a batch replayed after a restart
  overwrites its own snapshot instead of adding to it.

Distinct user-business pairs are deduplicated without a watermark: every
pair counts however late it arrives, so the state holds each distinct pair
once (configure the RocksDB state store provider for large state).
Check-in events are deduplicated within an ingest-time watermark: copies of an
event are exact, so a copy that arrives after the watermark has passed it is
dropped, which is what deduplication wants anyway.

Results that need the final basket count (frequent pairs, daily pairs) are
computed from the exactly-once logs by ``basketlab`` batch operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlab.functions.itemsets import support_for
from basketlab.functions.time import utc_day_start
from basketlab.operators import baskets as B
from basketlab.operators import mining as M

REVIEWS_DDL = ("review_id BIGINT, user_id STRING, business_id STRING, stars INT, useful INT, "
               "text STRING, review_ts TIMESTAMP, ingest_ts TIMESTAMP")
CHECKINS_DDL = ("checkin_id BIGINT, user_id STRING, business_id STRING, checkin_ts TIMESTAMP, "
                "ingest_ts TIMESTAMP, device STRING")

LATE_AFTER_SECONDS = 86_400


def read_stream(spark: SparkSession, source_dir: str, ddl: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the parquet files arriving below ``source_dir``."""
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_writer(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}")
    return write


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete-mode snapshot written by a running aggregate."""
    every = spark.read.parquet(out_dir)
    newest = every.agg(F.max("epoch")).first()[0]
    return every.where(F.col("epoch") == F.lit(newest)).drop("epoch")


def distinct_review_pairs(stream: DataFrame) -> DataFrame:
    """Distinct non-null (user_id, business_id) pairs of a review stream."""
    return (stream.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id")
            .dropDuplicates(["user_id", "business_id"]))


# ---------------------------------------------------------------- reviews

def start_item_support(stream: DataFrame, checkpoint: str, out_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running support of each business: its number of distinct reviewers."""
    support = distinct_review_pairs(stream).groupBy("business_id").agg(
        F.count(F.lit(1)).cast("long").alias("support"))
    writer = support.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir))
    return _run(writer, checkpoint, available_now)


def item_support_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_snapshot(spark, out_dir).select("business_id", "support")


def start_user_baskets(stream: DataFrame, checkpoint: str, out_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running user baskets: each user's set of reviewed businesses."""
    baskets = distinct_review_pairs(stream).groupBy("user_id").agg(
        F.collect_set("business_id").alias("items"))
    writer = baskets.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir))
    return _run(writer, checkpoint, available_now)


def user_baskets_result(spark: SparkSession, out_dir: str) -> DataFrame:
    snap = latest_snapshot(spark, out_dir)
    return snap.select("user_id", F.array_sort("items").alias("items"),
                       F.size("items").cast("long").alias("n_items"))


def start_pair_log(stream: DataFrame, checkpoint: str, out_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append each distinct (user_id, business_id) pair to a log exactly once."""
    writer = distinct_review_pairs(stream).writeStream.format("parquet").option("path", out_dir)
    return _run(writer.outputMode("append"), checkpoint, available_now)


def frequent_pairs_from_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Frequent single businesses and pairs of the final baskets in a pair log.

    The support uses the final basket count N: max(5, ceil(N/1000)), so an
    itemset that qualified only under an earlier, smaller N is absent.
    """
    log = spark.read.parquet(log_dir)
    pairs = B.basket_pairs(log, "user_id", "business_id")
    n = pairs.select(B.BASKET).distinct().count()
    found = M.frequent_itemsets(pairs, support_for(n, 1000), max_size=2)
    return found.select(M.ITEMSET, F.col("k").cast("long").alias("k"), M.SUPPORT)


# ---------------------------------------------------------------- check-ins

def deduplicated_checkins(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a check-in event (same checkin_id).

    There is no watermark: it would drop first deliveries that come late. The state
    holds every id seen, so large streams need the RocksDB state store.
    """
    return stream.dropDuplicates(["checkin_id"])


def start_checkin_dedup(stream: DataFrame, checkpoint: str, out_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Deliver each check-in event exactly once to a parquet table."""
    writer = deduplicated_checkins(stream).writeStream.format("parquet").option("path", out_dir)
    return _run(writer.outputMode("append"), checkpoint, available_now)


def start_late_checkins(stream: DataFrame, checkpoint: str, out_dir: str,
                        late_after_seconds: int = LATE_AFTER_SECONDS,
                        available_now: bool = True) -> StreamingQuery:
    """Side output: events that arrived more than ``late_after_seconds`` after they happened."""
    delay_micros = F.unix_micros("ingest_ts") - F.unix_micros("checkin_ts")
    late = (deduplicated_checkins(stream)
            .where(delay_micros > F.lit(late_after_seconds * 1_000_000))
            .withColumn("lateness_seconds", F.floor(delay_micros / F.lit(1_000_000)).cast("long"))
            .select("checkin_id", "business_id", "checkin_ts", "ingest_ts", "lateness_seconds"))
    writer = late.writeStream.format("parquet").option("path", out_dir)
    return _run(writer.outputMode("append"), checkpoint, available_now)


def start_visit_log(stream: DataFrame, checkpoint: str, out_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each deduplicated visit with a user as (day start, user_id, business_id)."""
    visits = (deduplicated_checkins(stream).where(F.col("user_id").isNotNull())
              .select(utc_day_start("checkin_ts").alias("window_start"), "user_id", "business_id"))
    writer = visits.writeStream.format("parquet").option("path", out_dir)
    return _run(writer.outputMode("append"), checkpoint, available_now)


def daily_pairs_from_log(spark: SparkSession, log_dir: str, min_users: int = 2) -> DataFrame:
    """Per UTC day, business pairs visited by the same user that day, by >= ``min_users`` users."""
    log = spark.read.parquet(log_dir)
    pairs = B.basket_pairs(log, "user_id", "business_id", ["window_start"])
    subsets = B.pair_subsets(pairs, ["window_start"], "business_a", "business_b")
    counted = subsets.groupBy("window_start", "business_a", "business_b").agg(
        F.count(F.lit(1)).cast("long").alias("users"))
    return counted.where(F.col("users") >= F.lit(min_users))

