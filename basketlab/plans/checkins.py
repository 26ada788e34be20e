"""Same-day visit baskets from the check-in log.

A basket is one user's distinct businesses on one UTC calendar day; visits
without a user are ignored and repeated deliveries of an event count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.itemsets import support_for
from basketlab.functions.time import utc_date
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.session import materialize
from basketlab.sources.tables import table


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = table(spark, tables_dir, "checkins").where(F.col("user_id").isNotNull())
    return visits.select(F.struct(F.col("user_id"), utc_date("checkin_ts").alias("day")).alias("_basket"), "business_id",
                         "checkin_ts")


def session_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(basket_id = (user_id, day), item = business_id)`` from check-ins."""
    return B.basket_pairs(_sessions(spark, tables_dir), "_basket", "business_id")


def checkin_session_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of businesses that users visit on the same day, support max(5, ceil(N/1000))."""
    pairs = materialize(session_basket_pairs(spark, tables_dir))
    n = pairs.select(B.BASKET).distinct().count()
    found = M.frequent_itemsets(pairs, support_for(n, 1000))
    return found.select(M.ITEMSET, F.col("k").cast("long").alias("k"), M.SUPPORT)


def visit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order users visit businesses within a day, support max(5, ceil(N/1000)).

    A business counts at its first visit of the day; businesses first visited at the
    same time are in no order.
    """
    first = materialize(_sessions(spark, tables_dir).where(F.col("business_id").isNotNull())
                        .groupBy(F.col("_basket").alias(B.BASKET), F.col("business_id").alias(B.ITEM))
                        .agg(F.min("checkin_ts").alias("visited")))
    n = first.select(B.BASKET).distinct().count()
    found = M.frequent_sequences(first, support_for(n, 1000), "visited")
    return found.select(F.col(M.ITEMSET).alias("sequence"), F.col("k").cast("long").alias("k"), M.SUPPORT)
