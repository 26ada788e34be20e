"""Fast estimates over user and business baskets, for sizing a full run.

* distinct basket counts with HyperLogLog++ (``approx_count_distinct``);
* basket-size quantiles with ``percentile_approx``;
* distinct reviewers per business, exact for small businesses;
* heavy-hitter businesses from mergeable Misra-Gries summaries, one per
  partition, each holding a bounded number of counters;
* frequent itemsets estimated from a uniform random sample of baskets, or found
  in one and counted exactly.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.itemsets import support_for
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators.sampling import frequent_itemsets_by_sample
from basketlab.plans.reviews import reviews, user_basket_pairs
from basketlab.session import join_bounded, materialize

COUNT_RSD = 0.005
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
REVIEWER_RSD = 0.01
EXACT_REVIEWERS_BELOW = 256
HEAVY_HITTER_ERROR = 0.0005
SAMPLE_EVENTS = 100.0
SAMPLE_SEED = 20240601


def _both_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews(spark, tables_dir).select("user_id", "business_id").where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull())


def approx_basket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of user baskets and of business baskets (0.5% standard error)."""
    est = _both_ids(spark, tables_dir).agg(
        F.approx_count_distinct("user_id", COUNT_RSD).alias("user"),
        F.approx_count_distinct("business_id", COUNT_RSD).alias("business"))
    rows = F.array(F.struct(F.lit("user").alias("orientation"), F.col("user").cast("double").alias("est_baskets")),
                   F.struct(F.lit("business").alias("orientation"),
                            F.col("business").cast("double").alias("est_baskets")))
    return est.select(F.explode(rows).alias("_r")).select("_r.*")


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of user basket sizes."""
    sizes = B.basket_sizes(user_basket_pairs(spark, tables_dir))
    est = sizes.agg(F.percentile_approx("n_items", list(QUANTILES), QUANTILE_ACCURACY).alias("_v"))
    qs = F.array(*[F.lit(q).cast("double") for q in QUANTILES])
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("size"))).alias("_r")) \
        .select(F.col("_r.q").alias("q"), F.col("_r.size").cast("long").alias("size"))


def approx_reviewers_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business; businesses with few reviewers are counted exactly.

    One HyperLogLog++ pass sizes every business. Only businesses estimated
    below a small bound are then counted exactly, so the exact pass touches
    only small groups.
    """
    rows = _both_ids(spark, tables_dir)
    est = materialize(rows.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", REVIEWER_RSD).alias("_est")))
    small = est.where(F.col("_est") < EXACT_REVIEWERS_BELOW).select("business_id")
    exact = rows.join(small, "business_id", "left_semi").groupBy("business_id").agg(
        F.count_distinct("user_id").alias("_exact"))
    return est.join(exact, "business_id", "left").select(
        "business_id", F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("est_users"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over the ``item`` column.

    Batches are folded in one at a time. Whenever more than ``capacity``
    counters exist, every counter drops by the (capacity+1)-th largest value
    and non-positive ones are removed; the total dropped is the partition's
    ``slack``, which bounds how far any count is underestimated. A final row
    with a null item carries the slack.
    """
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        slack = 0
        for pdf in batches:
            counts = counts.add(pdf["item"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = int(counts.nlargest(capacity + 1).iloc[-1])
                counts = counts - cut
                counts = counts[counts > 0]
                slack += cut
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64")})
        yield pd.DataFrame({"item": [None], "count": [slack]})
    return summarize


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter businesses of user baskets with count error at most 0.0005 N.

    Each partition keeps at most ceil(M / e) counters (M pairs, e the allowed
    error); the summaries are summed with an ordinary aggregate. With total
    slack D <= M / (capacity + 1) <= e, a business is returned when its
    summed count plus D reaches the support, which keeps every business of
    true support >= s and none below s - e; the estimate is the middle of
    the interval [count, count + D].
    """
    pairs = materialize(user_basket_pairs(spark, tables_dir))
    n_pairs = pairs.count()
    n = pairs.select(B.BASKET).distinct().count()
    s = support_for(n, 1000)
    error = HEAVY_HITTER_ERROR * n
    capacity = max(1, math.ceil(n_pairs / error)) if n_pairs else 1
    summaries = materialize(pairs.select(B.ITEM).mapInPandas(
        _misra_gries(capacity), "item string, count long"))
    slack = summaries.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("_low"))
    return merged.where(F.col("_low") + F.lit(slack) >= F.lit(s)).select(
        F.col("item").alias("business_id"),
        F.round(F.col("_low") + F.lit(slack / 2.0)).cast("long").alias("est_support"))


def sampled_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of user baskets estimated from a uniform sample of baskets.

    Baskets are kept with probability f = min(1, 100 / s), so an itemset of
    support s is expected about 100 times in the sample; itemsets held by at
    least s * f sampled baskets are returned with support estimated as
    count / f. At f = 1 the answer is exact.
    """
    pairs = materialize(user_basket_pairs(spark, tables_dir))
    n = pairs.select(B.BASKET).distinct().count()
    s = support_for(n, 1000)
    f = min(1.0, SAMPLE_EVENTS / s)
    if f < 1.0:
        chosen = materialize(pairs.select(B.BASKET).distinct()
                             .where(F.rand(SAMPLE_SEED) < F.lit(f)))
        sample = materialize(join_bounded(pairs, chosen, B.BASKET, "left_semi", chosen.count()))
    else:
        sample = pairs
    threshold = max(1, math.ceil(s * f - 1e-9))
    found = M.frequent_itemsets(sample, threshold)
    return found.select(M.ITEMSET, F.col("k").cast("long").alias("k"),
                        F.round(F.col(M.SUPPORT) / F.lit(f)).cast("long").alias("est_support"))


def frequent_itemsets_from_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of user baskets with exact supports, found in a sample and proven by one full count.

    The sample is as large as that of ``sampled_frequent_itemsets``.
    """
    pairs = materialize(user_basket_pairs(spark, tables_dir))
    s = support_for(pairs.select(B.BASKET).distinct().count(), 1000)
    return frequent_itemsets_by_sample(pairs, s, min(1.0, SAMPLE_EVENTS / s))
