"""Exact frequent itemsets from a sample of baskets and one full count.

A sample is searched at a slightly lower support. What it finds is counted over all
baskets, and so is its negative border: the itemsets that it lacks although it has
all their subsets. An itemset that the sample missed contains one of the border that
is frequent too. So if none of the border is frequent, nothing was missed, and the
counts are the whole answer. Otherwise all baskets are searched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.baskets import BASKET, ITEM
from basketlab.operators.mining import ITEMSET, SUPPORT, frequent_itemsets
from basketlab.operators.support import basket_bitmaps, count_support_by_bitmaps
from basketlab.session import materialize

GRAIN = 1 << 20  # steps in which a share of the baskets can be chosen


def sample_baskets(pairs: DataFrame, share: float) -> DataFrame:
    """All pairs of about this share of the baskets, chosen by a hash of their keys."""
    return pairs.where(F.pmod(F.xxhash64(BASKET, F.lit("sample")), F.lit(GRAIN)) < round(share * GRAIN))


def negative_border(found: DataFrame) -> DataFrame:
    """Itemsets of three or more items that ``found`` lacks although it has all their subsets."""
    sets = found.select(ITEMSET)
    # Without its last item, or without the one before it, such an itemset is known: both differ in their last item.
    split = (sets.where(F.size(ITEMSET) >= 2)
             .select(F.slice(ITEMSET, F.lit(1), F.size(ITEMSET) - 1).alias("start"), F.element_at(ITEMSET, -1).alias("last")))
    grown = (split.join(split.withColumnRenamed("last", "next"), "start").where(F.col("last") < F.col("next"))
             .select(F.array_append(F.array_append("start", F.col("last")), F.col("next")).alias(ITEMSET))
             .join(sets, ITEMSET, "left_anti"))
    others = F.size(ITEMSET) - 2
    rests = (grown.select(ITEMSET, F.explode(F.slice(ITEMSET, F.lit(1), others)).alias(ITEM))
             .select(ITEMSET, F.array_remove(ITEMSET, F.col(ITEM)).alias("rest")))
    return (rests.join(sets.withColumnRenamed(ITEMSET, "rest"), "rest", "left_semi")
            .groupBy(ITEMSET).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == others).select(ITEMSET))


def frequent_itemsets_by_sample(pairs: DataFrame, support: int, share: float) -> DataFrame:
    """Every itemset held by at least ``support`` baskets, with its exact support.

    ``pairs`` holds distinct ``(basket_id, item)``. The sample holds about ``share``
    of the baskets. Its support is lowered by two standard deviations of what it
    should hold of an itemset that is just frequent, so that it seldom misses one.
    Single items and pairs are always counted in full. Returns ``(itemset, k, support)``.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    expected = support * share
    least = max(1, math.floor(expected - 2 * math.sqrt(expected * (1 - share)) + 1e-9))
    likely = materialize(frequent_itemsets(sample_baskets(pairs, share), least))
    small = materialize(frequent_itemsets(pairs, support, max_size=2))
    missed = small.join(likely, ITEMSET, "left_anti")
    if missed.isEmpty():
        border = negative_border(likely).withColumn("likely", F.lit(False))
        larger = likely.where(F.size(ITEMSET) > 2).select(ITEMSET, F.lit(True).alias("likely")).unionByName(border)
        larger = materialize(larger)
        singles = small.where(F.size(ITEMSET) == 1).select(F.element_at(ITEMSET, 1).alias(ITEM))
        bitmaps = materialize(basket_bitmaps(pairs.join(singles, ITEM, "left_semi")))
        counted = materialize(count_support_by_bitmaps(bitmaps, larger).where(F.col(SUPPORT) >= support).join(larger, ITEMSET))
        if counted.where(~F.col("likely")).isEmpty():
            return small.unionByName(counted.select(small.columns))
    return frequent_itemsets(pairs, support)
