"""Set-containment join and support counting for arbitrary itemsets.

A naive ``baskets JOIN itemsets ON contains_all(items, itemset)`` plans as a
nested loop. Instead each itemset is anchored on its rarest item: an equi-join
on that item yields the baskets that could hold the itemset (as few as its
least frequent item allows), and the remaining items are checked with an
equi-join on ``(basket_id, item)``. That key is unique among distinct pairs,
so the check cannot skew however large a basket is. The baskets of an anchor that
very many hold are dealt to several join keys.

For many itemsets at once there is also a count by bitmaps: one bit for each
basket and item, which are combined without naming a basket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.baskets import BASKET, ITEM
from basketlab.operators.mining import ITEMSET, SUPPORT
from basketlab.operators.ordering import rank_keys
from basketlab.session import join_bounded, materialize

ANCHOR_ROWS = 1_000_000  # baskets of an anchor item that share a join key
BLOCK_BYTES = 4096  # of a bitmap: a bit for each of 32,768 baskets
PART_ITEMSETS = 16_384  # itemsets that one task counts in a block of baskets


def _with_baskets(anchors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each itemset with every basket that holds its ``_anchor``, an item that ``_n`` baskets hold.

    An anchor of more than ``ANCHOR_ROWS`` baskets is cut into parts by a hash of the
    basket. Its itemsets go to every part, its baskets to one each.
    """
    held = pairs.select(F.col(ITEM).alias("_anchor"), BASKET)
    parts = F.ceil(F.col("_n") / ANCHOR_ROWS).cast("int")
    hot = materialize(anchors.where(F.col("_n") > ANCHOR_ROWS).select("_anchor", parts.alias("_parts")).distinct())
    n_hot = hot.count()
    if n_hot == 0:
        return anchors.join(held, "_anchor").drop("_n")
    part = F.pmod(F.xxhash64(BASKET), F.coalesce("_parts", F.lit(1))).cast("int")
    held = join_bounded(held, hot, "_anchor", "left", n_hot).select("_anchor", BASKET, part.alias("_part"))
    spread = anchors.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return spread.join(held, ["_anchor", "_part"]).drop("_part", "_n")


def containment_join(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``(itemset, basket_id)`` for every basket holding all items of an itemset.

    ``pairs`` holds distinct ``(basket_id, item)``; ``itemsets`` holds
    canonical non-empty ``itemset`` arrays. Each match appears once.
    """
    probes = itemsets.select(ITEMSET).distinct()
    item_support = pairs.groupBy(ITEM).agg(F.count(F.lit(1)).alias("_n"))
    probe_items = probes.select(ITEMSET, F.explode(ITEMSET).alias(ITEM))
    # Items found in no basket get support 0, so they become the anchor and
    # the itemset correctly matches nothing.
    ranked = probe_items.join(item_support, ITEM, "left") \
        .select(ITEMSET, ITEM, F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
    anchors = ranked.groupBy(ITEMSET).agg(F.min(F.struct("_n", ITEM)).alias("_rarest")) \
        .select(ITEMSET, F.col(f"_rarest.{ITEM}").alias("_anchor"), "_rarest._n")
    candidates = _with_baskets(anchors, pairs)
    others = candidates.select(ITEMSET, BASKET,
                               F.explode(F.array_remove(ITEMSET, F.col("_anchor"))).alias(ITEM))
    found = (others.join(pairs.select(BASKET, ITEM), [BASKET, ITEM], "left_semi")
             .groupBy(ITEMSET, BASKET).agg(F.count(F.lit(1)).alias("_found")))
    checked = candidates.join(found, [ITEMSET, BASKET], "left")
    return (checked.where(F.coalesce(F.col("_found"), F.lit(0)) == F.size(ITEMSET) - 1)
            .select(ITEMSET, BASKET))


def count_support(pairs: DataFrame, itemsets: DataFrame, cap: int | None = None) -> DataFrame:
    """Support of each given itemset: ``(itemset, k, support)``, 0 when none holds it.

    With ``cap``, also ``capped_support`` = min(support, cap), the count the
    first pass would stop at.
    """
    probes = itemsets.select(ITEMSET).distinct()
    counts = containment_join(pairs, probes).groupBy(ITEMSET) \
        .agg(F.count(F.lit(1)).cast("long").alias("_n"))
    out = probes.join(counts, ITEMSET, "left").select(
        ITEMSET, F.size(ITEMSET).cast("long").alias("k"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(SUPPORT))
    if cap is not None:
        out = out.withColumn("capped_support", F.least(F.col(SUPPORT), F.lit(int(cap)).cast("long")))
    return out


def basket_bitmaps(pairs: DataFrame) -> DataFrame:
    """``(item, block, baskets)``: which baskets hold an item, a bit for each, in blocks of 32,768 baskets.

    Baskets are numbered in the order of their keys. Blocks without a basket that holds
    the item are left out.
    """
    numbered = pairs.join(rank_keys(pairs, BASKET, name="_number"), BASKET)
    return (numbered.groupBy(ITEM, F.bitmap_bucket_number("_number").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("baskets")))


def _count_common(itemsets: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
    """In how many baskets of one block each itemset occurs; those in none are left out."""
    rows = {item: i for i, item in enumerate(bitmaps[ITEM])}
    # The last row stands for items that no basket of the block holds.
    bits = np.frombuffer(b"".join([*bitmaps["baskets"], bytes(BLOCK_BYTES)]), np.uint64).reshape(-1, BLOCK_BYTES // 8)
    sizes = itemsets[ITEMSET].map(len)
    found = []
    for size, same in itemsets.groupby(sizes):
        places = np.array([[rows.get(item, len(rows)) for item in itemset] for itemset in same[ITEMSET]])
        for at in range(0, len(places), 1024):
            some = places[at:at + 1024]
            common = bits[some[:, 0]]
            for i in range(1, size):
                common &= bits[some[:, i]]
            found.append(pd.DataFrame({"_set": same["_set"].iloc[at:at + 1024], "_n": np.bitwise_count(common).sum(axis=1, dtype=np.int64)}))
    counts = pd.concat(found) if found else pd.DataFrame({"_set": [], "_n": []}, dtype="int64")
    return counts[counts["_n"] > 0]


def count_support_by_bitmaps(bitmaps: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Support of each given itemset, as ``count_support`` returns it, from ``basket_bitmaps``.

    The itemsets are dealt into parts. A part meets a block of baskets in one task, which
    gets the bitmap of each item once, however many itemsets and baskets hold it;
    ``count_support`` sends a row for each basket that holds the rarest item of an itemset.
    So it suits many itemsets at once, and bitmaps that are stored and asked again.
    """
    probes = materialize(itemsets.select(ITEMSET).distinct().withColumn("_set", F.monotonically_increasing_id()))
    parts = max(1, -(-probes.count() // PART_ITEMSETS))
    dealt = probes.where(F.size(ITEMSET) > 0).withColumn("_part", F.pmod(F.xxhash64("_set"), F.lit(parts)))
    asked = dealt.crossJoin(F.broadcast(bitmaps.select("block").distinct())).groupBy("_part", "block")
    needed = dealt.select("_part", F.explode(ITEMSET).alias(ITEM)).distinct()
    held = (needed.join(bitmaps, ITEM).select(F.col("_part").alias("_to"), F.col("block").alias("_of"), ITEM, "baskets")
            .groupBy("_to", "_of"))
    counts = (asked.cogroup(held).applyInPandas(_count_common, "_set long, _n long")
              .groupBy("_set").agg(F.sum("_n").alias("_n")))
    return probes.join(counts, "_set", "left").select(
        ITEMSET, F.size(ITEMSET).cast("long").alias("k"), F.coalesce("_n", F.lit(0)).cast("long").alias(SUPPORT))


def array_k_subsets(df: DataFrame, array_col: str, k: int, name: str = ITEMSET) -> DataFrame:
    """Every k-element subset of each row's array, as a new column ``name``.

    Positions are exploded in strictly increasing order, each bounded so the
    sequence never runs backwards; rows with fewer than k elements give none.
    Element order follows the array, so a sorted array gives canonical subsets.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    size = F.size(array_col)
    cur = df.where(size >= k).withColumn("_p0", F.lit(0))
    for j in range(1, k + 1):
        low = F.col(f"_p{j - 1}") + 1
        high = size - (k - j)
        cur = cur.withColumn(f"_p{j}", F.explode(F.sequence(low, high)))
    subset = F.array(*[F.element_at(array_col, F.col(f"_p{j}")) for j in range(1, k + 1)])
    return cur.withColumn(name, subset).drop(*[f"_p{j}" for j in range(k + 1)])
