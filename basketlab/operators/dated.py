"""Itemsets that are frequent on any day, with their supports after each day.

Spark deals the baskets out by item: each task gets, for one item, the baskets that hold
it and what else they hold of the more frequent items. So the baskets of a very frequent
item are short, and every itemset is found once, with its rarest item. Within a task
longer itemsets are joined from two that differ in their last item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.baskets import BASKET, ITEM
from basketlab.operators.mining import ITEMSET
from basketlab.operators.ordering import number_rows
from basketlab.session import materialize

GROWN = 2_000_000  # occurrences of longer itemsets in a task's memory, unless one itemset has more


def _spans(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _frequent(sets: np.ndarray, items: np.ndarray, at: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which itemsets, a set and an item more, reach the support ``needed`` on any day.

    Returns for each occurrence the number of its itemset, or -1; an occurrence of each
    itemset; and of each the days on which it was frequent, as rows itemset, day, support.
    """
    key = sets * (items.max() + 1) + items
    order = np.argsort(key * len(needed) + at)
    key, day = key[order], at[order]
    new = np.append(True, key[1:] != key[:-1])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    support = np.arange(1, len(key) + 1) - starts[group]
    often = support >= needed[day]
    kept = np.logical_or.reduceat(often, starts)
    number = np.where(kept, np.cumsum(kept) - 1, -1)
    own = np.empty(len(key), np.int64)
    own[order] = number[group]
    # The last occurrence of a day has the support after it.
    ends = np.flatnonzero(often & np.append(new[1:] | (day[1:] != day[:-1]), True))
    return own, order[starts[kept]], number[group[ends]], day[ends], support[ends]


def _grow(items: np.ndarray, at: np.ndarray, baskets: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All itemsets with the first item, from the baskets that hold it, sorted by basket and item.

    Yields tables of itemsets of one size and the days on which they were frequent.
    """
    own = np.where(items == items.min(), 0, -1)
    alone = np.flatnonzero(own == 0)
    _, one, *days = _frequent(own[alone], items[alone], at[alone], needed)
    names = items[alone[one]][:, None]
    yield names, *days
    waiting = [(names, own, baskets, items, at)] if len(names) else []
    while waiting:
        names, own, within, items, at = waiting.pop()
        # Each occurrence of an itemset is joined with what stands after it in the same basket.
        others = np.searchsorted(within, within, "right") - np.arange(len(within)) - 1
        order = np.argsort(own, kind="stable")
        order = order[(own[order] >= 0) & (others[order] > 0)]
        sets, total, begin = own[order], np.append(0, np.cumsum(others[order])), 0
        while begin < len(order):
            end = np.searchsorted(total, total[begin] + GROWN, "right") - 1
            if end < len(order):
                # All occurrences of an itemset stay together.
                end = max(np.searchsorted(sets, sets[end]), np.searchsorted(sets, sets[begin], "right"))
            some, begin = order[begin:end], end
            left = np.repeat(np.arange(len(some)), others[some])
            right = some[left] + 1 + _spans(others[some])
            parent, added, since = own[some][left], items[right], np.maximum(at[some][left], at[right])
            grown, one, *days = _frequent(parent - parent[0], added, since, needed)
            if len(one):
                longer = np.hstack([names[parent[one]], added[one][:, None]])
                yield longer, *days
                kept = grown >= 0
                waiting.append((longer, grown[kept], left[kept], added[kept], since[kept]))


def frequent_by_day(pairs: DataFrame, day_col: str, thresholds: DataFrame) -> DataFrame:
    """Itemsets that reach the support of any day, and how many baskets held them after it.

    ``pairs`` holds distinct ``(basket_id, item)`` and the day from which a basket holds
    the item. ``thresholds`` has a row for each day that is asked for, with its
    ``threshold``, which never falls: a first day and all later ones in ``pairs``. Returns ``(itemset, k, supports)``: ``supports`` has
    the days on which the itemset was frequent and more baskets held it than before, and
    the first day asked for, if it was frequent then.
    """
    spark = pairs.sparkSession
    # One row for each day of arrival.
    asked = thresholds.select(F.unix_date(day_col).alias("day"), "threshold").orderBy("day").toPandas()
    days, needed = asked["day"].to_numpy(), asked["threshold"].to_numpy()
    at = F.greatest(F.unix_date(day_col), F.lit(int(days[0]))).alias("at")
    held = pairs.select(BASKET, ITEM, at)

    so_far = F.sum("n").over(Window.partitionBy(ITEM).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = held.groupBy(ITEM, "at").agg(F.count(F.lit(1)).alias("n")).withColumn("n", so_far)
    needed_at = thresholds.select(F.unix_date(day_col).alias("at"), "threshold")
    often = (counts.join(F.broadcast(needed_at), "at").groupBy(ITEM)
             .agg(F.max("n").alias("n"), F.max(F.col("n") >= F.col("threshold")).alias("often")).where("often"))
    codes = materialize(number_rows(materialize(often.select("n", ITEM)), ["n", ITEM], name="code", start=0).select("code", ITEM))
    baskets = materialize(held.select(BASKET).distinct().withColumn("basket", F.monotonically_increasing_id()))
    coded = materialize(held.join(codes, ITEM).join(baskets, BASKET).select("basket", "code", "at"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("basket", "ascending"), ("code", "ascending")])
        items, at, within = (table[c].to_numpy() for c in ("code", "at", "basket"))
        found = []
        for names, number, day, support in _grow(items, np.searchsorted(days, at), within, needed):
            size = names.shape[1]
            rises = pa.StructArray.from_arrays([pa.array(days[day], pa.int32()).cast(pa.date32()), pa.array(support)], ["day", "support"])
            cuts = np.searchsorted(number, np.arange(len(names) + 1))
            found.append(pa.table({
                "codes": pa.ListArray.from_arrays(pa.array(np.arange(len(names) + 1) * size, pa.int32()), pa.array(names.ravel())),
                "supports": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rises)}))
        return pa.concat_tables(found)

    others = coded.select("basket", F.col("code").alias("first"), F.col("at").alias("since"))
    dealt = (others.join(coded, "basket").where(F.col("first") <= F.col("code"))
             .select("first", "basket", "code", F.greatest("since", "at").alias("at")))
    # A number of parts of its own: the rows are few for the work that they make.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(dealt.repartition(parts, "first").groupBy("first").applyInArrow(
        search, "codes array<long>, supports array<struct<day: date, support: long>>"))
    named = (found.select("codes", F.explode("codes").alias("code")).join(codes, "code")
             .groupBy("codes").agg(F.array_sort(F.collect_list(ITEM)).alias(ITEMSET)))
    return found.join(named, "codes").select(ITEMSET, F.size("codes").cast("long").alias("k"), "supports")
