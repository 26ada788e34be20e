"""Level-wise frequent itemset mining (Apriori) and the two-pass SON method.

The search keeps one row per occurrence of a surviving itemset in a basket:

* level 1: the distinct ``(group, basket, item)`` rows, counted per item;
* level 2: a self-join of surviving items on the basket key (``a < b``);
* level k+1: each surviving k-itemset occurrence, ending in item ``x``, joins
  the surviving *pair* occurrences ``(x, y)`` of the same basket. So an item
  is only appended when the pair of it and the last item is itself frequent,
  a cheap form of Apriori pruning; and the join key (basket, item) spreads a
  large basket over as many keys as it has items.

At every level the occurrences are counted with a partial + final aggregate,
filtered against the group's threshold, and the next occurrences are kept by a
semi-join with the survivors (broadcast when their measured count is small).
Each level is materialised with a reliable checkpoint, so the loop's lineage
stays short and survives executor loss. The driver only sees row counts.

Counts are exact: nothing stops at the threshold, so ``support`` is the true
number of baskets holding the itemset (within its group).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlab.operators.baskets import BASKET, CHUNK, ITEM, chunk_thresholds
from basketlab.operators.ordering import number_rows
from basketlab.session import bucketed, drop_table, join_bounded, materialize, release

ITEMSET = "itemset"
SUPPORT = "support"
CODE = "item_code"

# keep(counts, k, codes) -> surviving rows (group..., itemset, support). At
# level 1 itemsets hold item strings and ``codes`` is None; from level 2 on
# they hold int item codes and ``codes`` maps each item to its code.
Keep = Callable[[DataFrame, int, "DataFrame | None"], DataFrame]


def count_rows(occurrences: DataFrame, columns: list[str]) -> DataFrame:
    """In how many baskets each itemset occurs."""
    return occurrences.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias(SUPPORT))


def _empty_itemsets(like: DataFrame, group_cols: list[str]) -> DataFrame:
    fields = [like.schema[c] for c in group_cols]
    schema = T.StructType(fields + [
        T.StructField(ITEMSET, T.ArrayType(T.StringType(), False), False),
        T.StructField("k", T.LongType(), False),
        T.StructField(SUPPORT, T.LongType(), False),
    ])
    return like.sparkSession.createDataFrame([], schema)


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _store(df: DataFrame) -> tuple[DataFrame, int]:
    out = materialize(df)
    return out, out.count()


def reaching(support, group_cols: list[str] | tuple[str, ...] = ()) -> Keep:
    """Keep rows reaching a constant support or a per-group threshold table."""
    if isinstance(support, int):
        if support < 1:
            raise ValueError("support must be an integer >= 1")
        return lambda counts, k, codes: counts.where(F.col(SUPPORT) >= F.lit(support))
    thresholds, n_groups = _store(support.select(*group_cols, F.col("threshold").cast("long")))

    def keep(counts: DataFrame, k: int, codes: DataFrame | None) -> DataFrame:
        joined = join_bounded(counts, thresholds, group_cols, "inner", n_groups)
        return joined.where(F.col(SUPPORT) >= F.col("threshold")).drop("threshold")
    return keep


# Pair-step tables from this many rows are written once as a bucketed table;
# smaller ones are cheaper to reshuffle at each level than to write.
BUCKETED_STEPS_ROWS = 5_000_000

# Up to this many distinct surviving items are numbered in one small task;
# more are numbered by range partitioning.
SMALL_CODE_TABLE = 1_000_000


def _item_codes(survivors: DataFrame, n_survivors: int) -> tuple[DataFrame, int]:
    """Dense int codes for the surviving items, in code-point order of the items.

    Codes compare like the strings they stand for, so ``a < b`` tests and
    sorted itemsets keep their meaning on codes. ``n_survivors`` (the measured
    level-1 row count) bounds the number of distinct items.
    """
    items = survivors.select(F.element_at(ITEMSET, 1).alias(ITEM)).distinct()
    if n_survivors <= SMALL_CODE_TABLE:
        order = Window.orderBy(ITEM)
        codes = items.select(ITEM, (F.row_number().over(order) - 1).cast("int").alias(CODE))
    else:
        codes = number_rows(items, [ITEM], name=CODE, start=0) \
            .select(ITEM, F.col(CODE).cast("int").alias(CODE))
    return _store(codes)


def _decode(levels: DataFrame, codes: DataFrame, n_codes: int, g: list[str], ordered: bool = False) -> DataFrame:
    """Turn itemsets of item codes back into sorted arrays of items; ``ordered`` ones keep their order."""
    spread = levels.select(*g, F.col(ITEMSET).alias("_codes"), "k", SUPPORT, F.posexplode(ITEMSET).alias("_at", CODE))
    named = join_bounded(spread, codes, CODE, "inner", n_codes).groupBy(*g, "_codes", "k", SUPPORT)
    if ordered:
        listed = F.array_sort(F.collect_list(F.struct("_at", ITEM)))
        return named.agg(F.transform(listed, lambda i: i[ITEM]).alias(ITEMSET)).drop("_codes")
    return named.agg(F.array_sort(F.collect_list(ITEM)).alias(ITEMSET)).drop("_codes")


@dataclass
class Search:
    """What a level-wise search found, by item codes."""

    first: DataFrame  # surviving single items, by name
    group_cols: list[str]
    ordered: bool
    codes: DataFrame | None = None  # each surviving item and its code
    n_codes: int = 0
    levels: list[DataFrame] = field(default_factory=list)  # surviving itemsets of two or more items
    holders: list[DataFrame] = field(default_factory=list)  # for each size the baskets ``_b`` that hold each itemset
    baskets: DataFrame | None = None  # each ``basket_id`` and its ``_b``; None where they are equal

    def itemsets(self, support_name: str = SUPPORT) -> DataFrame:
        """``(group..., itemset, k, support)`` for every survivor, by name."""
        g = self.group_cols
        first = self.first.withColumnRenamed(SUPPORT, support_name)
        if not self.levels:
            return first
        coded = reduce(DataFrame.unionByName, [lv.select(*g, ITEMSET, "k", SUPPORT) for lv in self.levels])
        decoded = _decode(coded, self.codes, self.n_codes, g, self.ordered)
        return first.unionByName(decoded.select(*g, ITEMSET, "k", F.col(SUPPORT).alias(support_name)))


def search(pairs: DataFrame, keep: Keep, group_cols: list[str] | tuple[str, ...] = (),
           max_size: int | None = None, order_col: str | None = None, ordered: bool = False) -> Search:
    """Run the level-wise search; ``keep`` decides which counted itemsets survive.

    ``pairs`` holds ``(group..., basket_id, item)``; duplicates are removed
    here. With ``order_col``, each item stands at its least ``order_col`` in a
    basket, and a basket holds an itemset from its last item's place on (``_at``
    in ``holders``). If also ``ordered``, itemsets are sequences: an item is only
    appended to those that stand strictly before it, and items at equal places
    are in no order.

    After level 1 the surviving items are replaced by int codes and baskets
    by long keys, so every later join, aggregate and checkpoint works on
    fixed-width values; itemsets are decoded once at the end.
    """
    if max_size is not None and max_size < 1:
        raise ValueError("max_size must be >= 1")
    g = list(group_cols)
    known = pairs.where(F.col(BASKET).isNotNull() & F.col(ITEM).isNotNull())
    item = F.col(ITEM).cast("string").alias(ITEM)
    if order_col is None:
        occ1_all, place = known.select(*g, BASKET, item).distinct(), []
    else:
        occ1_all, place = known.groupBy(*g, BASKET, item).agg(F.min(order_col).alias("_at")), [F.col("_at")]

    # Level 1: count each item once per basket.
    c1 = count_rows(occ1_all, [*g, ITEM]).select(*g, F.array(ITEM).alias(ITEMSET), SUPPORT)
    l1, n1 = _store(keep(c1, 1, None))
    if n1 == 0:
        return Search(_empty_itemsets(occ1_all, g), g, ordered)
    found = Search(l1.select(*g, ITEMSET, F.lit(1).cast("long").alias("k"), SUPPORT), g, ordered)
    if max_size == 1:
        return found

    found.codes, found.n_codes = codes, n_codes = _item_codes(l1, n1)
    frequent_items = l1.select(*g, F.element_at(ITEMSET, 1).alias(ITEM))
    kept = join_bounded(occ1_all, frequent_items, [*g, ITEM], "left_semi", n1)
    coded = join_bounded(kept, codes, ITEM, "inner", n_codes)
    if isinstance(coded.schema[BASKET].dataType, T.IntegralType):
        occ1 = materialize(coded.select(*g, F.col(BASKET).cast("long").alias("_b"), F.col(CODE).alias("_i"), *place))
    else:
        # Wide basket keys (strings, structs) become long keys once.
        basket_keys = materialize(coded.select(BASKET).distinct()
                                  .withColumn("_b", F.monotonically_increasing_id()))
        occ1 = materialize(coded.join(basket_keys, BASKET).select(*g, "_b", F.col(CODE).alias("_i"), *place))
        found.baskets = basket_keys
    found.holders.append(occ1.select(*g, "_b", F.array("_i").alias(ITEMSET), *place))

    # Level 2: pairs of surviving items inside each basket.
    keys = [*g, "_b"]
    # Shuffled on purpose: a broadcast join would leave each large basket's
    # pairs in the one task that holds the basket.
    before, after = ("at_a", "at_b") if ordered else ("a", "b")
    ext2 = (occ1.select(*keys, F.col("_i").alias("a"), *[p.alias("at_a") for p in place])
            .join(occ1.select(*keys, F.col("_i").alias("b"), *[p.alias("at_b") for p in place]), keys)
            .where(F.col(before) < F.col(after))
            .select(*keys, "a", "b", *[F.greatest("at_a", "at_b").alias("_at") for _ in place]))
    if max_size != 2:
        ext2 = ext2.persist(StorageLevel.MEMORY_AND_DISK)  # counted and then filtered
    c2 = count_rows(ext2, [*g, "a", "b"]).select(*g, F.array("a", "b").alias(ITEMSET), SUPPORT)
    l2, n2 = _store(keep(c2, 2, codes))
    if n2 > 0:
        found.levels.append(l2.withColumn("k", F.lit(2).cast("long")))
    if n2 > 0 and max_size != 2:
        survivors2 = l2.select(*g, F.element_at(ITEMSET, 1).alias("a"), F.element_at(ITEMSET, 2).alias("b"))
        occ2, n_steps = _store(join_bounded(ext2, survivors2, [*g, "a", "b"], "left_semi", n2))
        release(ext2)
        pair_steps = occ2.select(*keys, F.col("a").alias("_last"), F.col("b").alias("_next"), *[p.alias("_next_at") for p in place])
        steps_table = None
        occ_k = occ2.select(*keys, F.array("a", "b").alias(ITEMSET), F.col("b").alias("_last"), *place)
        found.holders.append(occ_k.drop("_last"))
        k = 2
        while max_size is None or k < max_size:
            if k == 3 and n_steps >= BUCKETED_STEPS_ROWS:
                # From the second extension on, the pair steps are joined again
                # at every level on (basket, last item): when they are large,
                # bucket them on that key once, so each level shuffles only
                # its own side.
                pair_steps, steps_table = bucketed(pair_steps, [*keys, "_last"], "pair_steps",
                                                   _partitions(pair_steps))
            # A sort-merge join, not a broadcast: the growing side is always
            # reshuffled on (basket, last item), which spreads large baskets.
            ext = (occ_k.join(pair_steps.hint("merge"), [*keys, "_last"])
                   .select(*keys, F.array_append(ITEMSET, F.col("_next")).alias(ITEMSET),
                           F.col("_next").alias("_last"), *[F.greatest("_at", "_next_at").alias("_at") for _ in place]))
            # Counted and then filtered: keep it instead of joining twice.
            ext = ext.persist(StorageLevel.MEMORY_AND_DISK)
            counts = count_rows(ext, [*g, ITEMSET])
            lk, nk = _store(keep(counts, k + 1, codes))
            if nk == 0:
                release(ext)
                break
            found.levels.append(lk.withColumn("k", F.lit(k + 1).cast("long")))
            if k + 1 == max_size:
                release(ext)
                break
            next_occ = materialize(join_bounded(ext, lk.select(*g, ITEMSET), [*g, ITEMSET],
                                                "left_semi", nk))
            release(ext)
            occ_k = next_occ
            found.holders.append(occ_k.drop("_last"))
            k += 1
        if steps_table:
            drop_table(pairs.sparkSession, steps_table)
    return found


def level_wise(pairs: DataFrame, keep: Keep, group_cols: list[str] | tuple[str, ...] = (),
               max_size: int | None = None, support_name: str = SUPPORT) -> DataFrame:
    """``(group..., itemset, k, support)`` for every itemset that ``search`` lets survive."""
    return search(pairs, keep, group_cols, max_size).itemsets(support_name)


def frequent_itemsets(pairs: DataFrame, support, group_cols: list[str] | tuple[str, ...] = (),
                      max_size: int | None = None) -> DataFrame:
    """Every itemset held by at least ``support`` baskets, with its exact support.

    ``support`` is an int, or a DataFrame of ``(group..., threshold)`` giving
    each group its own threshold (groups without a row yield nothing).
    Returns ``(group..., itemset, k, support)``.
    """
    return level_wise(pairs, reaching(support, list(group_cols)), group_cols, max_size)


def frequent_sequences(visits: DataFrame, support: int, order_col: str, max_size: int | None = None) -> DataFrame:
    """Every sequence of distinct items that at least ``support`` baskets hold in that order.

    A basket holds a sequence if it has all its items, each strictly later by
    ``order_col`` than the one before; others may lie between. An item counts at
    its first place. Returns ``(itemset, k, support)``, items in their order.
    """
    return search(visits, reaching(support), (), max_size, order_col, ordered=True).itemsets()


def local_frequent_itemsets(chunked: DataFrame, support: int,
                            max_size: int | None = None) -> DataFrame:
    """SON pass 1 per chunk: itemsets reaching ceil(s * n_p / N) in chunk p.

    Returns ``(chunk_id, itemset, k, local_support)`` with exact local counts.
    In a chunk whose threshold is 1 every subset of a basket is frequent, 2^n of
    them for n items; ``max_size`` bounds the search where that is too much.
    """
    keep = reaching(chunk_thresholds(chunked, support).select(CHUNK, "threshold"), [CHUNK])
    return level_wise(chunked, keep, [CHUNK], max_size, support_name="local_support")


def candidate_itemsets(chunked: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """SON pass 1: distinct itemsets locally frequent in at least one chunk."""
    local = local_frequent_itemsets(chunked, support, max_size)
    return local.select(ITEMSET, "k").distinct()


def candidate_counts(chunked: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Both SON passes in one search: each candidate's count in every chunk that holds it.

    An itemset that reaches the threshold of any chunk stays in the search of all
    chunks. So do its subsets, which reach it too, and every count is exact.
    Returns ``(chunk_id, itemset, k, local_count)`` without zeros.
    """
    reached = reaching(chunk_thresholds(chunked, support).select(CHUNK, "threshold"), [CHUNK])

    def keep(counts: DataFrame, k: int, codes: DataFrame | None) -> DataFrame:
        counts = materialize(counts)
        return counts.join(reached(counts, k, codes).select(ITEMSET).distinct(), ITEMSET, "left_semi")
    return level_wise(chunked, keep, [CHUNK], max_size, support_name="local_count")


def chunk_candidate_counts(chunked: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Each candidate's count in every non-empty chunk, zeros included."""
    counted = materialize(candidate_counts(chunked, support, max_size))
    # The number of chunks is the caller's parameter, so this list is bounded.
    chunk_ids = [r[CHUNK] for r in chunked.select(CHUNK).distinct().collect()]
    grid = counted.select(ITEMSET, "k").distinct().withColumn(
        CHUNK, F.explode(F.array(*[F.lit(int(c)).cast("long") for c in chunk_ids]).cast("array<long>")))
    return (grid.join(counted.select(F.col(CHUNK).cast("long").alias(CHUNK), ITEMSET, "local_count"),
                      [CHUNK, ITEMSET], "left")
            .select(CHUNK, ITEMSET, "k", F.coalesce("local_count", F.lit(0)).cast("long").alias("local_count")))


def merge_counts(chunk_counts: DataFrame, support: int) -> DataFrame:
    """Sum per-chunk counts into each candidate's total; ``frequent`` marks support >= s."""
    return (chunk_counts.groupBy(ITEMSET, "k")
            .agg(F.sum("local_count").cast("long").alias(SUPPORT))
            .withColumn("frequent", F.col(SUPPORT) >= F.lit(int(support))))


def son_frequent_itemsets(chunked: DataFrame, support: int,
                          max_size: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The two-pass SON method: ``(candidates, frequent itemsets)``.

    Candidates reach the scaled threshold of at least one chunk; of these, the
    itemsets whose counts sum to ``support`` over all chunks are frequent.
    """
    totals = materialize(merge_counts(candidate_counts(chunked, support, max_size), support))
    return totals.select(ITEMSET, "k"), totals.where("frequent").select(ITEMSET, "k", SUPPORT)


def _without_one_item(found: DataFrame) -> DataFrame:
    """Each itemset of two or more items, once without each of its items: ``rest`` and ``item``."""
    return (found.where(F.size(ITEMSET) > 1).select(ITEMSET, SUPPORT, F.explode(ITEMSET).alias(ITEM))
            .withColumn("rest", F.array_remove(ITEMSET, F.col(ITEM))))


def closed_itemsets(found: DataFrame) -> DataFrame:
    """Of all frequent itemsets, those that no larger itemset with the same support contains."""
    covered = _without_one_item(found).select(F.col("rest").alias(ITEMSET), SUPPORT)
    return found.join(covered, [ITEMSET, SUPPORT], "left_anti").select(found.columns)


def association_rules(found: DataFrame, n_baskets: int, percent: int = 50) -> DataFrame:
    """Rules ``antecedent`` -> ``consequent`` with a confidence of at least ``percent``.

    ``found`` holds all frequent itemsets with exact supports, so the supports of both
    sides are looked up, not counted again.
    """
    whole = found.select(F.col(ITEMSET).alias("rest"), F.col(SUPPORT).alias("_of"))
    single = found.where(F.size(ITEMSET) == 1).select(F.element_at(ITEMSET, 1).alias(ITEM), F.col(SUPPORT).alias("_with"))
    rules = (_without_one_item(found).join(whole, "rest").where(F.col(SUPPORT) * 100 >= F.col("_of") * percent)
             .join(single, ITEM))
    confidence = F.col(SUPPORT) / F.col("_of")
    return rules.select(F.col("rest").alias("antecedent"), F.col(ITEM).alias("consequent"), SUPPORT,
                        confidence.alias("confidence"), (confidence / (F.col("_with") / n_baskets)).alias("lift"))
