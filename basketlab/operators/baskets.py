"""Baskets, chunks and per-chunk statistics.

Baskets are kept as distinct ``(basket_id, item)`` rows, never as arrays, for
all mining work: a basket that holds a third of all rows is then just many
rows spread over many tasks. ``basket_arrays`` builds the array form only for
jobs whose output is that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.itemsets import ceil_div
from basketlab.operators.ordering import rank_keys

BASKET = "basket_id"
ITEM = "item"
CHUNK = "chunk_id"


def basket_pairs(df: DataFrame, basket_col: str, item_col: str,
                 group_cols: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Distinct ``(group..., basket_id, item)`` rows with items as strings.

    Rows with a null basket or item are dropped before anything is counted.
    Items are cast to string before any sorting, so numeric items compare as
    decimal strings ('11' before '2'). The basket key keeps its own type.
    """
    g = [F.col(c) for c in group_cols]
    return (df.select(*g, F.col(basket_col).alias(BASKET),
                      F.col(item_col).cast("string").alias(ITEM))
            .where(F.col(BASKET).isNotNull() & F.col(ITEM).isNotNull())
            .distinct())


def basket_arrays(pairs: DataFrame, basket_name: str = BASKET,
                  group_cols: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per basket: ``items`` sorted and distinct, ``n_items`` its size."""
    return (pairs.groupBy(*group_cols, BASKET)
            .agg(F.array_sort(F.collect_set(ITEM)).alias("items"))
            .select(*group_cols, F.col(BASKET).alias(basket_name), "items",
                    F.size("items").cast("long").alias("n_items")))


def chunk_by_rank(pairs: DataFrame, num_chunks: int) -> DataFrame:
    """Add ``chunk_id``: the basket's 0-based rank by basket key, mod ``num_chunks``.

    The rank is computed with a range-partitioned numbering, not a global
    window, so no single task sees every basket key.
    """
    ranks = rank_keys(pairs, BASKET, name="_rank")
    chunks = ranks.select(BASKET, F.pmod(F.col("_rank"), F.lit(num_chunks)).cast("long").alias(CHUNK))
    return pairs.join(chunks, BASKET)


def chunk_by_key(pairs: DataFrame, num_chunks: int) -> DataFrame:
    """Add ``chunk_id`` = basket key mod ``num_chunks``, as a non-negative remainder."""
    return pairs.withColumn(CHUNK, F.pmod(F.col(BASKET), F.lit(num_chunks)).cast("long"))


def chunk_by_hash(pairs: DataFrame, num_chunks: int) -> DataFrame:
    """Add ``chunk_id`` = hash of the basket key mod ``num_chunks``, for keys of any type."""
    return pairs.withColumn(CHUNK, F.pmod(F.xxhash64(BASKET), F.lit(num_chunks)))


def basket_sizes(pairs: DataFrame, group_cols: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``(group..., basket_id, n_items)``, one row per basket."""
    return pairs.groupBy(*group_cols, BASKET).agg(F.count(F.lit(1)).cast("long").alias("n_items"))


def basket_stats(chunked: DataFrame) -> DataFrame:
    """Per non-empty chunk: ``n_baskets``, ``max_items`` and ``total_baskets`` (N)."""
    per_chunk = (basket_sizes(chunked, [CHUNK])
                 .groupBy(CHUNK)
                 .agg(F.count(F.lit(1)).cast("long").alias("n_baskets"),
                      F.max("n_items").cast("long").alias("max_items")))
    # One row per chunk, so the total is a window over a tiny table.
    everything = Window.partitionBy()
    return per_chunk.withColumn("total_baskets", F.sum("n_baskets").over(everything).cast("long"))


def count_baskets(pairs: DataFrame, group_cols: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Number of distinct baskets per group (one row when there are no groups)."""
    return (pairs.select(*group_cols, BASKET).distinct()
            .groupBy(*group_cols).agg(F.count(F.lit(1)).cast("long").alias("n_baskets")))


def chunk_thresholds(chunked: DataFrame, support: int) -> DataFrame:
    """Per non-empty chunk: ``n_baskets`` and ``threshold`` = ceil(s * n_p / N).

    Computed in exact integer arithmetic.
    """
    if support < 1:
        raise ValueError("support must be an integer >= 1")
    per_chunk = count_baskets(chunked, [CHUNK])
    everything = Window.partitionBy()
    with_total = per_chunk.withColumn("_total", F.sum("n_baskets").over(everything))
    return with_total.select(
        CHUNK, "n_baskets",
        ceil_div(F.lit(int(support)).cast("decimal(19,0)") * F.col("n_baskets").cast("decimal(19,0)"),
                 F.col("_total")).alias("threshold"))


def group_thresholds(pairs: DataFrame, group_cols: list[str], divisor: int,
                     minimum: int = 5) -> DataFrame:
    """Per group: ``n_baskets`` N_g and ``threshold`` = max(minimum, ceil(N_g / divisor))."""
    counts = count_baskets(pairs, group_cols)
    return counts.select(
        *group_cols, "n_baskets",
        F.greatest(F.lit(int(minimum)).cast("long"),
                   ceil_div(F.col("n_baskets"), F.lit(int(divisor)))).alias("threshold"))


def item_universe(chunked: DataFrame, by: str = CHUNK) -> DataFrame:
    """The distinct items that occur in each chunk (or other group)."""
    return chunked.select(F.col(by).cast("long").alias(by), ITEM).distinct()


def pair_subsets(pairs: DataFrame, group_cols: tuple[str, ...] | list[str] = (),
                 left: str = "item_a", right: str = "item_b") -> DataFrame:
    """Every unordered pair of distinct items inside each basket (k = 2 subsets).

    A self-join on the basket key: a basket of n items gives n(n-1)/2 rows.
    The join is shuffled, so AQE can split a basket that dominates a partition.
    """
    keys = [*group_cols, BASKET]
    a = pairs.select(*keys, F.col(ITEM).alias(left))
    b = pairs.select(*keys, F.col(ITEM).alias(right))
    return a.join(b, keys).where(F.col(left) < F.col(right))
