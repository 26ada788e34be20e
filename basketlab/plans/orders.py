"""Market-basket jobs over the order tables (``lineitem``, ``part``).

* brands per order: items are part brands of an order's line items, support
  ceil(N/200), i.e. half a percent of orders; chunked variants split orders
  by order key mod 4;
* parts per order and orders per part: sparse baskets at support 2.

Numeric items are cast to decimal strings before sorting, so '11' sorts
before '2'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.itemsets import support_for
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.session import materialize
from basketlab.sources.tables import table

BRAND_DIVISOR = 200
BRAND_CHUNKS = 4
SPARSE_SUPPORT = 2


def brand_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(basket_id = l_orderkey, item = p_brand)`` from line items joined to parts."""
    items = table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = table(spark, tables_dir, "part").select("p_partkey", "p_brand")
    joined = items.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    return B.basket_pairs(joined, "l_orderkey", "p_brand")


def _brands(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    pairs = materialize(brand_basket_pairs(spark, tables_dir))
    n = pairs.select(B.BASKET).distinct().count()
    return pairs, support_for(n, BRAND_DIVISOR, minimum=1)


def _itemsets(df: DataFrame) -> DataFrame:
    return df.select(M.ITEMSET, F.col("k").cast("long").alias("k"),
                     F.col(M.SUPPORT).cast("long").alias(M.SUPPORT))


def brands_per_order_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands bought together in at least half a percent of orders, exact supports."""
    pairs, s = _brands(spark, tables_dir)
    return _itemsets(M.frequent_itemsets(pairs, s))


def brands_per_order_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SON pass 1 on brand baskets, four chunks by order key mod 4."""
    pairs, s = _brands(spark, tables_dir)
    return M.candidate_itemsets(B.chunk_by_key(pairs, BRAND_CHUNKS), s)


def brands_per_order_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locally frequent brand itemsets per order-key chunk, with exact local counts."""
    pairs, s = _brands(spark, tables_dir)
    return M.local_frequent_itemsets(B.chunk_by_key(pairs, BRAND_CHUNKS), s).select(
        F.col(B.CHUNK).cast("long").alias(B.CHUNK), M.ITEMSET, "k", "local_support")


def parts_per_order_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of parts ordered together in at least two orders."""
    pairs = materialize(B.basket_pairs(table(spark, tables_dir, "lineitem"), "l_orderkey", "l_partkey"))
    return _itemsets(M.frequent_itemsets(pairs, SPARSE_SUPPORT))


def orders_per_part_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of orders that share at least two parts."""
    pairs = materialize(B.basket_pairs(table(spark, tables_dir, "lineitem"), "l_partkey", "l_orderkey"))
    return _itemsets(M.frequent_itemsets(pairs, SPARSE_SUPPORT))
