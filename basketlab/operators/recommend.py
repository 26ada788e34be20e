"""What to recommend: items that resemble an item, and items that a basket's rules imply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.operators.baskets import BASKET, ITEM
from basketlab.operators import mining as M
from basketlab.session import materialize


def related_items(pairs: DataFrame, least: int, top: int) -> DataFrame:
    """For each item the ``top`` others whose baskets overlap most with its own.

    Items are related if at least ``least`` baskets hold both (``shared``); ``similarity``
    is their share of the baskets that hold one or both. Equal similarities are ordered by
    ``related``. Returns ``(item, position, related, shared, similarity)``.

    Every task keeps only the best of its own rows for each item before they are brought
    together, so no task receives all partners of a popular item.
    """
    found = materialize(M.frequent_itemsets(pairs, least, max_size=2))
    sizes = found.where("k = 1").select(F.element_at(M.ITEMSET, 1).alias(ITEM), F.col(M.SUPPORT).alias("n"))
    both = found.where("k = 2").select(F.element_at(M.ITEMSET, 1).alias("a"), F.element_at(M.ITEMSET, 2).alias("b"),
                                       F.col(M.SUPPORT).alias("shared"))
    for side in "ab":
        both = both.join(sizes.select(F.col(ITEM).alias(side), F.col("n").alias(f"n_{side}")), side)
    similar = both.select("a", "b", "shared", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"))
    ways = F.array(F.struct(F.col("a").alias(ITEM), F.col("b").alias("related")), F.struct(F.col("b").alias(ITEM), F.col("a").alias("related")))
    directed = similar.select(F.explode(ways).alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")
    best = Window.partitionBy(ITEM).orderBy(F.desc("similarity"), "related")
    ranked = directed.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select(ITEM, F.col("position").cast("long").alias("position"), "related", "shared", "similarity")


def _needed(rules: DataFrame) -> DataFrame:
    """The rules that no rule with one condition less and at least the same confidence makes superfluous."""
    less = rules.where(F.size("antecedent") > 1).select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("without"))
    simpler = rules.select(F.col("antecedent").alias("rest"), "consequent", F.col("confidence").alias("as_good"))
    covered = (less.withColumn("rest", F.array_remove("antecedent", F.col("without"))).join(simpler, ["rest", "consequent"])
               .where(F.col("as_good") >= F.col("confidence")))
    return rules.join(covered.select("antecedent", "consequent"), ["antecedent", "consequent"], "left_anti")


def implied_items(pairs: DataFrame, support: int, percent: int = 50) -> DataFrame:
    """For each basket the items that it lacks although a rule implies them.

    Rules have the ``support`` and at least ``percent`` confidence (see
    ``mining.association_rules``); ``confidence`` is the highest of those that
    apply. Returns ``(basket_id, item, confidence)``.

    The search for frequent itemsets leaves an index of the baskets that hold each of
    them. All rules with the same antecedent are looked up there together, so no rule is
    tested on a basket that doesn't fit it.
    """
    found = M.search(pairs, M.reaching(support))
    if not found.levels:
        return pairs.select(BASKET, F.col(ITEM).cast("string").alias(ITEM), F.lit(0.0).alias("confidence")).limit(0)
    single = found.first.select(F.element_at(M.ITEMSET, 1).alias(ITEM), M.SUPPORT).join(found.codes, ITEM)
    coded = [single.select(F.array(M.CODE).alias(M.ITEMSET), M.SUPPORT), *[lv.select(M.ITEMSET, M.SUPPORT) for lv in found.levels]]
    rules = M.association_rules(materialize(reduce(DataFrame.unionByName, coded)), 1, percent)
    rules = materialize(_needed(materialize(rules.select("antecedent", "consequent", "confidence"))))
    holders = reduce(DataFrame.unionByName, found.holders).withColumnRenamed(M.ITEMSET, "antecedent")
    implied = (holders.join(rules, "antecedent").groupBy("_b", F.col("consequent").alias(M.CODE))
               .agg(F.max("confidence").alias("confidence")))
    held = found.holders[0].select("_b", F.element_at(M.ITEMSET, 1).alias(M.CODE))
    new = implied.join(held, ["_b", M.CODE], "left_anti").join(found.codes, M.CODE)
    new = new.join(found.baskets, "_b") if found.baskets is not None else new.withColumn(BASKET, F.col("_b"))
    return new.select(BASKET, ITEM, "confidence")
