"""Containment join, support counting, k-subsets and the item universe."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from basketlab.operators import baskets as B
from basketlab.operators import support as S
from basketlab.session import materialize


def _pairs(spark, baskets):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return B.basket_pairs(spark.createDataFrame(rows, "basket_id string, item string"), "basket_id", "item")


def _itemsets(spark, sets):
    return spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>")


def test_support_with_cap(spark):
    pairs = _pairs(spark, {"a": ["1", "2", "3"], "b": ["4", "5"], "c": ["1", "2"]})
    got = {tuple(r.itemset): (r.support, r.capped_support)
           for r in S.count_support(pairs, _itemsets(spark, [["1", "2"], ["1", "3"], ["9"]]), cap=1).collect()}
    assert got == {("1", "2"): (2, 1), ("1", "3"): (1, 1), ("9",): (0, 0)}


def test_containment_join_each_match_once(spark):
    pairs = _pairs(spark, {"a": ["1", "2", "3"], "b": ["1", "2"], "c": ["2", "3"], "d": ["1"]})
    got = sorted((tuple(r.itemset), r.basket_id)
                 for r in S.containment_join(pairs, _itemsets(spark, [["1", "2"], ["2", "3"], ["1"]])).collect())
    assert got == [(("1",), "a"), (("1",), "b"), (("1",), "d"), (("1", "2"), "a"), (("1", "2"), "b"),
                   (("2", "3"), "a"), (("2", "3"), "c")]


def test_containment_join_plans_no_nested_loop(spark):
    pairs = _pairs(spark, {"a": ["1", "2"]})
    plan = S.containment_join(pairs, _itemsets(spark, [["1", "2"]]))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _random_baskets(seed, n=300):
    """Baskets of which nearly all hold item a, some many items, and a few none of the frequent ones."""
    rng = random.Random(seed)
    return {f"b{i}": [x for x, p in zip("abcdefgh", (0.95, 0.6, 0.5, 0.4, 0.3, 0.1, 0.05, 0.01)) if rng.random() < p] or ["z"]
            for i in range(n)}


def _probes():
    return [list(c) for k in (1, 2, 3) for c in itertools.combinations("abcdefghy", k)]


def _expected(baskets, probes):
    return {tuple(p): sum(set(p) <= set(b) for b in baskets.values()) for p in probes}


def test_bitmaps_count_the_same_support(spark):
    baskets = _random_baskets(1)
    bitmaps = S.basket_bitmaps(_pairs(spark, baskets))
    got = S.count_support_by_bitmaps(bitmaps, _itemsets(spark, _probes()))
    assert {tuple(r.itemset): r.support for r in got.collect()} == _expected(baskets, _probes())
    assert got.columns == S.count_support(_pairs(spark, baskets), _itemsets(spark, _probes())).columns


def test_bitmaps_span_several_blocks(spark):
    pairs = spark.range(100_000).select(F.col("id").alias("basket_id"), F.explode(F.when(F.col("id") % 3 == 0, F.array(F.lit("x"), F.lit("y")))
                                        .otherwise(F.array(F.lit("x")))).alias("item"))
    got = S.count_support_by_bitmaps(S.basket_bitmaps(pairs), _itemsets(spark, [["x"], ["x", "y"], ["w", "x"]]))
    assert {tuple(r.itemset): r.support for r in got.collect()} == {("x",): 100_000, ("x", "y"): 33_334, ("w", "x"): 0}


def test_popular_anchors_are_dealt_to_several_tasks(spark, monkeypatch):
    baskets, probes = _random_baskets(2), _probes()
    monkeypatch.setattr(S, "ANCHOR_ROWS", 40)
    pairs = _pairs(spark, baskets)
    got = {tuple(r.itemset): r.support for r in S.count_support(pairs, _itemsets(spark, probes)).collect()}
    assert got == _expected(baskets, probes)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        anchors = spark.createDataFrame([(["a"], "a", sum("a" in b for b in baskets.values()))], "itemset array<string>, _anchor string, _n long")
        tasks = S._with_baskets(anchors, pairs).groupBy(F.spark_partition_id()).count().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1


def test_array_k_subsets(spark):
    df = spark.createDataFrame([(["1", "2", "3", "4"],), (["x"],)], "items array<string>")
    got = sorted(tuple(r.itemset) for r in S.array_k_subsets(df, "items", 2).collect())
    assert got == [("1", "2"), ("1", "3"), ("1", "4"), ("2", "3"), ("2", "4"), ("3", "4")]
    assert S.array_k_subsets(df, "items", 5).count() == 0


def test_item_universe_and_stats(spark):
    pairs = _pairs(spark, {"a": ["1", "2"], "b": ["2", "3"], "c": ["3", "4"]})
    chunked = pairs.withColumn(B.CHUNK, F.lit(0).cast("long"))
    assert sorted(r.item for r in B.item_universe(chunked).collect()) == ["1", "2", "3", "4"]
    [stats] = B.basket_stats(chunked).collect()
    assert (stats.n_baskets, stats.max_items, stats.total_baskets) == (3, 2, 3)


def test_rank_chunks_follow_code_point_order(spark):
    pairs = _pairs(spark, {k: ["x"] for k in ["b", "a", "B", "10", "9", " a"]})
    got = {r.basket_id: r.chunk_id for r in B.chunk_by_rank(pairs, 2).collect()}
    order = sorted(got)
    assert [got[k] for k in order] == [i % 2 for i in range(len(order))]


def _bytes_shuffled(plan):
    """Bytes of the rows that the exchanges of an executed plan sent."""
    children = plan.children()
    own = plan.metrics().get("dataSize")
    return (own.get().value() if plan.nodeName() == "Exchange" else 0) + sum(_bytes_shuffled(children.apply(i)) for i in range(children.size()))


def test_bitmaps_are_not_sent_for_each_itemset(spark):
    items = [f"i{i:02d}" for i in range(24)]
    pairs = spark.createDataFrame([(b, x) for b in range(60) for i, x in enumerate(items) if (b + i) % 3], "basket_id long, item string")
    triples = list(itertools.combinations(range(24), 3))
    itemsets = spark.createDataFrame([([items[i] for i in t],) for t in triples], "itemset array<string>")
    bitmaps = materialize(S.basket_bitmaps(pairs))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = S.count_support_by_bitmaps(bitmaps, itemsets)
        found = {tuple(r.itemset): r.support for r in counts.collect()}
        sent = _bytes_shuffled(counts._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {tuple(items[i] for i in t): sum(all((b + i) % 3 for i in t) for b in range(60)) for t in triples}
    # 2,024 itemsets of three items with 4 KB each would be 24 MB.
    assert 0 < sent < 2_000_000
