"""Plans: pruned and filtered scans, no Python in the mining path, independent checks."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.ml.fpm import FPGrowth

from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.plans import reviews as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_scan_reads_two_columns_with_pushed_filters(spark, data_root):
    plan = R.user_basket_pairs(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "IsNotNull(user_id)" in plan and "IsNotNull(business_id)" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string>" in plan


def test_mining_plan_has_no_python(spark, data_root):
    found = R.frequent_itemsets_case1(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(found)
    assert not any(node in plan for node in PYTHON_NODES)


def _random_baskets(seed: int, n: int = 60):
    rng = random.Random(seed)
    universe = [f"p{j}" for j in range(14)]
    return {f"b{i:03d}": sorted(set(rng.sample(universe, rng.randint(1, 8)))) for i in range(n)}


def test_matches_fpgrowth(spark):
    baskets = _random_baskets(7)
    rows = [(b, i) for b, items in baskets.items() for i in items]
    pairs = B.basket_pairs(spark.createDataFrame(rows, "basket_id string, item string"), "basket_id", "item")
    s = 9
    ours = {(tuple(r.itemset), r.support) for r in M.frequent_itemsets(pairs, s).collect()}
    arrays = B.basket_arrays(pairs)
    model = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / len(baskets)).fit(arrays)
    theirs = {(tuple(sorted(r["items"])), r.freq) for r in model.freqItemsets.collect()}
    assert ours == theirs


def test_properties(spark):
    baskets = _random_baskets(11)
    rows = [(b, i) for b, items in baskets.items() for i in items]
    pairs = B.basket_pairs(spark.createDataFrame(rows, "basket_id string, item string"), "basket_id", "item")
    low = {tuple(r.itemset): r.support for r in M.frequent_itemsets(pairs, 6).collect()}
    high = {tuple(r.itemset): r.support for r in M.frequent_itemsets(pairs, 10).collect()}
    # Raising the support only removes itemsets.
    assert set(high) <= set(low) and all(high[x] == low[x] for x in high)
    # Every non-empty subset of a frequent itemset is frequent with support at least as high.
    for itemset, support in low.items():
        for j in range(1, len(itemset)):
            for sub in itertools.combinations(itemset, j):
                assert low[sub] >= support
    # Row order and repartitioning change nothing.
    shuffled = pairs.repartition(5).orderBy("item")
    assert {tuple(r.itemset): r.support for r in M.frequent_itemsets(shuffled, 6).collect()} == low
    # One chunk makes candidates and frequent itemsets equal.
    chunked = B.chunk_by_key(pairs.withColumn("basket_id", pairs.basket_id.substr(2, 3).cast("long")), 1)
    candidates, frequent = M.son_frequent_itemsets(chunked, 6)
    assert {tuple(r.itemset) for r in candidates.collect()} == set(low)
