"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from basketlab.functions.itemsets import support_for
from basketlab.operators import baskets as B
from basketlab.plans import estimates as E
from basketlab.plans import reviews as R


def _dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_basket_counts_within_two_percent(spark, data_root):
    pairs = R.review_pairs(spark, _dir(data_root))
    exact = {"user": pairs.select("user_id").distinct().count(),
             "business": pairs.select("business_id").distinct().count()}
    for r in E.approx_basket_count(spark, _dir(data_root)).collect():
        assert abs(r.est_baskets - exact[r.orientation]) <= 0.02 * exact[r.orientation]


def test_size_quantiles_rank_error(spark, data_root):
    sizes = sorted(r.n_items for r in B.basket_sizes(R.user_basket_pairs(spark, _dir(data_root))).collect())
    n = len(sizes)
    got = {r.q: r.size for r in E.approx_basket_size_quantiles(spark, _dir(data_root)).collect()}
    assert list(got) == sorted(got) and [got[q] for q in sorted(got)] == sorted(got.values())
    for q, size in got.items():
        below = sum(1 for s in sizes if s < size) / n
        at_most = sum(1 for s in sizes if s <= size) / n
        assert below - 0.01 <= q <= at_most + 0.01


def test_reviewers_exact_when_small(spark, data_root):
    exact = {r.business_id: r["n"] for r in R.review_pairs(spark, _dir(data_root))
             .groupBy("business_id").agg(F.count("*").alias("n")).collect()}
    got = {r.business_id: r.est_users for r in E.approx_reviewers_per_business(spark, _dir(data_root)).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        if n <= 100:
            assert got[b] == n
        else:
            assert abs(got[b] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, data_root):
    pairs = R.user_basket_pairs(spark, _dir(data_root))
    n = pairs.select("basket_id").distinct().count()
    s, e = support_for(n, 1000), 0.0005 * n
    true = {r.item: r["n"] for r in pairs.groupBy("item").agg(F.count("*").alias("n")).collect()}
    got = {r.business_id: r.est_support for r in E.approx_frequent_items(spark, _dir(data_root)).collect()}
    assert {b for b, c in true.items() if c >= s} <= set(got)
    assert all(true[b] >= s - e for b in got)
    assert all(abs(got[b] - true[b]) <= e + 0.5 for b in got)


def test_misra_gries_summary_bounds_error():
    import pandas as pd
    items = ["a"] * 50 + ["b"] * 30 + [f"x{i}" for i in range(40)] + ["c"] * 20
    batches = [pd.DataFrame({"item": items[i:i + 17]}) for i in range(0, len(items), 17)]
    out = pd.concat(list(E._misra_gries(4)(iter(batches))))
    slack = int(out[out["item"].isna()]["count"].sum())
    counts = dict(zip(out.dropna()["item"], out.dropna()["count"]))
    assert slack <= len(items) / 5
    for name, true in [("a", 50), ("b", 30), ("c", 20)]:
        assert counts.get(name, 0) <= true <= counts.get(name, 0) + slack


def test_sampled_itemsets_exact_at_full_rate(spark, data_root):
    got = {tuple(r.itemset): r.est_support for r in E.sampled_frequent_itemsets(spark, _dir(data_root)).collect()}
    exact = {tuple(r.itemset): r.support for r in R.frequent_itemsets_case1(spark, _dir(data_root)).collect()}
    n = R.user_basket_pairs(spark, _dir(data_root)).select("basket_id").distinct().count()
    s = support_for(n, 1000)
    if E.SAMPLE_EVENTS / s >= 1:
        assert got == exact
    else:
        assert {k for k, v in exact.items() if v >= 2 * s} <= set(got)
        assert math.isfinite(sum(got.values()))
