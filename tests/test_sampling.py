"""Itemsets found in a sample equal those of a full search, also where the sample misses some."""

from __future__ import annotations

import itertools
import random

import pytest

from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import sampling as S


def _pairs(spark, seed):
    rng = random.Random(seed)
    rows = [(i, x) for i in range(400) for x, p in zip("abcdefg", (0.9, 0.7, 0.7, 0.5, 0.4, 0.2, 0.02)) if rng.random() < p]
    return B.basket_pairs(spark.createDataFrame(rows, "basket_id long, item string"), "basket_id", "item")


def _found(df):
    return {(tuple(r.itemset), r.k, r.support) for r in df.collect()}


@pytest.mark.parametrize("share", [0.5, 1.0])
def test_equals_the_full_search(spark, share):
    pairs = _pairs(spark, 3)
    assert _found(S.frequent_itemsets_by_sample(pairs, 60, share)) == _found(M.frequent_itemsets(pairs, 60))


def test_baskets_are_searched_again_only_if_the_sample_missed_some(spark, monkeypatch):
    pairs = _pairs(spark, 4)
    full = []

    def search(df, support, max_size=None):
        full.append(df is pairs and max_size is None)
        return M.frequent_itemsets(df, support, max_size=max_size)

    monkeypatch.setattr(S, "frequent_itemsets", search)
    expected = _found(M.frequent_itemsets(pairs, 60))
    assert _found(S.frequent_itemsets_by_sample(pairs, 60, 0.5)) == expected and not any(full)
    # A sample of those baskets only that lack item b misses every itemset with it.
    with_b = pairs.where("item = 'b'").select("basket_id")
    monkeypatch.setattr(S, "sample_baskets", lambda df, share: df.join(with_b, "basket_id", "left_anti"))
    assert _found(S.frequent_itemsets_by_sample(pairs, 60, 0.5)) == expected and any(full)


def test_a_missed_triple_of_known_pairs_is_found(spark, monkeypatch):
    # Each two of a, b and c share baskets of the sample; all three meet only outside of it.
    rows = [(i, x) for i in range(90) for x in ("ab", "ac", "bc")[i % 3]] + [(i, x) for i in range(100, 140) for x in "abc"]
    pairs = B.basket_pairs(spark.createDataFrame(rows, "basket_id long, item string"), "basket_id", "item")
    monkeypatch.setattr(S, "sample_baskets", lambda df, share: df.where("basket_id < 100"))
    assert (("a", "b", "c"), 3, 40) in _found(S.frequent_itemsets_by_sample(pairs, 40, 0.5))


def test_negative_border_equals_brute_force(spark):
    found = M.frequent_itemsets(_pairs(spark, 5), 90)
    sets = {s for s, _, _ in _found(found)}
    items = sorted({i for s in sets for i in s})
    border = {c for k in range(3, len(items) + 1) for c in itertools.combinations(items, k)
              if c not in sets and all(r in sets for r in itertools.combinations(c, k - 1))}
    assert {tuple(r.itemset) for r in S.negative_border(found).collect()} == border and border
