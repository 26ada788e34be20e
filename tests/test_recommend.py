"""Ordered searches, related items and implied items against brute force on random baskets."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from basketlab.operators import mining as M
from basketlab.operators.recommend import implied_items, related_items

PAIRS = "basket_id string, item string"


def _baskets(seed: int, count: int = 60, items: int = 9) -> dict[str, set[str]]:
    rng = random.Random(seed)
    # The item "0" is in most baskets.
    return {f"b{i}": {str(x) for x in range(items) if rng.random() < (0.8 if x == 0 else 0.35)} for i in range(count)}


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    # Few different times, so many visits of a session are in no order.
    visits = [(f"s{rng.randrange(50)}", str(rng.randrange(7)), rng.randrange(6)) for _ in range(400)]
    first: dict[str, dict[str, int]] = defaultdict(dict)
    for session, item, at in visits:
        first[session][item] = min(at, first[session].get(item, at))
    expected = set()
    for k in range(1, 7):
        for sequence in itertools.permutations("0123456", k):
            held = sum(all(i in own for i in sequence) and all(own[a] < own[b] for a, b in itertools.pairwise(sequence))
                       for own in first.values())
            if held >= 4:
                expected.add((sequence, k, held))
    table = spark.createDataFrame(visits + visits[:40], PAIRS + ", at int")
    found = M.frequent_sequences(table, 4, "at").collect()
    assert len(found) == len(expected) and {(tuple(r.itemset), r.k, r.support) for r in found} == expected


def test_related_items_equal_brute_force(spark):
    baskets = _baskets(3)
    holders = defaultdict(set)
    for basket, items in baskets.items():
        for item in items:
            holders[item].add(basket)
    expected = set()
    for item, own in holders.items():
        near = sorted((-len(own & other) / len(own | other), name, len(own & other))
                      for name, other in holders.items() if name != item and len(own & other) >= 5)
        expected |= {(item, i, name, shared, -similarity) for i, (similarity, name, shared) in enumerate(near[:3], 1)}
    table = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], PAIRS)
    found = related_items(table, 5, 3)
    assert set(map(tuple, found.collect())) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 3, Partial" in plan  # each task first keeps the best of its own


@pytest.mark.parametrize("seed,support,percent", [(4, 8, 50), (5, 3, 70), (6, 40, 50), (7, 100, 50)])
def test_implied_items_equal_brute_force(spark, seed, support, percent):
    baskets = _baskets(seed)
    count = lambda items: sum(items <= own for own in baskets.values())
    names = sorted(set().union(*baskets.values()))
    best: dict[tuple[str, str], float] = {}
    for k in range(1, len(names)):
        for antecedent in map(set, itertools.combinations(names, k)):
            n = count(antecedent)
            for item in set(names) - antecedent:
                both = count(antecedent | {item})
                if n and both >= support and both * 100 >= n * percent:
                    for basket, own in baskets.items():
                        if antecedent <= own and item not in own:
                            best[basket, item] = max(best.get((basket, item), 0), both / n)
    table = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], PAIRS)
    found = implied_items(table, support, percent).collect()
    assert len(found) == len(best) and {(r.basket_id, r.item): r.confidence for r in found} == best


def test_no_pairs(spark):
    none = spark.createDataFrame([], PAIRS + ", at int")
    assert M.frequent_sequences(none, 1, "at").count() == related_items(none, 1, 5).count() == implied_items(none, 1).count() == 0
