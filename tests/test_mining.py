"""Mining operators: golden report, worked examples, edge rules, brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from basketlab.functions.itemsets import ceil_div
from basketlab.operators import baskets as B
from basketlab.operators import mining as M
from basketlab.operators import report as R
from tests.sample_pairs import GOLDEN_REPORT_SHA256, sample_rows


def _pairs(spark, rows, basket="basket_id", item="item"):
    df = spark.createDataFrame(rows, f"{basket} string, {item} string")
    return B.basket_pairs(df, basket, item)


def _as_set(df, support="support"):
    return {(tuple(r["itemset"]), r["k"], r[support]) for r in df.collect()}


def _brute_force(baskets: dict[str, set[str]], s: int):
    items = sorted(set().union(*baskets.values())) if baskets else []
    out = set()
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            n = sum(1 for b in baskets.values() if set(combo) <= b)
            if n >= s:
                out.add((combo, k, n))
                found = True
        if not found:
            break
    return out


def test_case1_support5_matches_worked_answer(spark):
    pairs = _pairs(spark, sample_rows(), "user_id", "business_id")
    got = {(",".join(i), s) for i, _, s in _as_set(M.frequent_itemsets(pairs, 5))}
    expected = ("100=5 101=9 102=8 97=14 98=12 99=12 100,101=5 101,102=5 101,99=6 102,98=6 "
                "97,98=8 97,99=10 98,99=7 97,98,99=5").split()
    assert got == {(e.split("=")[0], int(e.split("=")[1])) for e in expected}


@pytest.mark.parametrize("s,sizes,total", [(3, [8, 20, 16, 3], 222), (4, [7, 14, 4], 156),
                                           (15, [], 0)])
def test_case1_level_sizes(spark, s, sizes, total):
    pairs = _pairs(spark, sample_rows(), "user_id", "business_id")
    found = _as_set(M.frequent_itemsets(pairs, s))
    by_k = [sum(1 for x in found if x[1] == k) for k in range(1, len(sizes) + 1)]
    assert by_k == sizes and sum(x[2] for x in found) == total


def test_golden_report_case2(spark, scratch):
    swapped = [(b, u) for u, b in sample_rows()]
    pairs = _pairs(spark, swapped)
    chunked = pairs.withColumn(B.CHUNK, F.pmod(F.col(B.BASKET).cast("long"), F.lit(2)))
    thresholds = {r[B.CHUNK]: (r["n_baskets"], r["threshold"])
                  for r in B.chunk_thresholds(chunked, 3).collect()}
    assert thresholds == {0: (6, 2), 1: (6, 2)}
    candidates, frequent = M.son_frequent_itemsets(chunked, 3)
    assert candidates.count() == 1139
    assert frequent.count() == 80
    path = os.path.join(scratch, "report")
    folder = R.write_report(R.report_lines(spark, candidates, frequent), path)
    [part] = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, part), "rb") as fh:
        body = fh.read()
    assert len(body) == 32014
    assert hashlib.sha256(body).hexdigest() == GOLDEN_REPORT_SHA256
    back = R.read_report(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(1, 33))
    assert back[0].line == "Candidates:" and back[21].line == "Frequent Itemsets:"
    assert back[-1].line == ""


def test_local_mining_example(spark):
    rows = [("b1", "1"), ("b1", "2"), ("b1", "3"), ("b2", "4"), ("b2", "5"),
            ("b3", "1"), ("b3", "2"), ("b4", "2"), ("b4", "7")]
    chunked = _pairs(spark, rows).withColumn(B.CHUNK, F.lit(0).cast("long"))
    local = M.local_frequent_itemsets(chunked, 2)
    assert {(tuple(r.itemset), r.local_support) for r in local.collect()} == {
        (("1",), 2), (("2",), 3), (("1", "2"), 2)}


def test_chunk_thresholds_exact_integers(spark):
    # s = 3 and N = 26 over chunks of 4, 5, 8 and 9 baskets.
    rows = []
    for chunk, n in enumerate([4, 5, 8, 9]):
        rows += [(f"c{chunk}-{i}", "x", chunk) for i in range(n)]
    df = spark.createDataFrame(rows, "basket_id string, item string, chunk_id long")
    got = {r.chunk_id: r.threshold for r in B.chunk_thresholds(df, 3).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 2}
    # Quotients that floating-point division rounds down, and products beyond 64 bits.
    row = spark.range(1).select(
        ceil_div(F.lit(11502859).cast("decimal(19,0)") * F.lit(6933276855).cast("decimal(19,0)"), F.lit(11502858029)),
        *[ceil_div(F.lit(3 * n), F.lit(12)) for n in (4, 5, 8, 9)]).first()
    assert tuple(row) == (6933278, 1, 2, 2, 3)


def test_support_must_be_positive(spark):
    pairs = _pairs(spark, [("a", "x")])
    with pytest.raises(ValueError):
        M.frequent_itemsets(pairs, 0)


def test_edge_rules(spark):
    # Code-point order, repeated pairs, inclusive support, empty-string item.
    rows = [("1", "2"), ("1", "11"), ("1", "007"), ("1", "7"), ("1", "a"), ("1", "a"),
            ("2", "2"), ("2", ""), (None, "x"), ("3", None)]
    pairs = _pairs(spark, rows)
    found = _as_set(M.frequent_itemsets(pairs, 1, max_size=1))
    assert ("a",) in {x[0] for x in found}
    assert dict(((x[0][0], x[2]) for x in found))["a"] == 1
    assert ("",) in {x[0] for x in found}
    arrays = {r.basket_id: r["items"] for r in B.basket_arrays(pairs).collect()}
    assert arrays["1"] == ["007", "11", "2", "7", "a"]
    assert "3" not in arrays


def test_empty_input_gives_typed_empty_result(spark):
    pairs = spark.createDataFrame([], "basket_id string, item string")
    out = M.frequent_itemsets(pairs, 2)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["itemset", "k", "support"]


def test_more_chunks_than_baskets(spark):
    pairs = _pairs(spark, [("a", "x"), ("a", "y"), ("b", "x")])
    chunked = B.chunk_by_rank(pairs, 5)
    candidates, frequent = M.son_frequent_itemsets(chunked, 2)
    assert _as_set(frequent) == {(("x",), 1, 2)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_differential_against_brute_force(spark, seed):
    rng = random.Random(seed)
    universe = [f"i{j}" for j in range(9)] + ["I1", "10", "2"]
    baskets = {f"b{n}": set(rng.sample(universe, rng.randint(1, 7))) for n in range(40)}
    rows = [(b, i) for b, items in baskets.items() for i in items]
    rows += rows[:15]  # repeated rows change nothing
    pairs = _pairs(spark, rows)
    s = rng.randint(3, 8)
    expected = _brute_force(baskets, s)
    assert _as_set(M.frequent_itemsets(pairs, s)) == expected
    chunked = B.chunk_by_rank(pairs, 3)
    candidates, frequent = M.son_frequent_itemsets(chunked, s)
    assert _as_set(frequent) == expected
    cand = {tuple(r.itemset) for r in candidates.collect()}
    assert {x[0] for x in expected} <= cand
    # candidates are closed under non-empty subsets
    for c in cand:
        for j in range(1, len(c)):
            for sub in itertools.combinations(c, j):
                assert sub in cand
    # repartitioning does not change the candidates
    again = {tuple(r.itemset) for r in
             M.candidate_itemsets(B.chunk_by_rank(pairs.repartition(7), 3), s).collect()}
    assert again == cand


def test_max_size_bounds_search(spark):
    pairs = _pairs(spark, sample_rows(), "user_id", "business_id")
    full = _as_set(M.frequent_itemsets(pairs, 3))
    bounded = _as_set(M.frequent_itemsets(pairs, 3, max_size=2))
    assert bounded == {x for x in full if x[1] <= 2}


def test_bucketed_pair_steps_give_same_result(spark, monkeypatch):
    pairs = _pairs(spark, sample_rows(), "user_id", "business_id")
    plain = _as_set(M.frequent_itemsets(pairs, 3))
    monkeypatch.setattr(M, "BUCKETED_STEPS_ROWS", 0)
    assert _as_set(M.frequent_itemsets(pairs, 3)) == plain
    swapped = _pairs(spark, [(b, u) for u, b in sample_rows()])
    chunked = swapped.withColumn(B.CHUNK, F.pmod(F.col(B.BASKET).cast("long"), F.lit(2)))
    candidates, frequent = M.son_frequent_itemsets(chunked, 3)
    assert candidates.count() == 1139 and frequent.count() == 80
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("basketlab_")]


def test_threshold_one_returns_every_subset(spark):
    rows = [("big", f"i{j}") for j in range(7)] + [("b", "i0")]
    chunked = _pairs(spark, rows).withColumn(B.CHUNK, F.lit(0).cast("long"))
    assert M.local_frequent_itemsets(chunked, 1).count() == 2 ** 7 - 1
    rows = [("big", f"i{j:02d}") for j in range(25)]
    wide = _pairs(spark, rows).withColumn(B.CHUNK, F.lit(0).cast("long"))
    assert M.local_frequent_itemsets(wide, 1, max_size=2).where("k = 2").count() == 25 * 24 // 2


def test_candidate_counts_hold_chunks_below_the_threshold(spark):
    # Chunk 0 has {a, b} twice, chunk 1 has it once among four baskets: threshold 1 of 2, then 2.
    rows = [("1", "a", 0), ("1", "b", 0), ("2", "a", 0), ("2", "b", 0),
            ("3", "a", 1), ("3", "b", 1), ("4", "c", 1), ("5", "c", 1), ("6", "d", 1)]
    chunked = spark.createDataFrame(rows, "basket_id string, item string, chunk_id long")
    got = {(r.chunk_id, tuple(r.itemset), r.local_count) for r in M.chunk_candidate_counts(chunked, 3).collect()}
    assert got == {(0, ("a",), 2), (0, ("b",), 2), (0, ("a", "b"), 2), (0, ("c",), 0),
                   (1, ("a",), 1), (1, ("b",), 1), (1, ("a", "b"), 1), (1, ("c",), 2)}


def test_closed_itemsets_and_rules(spark):
    # Baskets: ab, ab, a, abc.
    rows = [("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "a"), ("4", "a"), ("4", "b"), ("4", "c")]
    found = M.frequent_itemsets(_pairs(spark, rows), 2)
    assert _as_set(M.closed_itemsets(found)) == {(("a",), 1, 4), (("a", "b"), 2, 3)}
    rules = {(tuple(r.antecedent), r.consequent, r.support, r.confidence, r.lift)
             for r in M.association_rules(found, 4).collect()}
    assert rules == {(("a",), "b", 3, 0.75, 1.0), (("b",), "a", 3, 1.0, 1.0)}


def test_hash_chunks_take_string_keys(spark):
    chunked = B.chunk_by_hash(_pairs(spark, [(f"b{n}", "x") for n in range(50)]), 4)
    assert {r[0] for r in chunked.select(B.CHUNK).distinct().collect()} == {0, 1, 2, 3}
