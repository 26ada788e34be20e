"""Itemsets that are frequent on any day."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest

from basketlab.operators import dated
from basketlab.streaming import incremental as inc
from basketlab.streaming import jobs

START = dt.date(2020, 1, 1)
DAYS = [START + dt.timedelta(days=d) for d in range(6)]


def _found(spark, held, thresholds):
    pairs = spark.createDataFrame([(b, i, DAYS[d]) for (b, i), d in held.items()], "basket_id string, item string, day date")
    asked = spark.createDataFrame([(DAYS[d], t) for d, t in thresholds.items()], "day date, threshold long")
    return {tuple(r.itemset): {s.day: s.support for s in r.supports} for r in dated.frequent_by_day(pairs, "day", asked).collect()}


def test_supports_after_each_day_equal_counting(spark):
    rng = random.Random(5)
    held = {(f"u{b}", f"b{i}"): rng.randrange(6) for b in range(30) for i in range(7) if rng.random() < 0.6}
    thresholds = {2: 3, 3: 4, 4: 4, 5: 9}
    expected = {}
    for k in range(1, 8):
        for items in itertools.combinations([f"b{i}" for i in range(7)], k):
            since = [max(held.get((f"u{b}", i), 9) for i in items) for b in range(30)]
            before = 0
            for day, needed in thresholds.items():
                support = sum(s <= day for s in since)
                if support >= needed and support > before:
                    expected.setdefault(items, {})[day] = support
                before = support
    found = _found(spark, held, thresholds)
    assert found.keys() == expected.keys() and max(map(len, found)) > 2
    for items, supports in expected.items():
        assert found[items] == {DAYS[day]: support for day, support in supports.items()}


@pytest.mark.parametrize("most", [1, 50])
def test_blocks_of_any_size_find_the_same(most, monkeypatch):
    rng = random.Random(7)
    rows = sorted({(b, i) for b in range(40) for i in range(9) if i == 0 or rng.random() < 0.6})
    baskets, items = (dated.np.array(column) for column in zip(*rows))
    at = dated.np.array([rng.randrange(3) for _ in rows])

    def grown():
        return sorted((tuple(names[n]), d, s) for names, *days in dated._grow(items, at, baskets, dated.np.array([2, 3, 6]))
                      for n, d, s in zip(*(x.tolist() for x in days)))

    whole = grown()
    monkeypatch.setattr(dated, "GROWN", most)
    assert grown() == whole and max(len(names) for names, _, _ in whole) > 4


def _store(spark, scratch, n_items):
    at = dt.datetime(2020, 1, 1, 12)
    rows = [(b * 10 + i, f"u{b}", f"b{i}", 5, 0, "text", at, at) for b in range(5) for i in range(n_items)]
    store, context = os.path.join(scratch, f"store-{n_items}"), spark.sparkContext
    context.setJobGroup(store, "refresh")
    found = inc.refresh_itemset_batches(spark, spark.createDataFrame(rows, jobs.REVIEWS_DDL), store)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found.count() == 2 ** n_items - 1
    return store, len(context.statusTracker().getJobIdsForGroup(store))


def test_larger_itemsets_take_no_more_steps(spark, scratch):
    # Six sizes more; Spark itself may plan a job more or less.
    assert 0 < _store(spark, scratch, 8)[1] < _store(spark, scratch, 2)[1] + 6


def test_rows_of_single_days_are_still_read(spark, scratch):
    store, _ = _store(spark, scratch, 2)
    # Made up: a row as earlier versions wrote it.
    earlier = [(["b8"], 1, 7, START)]
    spark.createDataFrame(earlier, f"{inc.ITEMSETS_DDL}, batch_date date").write.parquet(f"{store}/log/after=2019-12-31")
    assert {(tuple(r.itemset), r.support) for r in inc.stored_itemsets(spark, store).collect()} == {
        (("b0",), 5), (("b1",), 5), (("b0", "b1"), 5), (("b8",), 7)}


def test_no_pairs_give_no_itemsets(spark, scratch):
    at = dt.datetime(2020, 1, 1, 12)
    rows = spark.createDataFrame([(1, None, "b1", 5, 0, "text", at, at)], jobs.REVIEWS_DDL)
    assert inc.refresh_itemset_batches(spark, rows, os.path.join(scratch, "store")).isEmpty()
    assert inc.committed_dates(spark, os.path.join(scratch, "store")) == [START]
