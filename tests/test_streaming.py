"""Streaming jobs survive a restart and a replayed delivery; daily batches resume."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

from basketlab.streaming import incremental as inc
from basketlab.streaming import jobs

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, jobs.REVIEWS_DDL)


def _review(rid, user, business, hours):
    ts = T0 + dt.timedelta(hours=hours)
    return (rid, user, business, 5, 0, "text", ts, ts)


BATCHES = [
    [_review(1, "u1", "b1", 0), _review(2, "u1", "b2", 1), _review(3, "u2", "b1", 2), _review(4, None, "b1", 2)],
    [_review(5, "u2", "b2", 30), _review(5, "u2", "b2", 30), _review(6, "u3", "b1", 31), _review(7, "u1", "b1", 32)],
    [_review(8, "u3", "b3", 60), _review(9, "u4", None, 61), _review(10, "u2", "b3", 62)],
]


def _deliver(spark, landing, i, tag=""):
    _reviews(spark, BATCHES[i]).coalesce(1).write.parquet(os.path.join(landing, f"d{i}{tag}"))


def _two_runs(spark, scratch, start):
    landing, ck, out = (os.path.join(scratch, x) for x in ("landing", "ck", "out"))
    _deliver(spark, landing, 0)
    _deliver(spark, landing, 1)
    start(jobs.read_stream(spark, landing, jobs.REVIEWS_DDL, 1), ck, out).awaitTermination()
    _deliver(spark, landing, 1, "-again")
    _deliver(spark, landing, 2)
    start(jobs.read_stream(spark, landing, jobs.REVIEWS_DDL, 1), ck, out).awaitTermination()
    return out


def test_item_support_survives_restart_and_replay(spark, scratch):
    out = _two_runs(spark, scratch, jobs.start_item_support)
    got = {r.business_id: r.support for r in jobs.item_support_result(spark, out).collect()}
    assert got == {"b1": 3, "b2": 2, "b3": 2}


def test_user_baskets_survive_restart_and_replay(spark, scratch):
    out = _two_runs(spark, scratch, jobs.start_user_baskets)
    got = {r.user_id: (r["items"], r.n_items) for r in jobs.user_baskets_result(spark, out).collect()}
    assert got == {"u1": (["b1", "b2"], 2), "u2": (["b1", "b2", "b3"], 3), "u3": (["b1", "b3"], 2)}


def test_pair_log_is_exactly_once(spark, scratch):
    out = _two_runs(spark, scratch, jobs.start_pair_log)
    rows = [(r.user_id, r.business_id) for r in spark.read.parquet(out).collect()]
    assert len(rows) == len(set(rows)) == 7


def test_checkin_dedup_and_late_side_output(spark, scratch):
    def checkin(cid, user, business, hours, late_s=0.0):
        ts = T0 + dt.timedelta(hours=hours)
        return (cid, user, business, ts, ts + dt.timedelta(seconds=late_s), "web")
    first = [checkin(1, "u1", "b1", 0), checkin(1, "u1", "b1", 0), checkin(2, None, "b2", 1, 86_400.5)]
    second = [checkin(3, "u1", "b2", 0, 86_400.0), checkin(4, "u2", "b1", 2, 200_000)]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(first, jobs.CHECKINS_DDL).coalesce(1).write.parquet(os.path.join(landing, "d0"))
    spark.createDataFrame(second, jobs.CHECKINS_DDL).coalesce(1).write.parquet(os.path.join(landing, "d1"))
    for start, name in [(jobs.start_checkin_dedup, "dedup"), (jobs.start_late_checkins, "late")]:
        q = start(jobs.read_stream(spark, landing, jobs.CHECKINS_DDL, 1),
                  os.path.join(scratch, f"ck-{name}"), os.path.join(scratch, name))
        q.awaitTermination()
    assert sorted(r.checkin_id for r in spark.read.parquet(os.path.join(scratch, "dedup")).collect()) == [1, 2, 3, 4]
    late = {r.checkin_id: r.lateness_seconds for r in spark.read.parquet(os.path.join(scratch, "late")).collect()}
    assert late == {2: 86_400, 4: 200_000}


def _baskets(table) -> dict[str, list[str]]:
    return {r.user_id: r["items"] for r in table.collect()}


def test_each_day_is_merged_once(spark, scratch):
    rows = _reviews(spark, [r for batch in BATCHES for r in batch])
    store = os.path.join(scratch, "store")
    assert _baskets(inc.upsert_basket_batches(spark, rows, store, until=T0.date())) == {"u1": ["b1", "b2"], "u2": ["b1"]}
    assert inc.committed_dates(spark, store) == [dt.date(2020, 1, 1)]
    inc.compact_baskets(spark, store)
    # Made up: the next run stopped before its commit and left damaged days.
    damaged = [("u9", "b9", dt.date(2020, 1, day)) for day in (3, 4)]
    spark.createDataFrame(damaged, "user_id string, business_id string, batch_date date").write.parquet(f"{store}/log/after=2020-01-01")
    assert _baskets(inc.stored_baskets(spark, store)) == {"u1": ["b1", "b2"], "u2": ["b1"]}
    for _ in range(2):
        final = inc.upsert_basket_batches(spark, rows, store)
        assert _baskets(final) == {"u1": ["b1", "b2"], "u2": ["b1", "b2", "b3"], "u3": ["b1", "b3"]}
        inc.compact_baskets(spark, store)
    assert inc.committed_dates(spark, store) == [dt.date(2020, 1, d) for d in (1, 2, 4)]
    days = {(str(r.batch_date), r.user_id, r.business_id) for r in spark.read.parquet(f"{store}/log").collect()}
    assert days == {("2020-01-01", "u1", "b1"), ("2020-01-01", "u1", "b2"), ("2020-01-01", "u2", "b1"),
                    ("2020-01-02", "u2", "b2"), ("2020-01-02", "u3", "b1"), ("2020-01-04", "u3", "b3"), ("2020-01-04", "u2", "b3")}


def test_every_day_keeps_its_own_itemsets(spark, scratch):
    """Each day's result equals a search over the rows so far, also when the support it takes has risen since."""
    rng = random.Random(3)
    rows = []
    for day in range(8):
        # Early users share a taste that later ones don't have, so itemsets stop being frequent.
        for user in range(day * 4, day * 4 + rng.randint(2, 6)):
            for item in range(7):
                if rng.random() < (0.7 if (item < 3) == (day < 3) else 0.3):
                    rows.append(_review(len(rows), f"u{user}", f"b{item}", day * 24))
    table, store = _reviews(spark, rows), os.path.join(scratch, "store")
    inc.refresh_itemset_batches(spark, table, store, until=dt.date(2020, 1, 4), divisor=4, minimum=2)
    assert len(inc.committed_dates(spark, store)) == 4
    inc.refresh_itemset_batches(spark, table, store, divisor=4, minimum=2)
    lost, before = 0, set()
    for day in inc.committed_dates(spark, store):
        baskets: dict[str, set[str]] = {}
        for row in rows:
            if row[-1].date() <= day:
                baskets.setdefault(row[1], set()).add(row[2])
        support = max(2, -(-len(baskets) // 4))
        expected = {}
        for k in range(1, 8):
            for items in itertools.combinations([f"b{i}" for i in range(7)], k):
                held = sum(own.issuperset(items) for own in baskets.values())
                if held >= support:
                    expected[items] = held
        found = {tuple(r.itemset): r.support for r in inc.stored_itemsets(spark, store, day).collect()}
        assert found == expected, day
        lost, before = lost + len(before - set(found)), set(found)
    assert lost
