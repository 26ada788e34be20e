"""Mixes of sources: targets against shares dealt out by hand, documents against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from basketlab.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, place int, weight int"


def expected_targets(sources: dict[str, tuple[int, int]], share: float) -> dict[str, float]:
    """Deal out what is left by weight until no source gets more than twice its size."""
    left, full = share * sum(size for size, _ in sources.values()), {}
    while True:
        rest = {s: w for s, (_, w) in sources.items() if s not in full}
        level = left / sum(rest.values()) if rest else 0
        over = {s: 2.0 * sources[s][0] for s, w in rest.items() if level * w > 2 * sources[s][0]}
        if not over:
            return full | {s: level * w for s, w in rest.items()}
        full |= over
        left -= sum(over.values())


@pytest.mark.parametrize("bucket_rows", [7, 50_000])
def test_every_source_comes_near_its_target(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(2)
    weights = {"a": 3, "b": 1, "c": 2, "small": 5, "empty": 1, None: 2}
    rows = [(i, "w " * rng.randint(0, 40), rng.choices(list(weights), [200, 30, 60, 2, 0, 20])[0]) for i in range(600)]
    rows += [(1000, None, "empty"), (1001, "", "a"), (1002, "w\n" * 900, "c"), *rows[:20]]
    docs = spark.createDataFrame([(*row, "x", 1, 1) for row in rows], SCHEMA)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix(docs, table, 1.5).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5), table, 1.5).collect()), key=str)

    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = expected_targets({s: (sizes[s], w) for s, w in weights.items()}, 1.5)
    assert len(found) == len(rows)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(expected[row.source])
        assert row.taken in (0, row["size"], 2 * row["size"])
        taken[row.source] += row.taken
    for source, target in expected.items():
        longest = max(r["size"] for r in found if r.source == source)
        assert abs(taken[source] - target) <= 2 * longest
    assert 1.5 * sum(sizes.values()) - 900 <= sum(taken.values()) <= 1.5 * sum(sizes.values())


def test_no_words_and_no_rows(spark):
    table = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix(spark.createDataFrame([], SCHEMA), table, 1.5).collect() == []
    [row] = mixing.mix(spark.createDataFrame([(1, None, "a", "", 0, 0)], SCHEMA), table, 1.5).collect()
    assert (row["size"], row.target, row.taken) == (0, 0, 0)
