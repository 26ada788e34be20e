"""Mined phrases against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketlab.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"
LOWER = {i: i + 32 for i in range(65, 91)}


def expected_phrases(rows, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        within = Counter()
        for longer, a in candidates.items():
            for part in {longer[i:i + k] for k in range(2, len(longer)) for i in range(len(longer) - k + 1)}:
                within[part] = max(within[part], a)
        found = []
        for phrase, a in candidates.items():
            if 100 * within[phrase] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]])
                                     for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top,vocabulary", [(30, 2000, 1 << 22), (5, 12, 1 << 22), (30, 2000, 40)])
def test_equals_a_count_of_every_phrase(spark, monkeypatch, least, top, vocabulary):
    """With a small vocabulary, phrases of rarer words are counted by name."""
    monkeypatch.setattr(phrases, "VOCABULARY", vocabulary)
    rng = random.Random(least)
    words = ["a", "B", "b", "Éa", "éa", "x\x0by", "日本", "c\x00", "-", "new york", "a\ta", *[f"w{i}" for i in range(60)]]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]
    text = lambda n: "".join(rng.choices(words, range(len(words), 0, -1))[0] + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(rng.randint(0, 80))) for _ in range(900)]
    rows += [("en", None), ("en", ""), (None, " .\n"), ("long", text(60_000)), ("long", "w1 w2 w3 w4 " * 9_000), *rows[:50]]
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (lang, t) in enumerate(rows)], SCHEMA)
    found = phrases.mine(docs.repartition(3), least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, least, top)


def test_no_documents(spark):
    assert phrases.mine(spark.createDataFrame([], SCHEMA)).collect() == []
