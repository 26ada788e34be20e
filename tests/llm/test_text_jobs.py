"""Each corpus operator against a brute-force version, the tokenizer's own library or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlab.llm import (byte_bpe, decontaminate, fingerprints, language_id, line_dedup, near_duplicates, quality,
                           repeats, token_counts, url_filter)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, id string, copies string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, empty, blank and odd ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(80, 160))) for _ in range(12)]
    near = [t.replace(t.split()[7], "changed", 1) for t in base[:6]]
    lines = ["\n".join([base[i], base[i + 1], f"own line {i} " * 3]) for i in range(4)]
    return [*base, *near, *base[:3], *lines, None, "", "  \n ", "é ß 日本語", "word", "ab " * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("chunk,overlap", [(100, 20), (300, 100), (10 ** 6, 10)])
def test_tokens_equal_the_library_however_texts_are_cut(spark, chunk, overlap):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    bits = ["word", " ", "  ", "\n", " \n", "\t", "'re", "don't", "123", "é", "日本語", "<|endoftext|>", "text|>", "!!", "x" * 50]
    rows = ["".join(rng.choices(bits, k=rng.randint(0, 300))) for _ in range(60)] + ["a" * 900, " " * 700, None, "", "x y " * 300]
    rows += rows[-1:]
    table = spark.createDataFrame([(i % 40, t, "x", "y") for i, t in enumerate(rows)], SCHEMA)
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((i % 40, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                       for i, t in enumerate(rows))
    assert Counter(map(tuple, token_counts.count_tokens(table, path, chunk=chunk, overlap=overlap).collect())) == expected
    ranks = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_documents(table, ranks, chunk=chunk, overlap=overlap)
    encoding = byte_bpe._encoding(ranks)
    got = Counter((r.doc_id, bytes(r.ids), bytes(r.back)) for r in
                  coded.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect())
    assert got == Counter((i % 40, np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                          for i, t in enumerate(rows))
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    assert (Counter(map(tuple, byte_bpe.round_trips(table, ranks, chunk=chunk, overlap=overlap).collect()))
            == Counter((doc_id, len(ids) // 4, digest(ids), digest(back)) for doc_id, ids, back in got.elements()))


def test_suffix_array_equals_sorting():
    rng = random.Random(2)
    for _ in range(200):
        text = np.array([rng.randint(0, rng.choice([1, 3, 200])) for _ in range(rng.randint(0, 50))], np.uint8)
        assert repeats.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd, raising=False)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - repeats.WINDOW + 1):
            window = raw[at:at + repeats.WINDOW]
            gone[at:at + repeats.WINDOW] |= window in seen
            seen.add(window)
        expected[i] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def test_no_task_sorts_all_that_stands_around_a_common_phrase(spark, monkeypatch):
    rng = random.Random(4)
    phrase = "a phrase of fewer than a hundred bytes, which every text of this table has somewhere"
    rows = [(i, f"{rng.getrandbits(400):x} {phrase} {rng.getrandbits(400):x}") for i in range(300)]
    sort = repeats._repeated

    def checked(contexts, order):
        assert sum(phrase.encode() in c for c in contexts) <= 100
        return sort(contexts, order)

    monkeypatch.setattr(repeats, "_repeated", checked)
    monkeypatch.setattr(repeats, "CROWD", 100, raising=False)
    kept = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in kept} == dict(rows)


def test_whole_copies_are_found_without_sorting(spark, monkeypatch):
    def never(contexts, order):
        raise AssertionError("these contexts stood earlier as a whole")

    monkeypatch.setattr(repeats, "_repeated", never)
    rng = random.Random(6)
    texts = [f"{rng.getrandbits(4000):x}" for _ in range(5)]
    kept = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in kept} == dict(enumerate(texts + [""] * 10))


def test_copies_do_not_crowd_the_task_of_their_anchors(spark):
    rng = random.Random(7)
    text = f"{rng.getrandbits(2400):x}"
    rows = [(i, 0, text) for i in (None, *range(400))]
    places = repeats._places(spark.createDataFrame(rows, "id long, digest long, text string").coalesce(1))
    assert places.where("not later").groupBy("anchor").count().agg(F.max("count")).first()[0] == 1
    assert places.where("not later and id is not null").isEmpty()


def test_removed_lines_equal_brute_force(docs, texts):
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not words or not any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                kept.append(line)
            seen += [words] if words else []
        expected[i] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.deduplicate(docs).collect()} == expected


def test_rarity_is_by_share_of_documents_in_small_tables_too(spark):
    table = spark.createDataFrame([("one two three four five" if i < 3 else f"text number {i} of this table {i}",) for i in range(10)], "text string")
    assert near_duplicates._common_shingles(table).values.tolist() == pytest.approx([np.log(1 + 10 / 3) / np.log(101)])


def test_near_duplicates_share_a_group(docs, texts):
    group = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [group[i] for i in range(12)] == list(range(12))
    assert [group[12 + i] for i in range(6)] == list(range(6))
    assert [group[18 + i] for i in range(3)] == list(range(3))
    assert near_duplicates.keep_one(docs).columns == docs.columns


def test_one_row_of_each_group_stays_whatever_the_ids(spark, texts):
    a, b, c, d = texts[0], texts[6], texts[7], texts[8]
    near = texts[12]
    rows = [(3, a), (5, near), (5, b), (7, c), (7, c), (None, c), (None, d), (None, d)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a), (5, b), (7, c), (None, d)])


@pytest.mark.parametrize("texts", [["a b"], ["a"], ["a b c", "d"], ["a b c d e"], ["", "a", "a"]])
def test_tables_of_a_few_words(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(rows).collect()}
    assert groups == {i: texts.index(t) for i, t in enumerate(texts)}


def test_near_duplicates_are_found(spark):
    """At least nine in ten pairs of a weighted similarity of 0.8 share a group, and every group holds together."""
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 200))]
        for _ in range(8):
            own = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                own[rng.randrange(len(own))] = rng.choice(WORDS)
            texts.append(" ".join(own) + (" a notice that many of these texts have at their end" if rng.random() < 0.3 else ""))
    runs = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    held = Counter(run for own in runs for run in own)
    weight = {run: min(1, np.log1p(len(texts) / n) / np.log(101)) if n >= max(2, len(texts) / 100) else 1 for run, n in held.items()}

    def similarity(one: Counter, other: Counter) -> float:
        common = sum(weight[r] * min(n, other[r]) for r, n in one.items())
        return common / (sum(weight[r] * n for x in (one, other) for r, n in x.items()) - common)

    near = [(i, j) for i in range(len(texts)) for j in range(i) if i // 8 == j // 8 and similarity(runs[i], runs[j]) >= 0.8]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(rows).collect()}
    assert len(near) > 200 and np.mean([group[i] == group[j] for i, j in near]) >= 0.9
    linked = {i for pair in near for i in pair}
    assert all(group[i] == i for i in range(len(texts)) if i not in linked)
    assert all(g // 8 == i // 8 for i, g in group.items())


def test_only_pairs_that_cannot_be_similar_are_ruled_out(spark):
    """Parities keep every pair of a similarity of 0.8, and few of those below 0.7."""
    rng = random.Random(3)
    words = [rng.choice(WORDS) for _ in range(150)]
    texts = []
    for _ in range(60):
        own = list(words)
        for _ in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = f"w{rng.random()}"
        texts.append(" ".join(own))
    rarity = near_duplicates.Rarity(np.zeros(0, np.uint64), np.zeros(0))
    sketches = near_duplicates._samples(texts, rarity).view(np.int64)[:, near_duplicates.BANDS + 2:].tolist()
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    rows = spark.createDataFrame([(i, (s[0], s[1:])) for i, s in enumerate(sketches)],
                                 "id int, sketch struct<weight: long, parities: array<long>>")
    pairs = rows.toDF("a", "one").join(rows.toDF("b", "other"), F.col("a") < F.col("b"))
    kept = {(r.a, r.b) for r in pairs.where(near_duplicates._differ_little("one", "other", 0.8)).select("a", "b").collect()}
    similarity = {(i, j): len(runs[i] & runs[j]) / len(runs[i] | runs[j]) for j in range(60) for i in range(j)}
    near, far = ({p for p, s in similarity.items() if test(s)} for test in (lambda s: s >= 0.8, lambda s: s < 0.7))
    assert len(near) > 100 and near <= kept
    assert len(far) > 100 and len(far & kept) < len(far) / 20


def test_estimated_sizes_stay_small_while_groups_are_found(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)], "a string, b string")
    groups = near_duplicates.components(links)
    assert {r.group for r in groups.collect()} == {"000"} and groups.count() == 41
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64


def test_columns_with_the_names_used_inside_are_kept(spark, texts):
    rows = spark.createDataFrame([(i, t, i, "d", "g", 1, "t") for i, t in enumerate(texts)],
                                 "doc_id long, text string, _id long, _digest string, _gone string, _stays int, _text string")
    one = near_duplicates.keep_one(rows)
    assert one.columns == rows.columns and all(r._id == r.doc_id for r in one.collect())
    lines = line_dedup.deduplicate(rows)
    assert lines.columns == [*rows.columns, "n_lines", "n_removed"]
    assert all((r._id, r._digest, r._gone) == (r.doc_id, "d", "g") for r in lines.collect())


def test_phrases_equal_brute_force():
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rng = random.Random(1)
    for _ in range(100):
        items = [(str(i), " ".join(rng.choices("aBcé9", k=rng.choice([0, 3, 13, 20])))) for i in range(5)]
        texts = [" ".join(rng.choices("aBcé9", k=rng.randint(0, 60))) for _ in range(4)] + [items[0][1] + " zz " + items[1][1]]
        phrases: dict[tuple, set] = {}
        for item, text in items:
            words = word.findall(text.lower())
            for at in range(max(1, len(words) - 12) if words else 0):
                phrases.setdefault(tuple(words[at:at + 13]), set()).add(item)
        found = decontaminate.find(decontaminate.Phrases.of(items), texts)
        for row, text in zip(found.itertuples(), texts):
            words = word.findall(text.lower())
            hit, names = np.zeros(len(words), bool), set()
            for phrase, own in phrases.items():
                for at in range(len(words) - len(phrase) + 1):
                    if tuple(words[at:at + len(phrase)]) == phrase:
                        hit[at:at + len(phrase)] = True
                        names |= own
            assert (row.n_words, row.n_hit, row.items) == (len(words), hit.sum(), sorted(names))


def test_a_large_benchmark_is_searched_in_parts(spark, docs, texts, monkeypatch):
    items = [(str(i), " ".join((texts[i] or "").split()[10 * i:10 * i + 40])) for i in range(6)]
    items += [("all", " ".join(texts[:3])), ("next", " ".join(texts[0].split()[40:60])), ("short", "word"), ("none", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = decontaminate.find(decontaminate.Phrases.of(items), [t or "" for t in texts])
    for most in (50, 10 ** 6):
        monkeypatch.setattr(decontaminate, "PHRASES", most)
        rows = decontaminate.with_overlaps(docs, benchmark).orderBy("doc_id").collect()
        assert [(r.found.n_words, r.found.n_hit, r.found["items"], [s.asDict() for s in r.found.spans]) for r in rows] == [
            tuple(e) for e in expected.itertuples(index=False)]


def test_benchmark_items_without_an_id_are_searched(spark, docs, texts):
    benchmark = spark.createDataFrame([(None, texts[3]), ("a", None)], "item_id string, text string")
    found = {r.doc_id: r.found for r in decontaminate.with_overlaps(docs, benchmark).collect()}
    assert (found[3].n_hit, found[3]["items"], found[4].n_hit) == (found[3].n_words, [], 0)


def test_fingerprints_estimate_similarity(docs, texts):
    printed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                          fingerprints.fingerprint(F.col("text")).alias("print"))
    rows = {r.doc_id: r for r in fingerprints.with_next(printed, "doc_id", ["text", "print"])
            .withColumn("near", fingerprints.likeness(F.col("print"), F.col("next_print"))).collect()}
    assert all(rows[i].next_text == (texts[(i + 1) % len(texts)] or "") for i in rows)
    assert rows[0].print == rows[18].print != rows[1].print
    assert rows[0].near < 0.2


def test_languages_and_quality_on_held_out_rows(spark, data_root):
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.pmod("doc_id", F.lit(3)) == 1
    model = language_id.fit(corpus.where(~held))
    found = corpus.where(held).select("lang", language_id.predict(model, F.col("text"), spark).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    odd = model.predict(["", "123 ...", "xqzv kjwq zzxv qqkj vwxz pqzx jjkq wvxz"])
    assert list(odd["lang_pred"][:2]) == ["und", "und"] and odd["rejected"].all()
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scorer = quality.fit(corpus, labels.where(~held))
    scored = (corpus.join(labels.where(held), "doc_id")
              .select("quality", quality.score(scorer, F.col("text"), spark).alias("score")).collect())
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.9


def test_rules_decide_before_the_model(spark):
    rules = [url_filter.Rule("com", "/", True), url_filter.Rule("shop.com", "/x/", False)]
    urls = ["http://A.shop.com/x/1?q", "http://shop.com/y", "http://notshop.com", "mailto:me", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_filter.judge(pages, rules, url_filter.UrlModel(np.zeros(1 << url_filter.BITS, np.float32), 1.0)).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.shop.com", "/x/1", "shop.com/x/", "block"), ("shop.com", "/y", "com/", "allow"),
        ("notshop.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert language_id.keep_identified(none, language_id.fit(none.withColumn("lang", F.col("id")))).count() == 0
    assert line_dedup.deduplicate(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert fingerprints.with_next(none, "doc_id", ["text"]).count() == 0
