"""Removal of repeated passages, found by sorting suffixes.

Texts are bytes. A byte goes if it is inside a string of 100 bytes that also starts
earlier in the corpus. Only stretches that may hold such a string are sorted: every
window of 100 bytes is filed under the least hashed run of 32 bytes in it, its anchor,
and an anchor that occurs once holds no repeated window. What stands around an
anchor is its context. Contexts are first compared by hashes: one that stood earlier as
a whole is repeated, and an anchor with a single kind of context needs no closer look.
Only the bytes of the others are dealt out by anchor, so equal windows meet in one task.
There the suffixes are sorted by difference cover: triples at two of three places are
sorted and named, the names are sorted the same way, the remaining suffixes are merged
in, and suffixes that follow each other are compared over 100 bytes.

Around a common phrase every text may differ, and one task can't hold what stands around
such an anchor. There each window is dealt out by a hash of all its bytes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import scratch_path, shuffles_freed

WINDOW = 100
ANCHOR = 32
BLOCK = 4_000_000  # bytes of a text handled at once
SORTED = 1_000_000  # bytes whose suffixes are sorted at once; larger blocks take longer for each byte
ROWS = 100_000  # places returned at once
CROWD = BLOCK // (2 * WINDOW - ANCHOR)  # most different contexts of an anchor that one task sorts
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _filed(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their hashes, and the first and last window filed under each."""
    windows = len(text) - WINDOW + 1
    if windows < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    run, size, power = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, _STEP
    while size < ANCHOR:
        run = run[:-size] * power + run[size:]
        power = np.uint64(int(power) ** 2 % 2**64)
        size *= 2
    run = (run ^ (run >> np.uint64(32))) * _MIX
    run ^= run >> np.uint64(29)
    # The leftmost least run of each window, by doubling: 64 starts, then the last 64 of all 69.
    places = np.uint64((1 << 24) - 1)
    least, size = (run & ~places) | np.arange(len(run), dtype=np.uint64), 1
    while size < 64:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = WINDOW - ANCHOR + 1 - size
    least = np.minimum(least[:windows], least[rest:rest + windows])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return run[(least[first] & places).astype(np.int64)], first, np.append(first[1:], windows) - 1


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    for at in range(0, max(len(text) - WINDOW + 1, 0), BLOCK):
        yield at, text[at:at + BLOCK + WINDOW - 1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by the difference cover {1, 2} modulo 3."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, np.int64)])
    base = int(s.max()) + 1
    pair = s[:-1] * base + s[1:]
    # A triple past the end keeps the halves of the shorter text apart.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    if base < 1 << 21:
        triple = pair[sample] * base + s[sample + 2]
        order = np.argsort(triple)
        triple = triple[order]
        new = np.append(True, triple[1:] != triple[:-1])
    else:
        order = np.lexsort((s[sample + 2], pair[sample]))
        by = sample[order]
        new = np.append(True, (pair[by[1:]] != pair[by[:-1]]) | (s[by[1:] + 2] != s[by[:-1] + 2]))
    if new.all():
        by = sample[order]
    else:
        names = np.empty(len(sample), np.int64)
        names[order] = np.cumsum(new)
        by = sample[suffix_array(names)]
    rank = np.zeros(n + 3, np.int64)
    rank[by] = np.arange(1, len(by) + 1)
    by = by[by < n]
    wide = len(sample) + 2
    if base * base * wide >= 1 << 63:
        pair = np.unique(pair, return_inverse=True)[1]
    one = s[:n] * wide + rank[1:n + 1]
    two = pair[:n] * wide + rank[2:n + 2]
    others = np.arange(0, n, 3)
    others = others[np.argsort(one[::3])]
    # Before each remaining suffix go the smaller ones of either place.
    first = by % 3 == 1
    places = (np.searchsorted(one[by[first]], one[others]) + np.searchsorted(two[by[~first]], two[others])
              + np.arange(len(others)))
    out = np.empty(n, np.int64)
    out[places] = others
    free = np.ones(n, bool)
    free[places] = False
    out[free] = by
    return out


def _repeated(contexts: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also start earlier: the context and the offset in it.

    ``order`` ranks the places where the contexts begin; their windows don't interleave.
    """
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"".join(contexts), np.uint8)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(text)) - starts[owner] <= sizes[owner] - WINDOW
    by = suffix_array(text)
    by = by[whole[by]]
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    words = np.ascontiguousarray(eight).view(np.uint64).ravel()
    same = np.ones(max(len(by) - 1, 0), bool)
    for step in [*range(0, WINDOW - 7, 8), WINDOW - 8]:
        live = np.flatnonzero(same)
        same[live] = words[by[live] + step] == words[by[live + 1] + step]
    group = np.cumsum(np.append(True, ~same)) - 1
    key = order[owner[by]] * (int(sizes.max()) + 1) + by - starts[owner[by]]
    earliest = np.full(group[-1] + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, key)
    later = by[key > earliest[group]]
    later.sort()
    return owner[later], later - starts[owner[later]]


def _runs(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one context: the context, first and last offset."""
    if not len(owner):
        return owner, offset, offset
    new = np.append(True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], offset[first], offset[last]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, in blocks of about ``SORTED`` bytes that keep an anchor's rows together."""
    rest: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        rest.append(batch)
        size += batch["context"].str.len().sum()
        if size >= SORTED:
            rows = pd.concat(rest, ignore_index=True)
            done = rows["anchor"] != rows["anchor"].iloc[-1]
            if done.any():
                yield rows[done].reset_index(drop=True)
            rest = [rows[~done]]
            size = rest[0]["context"].str.len().sum()
    if rest and len(rows := pd.concat(rest, ignore_index=True)):
        yield rows


def _text_order(batch: pa.RecordBatch) -> np.ndarray:
    """Rank of each text by id and digest; equal ones share a rank."""
    ids = pc.rank(batch["id"], "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
    digests = batch["digest"].to_numpy()
    by = np.lexsort((digests, ids))
    ranks = np.empty(len(by), np.int64)
    ranks[by] = np.cumsum(np.append(True, (ids[by[1:]] != ids[by[:-1]]) | (digests[by[1:]] != digests[by[:-1]])))
    return ranks


def _later(text: np.ndarray, anchor: np.ndarray, same: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which of these contexts also stand earlier among them."""
    by = np.lexsort((begin, text, same, anchor))
    new = np.append(True, (anchor[by[1:]] != anchor[by[:-1]]) | (same[by[1:]] != same[by[:-1]]))
    first = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    later = np.empty(len(by), bool)
    later[by] = (text[by] != text[first]) | (begin[by] != begin[first])
    return later


def _places(texts: DataFrame) -> DataFrame:
    """All anchors of all texts: where the context of each stands, its ``size`` and ``same``, a hash of its bytes.

    Contexts that are ``later`` than an equal one are marked where a task meets both.
    """
    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, rows, size = _text_order(batch), [], 0
            for row, text in enumerate(batch["text"]):
                for at, piece in _pieces(text.as_py()):
                    keys, first, last = _filed(piece)
                    same = b"".join(hashlib.blake2b(piece[a:b], digest_size=8).digest()
                                    for a, b in zip(first.tolist(), (last + WINDOW).tolist()))
                    rows.append((np.full(len(keys), row), keys.view(np.int64), np.frombuffer(same, np.int64),
                                 at + first, (last - first + WINDOW).astype(np.int32)))
                    size += len(keys)
                    if size >= ROWS:
                        yield packed(batch, order, rows)
                        rows, size = [], 0
            if rows:
                yield packed(batch, order, rows)

    def packed(batch: pa.RecordBatch, order: np.ndarray, rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        owner, anchor, same, begin, size = map(np.concatenate, zip(*rows))
        columns = map(pa.array, [anchor, same, begin, size, _later(order[owner], anchor, same, begin)])
        owner = pa.array(owner)
        return pa.RecordBatch.from_arrays([batch["id"].take(owner), batch["digest"].take(owner), *columns],
                                          ["id", "digest", "anchor", "same", "begin", "size", "later"])

    return (texts.select("id", "digest", F.col("text").cast("binary").alias("text"))
            .mapInArrow(all_of, f"{_place(texts)}, anchor long, same long, begin long, size int, later boolean"))


def _place(texts: DataFrame) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}, digest long"


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, in a compressed table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _met_again(places: DataFrame) -> DataFrame:
    """The contexts that may hold a repeated window, each with the number of different ``contexts`` of its anchor.

    Those that are ``again`` there stood earlier as a whole. Of the others, only the first
    of each kind is kept, and only where its anchor has several kinds.
    """
    alike = Window.partitionBy("anchor", "same").orderBy("id", "digest", "begin")
    # Those known to be later need no comparison. Dealt out anywhere, they don't crowd the task of a common anchor.
    dealt = F.when(F.col("later"), F.xxhash64("id", "digest", "begin")).otherwise(F.col("anchor"))
    return (places.withColumn("anchor", dealt).repartition("anchor")
            .withColumn("again", F.col("later") | (F.rank().over(alike) > 1))
            .withColumn("new", ~F.col("later") & (F.row_number().over(alike) == 1))
            .withColumn("contexts", F.count_if("new").over(Window.partitionBy("anchor")))
            .where(F.col("again") | (F.col("new") & (F.col("contexts") > 1)))
            .drop("same", "new", "later"))


def _with_bytes(firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of contexts: ``anchor``, ``contexts``, the place and ``context``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"].flatten()
            owner = pa.array(np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()))
            anchor, contexts, begin, size = wanted.flatten()
            ends = begin.to_numpy() + size.to_numpy()
            raw, last, found = b"", -1, []
            for row, a, b in zip(owner.to_pylist(), begin.to_pylist(), ends.tolist()):
                if row != last:
                    raw, last = batch["text"][row].as_py(), row
                found.append(raw[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(owner), batch["digest"].take(owner), anchor, contexts, begin, pa.array(found, pa.binary())],
                ["id", "digest", "anchor", "contexts", "begin", "context"])

    by_text = (firsts.groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
               .agg(F.collect_list(F.struct("anchor", "contexts", "begin", "size")).alias("wanted")))
    return (texts.join(by_text, texts["id"].eqNullSafe(by_text["_id"]) & (texts["digest"] == by_text["_digest"]))
            .select("id", "digest", F.col("text").cast("binary").alias("text"), "wanted")
            .mapInArrow(cut, f"{_place(texts)}, anchor long, contexts long, begin long, context binary"))


def _by_window(firsts: DataFrame) -> DataFrame:
    """Spans of the windows in these contexts that also start earlier, found window by window."""
    @F.pandas_udf("array<binary>")
    def hashed(contexts: pd.Series) -> pd.Series:
        return contexts.map(lambda c: [hashlib.blake2b(c[at:at + WINDOW], digest_size=16).digest()
                                       for at in range(len(c) - WINDOW + 1)])

    windows = (firsts.select("id", "digest", "begin", F.posexplode(hashed("context")).alias("offset", "window"))
               .select("window", F.struct("id", "digest", (F.col("begin") + F.col("offset")).alias("begin")).alias("at")))
    earliest = (windows.groupBy("window").agg(F.min("at").alias("earliest"), F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).drop("n"))
    return (windows.join(earliest, "window").where(F.col("at") > F.col("earliest"))
            .select("at.*", (F.col("at.begin") + WINDOW).alias("end")))


def _by_suffix(firsts: DataFrame) -> DataFrame:
    """Spans of the windows in these contexts that also start earlier, found by sorting suffixes."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = ["id", "digest", "begin"]
        for block in _blocks(batches):
            # Texts that the table holds twice bring each context twice.
            block = block.sort_values(place, na_position="first").drop_duplicates(place, ignore_index=True)
            owner, first, last = _runs(*_repeated(list(block["context"]), np.arange(len(block))))
            found = block.loc[owner, place].reset_index(drop=True)
            yield found.assign(end=found["begin"] + last + WINDOW, begin=found["begin"] + first)

    return (firsts.select("anchor", "context", "id", "digest", "begin").repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(sort, f"{_place(firsts)}, begin long, end long"))


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans ``id``, ``digest``, ``begin``, ``end`` that together cover all repeated windows."""
    with shuffles_freed(texts.sparkSession):
        found = _written(_met_again(_places(texts)), "contexts-met-again")
        firsts = _written(_with_bytes(found.where(~F.col("again")), texts), "contexts-to-sort")
        crowded = F.col("contexts") > CROWD
        is_crowded = not firsts.where(crowded).isEmpty()
    spans = found.where("again").select("id", "digest", "begin", (F.col("begin") + F.col("size")).alias("end"))
    if is_crowded:
        spans = spans.unionByName(_by_window(firsts.where(crowded)))
    return spans.unionByName(_by_suffix(firsts.where(~crowded)))


def _cut(text: str, spans: list) -> tuple[bytes, list[dict[str, int]]]:
    """The bytes outside the spans, and the spans merged."""
    raw = text.encode("utf-8", "surrogatepass")
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["begin"]):
        if merged and span["begin"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append({"begin": span["begin"], "end": span["end"]})
    edges = [0, *[e for s in merged for e in (s["begin"], s["end"])], len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), merged


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove repeated passages: ``id_col``, ``n_bytes``, ``kept`` (binary) and the ``spans`` removed.

    Texts are ordered by id, nulls first, those of equal ids by a hash of the text. Rows
    equal in both count as one text and are treated alike. Null texts count as empty.
    Strings never reach from one text into another. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))

    @F.pandas_udf("kept binary, spans array<struct<begin:long,end:long>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        done = [_cut(t, [] if s is None else list(s)) for t, s in zip(texts, spans)]
        return pd.DataFrame({"kept": [k for k, _ in done], "spans": [m for _, m in done]})

    none = F.array().cast("array<struct<begin:long,end:long>>")
    by_text = (_repeated_spans(texts).groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
               .agg(F.collect_set(F.struct("begin", "end")).alias("all")))
    joined = texts.join(by_text, texts["id"].eqNullSafe(by_text["_id"]) & (texts["digest"] == by_text["_digest"]), "left")
    return (joined.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                          cut("text", F.coalesce("all", none)).alias("cut"))
            .select(F.col("id").alias(id_col), "n_bytes", "cut.kept", "cut.spans"))
