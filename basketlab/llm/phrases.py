"""Phrases of two to four words that stand together more often than their parts suggest.

Words get ids by frequency, and phrases are counted length by length. A phrase joins a
shorter one and a word; both are ranked by frequency, so each occurrence is a cell of a
square table, which is cut into tiles. Tiles that hold many occurrences are counted as
dense arrays, the others and all that has no rank as sorted lists. The frequent phrases
found are ranked anew for the next length.

A phrase is only counted where its first and its last words, each one word shorter, were
frequent. Tasks look this up in a table of bits of fixed size, which may only err towards
counting more. They know the ids of a fixed number of words; phrases with rarer words are
counted by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.words import STEP, mixed
from basketlab.operators.ordering import number_rows
from basketlab.session import materialize

LONGEST = 4
VOCABULARY = 1 << 22  # most words whose ids are sent to every task, at 12 bytes each
BLOCK = 500_000  # bytes split into words at once
HELD = 3_000_000  # occurrences counted at once
NAMED = 400_000  # words counted by name at once
RANKED = 8192  # words, and phrases of each length, that have a place in the tiles
TILE = 1024  # side of a tile
DENSE = 64  # a tile with an occurrence for this many cells is counted as an array
BITS = 26  # a table of bits has two to this power of them
BUCKET = 32_768  # bits in one value of Spark's bitmap functions

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype=np.uint8) + np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8) * np.uint8(32)


@dataclass
class Words:
    """The words of a block of texts, in order."""

    letters: np.ndarray  # the lower-cased bytes
    begins: np.ndarray  # where each word begins in them
    ends: np.ndarray  # and ends
    piece: np.ndarray  # number of the word's piece; phrases stay within one
    row: np.ndarray  # number of the word's text in the batch
    keys: np.ndarray  # hashes of the words and their languages

    def name(self, first: int, length: int = 1) -> str:
        letters = self.letters[self.begins[first]:self.ends[first + length - 1]].tobytes()
        return b" ".join(letters.split()).decode("utf-8", "replace")


def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    texts, languages = batch["text"].to_pylist(), batch["language"].to_numpy().view(np.uint64)
    at = 0
    while at < len(texts):
        parts, size, first = [], 0, at
        while at < len(texts) and size < BLOCK:
            parts.append(texts[at].encode("utf-8", "surrogatepass") + b"\n")
            size += len(parts[-1])
            at += 1
        letters = LOWER[np.frombuffer(b"\n" + b"".join(parts), np.uint8)]
        gap = GAPS[letters]
        begins, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        if not len(begins):
            continue
        sizes = ends - begins
        inside = np.flatnonzero(~gap)
        place = (inside - np.repeat(begins, sizes)).astype(np.uint64)
        hashes = np.add.reduceat(mixed((letters[inside] + np.uint64(1)) * STEP + place), np.cumsum(sizes) - sizes)
        pieces = np.searchsorted(np.flatnonzero(PIECE_ENDS[letters]), begins)
        row = first + np.searchsorted(np.cumsum([1] + [len(p) for p in parts]), begins, "right") - 1
        yield Words(letters, begins, ends, pieces, row, mixed(mixed(hashes) + languages[row] * STEP))


def _place(high: np.ndarray, low: np.ndarray | int = 0) -> np.ndarray:
    """The bit that stands for a phrase or the hash of a word."""
    code = mixed(np.asarray(high).view(np.uint64) * STEP + np.asarray(low, np.int64).view(np.uint64))
    return (mixed(code) & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _bits(rows: DataFrame, high: str, low: Column) -> np.ndarray:
    """A table of bits for all rows; it has the same size however many there are."""
    place = F.arrow_udf(lambda h, l: pa.array(_place(h.to_numpy(), l.to_numpy())), "long")(F.col(high), low)
    buckets = (rows.select(place.alias("place")).groupBy(F.floor(F.col("place") / BUCKET).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits")).collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for row in buckets:
        bits[row.bucket * (BUCKET // 8):][:BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


@dataclass
class Vocabulary:
    """Ids of frequent words, from 1 by falling frequency."""

    keys: np.ndarray  # sorted hashes
    ids: np.ndarray
    rarer: np.ndarray | None  # bits of the frequent words that have no place here, if there are any

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of words, 0 for those without one."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], 0).astype(np.int64)


@dataclass
class Level:
    """What tasks know of the frequent phrases of one length."""

    bits: np.ndarray
    high: np.ndarray  # the most frequent phrases, sorted
    low: np.ndarray
    ranks: np.ndarray

    def rank(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Ranks of phrases, RANKED for those without one."""
        if not len(self.high):
            return np.full(len(high), RANKED)
        # Of phrases that differ in their last word only, the first alone has a rank.
        at = np.minimum(np.searchsorted(self.high, high), len(self.high) - 1)
        return np.where((self.high[at] == high) & (self.low[at] == low), self.ranks[at], RANKED)


def _phrases(words: Words, ids: np.ndarray, levels: list[Level]) -> tuple[np.ndarray, ...]:
    """Phrases of two words more than there are ``levels``, unless a part of them is not frequent.

    Returns their ids in two whole numbers, two ids in each; the same for all but the last
    word; and the id of the last word.
    """
    starts = np.flatnonzero(ids)
    high, low = ids[starts] << 32, np.zeros(len(starts), np.int64)
    for length in range(2, len(levels) + 3):
        if length > 2:
            keep = _set(levels[length - 3].bits, _place(high, low))
            starts, high, low = starts[keep], high[keep], low[keep]
        frequent = np.zeros(len(ids) + 1, bool)
        frequent[starts] = True
        keep = frequent[starts + 1]
        keep[keep] = words.piece[starts[keep]] == words.piece[starts[keep] + length - 1]
        starts, left_high, left_low = starts[keep], high[keep], low[keep]
        last = ids[starts + length - 1]
        high = left_high | last if length == 2 else left_high
        low = left_low if length == 2 else left_low | last << (32 if length == 3 else 0)
    return high, low, left_high, left_low, last


def _sorted_counts(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
    if not low.any():
        high, counts = np.unique(high, return_counts=True)
        return high, np.zeros(len(high), np.int64), counts
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return high[new], low[new], np.diff(np.append(new, len(high)))


def _tiled_counts(high: np.ndarray, low: np.ndarray, across: np.ndarray, down: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct phrases and their numbers; ``across`` and ``down`` are the ranks of their two parts."""
    ranked = (across < RANKED) & (down < RANKED)
    yield _sorted_counts(high[~ranked], low[~ranked])
    high, low, across, down = high[ranked], low[ranked], across[ranked], down[ranked]
    side = RANKED // TILE
    across, down = across.astype(np.int32), down.astype(np.int32)
    tile = (across // TILE * side + down // TILE).astype(np.int16)
    order = np.argsort(tile, kind="stable")
    edges = np.searchsorted(tile[order], np.arange(side * side + 1))
    for begin, end in zip(edges[:-1], edges[1:]):
        own = order[begin:end]
        if len(own) * DENSE < TILE * TILE:
            yield _sorted_counts(high[own], low[own])
            continue
        cell = across[own] % TILE * TILE + down[own] % TILE
        counts = np.bincount(cell, minlength=TILE * TILE)
        one = np.zeros(TILE * TILE, np.int64)
        one[cell] = own
        filled = np.flatnonzero(counts)
        yield high[one[filled]], low[one[filled]], counts[filled]


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word of each language occurs; the empty word stands for all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, str]] = {}
        counts: dict[int, int] = {}

        def counted() -> pa.RecordBatch:
            languages, found = zip(*names.values())
            return pa.RecordBatch.from_arrays([pa.array(languages), pa.array(found), pa.array(counts.values(), pa.int64())],
                                              ["lang", "word", "n"])

        for batch in batches:
            languages = batch["lang"].to_pylist()
            for words in _words(batch):
                keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
                for key, first, times in zip(keys.tolist(), at.tolist(), n.tolist()):
                    if key in counts:
                        counts[key] += times
                    else:
                        counts[key], names[key] = times, (languages[words.row[first]], words.name(first))
                rows, n = np.unique(words.row, return_counts=True)
                for row, times in zip(rows.tolist(), n.tolist()):
                    names[languages[row]] = languages[row], ""
                    counts[languages[row]] = counts.get(languages[row], 0) + times
            if len(names) > NAMED:
                yield counted()
                names.clear(), counts.clear()
        if names:
            yield counted()

    return texts.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _vocabulary(words: DataFrame) -> Vocabulary:
    """Hashes of the numbered ``words``, for the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _words(batch):
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(found.row)), pa.array(found.keys.view(np.int64))], ["id", "key"])

    hashed = words.select("id", F.col("word").alias("text"), F.xxhash64("lang").alias("language")).mapInArrow(run, "id long, key long")
    known = hashed.where(F.col("id") <= VOCABULARY).toArrow()
    rarer = hashed.where(F.col("id") > VOCABULARY)
    keys = known["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], known["id"].to_numpy()[order].astype(np.int32),
                      None if words.where(F.col("id") > VOCABULARY).isEmpty() else _bits(rarer, "key", F.lit(0).cast("long")))


def _count_phrases(texts: DataFrame, vocabulary, levels: list) -> DataFrame:
    """How often phrases of words with ids occur, which are two words longer than there are ``levels``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [level.value for level in levels]
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(parts) for parts in zip(*held)]
            held.clear()
            for columns in _tiled_counts(*columns):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["high", "low", "n"])

        for batch in batches:
            for words in _words(batch):
                high, low, left_high, left_low, last = _phrases(words, vocabulary.value.find(words.keys), known)
                across = known[-1].rank(left_high, left_low) if known else np.minimum((left_high >> 32) - 1, RANKED)
                held.append((high, low, across.astype(np.int16), np.minimum(last - 1, RANKED).astype(np.int16)))
                size += len(high)
                if size >= HELD:
                    yield from counted()
                    size = 0
        if size:
            yield from counted()

    return texts.mapInArrow(run, "high long, low long, n long").groupBy("high", "low").agg(F.sum("n").alias("n"))


def _count_rarer(texts: DataFrame, vocabulary, length: int) -> DataFrame:
    """How often phrases occur that hold a frequent word without an id in the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for words in _words(batch):
                known = vocabulary.value.find(words.keys) > 0
                rarer = ~known & _set(vocabulary.value.rarer, _place(words.keys))
                count = max(0, len(known) - length + 1)
                starts = np.arange(count)
                inside = lambda marks: sum(marks[k:k + count].astype(np.int64) for k in range(length))
                starts = starts[(inside(known | rarer) == length) & (inside(rarer) > 0) & (words.piece[:count] == words.piece[length - 1:])]
                found = [(languages[words.row[s]], words.name(s, length)) for s in starts.tolist()]
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["lang", "phrase"])

    return texts.mapInArrow(run, "lang string, phrase string").groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n"))


def _level(counts: DataFrame) -> Level:
    top = counts.orderBy(F.desc("n"), "high", "low").limit(RANKED).toArrow()
    high, low = top["high"].to_numpy(), top["low"].to_numpy()
    order = np.lexsort((low, high))
    return Level(_bits(counts, "high", F.col("low")), high[order], low[order], order)


def _frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """All phrases of two words or more that occur ``least`` times: their words' ``ids`` and ``n``."""
    context = texts.sparkSession.sparkContext
    vocabulary = context.broadcast(_vocabulary(words))
    found, levels = None, []
    halves = [F.shiftright(half, bits).bitwiseAND((1 << 32) - 1) for half in ("high", "low") for bits in (32, 0)]
    for length in range(2, LONGEST + 1):
        counts = materialize(_count_phrases(texts, vocabulary, levels).where(F.col("n") >= least))
        if length < LONGEST:
            levels.append(context.broadcast(_level(counts)))
        counts = counts.select(F.array(*halves[:length]).alias("ids"), "n")
        if vocabulary.value.rarer is not None:
            named = _count_rarer(texts, vocabulary, length).where(F.col("n") >= least)
            spread = named.select("lang", "phrase", "n", F.posexplode(F.split("phrase", " ")).alias("at", "word"))
            coded = spread.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("lang", "phrase", "n").agg(
                F.array_sort(F.collect_list(F.struct("at", "id"))).alias("ids"))
            counts = counts.unionByName(materialize(coded.select(F.transform("ids", lambda i: i["id"]).alias("ids"), "n")))
        found = counts if found is None else found.unionByName(counts)
    for sent in (vocabulary, *levels):
        sent.unpersist()
    return found


def _whole(number: Column) -> Column:
    """A number of up to 20 digits, for products beyond 64 bits."""
    return number.cast("decimal(20,0)")


def mine(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, percent: int = 80,
         top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased (A to Z), split into pieces at punctuation and line ends, and into
    words at blanks and tabs. A phrase of two to four words is a candidate if it occurs
    ``least`` times (``a``) within pieces. Cut after any word, it has parts that occur ``l``
    and ``r`` times; its score is the lowest ``2,000,000 a / (l + r)`` of its cuts, rounded
    down. A candidate is dropped if a longer one contains it and occurs at least ``percent``
    of a hundred times as often. ``n`` counts all words of the language.

    Null texts have no words; a null language is ``und``. Repeated rows count each time.
    Equal scores are ranked by ``a``, then by phrase. Other columns are ignored.
    """
    lang = F.coalesce(lang_col, F.lit("und"))
    texts = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    counted = materialize(_count_words(texts).where((F.col("n") >= least) | (F.col("word") == "")))
    sizes = counted.where("word = ''").select("lang", F.col("n").alias("words"))
    frequent = counted.where("word != ''").withColumn("rarity", -F.col("n"))
    words = materialize(number_rows(frequent, ["rarity", "lang", "word"], name="id").select("id", "lang", "word", "n"))
    phrases = _frequent_phrases(texts, words, least)
    parts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))

    length = F.size("ids")
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("ids", 1, F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, length - F.col("cut"))})
    for side, name in ("left", "l"), ("right", "r"):
        cuts = cuts.join(parts.select(F.col("ids").alias(side), F.col("n").alias(name)), side)
    score = F.call_function("div", _whole(F.lit(2_000_000)) * _whole(F.col("a")), _whole(F.col("l")) + _whole(F.col("r")))
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inner = phrases.where(length > 2).select("ids", "n", F.explode(F.sequence(F.lit(2), length - 1)).alias("size"))
    inner = inner.select("ids", "n", "size", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)).alias("begin"))
    inner = inner.groupBy(F.slice("ids", F.col("begin"), F.col("size")).alias("ids")).agg(F.max("n").alias("within"))
    kept = scored.join(inner, "ids", "left").where(
        F.col("within").isNull() | (_whole(F.col("within")) * 100 < _whole(F.col("a")) * percent))

    spread = kept.select("ids", "a", "lowest", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    named = spread.groupBy("ids", "a", "lowest", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
    named = named.withColumn("phrase", F.array_join(F.transform("named", lambda w: w["word"]), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", F.col("words").alias("n"),
        F.col("lowest.score").cast("long").alias("score"))
