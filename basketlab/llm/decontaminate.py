"""Benchmark decontamination with an FM-index of every shard of documents.

Benchmark texts become phrases: all runs of 13 words, or the whole text if it is
shorter. Each batch of documents is a shard. Its words are numbered by the benchmark's
vocabulary, and stretches that can't hold a phrase are left out. Over the rest stands
an FM-index: the Burrows-Wheeler transform in a wavelet matrix, and sampled suffix
positions. All phrases are searched backwards at once, their occurrences are located,
and the words they cover become spans to remove.

Words are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SAMPLING = 16
PHRASES = 2_000_000  # most phrases that a task holds
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<begin:long,end:long>>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


class FMIndex:
    """Searches runs of symbols 1 to ``symbols`` in a sequence; 0 separates its parts."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        n = len(sequence)
        self.suffixes = _suffix_array(sequence)
        before = np.concatenate([sequence[-1:], sequence[:-1]])
        self.last = before[self.suffixes]
        self.levels = []
        self.bits = symbols.bit_length()
        row = self.last
        for bit in range(self.bits - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        self.smaller = np.searchsorted(np.sort(sequence), np.arange((1 << self.bits) + 1))
        # Parts begin at sampled places, so a walk backwards never leaves its part.
        self.sampled = (self.suffixes % SAMPLING == 0) | (self.last == 0)

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of a symbol's suffixes plus its occurrences in the first ``at`` rows."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            at = np.where(up, zeros + ones[at], at - ones[at])
            low = np.where(up, zeros + ones[low], low - ones[low])
        return self.smaller[symbol] + at - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``[low, high)`` of each phrase; shorter ones are padded with 0 in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for place in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((phrases[:, place] > 0) & (high > low))
            symbol = phrases[live, place]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence at which the suffixes of these rows begin."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        live = np.flatnonzero(~self.sampled[rows])
        while len(live):
            rows[live] = self._step(self.last[rows[live]], rows[live])
            steps[live] += 1
            live = live[~self.sampled[rows[live]]]
        return self.suffixes[rows] + steps


def _suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Prefix doubling. Every separator is a symbol of its own, so no repeat goes beyond a part."""
    apart = sequence == 0
    rank = np.where(apart, np.cumsum(apart) - 1, apart.sum() + sequence.astype(np.int64))
    size = 1
    while True:
        after = np.zeros_like(rank)
        after[:-size] = rank[size:] + 1
        order = np.lexsort((after, rank)) if rank.max() > 1 << 31 else np.argsort(rank * (after.max() + 1) + after)
        new = np.ones(len(order), bool)
        new[1:] = (rank[order[1:]] != rank[order[:-1]]) | (after[order[1:]] != after[order[:-1]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        size *= 2


@dataclass
class Phrases:
    """Benchmark phrases as rows of word numbers, and the items that each comes from."""

    vocabulary: dict[bytes, int]
    table: np.ndarray  # a row for each phrase, padded with 0 in front
    items: list[list[str]]

    @classmethod
    def of(cls, texts: list[tuple[str | None, str]]) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in texts:
            own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
            for at in range(max(1, len(own) - WINDOW + 1) if own else 0):
                found.setdefault(tuple(own[at:at + WINDOW]), set()).update([] if item is None else [item])
        table = np.zeros((len(found), WINDOW), np.int64)
        for row, phrase in zip(table, found):
            row[WINDOW - len(phrase):] = phrase
        return cls(vocabulary, table, [sorted(s) for s in found.values()])

    def __post_init__(self):
        self.sizes = (self.table > 0).sum(axis=1)
        both = (self.table[:, :-1] > 0) & (self.table[:, 1:] > 0)
        self.pairs = np.unique(self._pair(self.table[:, :-1], self.table[:, 1:])[both])

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.vocabulary) + 1) + second

    def stretches(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of the stretches whose neighbouring words all stand side by side in a phrase."""
        shortest = int(self.sizes.min())
        known = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        pair = self._pair(numbers[known], numbers[known + 1])
        at = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
        linked = np.zeros(len(numbers) + 1, bool)  # to the word before
        if len(self.pairs):
            linked[known[self.pairs[at] == pair] + 1] = True
        begins = np.flatnonzero((numbers > 0) & ~linked[:-1])
        ends = np.flatnonzero((numbers > 0) & ~linked[1:]) + 1
        long = ends - begins >= shortest
        return begins[long], ends[long]

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and place of every occurrence in a shard's word numbers."""
        none = np.zeros(0, np.int64)
        if not len(self.table) or not len(numbers):
            return none, none
        begins, ends = self.stretches(numbers)
        if not len(begins):
            return none, none
        sizes = ends - begins + 1
        offsets = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(begins - offsets, sizes)
        sequence = numbers[np.minimum(source, len(numbers) - 1)]
        sequence[offsets + sizes - 1] = 0
        index = FMIndex(sequence, len(self.vocabulary))
        low, high = index.search(self.table)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return phrase, source[index.locate(rows)]


def _number(phrases: Phrases, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of a shard, a 0 after each text, and the place where each text begins."""
    parts, sizes = [], []
    for at in range(0, len(texts), 200):
        split = [words(t) + [b""] for t in texts[at:at + 200]]
        sizes += map(len, split)
        parts.append(np.fromiter(map(phrases.vocabulary.get, chain.from_iterable(split), repeat(0)),
                                 np.int64, sum(map(len, split))))
    ends = np.cumsum(np.array(sizes, np.int64))
    return np.concatenate(parts) if parts else np.zeros(0, np.int64), ends - sizes


def _hits(phrases: Phrases, texts: list[str]) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each text of a shard, which of its words are in a phrase, and the items of these phrases."""
    numbers, begins = _number(phrases, texts)
    phrase, place = phrases.occurrences(numbers)
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + phrases.sizes[phrase], -1)
    hit = np.cumsum(change)[:-1] > 0
    ends = np.append(begins[1:], len(numbers))
    items: list[set[str]] = [set() for _ in texts]
    owner = np.searchsorted(begins, place, side="right") - 1
    for text, which in np.unique(np.stack([owner, phrase], axis=1), axis=0).tolist():
        items[text].update(phrases.items[which])
    return [hit[a:b - 1] for a, b in zip(begins.tolist(), ends.tolist())], items


def _described(texts: list[str], hits: list[np.ndarray], items: list[set[str]]) -> pd.DataFrame:
    counts = [int(h.sum()) for h in hits]
    return pd.DataFrame({"n_words": [len(h) for h in hits], "n_hit": counts, "items": [sorted(i) for i in items],
                         "spans": [_spans(t, h) if n else [] for t, h, n in zip(texts, hits, counts)]})


def find(phrases: Phrases, texts: list[str]) -> pd.DataFrame:
    """What of the phrases is in each text of a shard; see ``with_overlaps``."""
    return _described(texts, *_hits(phrases, texts))


def _edges(hit: np.ndarray) -> np.ndarray:
    """Begin and end of each run of hit words, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Merged spans of characters from the first to the last word of each run of hit words."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw)]
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [{"begin": int(characters[places[a][0]]), "end": int(characters[places[b - 1][1]])}
            for a, b in _edges(hit).reshape(-1, 2).tolist()]


def _parts(rows: Iterable[tuple[str | None, str]], most: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items' texts in parts of at most ``most`` phrases; longer texts are cut so that no phrase is lost."""
    part: list[tuple[str | None, str]] = []
    size = 0
    for item, text in rows:
        own = words(text)
        count = max(1, len(own) - WINDOW + 1)
        for at in range(0, count, most):
            new = min(most, count - at)
            if size + new > most:
                yield part
                part, size = [], 0
            if count > most:
                text = b" ".join(own[at:at + new + WINDOW - 1]).decode("utf-8", "surrogatepass")
            part.append((item, text))
            size += new
    yield part


def with_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", name: str = "found") -> DataFrame:
    """Add a struct ``name`` that says what of a benchmark is in the texts of ``docs``.

    ``n_words`` of the text, ``n_hit`` of them inside an occurrence of a phrase, the
    ``items`` with such phrases, sorted as strings, and ``spans`` of characters to
    remove. Null texts have no words; items without words are never found. Items without
    an id are searched too, but not listed.

    A task holds at most ``PHRASES`` phrases. A larger benchmark is searched in parts,
    and the words that any part hits are joined before they are counted.
    """
    rows = benchmark.select(F.col(item_col).cast("string"), item_text_col).where(F.col(item_text_col).isNotNull())
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(Phrases.of(part)) for part in _parts(rows.toLocalIterator(), PHRASES)]
    if len(shared) == 1:
        @F.pandas_udf(RESULT)
        def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in series:
                yield find(shared[0].value, [t or "" for t in texts])

        return docs.withColumn(name, run(F.col(text_col)))

    def search(phrases) -> Column:
        @F.pandas_udf("edges array<long>, items array<string>")
        def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in series:
                hits, items = _hits(phrases.value, list(texts))
                yield pd.DataFrame({"edges": [_edges(h) for h in hits], "items": [sorted(i) for i in items]})

        return run("text")

    @F.pandas_udf(RESULT)
    def merge(texts: pd.Series, edges: pd.Series, items: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        hits = [np.zeros(len(words(t)), bool) for t in texts]
        for hit, own in zip(hits, edges):
            for begin, end in np.reshape([] if own is None else own, (-1, 2)).astype(np.int64).tolist():
                hit[begin:end] = True
        return _described(texts, hits, [set() if i is None else set(i) for i in items])

    # Each part is searched by tasks of its own, which report only texts with hits.
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("_digest"), text.alias("text"))
    found = reduce(DataFrame.unionByName, [texts.select("_digest", search(p).alias("part")) for p in shared])
    # Copies of a text have equal results, so sets hold one for each part.
    found = (found.where(F.size("part.edges") > 0).groupBy("_digest")
             .agg(F.flatten(F.collect_set("part.edges")).alias("_edges"),
                  F.flatten(F.collect_set("part.items")).alias("_items")))
    return (docs.withColumn("_digest", F.sha2(text, 256)).join(found, "_digest", "left")
            .withColumn(name, merge(F.col(text_col), "_edges", "_items")).select(*docs.columns, name))


def contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a text's words were hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * 20 >= found["n_words"])
