"""Language identification with character language models.

One interpolated Kneser-Ney model of order 5 is fitted per language on a bounded
sample of labelled texts. N-grams are packed into 60-bit integers and kept in
sorted arrays, so a lookup is a binary search and the history of an n-gram is a
shift of its key. A text gets the language whose model gives the lowest
cross-entropy per character. Texts that fit no language about as well as that
language's own held-out texts do are rejected.

Counting and scoring run in Spark tasks; only the n-gram table of the bounded
sample and one small row per calibration text reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
BITS = 12
UNKNOWN = "und"
EDGE = "\U0010ffff"  # stands before and after every text
PIECE = 250_000  # characters handled at once
LEAD = 16  # characters of context repeated when a long text is cut
DISCOUNT = 0.75
RESULT = "lang_pred string, score double, rejected boolean"


@lru_cache(maxsize=1)
def _alphabet() -> np.ndarray:
    """Code of every code point: 0 for anything but a letter, 1 for the edge of a text."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low if low < 2048 else 2048 + (low * 2654435761 >> 13) % 2048
    codes[ord(EDGE)] = 1
    return codes


def _keys(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram keys of whole texts, in blocks: text numbers, first and end key, all keys."""
    def block(pieces: list[tuple[int, str, int]]):
        edge = EDGE * (ORDER - 1)
        points = np.frombuffer((edge + edge.join(p for _, p, _ in pieces) + edge)
                               .encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _alphabet()[points]
        sizes = np.array([len(p) for _, p, _ in pieces])
        ends = np.cumsum(sizes + ORDER - 1)
        starts = ends - sizes + np.array([lead for _, _, lead in pieces])
        kept = codes != 0
        kept[1:] |= codes[:-1] != 0  # runs of other characters count as one
        place = np.concatenate([[0], np.cumsum(kept)])
        codes = codes[kept].astype(np.int64)
        keys = codes.copy()
        for back in range(1, ORDER):
            keys[back:] |= codes[:-back] << (BITS * back)
        return np.array([i for i, _, _ in pieces]), place[starts], place[ends], keys

    pieces, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), PIECE):
            lead = min(at, LEAD)
            pieces.append((i, text[at - lead:at + PIECE], lead))
            size += len(pieces[-1][1])
            if size >= PIECE:
                yield block(pieces)
                pieces, size = [], 0
    if pieces:
        yield block(pieces)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted keys in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated Kneser-Ney model over packed n-grams, from counts of the longest ones."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = {}
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        for size in range(ORDER, 0, -1):
            history, first = np.unique(keys >> BITS, return_index=True)
            self.levels[size] = (keys, counts, history, np.add.reduceat(counts, first),
                                 np.diff(np.append(first, len(keys))))
            # A shorter n-gram counts once for each distinct character before it.
            keys, counts = np.unique(keys & ((1 << BITS * (size - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)

    def probability(self, wanted: np.ndarray, size: int = ORDER) -> np.ndarray:
        if size == 0:
            return np.full(len(wanted), 2.0 ** -BITS)
        keys, counts, history, totals, kinds = self.levels[size]
        lower = self.probability(wanted & ((1 << BITS * (size - 1)) - 1), size - 1)
        at, seen = _find(keys, wanted)
        own = np.where(seen, counts[at] - DISCOUNT, 0.0)
        at, seen = _find(history, wanted >> BITS)
        return np.where(seen, (own + DISCOUNT * kinds[at] * lower) / totals[at], lower)


@dataclass
class LanguageModel:
    """Models of several languages with the limits that decide a rejection."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray  # n-grams seen in any language, sorted
    logs: np.ndarray  # their log probability, a column per language
    slots: np.ndarray  # row of an n-gram by its hash, to skip most binary searches
    middle: np.ndarray  # cross-entropy halfway from a language's own texts to shuffled letters
    noise: np.ndarray  # variance of the cross-entropy per character
    temperature: float = 0.02
    tolerance: float = 8.0

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """From columns lang, gram and n."""
        languages = sorted(counts["lang"].unique())
        models = [KneserNey(c["gram"].to_numpy(), c["n"].to_numpy())
                  for _, c in sorted(counts.groupby("lang"))]
        keys = np.unique(counts["gram"].to_numpy())
        logs = np.stack([np.log(m.probability(keys)) for m in models], axis=1).astype(np.float32)
        slots = np.zeros(1 << max(10, int(len(keys) * 2).bit_length()), np.int32)
        slots[cls._slot(keys, len(slots))] = np.arange(len(keys))
        none = np.full(len(languages), np.inf)
        return cls(languages, models, keys, logs, slots, none, none.copy())

    @staticmethod
    def _slot(keys: np.ndarray, size: int) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def _logs(self, wanted: np.ndarray) -> np.ndarray:
        rows = self.slots[self._slot(wanted, len(self.slots))]
        missed = np.flatnonzero(self.keys[rows] != wanted)
        at, seen = _find(self.keys, wanted[missed])
        rows[missed] = at
        out = self.logs[rows]
        missed = missed[~seen]
        if len(missed):
            new, back = np.unique(wanted[missed], return_inverse=True)
            out[missed] = np.stack([np.log(m.probability(new)) for m in self.models], axis=1)[back]
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and the characters counted."""
        total = np.zeros((len(texts), len(self.languages)))
        length = np.zeros(len(texts), np.int64)
        letters = np.zeros(len(texts), bool)
        for number, start, end, keys in _keys(texts):
            logs = self._logs(keys)
            cuts = np.stack([start, end], axis=1).ravel()
            some = end > start
            part = np.add.reduceat(logs, cuts, axis=0)[::2][some]
            found = np.logical_or.reduceat((keys & ((1 << BITS) - 1)) > 1, cuts)[::2][some]
            np.add.at(total, number[some], part)
            np.add.at(length, number[some], (end - start)[some])
            np.logical_or.at(letters, number[some], found)
        length[~letters] = 0
        return -total / np.maximum(length, 1)[:, None], length

    def limit(self, length: np.ndarray) -> np.ndarray:
        """Highest cross-entropy that texts of these lengths may have, a column per language."""
        return self.middle + self.tolerance * np.sqrt(self.noise / np.maximum(length, 1)[:, None])

    def predict(self, texts: list[str]) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": False}, index=range(len(texts)))
        entropy, length = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        odds = np.exp((entropy.min(axis=1)[:, None] - entropy) / self.temperature)
        row = np.arange(len(texts))
        none = length == 0
        return pd.DataFrame({
            "lang_pred": np.where(none, UNKNOWN, np.array(self.languages, object)[best]),
            "score": np.where(none, 0.0, 1 / odds.sum(axis=1)),
            "rejected": none | (entropy[row, best] > self.limit(length)[row, best])})

    def calibrate(self, lang: np.ndarray, entropy: np.ndarray, shuffled: np.ndarray, length: np.ndarray) -> None:
        """Set limits and temperature from texts that the models haven't seen.

        ``shuffled`` is the cross-entropy of the same texts with their characters in random order.
        """
        at = np.searchsorted(self.languages, lang)
        row = np.arange(len(at))
        own = entropy[row, at]
        for k in range(len(self.languages)):
            mine = at == k
            if mine.sum() < 5:
                continue  # too few to set a limit: this language rejects nothing
            n, h = length[mine], own[mine]
            mean = np.average(h, weights=n)
            self.middle[k] = (mean + np.average(shuffled[mine, k], weights=n)) / 2
            self.noise[k] = np.mean((h - mean) ** 2 * n)
        self.temperature = min(np.geomspace(0.005, 1, 30), key=lambda t: np.mean(
            np.log(np.exp(((own[:, None] - entropy) / t).clip(max=80)).sum(axis=1))))


def _bounded_sample(labelled: DataFrame, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the text."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in (sizes or {"": 1}).items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) / 1_000_000
    return (known.where(draw < share[F.col(lang_col)])
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                    (F.pmod(F.hash(text_col), F.lit(5)) == 0).alias("held")))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        per_language: int = 2000) -> LanguageModel:
    """Fit language models on labelled texts.

    Rows with a null text or language are ignored. Without any other row the model knows
    no language: it calls every text ``und`` and rejects none. ``per_language`` bounds the texts sampled for each
    language, and with them the model. A fifth of the sample sets the limits.
    """
    sample = _bounded_sample(labelled, text_col, lang_col, per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, starts, ends, keys in _keys(list(rows["text"])):
                    own = np.concatenate([keys[s:e] for s, e in zip(starts, ends)])
                    grams, n = np.unique(own, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counts = (sample.where(~F.col("held")).mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if counts.empty:
        return LanguageModel([], [], *[np.zeros(0)] * 5)
    model = LanguageModel.from_counts(counts)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixed = ["".join(np.random.default_rng(len(t)).permutation(list(t))) for t in batch["text"]]
            entropy, length = shared.value.cross_entropy(list(batch["text"]))
            shuffled, _ = shared.value.cross_entropy(mixed)
            yield pd.DataFrame({"lang": batch["lang"], "entropy": list(entropy), "shuffled": list(shuffled),
                                "length": length})

    held = (sample.where("held")
            .mapInPandas(measure, "lang string, entropy array<double>, shuffled array<double>, length long")
            .where(F.col("length") > 0).where(F.col("lang").isin(model.languages)).toArrow().to_pandas())
    if len(held):
        model.calibrate(held["lang"].to_numpy(str), np.stack(held["entropy"]), np.stack(held["shuffled"]),
                        held["length"].to_numpy())
    return model


def predict(model: LanguageModel, text: Column, spark) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for a text column.

    A text that is null or has no letter gets ``und``, score 0, and is rejected.
    Equal texts get equal results.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield shared.value.predict([t or "" for t in texts])

    return run(text)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose text fits one of the languages, with their columns unchanged."""
    return docs.where(~predict(model, F.col(text_col), docs.sparkSession)["rejected"])
