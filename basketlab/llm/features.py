"""Hashed character n-grams, words and pairs of words of texts, for classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1_000_000  # characters handled at once
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hashed_features(texts: list[str], sizes: tuple[int, ...], bits: int,
                    words: bool = False) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Feature numbers below ``2 ** bits`` of whole texts, a block of texts at a time.

    Yields the number of the block's first text and, for each kind of feature, where
    each text begins in the feature numbers, and these. A text longer than ``PIECE``
    goes on in the next block. An empty text has the features of a blank.
    """
    most = max(sizes)

    def block(pieces: list[str]):
        text = "".join(" " * most + p for p in pieces) + " "
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = np.cumsum([0] + [len(p) + most for p in pieces])[:-1]
        down = np.uint64(64 - bits)
        rolled, kinds = points + np.uint64(1), []
        for size in range(2, most + 1):
            rolled = rolled.copy()
            rolled[1:] = rolled[:-1] * _STEP + points[1:]
            if size in sizes:
                kinds.append((starts, _mixed(rolled + np.uint64(size)) >> down))
        if words:
            blank = points <= 32
            begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
            if len(begins):
                # A word's hash is the sum of those of its characters at their places.
                place = np.zeros(len(points), np.int64)
                place[begins] = begins
                place = (np.arange(len(points)) - np.maximum.accumulate(place)).astype(np.uint64)
                letters = _mixed((points + np.uint64(1)) * _STEP + place)
                whole = np.add.reduceat(np.where(blank, np.uint64(0), letters), begins)
                # A pair of words is the difference of their hashes: all repeated words share one.
                pairs = whole.copy()
                pairs[1:] -= whole[:-1]
                first = np.searchsorted(begins, starts)
                own = first[first < len(begins)]
                pairs[own] = whole[own]
                kinds += [(first, _mixed(whole) >> down), (first, _mixed(pairs + np.uint64(1)) >> down)]
        return kinds

    pieces, first, size = [], 0, 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), PIECE):
            pieces.append(text[at:at + PIECE])
            size += len(pieces[-1])
            if size >= PIECE:
                yield first, block(pieces)
                pieces, size = [], 0
                first = i if at + PIECE < len(text) else i + 1
    if pieces:
        yield first, block(pieces)


def sums(texts: list[str], weights: np.ndarray, sizes: tuple[int, ...], bits: int,
         words: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the weights of each text's features, and their number."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for first, kinds in hashed_features(texts, sizes, bits, words):
        for offsets, ids in kinds:
            ends = np.append(offsets[1:], len(ids))
            # Summed from running totals, as a text may have no feature of a kind.
            running = np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])
            total[first:first + len(offsets)] += running[ends] - running[offsets]
            count[first:first + len(offsets)] += ends - offsets
    return total, count


def bags(texts: list[str], sizes: tuple[int, ...], bits: int,
         words: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of each text and their shares of all its features."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for first, kinds in hashed_features(texts, sizes, bits, words):
        for offsets, ids in kinds:
            for i, own in enumerate(np.split(ids, offsets[1:])):
                found[first + i].append(own)
    out = []
    for parts in found:
        ids, n = np.unique(np.concatenate(parts), return_counts=True)
        out.append((ids.astype(np.int32), (n / n.sum()).astype(np.float32)))
    return out
