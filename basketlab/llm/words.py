"""Hashes of the words of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK = 250_000  # characters handled at once
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def free_names(columns: list[str], *names: str) -> list[str]:
    """The ``names``, with underscores added until none is the name of a column."""
    taken, found = {c.lower() for c in columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of a block of texts: what blanks and control characters separate."""

    first: int  # number of the block's first text
    count: int  # texts in the block
    points: np.ndarray  # the texts' bytes, with a line end before the first and after each
    starts: np.ndarray  # where each text begins in them, and the end
    begins: np.ndarray  # where each word begins in them
    hashes: np.ndarray  # of the words


def hashed_words(texts: list[str]) -> Iterator[Words]:
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (size < BLOCK or end == at):
            size += len(texts[end])
            end += 1
        parts = [(t + "\n").encode("utf-8", "surrogatepass") for t in texts[at:end]]
        points = np.frombuffer(b"\n" + b"".join(parts), np.uint8)
        blank = points <= 32
        begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        hashes = np.zeros(0, np.uint64)
        if len(begins):
            place = np.arange(len(points)) - np.repeat(
                np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(points)]])))
            letters = mixed((points + np.uint64(1)) * STEP + place.astype(np.uint64))
            letters[blank] = 0
            hashes = mixed(np.add.reduceat(letters, begins))
        yield Words(at, len(parts), points, np.cumsum([1] + [len(p) for p in parts]), begins, hashes)
        at = end
