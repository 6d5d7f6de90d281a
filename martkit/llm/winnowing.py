"""Document fingerprints by winnowing.

Every run of ``k`` characters is hashed, and from each window of ``window``
successive hashes the smallest is kept, the rightmost one of equal ones, with
its position. Two texts that share ``k + window - 1`` characters in a row
always share a kept hash, and the positions tell where.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.llm.common import text_function

BASE = 0x9E3779B97F4A7C15
RUN, WINDOW = 12, 16  # characters hashed together, and hashes of which one is kept
PIECE = 1 << 17  # characters hashed at once


def rolling_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """64-bit hashes of all runs of ``k`` characters, by joining hashes of runs half as long."""
    mask = (1 << 64) - 1
    power, length = codes.astype(np.uint64) + np.uint64(1), 1  # hashes of runs of ``length``
    found, covered = None, 0
    rest = k
    while rest:
        if rest & 1:
            if found is None:
                found, covered = power, length
            else:
                n = len(codes) - covered - length + 1
                found = found[:n] * np.uint64(pow(BASE, length, mask + 1)) + power[covered : covered + n]
                covered += length
        rest >>= 1
        if rest:
            n = len(power) - length
            power = power[:n] * np.uint64(pow(BASE, length, mask + 1)) + power[length:]
            length *= 2
    found = found ^ found >> np.uint64(32)
    found = found * np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each window, the rightmost of equal ones, without repeats."""
    best, width = np.arange(len(hashes)), 1

    def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(hashes[right] <= hashes[left], right, left)

    while 2 * width <= window:
        best = smaller(best[:-width], best[width:])
        width *= 2
    if width < window:
        best = smaller(best[: len(hashes) - window + 1], best[window - width :])
    return np.unique(best)


def winnow(text: str, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the whole text in order of position.

    A text of fewer than ``k`` characters is one run, an empty one has none;
    fewer hashes than ``window`` are one window.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    k = min(k, len(codes))
    window = min(window, len(codes) - k + 1)
    hashes, positions = [], []
    for start in range(0, len(codes) - k - window + 2, PIECE):
        part = rolling_hashes(codes[start : start + PIECE + k + window - 2], k)
        kept = window_minima(part, window)
        hashes.append(part[kept])
        positions.append(kept + start)
    places, first = np.unique(np.concatenate(positions), return_index=True)
    return np.concatenate(hashes)[first].view(np.int64), places.astype(np.int32)


def fingerprint(text: str | Column = "text", k: int = RUN, window: int = WINDOW) -> Column:
    """Struct of ``hashes`` (array of long) and ``positions`` (array of int) for a text column; null is empty text.

    By default every shared passage of 27 characters is found, so short texts
    can be compared too.
    """

    def compute(texts: list[str]) -> dict[str, list]:
        found = [winnow(t, k, window) for t in texts]
        return {"hashes": [h for h, _ in found], "positions": [p for _, p in found]}

    return text_function(lambda: compute, "hashes array<long>, positions array<int>")(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have (Dice): 0 to 1, and 1 for two without any."""
    both = F.size(F.array_distinct(one["hashes"])) + F.size(F.array_distinct(other["hashes"]))
    shared = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    return F.when(both == 0, 1.0).otherwise(2.0 * shared / both)


def shared_part(one: np.ndarray, other: np.ndarray) -> float:
    """``likeness`` of two arrays of hashes."""
    one, other = np.unique(one), np.unique(other)
    both = len(one) + len(other)
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / both if both else 1.0


def as_text(print_: Column) -> Column:
    """A fingerprint as text: ``hash@position`` in order, hashes in hexadecimal."""
    marks = F.zip_with(print_["hashes"], print_["positions"], lambda h, p: F.concat(F.hex(h), F.lit("@"), p.cast("string")))
    return F.lower(F.array_join(marks, " "))
