"""Context-triggered piecewise hashes of documents, and how alike two are.

A rolling hash over seven bytes cuts a text where it ends in enough zero
bits, so that cuts depend on nearby text alone and an edit moves only the
cuts around it. Every piece gives one symbol. The number of zero bits asked
for (the level) is chosen by the text: the smallest that gives no more than
64 pieces. A fingerprint holds the symbols for that level and for the next,
with pieces about twice as long, so that texts whose levels differ by one
can still be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
LOWEST_LEVEL = 2
MOST_PIECES = 64
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SYMBOLS = [a + b for a in DIGITS for b in DIGITS]
_SPREAD = np.uint32(0x9E3779B1)


def _rolling(raw: bytes) -> np.ndarray:
    """A hash of the last seven bytes at each place of a text."""
    data = np.frombuffer(raw, np.uint8).astype(np.uint32) + np.uint32(1)
    hashed, factor = data.copy(), 1
    for back in range(1, min(WINDOW, len(data))):
        factor = factor * 0x01000193 % 2**32
        hashed[back:] += data[:-back] * np.uint32(factor)
    hashed *= _SPREAD
    hashed ^= hashed >> np.uint32(15)
    return hashed


def _signature(hashed: np.ndarray, cuts: np.ndarray) -> str:
    """A symbol of 12 bits for each piece; a cut ends its piece."""
    starts = np.r_[0, cuts + 1]
    sums = np.add.reduceat(hashed, starts[starts < len(hashed)], dtype=np.uint32) * _SPREAD
    return "".join([_SYMBOLS[x] for x in (sums >> np.uint32(20)).tolist()])


def fingerprint(text: str) -> str:
    """``level:symbols:symbols of the next level``. It depends on the text
    alone, all of it; an empty text has no symbols."""
    if not text:
        return f"{LOWEST_LEVEL}::"
    hashed = _rolling(text.encode())
    zeros = np.bitwise_count((hashed & -hashed) - np.uint32(1))
    at_least = np.bincount(zeros, minlength=34)[::-1].cumsum()[::-1]
    level = LOWEST_LEVEL
    while at_least[level] >= MOST_PIECES:
        level += 1
    fine = np.flatnonzero(zeros >= level)
    return f"{level}:{_signature(hashed, fine)}:{_signature(hashed, fine[zeros[fine] > level])}"


def _in_common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit for each symbol of
    ``a``."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    every = (1 << len(a)) - 1
    state = every
    for symbol in b:
        if here := state & places.get(symbol, 0):
            state = (state + here | state - here) & every
    return len(a) - state.bit_count()


def likeness(a: str, b: str) -> float:
    """1 less the edit distance of two fingerprints (insertions and
    deletions) as a share of their symbols, at the level they have in
    common; 0 if they have none, 1 if they are equal."""
    if a == b:
        return 1.0
    (level_a, *signatures_a), (level_b, *signatures_b) = a.split(":"), b.split(":")
    best = 0.0
    for i, x in enumerate(signatures_a):
        for j, y in enumerate(signatures_b):
            if int(level_a) + i == int(level_b) + j and x and y:
                pieces = [[s[k : k + 2] for k in range(0, len(s), 2)] for s in (x, y)]
                best = max(best, 2 * _in_common(*pieces) / (len(pieces[0]) + len(pieces[1])))
    return best


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each text; a null text counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "") for t in texts.to_pylist()], pa.string())

    return fingerprints(text)


def likeness_column(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1; null if either is null."""

    @F.arrow_udf("double")
    def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return likenesses(a, b)
