"""A compressed full-text index over words, searched backwards.

The index holds the words that precede the sorted places of a text (its
Burrows-Wheeler transform) in a wavelet matrix: one packed bit vector for
each bit of the word numbers. Counting a word up to a row takes one look at
each bit vector, and that count leads from the rows that start with some
words to those that start with one word more in front.

Places are sorted by their first ``depth`` words only. That is enough for
matches of up to ``depth`` words, whose rows are still next to each other.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit vector that counts its ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.bitwise_count(self.words).cumsum(dtype=np.int64)[:-1]]
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


def _ranks(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the rank of its first ``depth - 1`` and of its first
    ``depth`` words among all places; a text that ends earlier comes first."""
    n = len(text)

    def longer(rank: np.ndarray, by: int) -> np.ndarray:
        key = rank.astype(np.int64) * (n + 1)
        key[: max(0, n - by)] += rank[by:] + 1
        return np.unique(key, return_inverse=True)[1]

    rank, length = np.unique(text, return_inverse=True)[1], 1
    while 2 * length < depth:
        rank, length = longer(rank, length), 2 * length
    return longer(rank, depth - 1 - length), longer(rank, depth - length)


class WordIndex:
    """Index of ``text``, an array of word numbers from 0 on."""

    def __init__(self, text: np.ndarray, depth: int):
        shorter, whole = _ranks(text, depth)
        self.places = np.argsort(whole, kind="stable")
        self.depth = depth
        row = np.arange(len(text))
        self.group = whole[self.places]
        shorter = shorter[self.places]
        opens = np.r_[True, shorter[1:] != shorter[:-1]]
        self.dropped = np.maximum.accumulate(np.where(opens, row, 0))
        counts = np.bincount(text)
        self.starts = np.r_[0, counts.cumsum()[:-1]]
        self.levels: list[tuple[int, _Bits]] = []
        column = text[self.places - 1]
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1
            self.levels.append((bit, _Bits(ones)))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.base = self._follow(np.zeros(len(counts), np.int64), np.arange(len(counts)))

    def _follow(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.ones(rows)
            rows = np.where(words >> bit & 1, bits.zeros + ones, rows - ones)
        return rows

    def extend(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """From the first row of a match to the first row of the match with
        one more word in front."""
        return self.starts[words] + self._follow(rows, words) - self.base[words]

    def first_holder(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, holder: np.ndarray) -> np.ndarray:
        """For each place of the indexed passages, the smallest ``holder``
        of a place where the same ``depth`` words start; -1 where fewer words
        of the passage follow. Passages are read backwards side by side. They are part of
        the index, so that a search never fails, and after ``depth`` words a
        match drops its last word before it takes another."""
        opens = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        smallest = np.minimum.reduceat(holder[self.places], opens)
        found = np.full(len(text), -1, np.int64)
        rows, at, left = np.zeros(len(starts), np.int64), starts + lengths - 1, lengths.copy()
        read = 0
        while len(rows):
            rows = self.extend(rows, text[at])
            read += 1
            if read >= self.depth:
                found[at] = smallest[self.group[rows]]
                rows = self.dropped[rows]
            left = left - 1
            going = left > 0
            rows, at, left = rows[going], at[going] - 1, left[going]
        return found
