"""Words, lines and their hashes for many texts at once, in numpy.

A word is a run of characters other than the space and the five control characters from
tab to carriage return. All positions are byte positions in the joined UTF-8 text, where
those six never occur inside another character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from parkflow.llm.batches import text_bytes

#: The same rule for Spark and Python regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
#: Text handled at once; a worker needs about 60 times as much memory.
CHUNK_BYTES = 2 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: The same with ASCII punctuation.
MARKS = BLANK.copy()
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, others stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False,
                seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the data."""
    values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 8))
    if fold_case:
        values[65:91] = values[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_ODD, len(data)), out=sums[1:])
    back = powers(pow(_ODD, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, doubling the run until it is long enough."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, size, left = np.zeros(n, np.uint64), 0, values, 1, length
    while left:
        if left & 1:
            total = total * np.uint64(pow(_ODD, size, 1 << 64)) + block[done:done + n]
            done += size
        left >>= 1
        if left:
            block = block[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + block[size:]
            size *= 2
    return mix(total)


class Words:
    """The words of a batch of texts: byte ranges, and the first word of each text.

    With ``punctuation``, ASCII punctuation parts words as blanks do.
    """

    def __init__(self, texts: pa.Array, punctuation: bool = False):
        self.data, self.offsets = text_bytes(texts)
        blank = (MARKS if punctuation else BLANK)[self.data]
        before, after = np.ones(len(blank) + 1, bool), np.ones(len(blank) + 1, bool)
        before[1:] = blank
        after[:-1] = blank
        before[self.offsets] = after[self.offsets] = True
        self.starts = np.flatnonzero(~blank & before[:-1])
        self.ends = np.flatnonzero(~blank & after[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold_case: bool = False, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, fold_case, seed)

    def windows(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words that lie within one text."""
        of = self.text_of_word
        return np.flatnonzero(of[:len(of) - length + 1] == of[length - 1:]) if len(of) >= length else np.zeros(0, np.int64)


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of values, given their bounds."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(n: int, starts: np.ndarray, length) -> np.ndarray:
    """Which of n places lie in a run of ``length`` places from one of the starts."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one comes earlier, and whether another equal one exists.

    Plain sorting is much faster than sorting with positions, and most keys are alone, so
    positions are only sorted for keys whose value occurs twice.
    """
    values = np.sort(keys)
    values = values[1:][values[1:] == values[:-1]]
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(values):
        table = np.zeros(1 << 16, bool)
        table[(values >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(table[(keys >> np.uint64(48)).astype(np.int64)])
        found = np.minimum(np.searchsorted(values, keys[maybe]), len(values) - 1)
        places = maybe[values[found] == keys[maybe]]
        any_other[places] = True
        order = places[np.argsort(keys[places], kind="stable")]
        earlier[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    return earlier, any_other
