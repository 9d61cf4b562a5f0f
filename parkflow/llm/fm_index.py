"""An FM-index over sequences of numbers, searched for many patterns at once.

The index keeps the Burrows-Wheeler transform of the sequences in a wavelet matrix: one bit
vector per bit of a symbol, with counts per 64 bits. A backward search narrows the rows that
begin with a pattern, one symbol of the pattern at a time, for all patterns together.
"""

from __future__ import annotations

import io

import numpy as np


def order_of_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols or more, by doubling what is compared."""
    rank, span = text.astype(np.int64), 1
    while span < depth:
        behind = np.zeros(len(rank), np.int64)
        behind[:-span] = rank[span:] + 1
        _, rank = np.unique(rank * (len(rank) + 2) + behind, return_inverse=True)
        span *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Finds patterns of up to ``depth`` symbols in sequences, and the owner of what it finds.

    ``bits`` has a row of 64-bit words per level, ``ones`` the number of set bits before each
    word, ``zeros`` the number of clear bits of each level.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.alphabet, self.first, self.base = arrays["alphabet"], arrays["first"], arrays["base"]
        self.bits, self.ones, self.zeros, self.owner = arrays["bits"], arrays["ones"], arrays["zeros"], arrays["owner"]

    @classmethod
    def build(cls, values: np.ndarray, separators: np.ndarray, owner: np.ndarray, depth: int) -> FMIndex:
        """Index values in a row; ``separators`` marks places that end a sequence and match nothing."""
        alphabet, symbols = np.unique(values[~separators], return_inverse=True)
        text = np.zeros(len(values), np.int64)
        text[~separators] = symbols + 1
        order = order_of_suffixes(text, depth + 1)
        last = text[order - 1]
        levels = max(int(len(alphabet)).bit_length(), 1)
        bits, ones, zeros = [], [], []
        for level in reversed(range(levels)):
            bit = (last >> level & 1).astype(bool)
            packed = np.zeros((len(bit) // 64 + 1) * 8, np.uint8)
            found = np.packbits(bit, bitorder="little")
            packed[:len(found)] = found
            bits.append(packed.view(np.uint64))
            ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(bits[-1]), dtype=np.int64)])[:-1])
            zeros.append(len(bit) - int(bit.sum()))
            last = np.concatenate([last[~bit], last[bit]])
        first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(alphabet) + 1))])
        index = cls({"alphabet": alphabet, "first": first, "base": np.zeros(len(alphabet) + 1, np.int64), "bits": np.stack(bits),
                     "ones": np.stack(ones), "zeros": np.array(zeros), "owner": owner[order]})
        everything = np.arange(len(alphabet) + 1)
        index.base[:] = index.descend(everything, np.zeros(len(everything), np.int64))
        return index

    def descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the rows before each given one end up among the last level's entries of a symbol."""
        for level, (bits, ones, zeros) in enumerate(zip(self.bits, self.ones, self.zeros)):
            word, place = rows >> 6, (rows & 63).astype(np.uint64)
            below = bits[word] & ((np.uint64(1) << place) - np.uint64(1))
            set_before = ones[word] + np.bitwise_count(below)
            bit = symbols >> (len(self.bits) - 1 - level) & 1
            rows = np.where(bit == 1, zeros + set_before, rows - set_before)
        return rows

    def matches(self, values: np.ndarray, starts: np.ndarray, stride: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For patterns ``values[start], values[start + stride], ...`` of ``length`` symbols: how many
        symbols from their end on occur in a row, and the first row found for those that occur whole."""
        at = np.minimum(np.searchsorted(self.alphabet, values), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == values, at + 1, 0)
        matched, row = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
        alive = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.owner))
        for step in reversed(range(length)):
            symbol = symbols[starts[alive] + step * stride]
            known = symbol > 0
            alive, symbol, low, high = alive[known], symbol[known], low[known], high[known]
            low, high = (self.first[symbol] + self.descend(symbol, r) - self.base[symbol] for r in (low, high))
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
            matched[alive] += 1
        row[alive] = low
        return matched, row

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FMIndex:
        with np.load(io.BytesIO(data)) as arrays:
            return cls({name: arrays[name] for name in arrays.files})
