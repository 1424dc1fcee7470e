"""Elias-Fano coding of rising sequences, with batched access and successor search."""

from __future__ import annotations

import tempfile

import numpy as np

CHUNK = 1 << 17  # queries answered at once


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped scratch file, which goes away with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, values.dtype, "w+", shape=values.shape)
        out[:] = values
    return out


class RisingSequence:
    """A non-decreasing sequence of n numbers below u in about 2 + log2(u / n) bits each.

    The low bits of each number are stored as they are, in whole bytes.  The
    high parts are written in unary: a one for each number and a zero at each
    step to the next high part.  A running count for each 64 bits finds places.
    """

    def __init__(self, values: np.ndarray, universe: int):
        values = values.astype(np.uint64)
        self.size = len(values)
        bits = max(0, int(np.log2(max(1, universe // max(1, self.size)))))
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(k).bits >= bits)
        self.shift = np.uint64(bits)
        self.low = mapped((values & np.uint64((1 << bits) - 1)).astype(kind))
        high = (values >> self.shift).astype(np.int64)
        steps = (universe >> bits) + 2
        unary = np.zeros(-(-(self.size + steps) // 64) * 64, np.uint8)
        unary[high + np.arange(self.size)] = 1
        self.high = mapped(np.packbits(unary, bitorder="little").view(np.uint64))
        self.ones = mapped(np.r_[0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Where the one or zero of each rank, from 0, stands in the unary part."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        out = np.empty(len(rank), np.int64)
        for at in range(0, len(rank), CHUNK):
            part = rank[at:at + CHUNK]
            word = np.searchsorted(before, part, "right") - 1
            left, place = part - before[word], np.zeros(len(part), np.int64)
            rest = self.high[word] if bit else ~self.high[word]
            for width in (32, 16, 8, 4, 2, 1):  # halve the stretch that holds the wanted bit
                half = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
                above = left >= half
                left -= np.where(above, half, 0)
                place += np.where(above, width, 0)
                rest = np.where(above, rest >> np.uint64(width), rest)
            out[at:at + CHUNK] = word * 64 + place
        return out

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = (self._select(index, 1) - index).astype(np.uint64)
        return (high << self.shift) | self.low[index].astype(np.uint64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first place whose number is at least the wanted one, for each of ``values``."""
        values = values.astype(np.uint64)
        high, low = (values >> self.shift).astype(np.int64), values & np.uint64((1 << int(self.shift)) - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self._select(high, 0) - high
        while True:  # a binary search among the numbers with the same high part
            open_ = np.flatnonzero(start < end)
            if not len(open_):
                return start
            middle = (start[open_] + end[open_]) // 2
            less = self.low[middle].astype(np.uint64) < low[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
