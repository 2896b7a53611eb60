"""Words of many texts at once, as numpy arrays.

The texts of an Arrow column lie end to end in one buffer.  Words are found in
it as runs of bytes other than ASCII white space, or other signs that the caller
names, and hashed or told apart without a Python object for each.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII signs other than letters, and other than letters and digits.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = False
NOT_ALPHANUMERIC = NOT_LETTERS.copy()
NOT_ALPHANUMERIC[48:58] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes that are hashed together, if no word is longer.
_SPAN = 1 << 18


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of each text of ``column`` (null: none), with ASCII letters in lower case.

    ``apart`` tells for each of the 256 bytes whether it parts words.
    ``start`` and ``end`` are the words' places in ``data``, and the words of
    text i are numbers ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, column: pa.Array, apart: np.ndarray = _SPACE):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, places, data = column.buffers()
        offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[raw]
        word = np.concatenate([[False], ~apart[raw], [False]])
        edge = word[1:] != word[:-1]  # before byte i
        starts, ends = edge & word[1:], edge & word[:-1]
        inner = self.offsets[1:-1]
        joint = inner[word[inner] & word[inner + 1]]  # texts that meet without white space
        starts[joint] = ends[joint] = True
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, self.offsets)

    def joined(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, each followed by ``gap`` blanks, and where each word begins there."""
        size = self.end - self.start
        begin = np.cumsum(size + gap) - size - gap
        out = np.full(int(size.sum()) + gap * len(size), 32, np.uint8)
        within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(begin, size) + within] = self.data[np.repeat(self.start, size) + within]
        return out, begin

    def terms(self) -> pa.DictionaryArray:
        """The words as an Arrow column with each distinct one held once."""
        data, begin = self.joined(0)
        places = np.append(begin, len(data)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        a = 0
        while a < len(out):
            b = max(a + 1, int(np.searchsorted(self.end, self.start[a] + _SPAN)))
            base, last = self.start[a], self.end[b - 1]
            size = max(_SPAN, 1 << int(last - base).bit_length())
            data = self.data[base:last].astype(np.uint64) + np.uint64(1)
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * _powers(_FACTOR, size)[: len(data)], out=total[1:])
            start, end = self.start[a:b] - base, self.end[a:b] - base
            out[a:b] = (total[end] - total[start]) * _powers(pow(_FACTOR, -1, 1 << 64), size)[start]
            a = b
        return mix(out)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` values: one for every place at which ``n`` are left."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, hashes, 1  # power: hashes of runs of `size`
    while True:
        if n & size:
            # what is done stands before the new part
            out = power if out is None else out[: len(hashes) - done - size + 1] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[done : len(hashes) - size + 1]
            done += size
        if done == n:
            return mix(out)
        power = power[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[size:]
        size *= 2


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words within each text, repeats included, and where each text's begin.

    A text of fewer words has one run of all of them; one without words has none.
    """
    words = np.diff(first)
    counts = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(starts[-1], np.uint64)
    text = np.repeat(np.arange(len(words)), counts)
    at = first[text] + np.arange(len(out)) - starts[text]
    full = words[text] >= n
    out[full] = runs_of(hashes, n)[at[full]]
    for i in np.flatnonzero((words > 0) & (words < n)):
        out[starts[i]] = runs_of(hashes[first[i] : first[i + 1]], int(words[i]))[0]
    return out, starts
