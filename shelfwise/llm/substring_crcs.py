"""CRC-32 of many substrings of a text from one scan of it.

The CRC of a text before its final inversion is linear over GF(2): the register
after ``ab`` is the register after ``a``, moved on by as many zero bytes as
``b`` has, xor that of ``b`` alone.  So the running values of one scan give the
CRC of every substring: the value at its end, with the moved value at its
beginning cancelled.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes that one lane of the scan takes; all lanes advance together.
LANE = 2048
_ONES = np.uint32(0xFFFFFFFF)
_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = (_STEP >> np.uint32(1)) ^ (_STEP & np.uint32(1)) * np.uint32(0xEDB88320)


def _next(register: np.ndarray, data: np.ndarray | int = 0) -> np.ndarray:
    """The registers after one more byte each."""
    return _STEP[(register ^ data) & np.uint32(255)] ^ register >> np.uint32(8)


@cache
def _moves(bit: int) -> np.ndarray:
    """What ``2 ** bit`` zero bytes make of each value of each of the four bytes of a register."""
    if not bit:
        return _next(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None])
    half = _moves(bit - 1)
    return _moved(half, half)


def _moved(moves: np.ndarray, register: np.ndarray) -> np.ndarray:
    a, b, c, d = (register >> np.uint32(8 * i) & np.uint32(255) for i in range(4))
    return moves[0][a] ^ moves[1][b] ^ moves[2][c] ^ moves[3][d]


def after_zeros(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each register after ``n`` zero bytes."""
    register = register.copy()
    for bit in range(int(n.max(initial=0)).bit_length()):
        on = np.flatnonzero(n >> bit & 1)
        register[on] = _moved(_moves(bit), register[on])
    return register


class RunningCrcs:
    """The register before each byte of ``data``, and after the last."""

    def __init__(self, data: np.ndarray):
        lanes = len(data) // LANE + 1
        rows = np.zeros(lanes * LANE, np.uint8)
        rows[: len(data)] = data
        rows = np.ascontiguousarray(rows.reshape(lanes, LANE).T)
        self.register = np.zeros((LANE, lanes), np.uint32)
        now = np.zeros(lanes, np.uint32)
        for at, data_at in zip(self.register, rows, strict=True):
            at[:] = now
            now = _next(now, data_at)
        carry = np.zeros(lanes, np.uint32)  # what the lanes before each one leave
        whole = _moves(LANE.bit_length() - 1)
        for i in range(1, lanes):
            carry[i] = _moved(whole, carry[i - 1]) ^ now[i - 1]
        for at in self.register:
            at ^= carry
            carry = _next(carry)

    def _at(self, place: np.ndarray) -> np.ndarray:
        return self.register[place % LANE, place // LANE]

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The CRC-32 of the bytes from ``begin`` to before ``end``, for each pair of places."""
        return self._at(end) ^ after_zeros(self._at(begin) ^ _ONES, end - begin) ^ _ONES
