"""A compact binary format for token ids: adaptive context mixing and range coding.

A block holds ``count`` ids, coded independently of all others:

    "TIDB", count, vocabulary size, lanes, checksum, number of words (each a
    little-endian unsigned 32-bit integer), the number of words of each
    lane, then the words of all lanes (unsigned 16-bit integers).

The ids are split into ``lanes`` equal runs. All lanes move forward together,
one id each per step, so that every step is a handful of array operations; they share
one model, which learns from a step's ids after the step. The checksum is the CRC-32 of
the ids as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1_000_000
_HEADER = struct.Struct("<4s5I")
_MAGIC = b"TIDB"

_STEPS = 250  # ids in a lane; no power of two, which would map a column of lanes to a few cache lines
_SCALE = 26  # bits of the probabilities that the coder takes
_BASE = 20  # bits of the order-0 frequencies
_TRUST = 3  # bits for how often in a row a prediction was right
_HISTORY = 16  # bits of the order-2 table's index
_U = np.uint64


class _Model:
    """Mixes three predictions of the next id into one distribution.

    Order 0 gives each id its frequency so far. Orders 1 and 2 each name the id
    that followed the last one or two ids before, and how often in a row that
    was right. How often predictions with such records have come true in this
    block decides their shares of the probability; order 0 gets the rest. The shares
    come first in the distribution, order 2 ahead of order 1.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self._counts = np.zeros(vocabulary, np.int64)
        self._owners = None
        self._step = 0
        self._last = np.zeros(lanes, np.int64)
        self._before = np.zeros(lanes, np.int64)
        # An expected id, then its trust in the lowest bits, by the ids before.
        self._first, self._second = np.zeros(vocabulary, np.int32), np.zeros(1 << _HISTORY, np.int32)
        self._outcomes = np.tile([30.0, 1.0, 1.0, 0.0], (1 << 2 * _TRUST, 1))
        self._frequencies()

    def _frequencies(self) -> None:
        """Cumulative order-0 frequencies; every id keeps at least one part."""
        room = (1 << _BASE) - len(self._counts)
        total = np.cumsum(self._counts + (self._step == 0))
        self._below = np.zeros(len(total) + 1, np.int64)
        self._below[1:] = total * (room / total[-1])
        self._below[1:] += np.arange(1, len(total) + 1)
        self._owners = None

    def predict(self) -> None:
        """Set what orders 1 and 2 expect in each lane, and their shares."""
        self._place = self._last * 40503 + self._before & (1 << _HISTORY) - 1
        one, two = self._first[self._last], self._second[self._place]
        self._expected = one, two
        self._guess = one >> _TRUST, two >> _TRUST
        mask = (1 << _TRUST) - 1
        self._kind = (two & mask) << _TRUST | one & mask
        shares = self._outcomes[:, 1:3] / self._outcomes.sum(axis=1, keepdims=True) * ((1 << _SCALE) * 0.98)
        shares = np.maximum(shares.astype(np.int64), 1)
        self._share = shares[:, 0][self._kind], shares[:, 1][self._kind]
        self._rest = ((1 << _SCALE) - shares.sum(axis=1))[self._kind]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the distribution begins, and its size."""
        one, two = self._share
        self._ids = ids.astype(np.int32)
        self._hit = self._guess[0] == self._ids, self._guess[1] == self._ids
        low = self._rest * self._below[ids] >> _BASE
        size = (self._rest * self._below[ids + 1] >> _BASE) - low
        low = np.where(self._hit[1], 0, np.where(self._hit[0], two, low + one + two))
        return low, np.where(self._hit[1], two, np.where(self._hit[0], one, size))

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose part holds each point of the distribution."""
        one, two = self._share
        plain = np.maximum(point - one - two, 0)
        # The last id that begins at or under the point. Both numbers are exact as floats.
        target = (((plain + 1 << _BASE) - 1) / self._rest).astype(np.int64)
        if self._owners is None:  # the id of each part of the order-0 frequencies
            self._owners = np.repeat(np.arange(len(self._counts), dtype=np.int32), np.diff(self._below))
        ids = self._owners[np.minimum(target, len(self._owners) - 1)]
        return np.where(point < two, self._guess[1], np.where(point < one + two, self._guess[0], ids))

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last passed to ``interval``."""
        result = np.where(self._hit[1], 2, self._hit[0])
        self._outcomes += np.bincount(self._kind << 2 | result, minlength=self._outcomes.size).reshape(-1, 4)
        mask, fresh = (1 << _TRUST) - 1, self._ids << _TRUST
        for table, at, old, hit in zip((self._first, self._second), (self._last, self._place), self._expected, self._hit, strict=True):
            trust = old & mask
            table[at] = np.where(hit, old + (trust < mask), np.where(trust < 2, fresh, old - 1))
        np.add.at(self._counts, ids, 1)
        self._before, self._last = self._last, ids
        self._step += 1
        if self._step & 15 == 0 or self._step & self._step - 1 == 0:
            self._frequencies()


def _lanes(count: int) -> int:
    return max(1, -(-count // _STEPS))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """``ids``, all under ``vocabulary``, as one block."""
    lanes, count = _lanes(len(ids)), len(ids)
    steps = -(-count // lanes)
    table = np.zeros(lanes * steps, np.int32)
    table[:count] = ids
    table = table.reshape(lanes, steps).T.copy()
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 1 << 48, _U)
    words = np.zeros((2 * steps + 4, lanes), np.uint32)  # few of which are ever touched
    used = np.zeros(lanes, np.int64)

    def put(which: np.ndarray) -> None:
        # Bit 16 of a word is a carry into the word before; it is added at the end.
        words[used[which], which] = low[which] >> _U(32)
        used[which] += 1
        low[which] = (low[which] & _U(0xFFFFFFFF)) << _U(16)

    for step in range(steps):
        now = table[step].astype(np.int64)
        model.predict()
        begin, size = model.interval(now)
        unit = span >> _U(_SCALE)
        low += unit * begin.astype(_U)
        span = unit * size.astype(_U)
        while len(short := np.flatnonzero(span < 1 << 32)):
            put(short)
            span[short] <<= _U(16)
        model.learn(now)
    for _ in range(3):
        put(np.arange(lanes))
    words = words[: used.max()]
    for at in range(len(words) - 1, 0, -1):
        words[at - 1] += words[at] >> 16
    flat = np.ascontiguousarray(words.astype("<u2").T)[np.arange(len(words)) < used[:, None]]
    head = _HEADER.pack(_MAGIC, count, vocabulary, lanes, zlib.crc32(np.asarray(ids).astype("<u4").tobytes()), len(flat))
    return head + used.astype("<u2").tobytes() + flat.tobytes()


def block_size(data: bytes, at: int = 0) -> int:
    """Bytes of the block that begins at ``at``."""
    _, _, _, lanes, _, words = _HEADER.unpack_from(data, at)
    return _HEADER.size + 2 * lanes + 2 * words


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``at``; raises ``ValueError`` if it is damaged."""
    magic, count, vocabulary, lanes, checksum, words = _HEADER.unpack_from(data, at)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    used = np.frombuffer(data, "<u2", lanes, at + _HEADER.size).astype(np.int64)
    flat = np.concatenate([np.frombuffer(data, "<u2", words, at + _HEADER.size + 2 * lanes), [0]]).astype(_U)
    place = np.cumsum(used) - used
    steps = -(-count // lanes)
    table = np.zeros((steps, lanes), np.uint32)
    model = _Model(vocabulary, lanes)
    code, span = np.zeros(lanes, _U), np.full(lanes, 1 << 48, _U)
    for _ in range(3):
        code = code << _U(16) | flat[place]
        place += 1
    for step in range(steps):
        model.predict()
        unit = span >> _U(_SCALE)
        now = model.find(np.minimum((code / unit).astype(np.int64), (1 << _SCALE) - 1)).astype(np.int64)
        begin, size = model.interval(now)
        code -= unit * begin.astype(_U)
        span = unit * size.astype(_U)
        while len(short := np.flatnonzero(span < 1 << 32)):
            code[short] = code[short] << _U(16) | flat[np.minimum(place[short], words)]
            place[short] += 1
            span[short] <<= _U(16)
        table[step] = now
        model.learn(now)
    ids = table.T.reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block: its checksum differs")
    return ids
