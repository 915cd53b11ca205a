"""Lossless coding of token ids: an adaptive range coder whose predictions mix three context orders.

Ids are cut into blocks that are coded on their own, so any block can be read
alone. All blocks of a call advance together, one id a step, as lanes of numpy
arrays. For each id there are three sources: the id that last followed the same
two ids, the one that last followed the same single id, and an order-0 model of
id magnitudes. How often each source was right so far in the block weighs them
into one distribution, which narrows the coder's range.

A block is ``<count, crc32 of the ids, words>`` as little-endian unsigned 32-bit
integers, followed by that many 32-bit words of code.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
_SLOTS = 1 << 10
_RENEWALS = {8, 24, *range(64, BLOCK, 64)}  # steps at which the weights take up new counts
_U = np.uint64
_LOW32, _FULL = _U(0xFFFFFFFF), _U(0xFFFFFFFFFFFFFFFF)

# An id is coded as its source and, within that, its place. Sources: the id after the same two, the one after the same single id, 17 magnitudes.
_SOURCES = 19
_SOURCE = np.full(65536, 2, np.int64)  # by magnitude
for _b in range(16):
    _SOURCE[1 << _b :] = _b + 3
_FIRST = np.concatenate([[0, 0, 0], 1 << np.arange(16)]).astype(np.uint64)  # smallest id of each source
_BITS = np.concatenate([[0, 0, 0, 0], np.arange(1, 16)]).astype(np.uint64)  # further bits that tell its ids apart


class _Model:
    """Predictions of every lane; encoder and decoder move it through the same states."""

    def __init__(self, lanes: int):
        self.lanes, self.lane, self.step = lanes, np.arange(lanes), 0
        self.slots = self.lane * _SLOTS
        self.after_two, self.after_one = np.zeros(lanes * _SLOTS, np.uint16), np.zeros(lanes * _SLOTS, np.uint16)
        self.before, self.last = np.zeros(lanes, np.uint16), np.zeros(lanes, np.uint16)
        # [source, do both predictions agree, lane]; the row after the last source ends its range.
        self.counts = np.ones((_SOURCES, 2, lanes), np.int32)
        self.counts[0], self.counts[1, 0] = 3, 2
        self.bounds = np.zeros((_SOURCES + 1, 2, lanes), np.int32)
        self._renew()

    def _renew(self) -> None:
        share = np.cumsum(self.counts, axis=0, dtype=np.int32)
        # Every source keeps at least 16 of 65,536 parts.
        self.bounds[1:] = share * (65536 - 16 * _SOURCES) // share[-1] + 16 * np.arange(1, _SOURCES + 1)[:, None, None]
        self.inner = self.bounds[1:-1].astype(np.uint16)

    def predict(self, n: int) -> None:
        last = self.last[:n]
        self.two_at = self.slots[:n] + ((last * np.uint16(5) + self.before[:n]) >> np.uint16(6))
        self.one_at = self.slots[:n] + (last >> np.uint16(6))
        self.two, self.one = self.after_two.take(self.two_at), self.after_one.take(self.one_at)
        self.same = self.two == self.one
        self.row = self.same * self.lanes + self.lane[:n]

    def share(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the range of each lane's source begins, and its width; counts the source."""
        at = source * (2 * self.lanes) + self.row
        bounds = self.bounds.reshape(-1)
        start = bounds.take(at)
        self.counts.reshape(-1)[at] += 4
        return start.astype(_U), (bounds[2 * self.lanes :].take(at) - start).astype(_U)

    def update(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.after_two[self.two_at] = self.after_one[self.one_at] = ids
        self.before[:n] = self.last[:n]
        self.last[:n] = ids * np.uint16(40503)
        self.step += 1
        if self.step in _RENEWALS:
            self._renew()


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes with a 32-bit word to shift out; cuts a range that lies across two of them."""
    at = np.flatnonzero(width <= _LOW32)
    width[at] = np.minimum(width[at], _LOW32 - (low[at] & _LOW32) + _U(1))
    return at


def encode(ids: np.ndarray) -> bytes:
    """Codes ids below 65,536 into blocks, joined."""
    if len(ids) and int(ids.max()) > 65535:
        raise ValueError("token ids must be below 65,536")
    ids = ids.astype(np.uint16)
    sizes = np.diff(np.append(np.arange(0, len(ids), BLOCK), len(ids)))
    if not len(sizes):
        return b""
    lanes, steps = len(sizes), int(sizes[0])
    table = np.zeros(lanes * steps, np.uint16)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, _U), np.full(lanes, _FULL)
    words, filled, model = np.zeros((steps + 2, lanes), np.uint32), np.zeros(lanes, np.int64), _Model(lanes)
    for t in range(steps):
        n = lanes if t < sizes[-1] else lanes - 1  # only the last block can be short
        model.predict(n)
        x = table[t, :n]
        source = _SOURCE.take(x)
        source[x == model.one] = 1
        source[x == model.two] = 0
        start, share = model.share(source)
        l, w = low[:n], width[:n]
        part = w >> _U(16)
        l += part * start
        part *= share
        part >>= _BITS.take(source)
        l += part * ((x - _FIRST.take(source)) * (source > 1))
        w[:] = part
        at = _settle(l, w)
        words[filled[at], at] = l[at] >> _U(32)
        filled[at] += 1
        l[at] <<= _U(32)
        w[at] <<= _U(32)
        model.update(x)
    every = np.arange(lanes)
    words[filled, every], words[filled + 1, every] = low >> _U(32), low & _LOW32
    words = np.ascontiguousarray(words.T)
    out = []
    for k in range(lanes):
        own = ids[k * BLOCK : k * BLOCK + sizes[k]]
        out += [struct.pack("<III", len(own), zlib.crc32(own.astype("<u2").tobytes()), filled[k] + 2), words[k, : filled[k] + 2].astype("<u4").tobytes()]
    return b"".join(out)


def decode(data: bytes) -> np.ndarray:
    """The ids of joined blocks; raises ValueError if a block's checksum doesn't hold."""
    heads, at = [], 0
    while at < len(data):
        count, crc, n = struct.unpack_from("<III", data, at)
        heads.append((count, crc, at + 12, n))
        at += 12 + 4 * n
    if not heads:
        return np.zeros(0, np.uint16)
    lanes, steps, last = len(heads), heads[0][0], heads[-1][0]
    words = np.zeros((max(h[3] for h in heads) + 1, lanes), np.uint32)
    for k, (_, _, start, n) in enumerate(heads):
        words[:n, k] = np.frombuffer(data, "<u4", n, start)
    low, width = np.zeros(lanes, _U), np.full(lanes, _FULL)
    code, read = words[0].astype(_U) << _U(32) | words[1], np.full(lanes, 2)
    table, model = np.zeros((steps, lanes), np.uint16), _Model(lanes)
    for t in range(steps):
        n = lanes if t < last else lanes - 1
        model.predict(n)
        l, w, c = low[:n], width[:n], code[:n]
        part = w >> _U(16)
        place = np.minimum((c - l) // part, _U(65535)).astype(np.uint16)
        passed = np.where(model.same, model.inner[:, 1, :n], model.inner[:, 0, :n]) <= place
        source = passed.view(np.int8).sum(axis=0, dtype=np.int8).astype(np.int64)
        start, share = model.share(source)
        l += part * start
        part *= share
        bits = _BITS.take(source)
        part >>= bits
        more = np.minimum((c - l) // part, (_U(1) << bits) - _U(1))
        l += part * more
        w[:] = part
        x = (_FIRST.take(source) + more).astype(np.uint16)
        np.copyto(x, model.one, where=source == 1)
        np.copyto(x, model.two, where=source == 0)
        at = _settle(l, w)
        code[at] = code[at] << _U(32) | words[np.minimum(read[at], len(words) - 1), at]  # damaged code may ask for more
        read[at] += 1
        l[at] <<= _U(32)
        w[at] <<= _U(32)
        table[t, :n] = x
        model.update(x)
    ids = table.T.reshape(-1)[: steps * (lanes - 1) + last]
    for k, (count, crc, _, _) in enumerate(heads):
        if zlib.crc32(ids[k * steps : k * steps + count].astype("<u2").tobytes()) != crc:
            raise ValueError(f"block {k} is damaged")
    return ids
