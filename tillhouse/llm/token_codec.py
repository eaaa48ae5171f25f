"""A context-mixing range coder for blocks of token ids.

A block is cut into lanes that are coded side by side, so that each step is a few
numpy operations on all lanes. Three models predict the next id of every lane:
order 2 and order 1 name the id that last followed the two ids, or the id, before;
order 0 gives each id a share by its count so far. How far the first two are trusted
is learned for each pair of their recent successes. The mixed shares drive a range
coder with 64-bit intervals. All of it starts anew in each block, and a block
carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
HEADER = struct.Struct("<4sQIII")  # magic, ids, lanes, vocabulary, crc32 of the ids as uint32
LANES, LEAST_STEPS = 4096, 128
MIX_BITS, ID_BITS = 16, 24
PAIR_BITS = 18
#: Shares are recomputed after steps 1, 2, 4, ... and then every so many.
REFRESH = 32
WORD = np.uint64(1 << 32)
#: The least share of an id, and the width of the steps in which an id is looked up.
LEAST_SHARE, LOOKUP_BITS = 64, 8


class _Mixer:
    """The three models and their trust, shared by all lanes of a block."""

    def __init__(self, lanes: int, vocabulary: int) -> None:
        # The id that came last, times 4, plus how often in a row it was right (0 to 3).
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << PAIR_BITS, np.int32)
        self.counts = np.zeros(vocabulary, np.int64)
        self.outcomes = np.ones((32, 3), np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.steps, self.seen = 0, []
        self._refresh()

    def _refresh(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            self.seen = []
        free = (1 << ID_BITS) - LEAST_SHARE * len(self.counts)
        shares = LEAST_SHARE + self.counts * free // max(int(self.counts.sum()), 1)
        self.bounds = np.concatenate([[0], np.cumsum(shares)]).astype(np.uint64)
        self.bounds[-1] = 1 << ID_BITS
        self.lookup = None
        trust = 1 + self.outcomes * ((1 << MIX_BITS) - 3) // self.outcomes.sum(axis=1, keepdims=True)
        # Where the share of each outcome begins: order 2 is right, order 1 is right, neither.
        mix = np.zeros((32, 4), np.uint64)
        mix[:, 1:3] = np.cumsum(trust[:, :2], axis=1)
        mix[:, 3] = 1 << MIX_BITS
        self.mix = mix.ravel()

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids in whose shares the values lie."""
        if self.lookup is None:
            # How many bounds are at or below each step.
            above = (self.bounds + np.uint64((1 << LOOKUP_BITS) - 1)) >> np.uint64(LOOKUP_BITS)
            self.lookup = np.cumsum(np.bincount(above.view(np.int64), minlength=1 << (ID_BITS - LOOKUP_BITS))) - 1
        found = self.lookup.take(value >> np.uint64(LOOKUP_BITS))
        for _ in range((1 << LOOKUP_BITS) // LEAST_SHARE):
            found += value >= self.bounds.take(found + 1)
        return found

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of order 2, ids of order 1, where the lane's shares begin in ``mix``)."""
        two, one = self.after_two.take(self.pair), self.after_one.take(self.last)
        self.sure = two & 3, one & 3
        two >>= 2
        one >>= 2
        self.row = self.sure[0] * 4 + self.sure[1] + 16 * (one == two)
        return two, one, self.row * 4

    def learn(self, ids: np.ndarray, two_right: np.ndarray, one_right: np.ndarray, outcome: np.ndarray) -> None:
        self.outcomes += np.bincount(self.row * 3 + outcome, minlength=96).reshape(32, 3)
        self.after_two[self.pair] = ids * 4 + np.minimum(self.sure[0] + 1, 3) * two_right
        self.after_one[self.last] = ids * 4 + np.minimum(self.sure[1] + 1, 3) * one_right
        self.pair = ((self.last * 0x9E3779B1 + ids * 0x85EBCA77) >> 12) & ((1 << PAIR_BITS) - 1)
        self.last = ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self._refresh()


class _Interval:
    """The current interval of each lane's range coder."""

    def __init__(self, lanes: int) -> None:
        self.low = np.zeros(lanes, np.uint64)
        self.size = np.full(lanes, (1 << 64) - 1, np.uint64)

    def narrow(self, lanes: np.ndarray | slice, unit: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes a share of the lanes' intervals. Returns the lanes with a settled word, and the words."""
        low, size = self.low[lanes] + unit * start, unit * (stop - start)
        small = np.flatnonzero(size < WORD)
        l, s = low[small], size[small]
        # An interval across a word's edge is cut at the edge: then its upper word is settled.
        to_edge = WORD - (l & np.uint64(0xFFFFFFFF))
        low[small], size[small] = l << np.uint64(32), np.minimum(s, to_edge) << np.uint64(32)
        self.low[lanes], self.size[lanes] = low, size
        return (small if isinstance(lanes, slice) else lanes[small]), l >> np.uint64(32)


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """The ids (each below ``vocabulary``) as one block; there may be none."""
    lanes, steps = _shape(len(ids))
    padded = np.zeros(lanes * steps, np.int64)
    padded[: len(ids)] = ids
    mixer, interval, everyone = _Mixer(lanes, vocabulary), _Interval(lanes), slice(None)
    who, words = [], []
    for now in np.ascontiguousarray(padded.reshape(lanes, steps).T):
        two, one, row = mixer.predict()
        two_right, one_right = now == two, now == one
        outcome = np.where(two_right, 0, np.where(one_right, 1, 2))
        out = interval.narrow(everyone, interval.size >> np.uint64(MIX_BITS), mixer.mix.take(row + outcome), mixer.mix.take(row + outcome + 1))
        who.append(out[0])
        words.append(out[1])
        missed = np.flatnonzero(outcome == 2)
        own = now[missed]
        out = interval.narrow(missed, interval.size[missed] >> np.uint64(ID_BITS), mixer.bounds[own], mixer.bounds[own + 1])
        who.append(out[0])
        words.append(out[1])
        mixer.learn(now, two_right, one_right, outcome)
    rest = np.arange(lanes)
    who += [rest, rest]
    words += [interval.low >> np.uint64(32), interval.low & np.uint64(0xFFFFFFFF)]
    lane = np.concatenate(who).astype(np.uint16)
    stream = np.concatenate(words).astype("<u4")[np.argsort(lane, kind="stable")]
    check = zlib.crc32(ids.astype("<u4").tobytes())
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    return HEADER.pack(MAGIC, len(ids), lanes, vocabulary, check) + sizes.tobytes() + stream.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block, as little-endian unsigned 32-bit integers.

    Raises ValueError if the block is damaged.
    """
    magic, n, lanes, vocabulary, check = HEADER.unpack_from(block)
    if magic != MAGIC or (lanes, 4) != (_shape(n)[0], len(magic)):
        raise ValueError("this is no block of token ids")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    stream = np.frombuffer(block, "<u4", -1, HEADER.size + 4 * lanes).astype(np.uint64)
    if sizes.sum() != len(stream):
        raise ValueError("a block of token ids is cut short")
    at = np.cumsum(sizes) - sizes
    code = (stream[at] << np.uint64(32)) | stream[at + 1]
    at += 2
    mixer, interval, everyone = _Mixer(lanes, vocabulary), _Interval(lanes), slice(None)
    top = len(stream) - 1

    def refill(who: np.ndarray) -> None:
        code[who] = (code[who] << np.uint64(32)) | stream[np.minimum(at[who], top)]
        at[who] += 1

    found = np.zeros((_shape(n)[1], lanes), np.int64)
    for now in found:
        two, one, row = mixer.predict()
        unit = interval.size >> np.uint64(MIX_BITS)
        value = (code - interval.low) // unit
        outcome = (value >= mixer.mix.take(row + 1)).astype(np.int64) + (value >= mixer.mix.take(row + 2))
        refill(interval.narrow(everyone, unit, mixer.mix.take(row + outcome), mixer.mix.take(row + outcome + 1))[0])
        now[:] = np.where(outcome == 0, two, one)
        missed = np.flatnonzero(outcome == 2)
        unit = interval.size[missed] >> np.uint64(ID_BITS)
        value = (code[missed] - interval.low[missed]) // unit
        own = mixer.find(np.minimum(value, np.uint64((1 << ID_BITS) - 1)))
        refill(interval.narrow(missed, unit, mixer.bounds[own], mixer.bounds[own + 1])[0])
        now[missed] = own
        mixer.learn(now.copy(), now == two, now == one, outcome)
    ids = np.ascontiguousarray(found.T).ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("the checksum of a block of token ids is wrong")
    return ids
