"""Words of whole batches of texts as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return."""

from __future__ import annotations

import string

import numpy as np

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = 4096

#: ASCII letters, and ASCII punctuation.
LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
LETTER[list(string.ascii_letters.encode())] = True
MARK[list(string.punctuation.encode())] = True
#: Maps bytes to lower case (ASCII letters) and punctuation to spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[list(string.ascii_uppercase.encode())] += 32
PLAIN[list(string.punctuation.encode())] = 0x20


def numbers(seed: int, count: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE, _PLACE, _FAR = numbers(1, 256), numbers(2, _PLACES), numbers(3, 1)[0]
_BYTE[_WHITE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(32))


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word of the texts, and each text's number of words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    solid = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:-1]
    end = solid.copy()
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.diff(np.searchsorted(starts, offsets))


def hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that begins at ``starts`` (white space counts nothing)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = _BYTE[data[starts[0]:]] * _PLACE[place % _PLACES]
    if (longest := int(lengths.max())) > _PLACES:   # places repeat after so many bytes, their factors don't
        terms *= np.cumprod(np.append(np.uint64(1), np.full(longest // _PLACES, _FAR)))[place // _PLACES]
    return mix(np.add.reduceat(terms, starts - starts[0]))


def runs(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order; the last
    ``length - 1`` places hold no full run and are left out."""
    step = numbers(seed, 1)[0]
    total, done, block, size = None, 0, words, 1
    while True:
        if length & size:
            part = block[done:len(words) - length + done + 1]
            total = part.copy() if total is None else total * power_of(step, size) + part
            done += size
        if done == length:
            return mix(total)
        block = block[:-size] * power_of(step, size) + block[size:]
        size *= 2


def power_of(base: np.uint64, exponent: int) -> np.uint64:
    return np.uint64(pow(int(base), exponent, 1 << 64))
