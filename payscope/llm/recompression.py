"""Locally consistent naming of word sequences, in NumPy.

Words get 64-bit names from their bytes. Rounds of recompression then replace runs
of one name, and pairs of names, by new names. A pair is replaced when a bit of its
first name says "left" and one of its second says "right", so equal stretches of words
are cut and named alike wherever they occur, except near their ends. New names are
hashes of what they stand for: every task gives the same stretch the same name.

For each name it is known which words its making depended on. Of a window of words,
those names count whose words of this kind all lie inside it: they are the same for
every occurrence of the window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

ROUNDS = 3
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)
FAR = np.int64(1 << 40)
# Sums of powers can be made to agree for long words, so those are named by XXH64.
LONG_WORD = 16
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """Hashes of any range of a sequence, from sums of its values times powers of a base."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.r_[np.uint64(0), np.cumsum(values * _powers(base, len(values))[:-1], dtype=np.uint64)]
        self.inverse = _powers(pow(base, -1, 1 << 64), len(values))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start] + (stop - start).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts in a row: their names, and where each text's words begin."""

    names: np.ndarray
    first: np.ndarray  # one more than there are texts

    @staticmethod
    def of(texts: list[bytes]) -> Words:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        edge = np.diff(np.r_[True, SPACE[data]].view(np.int8))
        start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        values = mixed(np.arange(1, 257, dtype=np.uint64))[data]
        names = RangeHash(values, BYTE_BASE).of(start, stop)
        long_ = np.flatnonzero(stop - start > LONG_WORD)
        whole = data.data
        names[long_] = [xxhash.xxh64_intdigest(whole[a:b]) for a, b in zip(start[long_].tolist(), stop[long_].tolist())]
        return Words(names, np.searchsorted(start, np.r_[0, np.cumsum(sizes)]))


@dataclass
class Level:
    """Names in text order, and the first and last word that each depends on."""

    names: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _name_runs(at: Level) -> Level:
    """Replace every run of one name; its ends show only beside other names."""
    same_text = at.text[1:] == at.text[:-1]
    starts = np.flatnonzero(np.r_[True, (at.names[1:] != at.names[:-1]) | ~same_text])
    stops = np.r_[starts[1:], len(at.names)]
    length = (stops - starts).astype(np.uint64)
    names = np.where(length > 1, mixed(at.names[starts] + length), at.names[starts])
    text = at.text[starts]
    joined = text[1:] == text[:-1]
    low = np.r_[-FAR, np.where(joined, at.high[starts[1:] - 1], -FAR)]
    high = np.r_[np.where(joined, at.low[starts[1:]], FAR), FAR]
    return Level(names, text, low, high)


def _name_pairs(at: Level, turn: int) -> Level:
    """Replace every pair of a "left" and a "right" name."""
    left = (mixed(at.names + np.uint64(turn)) >> np.uint64(40)) & np.uint64(1) == 1
    next_to = at.text[1:] == at.text[:-1]
    # A left name depends on what follows it, a right one on what precedes it.
    low = np.where(left, at.low, np.r_[-FAR, np.where(next_to, at.low[:-1], -FAR)])
    high = np.where(left, np.r_[np.where(next_to, at.high[1:], FAR), FAR], at.high)
    pair = np.flatnonzero(left[:-1] & ~left[1:] & next_to)
    names = at.names.copy()
    names[pair] = mixed(at.names[pair] * np.uint64(WORD_BASES[0]) + at.names[pair + 1])
    low[pair], high[pair] = at.low[pair], at.high[pair + 1]
    stay = np.ones(len(names), bool)
    stay[pair + 1] = False
    return Level(names[stay], at.text[stay], low[stay], high[stay])


def _leftmost_smallest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Position of the smallest value in each non-empty range, the first of equals."""
    table, width = np.arange(len(values)), 1
    out = start.copy()
    size = stop - start
    while len(size) and width <= size.max():
        now = np.flatnonzero((size >= width) & (size < 2 * width))
        a, b = table[start[now]], table[stop[now] - width]
        out[now] = np.where(values[b] < values[a], b, a)
        if len(table) <= width:
            break
        a, b = table[:-width], table[width:]
        table, width = np.where(values[b] < values[a], b, a), 2 * width
    return out


def window_anchors(words: Words, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (by first word) with the key and the place of a name inside each.

    The name is one of the highest level that has any in the window. Its key is a
    hash of all words it depends on. Equal windows have equal keys.
    """
    n = len(words.names)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.arange(max(0, n - window + 1))
    start = start[text[start] == text[start + window - 1]] if len(start) else start
    here = np.arange(n)
    levels = [Level(words.names, text, here, here)]
    if len(start):
        levels.append(_name_runs(levels[0]))
        for turn in range(rounds):
            levels.append(_name_pairs(levels[-1], turn))
    ranges = RangeHash(words.names, WORD_BASES[0])
    key, place = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64)
    open_ = np.arange(len(start))
    for number in range(len(levels) - 1, -1, -1):
        at = levels[number]
        inside = np.flatnonzero((at.low >= 0) & (at.high < FAR))
        low, high = at.low[inside], at.high[inside]
        a = np.searchsorted(low, start[open_])
        b = np.searchsorted(high, start[open_] + window)
        some = b > a
        if some.any():
            hashes = ranges.of(low, high + 1) + np.uint64(number)
            best = _leftmost_smallest(mixed(hashes), a[some], b[some])
            key[open_[some]], place[open_[some]] = hashes[best], number * FAR + inside[best]
            open_ = open_[~some]
        if not len(open_):
            break
    return start, key, place


def stretch_hashes(words: Words, start: np.ndarray, size: np.ndarray, window: int) -> np.ndarray:
    """Hashes of stretches of ``size`` windows each, made of the hashes of all their windows."""
    each = np.arange(max(0, len(words.names) - window + 1))
    hashed = RangeHash(words.names, WORD_BASES[0]).of(each, each + window)
    return RangeHash(mixed(hashed), WORD_BASES[1]).of(start, start + size)


def window_hashes(words: Words, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes, of 64 and 32 bits, of the windows that begin at these words."""
    first = RangeHash(words.names, WORD_BASES[0]).of(start, start + window)
    second = RangeHash(mixed(words.names), WORD_BASES[1]).of(start, start + window)
    return first, (second >> np.uint64(32)).astype(np.uint32)
