"""Words and word windows of many texts as 64-bit hashes, by array operations.

A word is a longest run of bytes other than the ASCII white space characters (space and
0x09 to 0x0D). Its hash depends on its bytes alone, and a window's on its words alone, so
equal word sequences have equal hashes in any document, task or run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_PART = 1 << 17  # bytes hashed at a time, so that the arrays stay in the processor's cache
_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers never vanish
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_NEXT_WORD = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers_for(size: int, base: int) -> np.ndarray:
    return powers(np.uint64(base), size)


def _powers_to(n: int, base: np.uint64) -> np.ndarray:
    """The first n powers, cut from a kept array of a rounded size."""
    return _powers_for(1 << max(n, _PART).bit_length(), int(base))[:n]


@dataclass
class Words:
    """Words of consecutive texts: hash, text number, and first and last byte + 1 in ``data``."""

    data: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a large_binary array without nulls; ``lower`` folds A-Z for the hashes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    parts, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _PART, "right")) - 1)
        parts.append(_part(data[offsets[at] : offsets[to]], offsets[at : to + 1], at, lower))
        at = to
    empty = np.zeros(0, np.int64)
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [empty.view(np.uint64), empty, empty, empty]
    return Words(data, *columns)


def _part(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool) -> tuple:
    """Hashes, text numbers, starts and ends of the words of some texts."""
    base, n = offsets[0], len(data)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0] - base
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, starts
    stops = ~inside
    stops[edge] = True  # a word ends where the next text begins
    stops[1:] &= inside[:-1]  # of the stops, those that end a word
    ends = np.flatnonzero(np.append(stops[1:], inside[-1])) + 1
    # Sums of byte values times powers of an odd number: a word's own sum is the difference of
    # two running sums, moved to power 0 by the inverse power of its place.
    value = _BYTE[_LOWER[data] if lower else data]
    value *= _powers_to(n, _STEP)
    value = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
    total = (value[ends] - value[starts]) * _powers_to(n, _BACK)[starts]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets - base)))
    return mixed(total), text + first, starts + base, ends + base


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words: sums over doubled windows.

    The window of 2k words from i on is that of k words from i on and from i + k on.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, doubled, size, done = powers(_NEXT_WORD, length + 1), words, 1, 0
    total = np.zeros(n, np.uint64)
    while done < length:
        if length & size:
            total += doubled[done : done + n] * power[done]
            done += size
        if done < length:
            doubled = doubled[:-size] + doubled[size:] * power[size]
            size *= 2
    return mixed(total)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle hash) pairs, in that order.

    A text of fewer words than ``length`` has its whole sequence as its one shingle.
    """
    whole = window_hashes(words.hash, length)
    kept = words.text[: len(whole)] == words.text[length - 1 :] if len(whole) else np.zeros(0, bool)
    text, value = [words.text[: len(whole)][kept]], [whole[kept]]
    counts = np.bincount(words.text) if len(words.text) else np.zeros(0, np.int64)
    firsts = np.cumsum(counts) - counts
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        total = np.zeros(len(short), np.uint64)
        for k, power in enumerate(powers(_NEXT_WORD, n)):
            total += words.hash[firsts[short] + k] * power
        text.append(short)
        value.append(mixed(total + np.uint64(n)))
    text, value = np.concatenate(text), np.concatenate(value)
    if length > 1:  # the short texts come last
        order = np.argsort(text, kind="stable")
        text, value = text[order], value[order]
    ends = np.flatnonzero(np.diff(text, append=-1)) + 1
    own = [np.unique(value[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)]
    sizes = [len(x) for x in own]
    return np.repeat(text[ends - 1], sizes), np.concatenate([value[:0], *own])
