"""Words of many texts at once, as numpy arrays of places and hashes.

Texts lie one after the other in one buffer of UTF-8 bytes.  A prefix polynomial over
the buffer gives the hash of any stretch from its two ends (Rabin and Karp), so no
word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed together; a text is only cut at a break.
CHUNK = 1_000_000
WORD, BLANK, BREAK = 0, 1, 2


def kinds(blanks: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte value is: part of a word, between words, or between pieces of text."""
    table = np.zeros(256, dtype=np.uint8)
    table[list(blanks)], table[list(breaks)] = BLANK, BREAK
    return table


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the given ones."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each ``values[start:end]``; equal stretches have equal hashes."""
    size = 1 << int(len(values)).bit_length()
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(BASE, size)[:len(values)], out=prefix[1:])
    return mixed((prefix[ends] - prefix[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts])


@dataclass
class Words:
    """The words of some texts: first byte, end, text number and piece number of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray

    def hashes(self) -> np.ndarray:
        return stretch_hashes(self.data.astype(np.uint64) + np.uint64(1), self.start, self.end)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def texts_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each text starts (and the last ends)."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of a binary column without nulls, some ``CHUNK`` bytes at a time."""
    data, offsets = texts_and_offsets(column)
    if not len(data):
        return
    kind = table[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    cuts = np.flatnonzero(first[:-1] | (kind == BREAK))
    at = 0
    while at < len(data):
        after = np.searchsorted(cuts, at + CHUNK)
        end = int(cuts[after]) if after < len(cuts) else len(data)
        word, new = kind[at:end] == WORD, first[at:end + 1].copy()
        new[0] = new[-1] = True
        start = np.flatnonzero(word & (new[:-1] | ~np.append(False, word[:-1])))
        stop = np.flatnonzero(word & (new[1:] | ~np.append(word[1:], False))) + 1
        piece = np.cumsum(new[:-1] | (kind[at:end] == BREAK))[start]
        yield Words(data[at:end], start, stop, np.searchsorted(offsets, start + at, side="right") - 1, piece)
        at = end
