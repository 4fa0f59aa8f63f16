"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

Texts are read straight from their UTF-8 bytes.  Every character outside ASCII
is made of bytes from 0x80 up, so a word class given by ASCII characters can
be tested byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
_KEEP_CASE = _BYTES
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Words are runs without ASCII white space.
SPACED = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
#: Words are runs of digits, ASCII letters and characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)
#: Runs without ASCII white space, parted also where an ASCII letter or digit meets an ASCII mark other than '.
LETTERS_OR_MARKS = np.where(~SPACED, 0, np.where((_BYTES >= 128) | (_BYTES < 32) | np.isin(_BYTES, list(b"'\x7f")), 3, np.where(ALPHANUMERIC, 1, 2)))

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _BLOCK, side="right")))
        low, high = int(start[at]), int(end[stop - 1])
        size = high - low
        up, down = _powers(max(_BLOCK, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[low:high]] * up[:size], out=total[1:])
        first = start[at:stop] - low
        out[at:stop] = mix((total[end[at:stop] - low] - total[first]) * down[first])
        at = stop
    return out


class Words(NamedTuple):
    """The words of some consecutive texts.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of text ``first + i``, and
    ``edges[i]`` to ``edges[i + 1]`` its bytes; ``start`` and ``end`` point
    into ``data``, the texts' bytes.
    """

    first: int
    bounds: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text, from 0."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def hashes(self, lower: bool = False) -> np.ndarray:
        return hash_spans(_LOWER[self.data] if lower else self.data, self.start, self.end)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:  # filling copies all texts
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return bounds, np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)


def words(
    texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = True, block: int = _BLOCK
) -> Iterator[Words]:
    """The words of ``texts``, in blocks of whole texts of about ``block`` bytes.

    A text longer than a block is a block of its own.  ``kind`` has 0 for the
    bytes outside words; a word also ends where kinds 1 and 2 meet.  ``lower``
    turns A-Z, and no other letter, into lower case.
    """
    kind = kind.astype(np.uint8)
    bounds, data = text_buffers(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block, side="right")) - 1)
        stop = min(stop, len(texts))
        own = bounds[at : stop + 1] - bounds[at]
        part = (_LOWER if lower else _KEEP_CASE)[data[bounds[at] : bounds[stop]]]
        kinds = np.zeros(len(part) + 2, dtype=np.uint8)
        kinds[1:-1] = kind[part]
        # 0 beside anything, and 1 beside 2, part two bytes; so does the edge of a text
        parted = ((kinds[:-1] ^ kinds[1:]) == 3) | (kinds[:-1] == 0) | (kinds[1:] == 0)
        parted[own] = True
        here = kinds[1:-1] > 0
        start = np.flatnonzero(here & parted[:-1])
        end = np.flatnonzero(here & parted[1:]) + 1
        yield Words(at, np.searchsorted(start, own), own, start, end, part)
        at = stop


class WordSlots:
    """Numbers distinct words in the order in which they are added, in 12 bytes a word."""

    def __init__(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)  # hashes in order
        self.slots = np.empty(0, dtype=np.uint32)

    def __len__(self) -> int:
        return len(self.known)

    def _find(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.known, distinct)
        inside = np.minimum(at, max(0, len(self.known) - 1))
        return at, self.known[inside] == distinct if len(self.known) else np.zeros(len(distinct), dtype=bool)

    def new(self, distinct: np.ndarray) -> np.ndarray:
        """Where ``distinct`` has words without a number."""
        return np.flatnonzero(~self._find(distinct)[1])

    def add(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.slots = np.insert(self.slots, at, (len(self.known) + order).astype(np.uint32))
        self.known = np.insert(self.known, at, hashes[order])

    def of(self, distinct: np.ndarray) -> np.ndarray:
        return self.slots[self._find(distinct)[0]].astype(np.int64)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, text bounds aside."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + size]
    return mix(out)
