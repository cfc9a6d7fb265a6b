"""Words and hashes of whole batches of texts, computed on their UTF-8 bytes.

Arrow hands a string column to a task as one block of bytes with an offset
per text.  The functions here work on that block directly, so a batch costs a
few array operations instead of a Python loop over words.

Hashes are 64 bits wide.  A range of bytes is hashed as a polynomial over its
bytes, from prefix sums, so any number of overlapping ranges costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes of text worked on at a time; one longer text is taken whole.
CHUNK_BYTES = 512 << 10


def chunks(column: pa.Array, limit: int = CHUNK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets); text ``i`` of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``.  A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield (row, stop, data[offsets[row]:offsets[stop]],
               offsets[row:stop + 1] - offsets[row])
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class RangeHash:
    """Hashes of byte ranges of one block of text."""

    def __init__(self, data: np.ndarray):
        # Sizes are rounded up so that the cached powers are shared.
        size = max(CHUNK_BYTES, 1 << max(0, len(data)).bit_length())
        power, self.inverse = _powers(size + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)],
                  out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range; equal bytes give equal hashes."""
        return mix((self.sums[ends] - self.sums[starts])
                   * self.inverse[starts])

    def sliding(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a run of texts start and end.

    Words are the runs of bytes between ``gaps`` and never span two texts.
    """
    inside = ~gaps[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a run of texts, with ASCII capitals made small.

    Words are the runs of bytes between ``gaps``, which is white space unless
    another table of bytes is given.  Returns the hashes in text order and,
    for each text, where its words begin (one more at the end).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets, gaps)
    return (RangeHash(LOWER[data]).of(starts, ends),
            np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.  Returns the hashes, sorted within each
    text, and where each text's shingles begin.
    """
    count = np.diff(begins)
    text = np.repeat(np.arange(len(count)), count)
    n = len(words) - size + 1
    if n > 0:
        rolled = words[:n].copy()
        for k in range(1, size):
            rolled = mix(rolled * np.uint64(BASE) + words[k:n + k])
        whole = text[:n] == text[size - 1:]
        hashes, owner = rolled[whole], text[:n][whole]
    else:
        hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = words[begins[short]].copy()
        for k in range(1, size - 1):
            more = count[short] > k
            own[more] = mix(own[more] * np.uint64(BASE)
                            + words[begins[short][more] + k])
        hashes = np.concatenate([hashes, mix(own + count[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[keep], owner[keep]
    return hashes, np.searchsorted(owner, np.arange(len(count) + 1))
