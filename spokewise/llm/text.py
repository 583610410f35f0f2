"""Words and word hashes of many texts at once, for operators that read whole corpora in Python.

Texts arrive as Arrow string columns. Instead of splitting one Python string after another, a
block of texts is scanned as one byte array: white space marks word borders, and a word's 64-bit
hash is the difference of two running sums. A block holds a few megabytes, so memory stays bounded
however long the column is; a single longer text is a block of its own.

A word is a longest run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. A to Z are lower-cased; other letters stay as they are. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, by which a hash forgets where its word stands."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, BLOCK_BYTES + 1)), _STEP, np.uint64)
        steps[1] = _STEP_INVERSE
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


@dataclass
class Block:
    """Consecutive texts of a column: bytes, borders of texts, and borders of words."""

    first: int  # row of the first text in the column
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts
    ends: np.ndarray  # and ends
    bounds: np.ndarray  # number of the first word of each text, and of all words

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """For each word, which text of the block it is in."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word; equal words have equal hashes."""
        power, inverse = _powers_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODE[self.data] * power[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES, separators: np.ndarray = _SPACE) -> Iterator[Block]:
    """The column's texts in blocks of ``most`` bytes or one text; ``separators`` marks the bytes between words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield _block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], separators)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Block:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    where = np.flatnonzero(starts)
    return Block(first, data, offsets, where, np.flatnonzero(ends) + 1, np.searchsorted(where, offsets))


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the number of the first of each text.

    ``words`` are word hashes and ``bounds`` the first word of each text, as in ``Block``. A text
    of fewer words, but not none, has one run: its whole sequence.
    """
    counts = np.diff(bounds)
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += words[k : k + len(total)] * factor
            factor = np.uint64((int(factor) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF)
    total = mix(total)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    out = np.empty(first[-1], np.uint64)
    for t in np.flatnonzero(counts):
        a, b = first[t], first[t + 1]
        if counts[t] >= size:
            out[a:b] = total[bounds[t] : bounds[t] + b - a]
        else:
            h = np.uint64(counts[t])
            for w in words[bounds[t] : bounds[t + 1]]:
                h = mix((h ^ w)[None])[0]
            out[a] = h
    return out, first
