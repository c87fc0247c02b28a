"""Word hashes for whole Arrow batches of texts.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Words are hashed to 64 bits with one random multiplier per byte
position (multilinear hashing), so a batch of texts is hashed with a few numpy
passes and no loop over words. Two different words share a hash with a
probability of about 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextSlice:
    """Consecutive texts of one batch and the words in them.

    ``data`` holds the UTF-8 bytes and ``at`` the n + 1 text boundaries in it;
    ``starts`` and ``ends`` delimit the words, and ``of`` holds the n + 1 text
    boundaries in the word arrays.
    """
    data: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray

    @property
    def count(self) -> int:
        return len(self.at) - 1

    def hashes(self) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends)


def text_slices(texts: pa.Array, lower: bool = False) -> Iterator[TextSlice]:
    """Cut a batch of texts into slices of about 256 KB; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        part = data[at[first]:at[last]]
        yield _slice(LOWER[part] if lower else part, at[first:last + 1] - at[first])
        first = last


def _slice(data: np.ndarray, at: np.ndarray) -> TextSlice:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs on into the next text
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return TextSlice(data, at, starts, ends, np.searchsorted(starts, at))


@lru_cache(maxsize=2)
def _multipliers(length: int) -> np.ndarray:
    # a longer table starts with the shorter one, so hashes do not depend on the batch
    return np.random.Generator(np.random.PCG64(20240229)).integers(
        0, 2**64, length, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word data[start:end]; words don't overlap and aren't empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    table = _multipliers(1 << max(8, int(lengths.max()).bit_length()))
    terms = table[place] * (data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(terms, first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; shorter inputs have none."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(total)])
    return total
