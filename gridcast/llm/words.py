"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes.

A text column is one UTF-8 buffer with an offset per row, so words are found and hashed
for thousands of texts at once. Hashes of words and of word sequences come from running
sums of ``value * odd ** position`` modulo 2**64, and are mixed before use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def word_bytes(*, excluded: bytes) -> np.ndarray:
    """Lookup table of the bytes that belong to words: all but ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


SPACED = word_bytes(excluded=WHITE_SPACE)
ALPHANUMERIC = word_bytes(excluded=bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` for i < n, kept for the worker's next slices."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
            for b in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _POWERS[0][:n], _POWERS[1][:n]


@dataclass
class Words:
    """Words of a run of texts; ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray, *, lower: bool = False) -> Words:
    """Runs of the bytes that ``table`` marks, never across two texts; ``lower`` folds A-Z."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], table[data], [False]])
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    begins[cut] = inside[1:-1][cut]
    ends[cut - 1] = inside[1:-1][cut - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mixed(total)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run ``words[start:end]`` of word hashes, of any length."""
    up, down = _powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of every run of ``length`` words inside one text, and that text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text], text


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes; one longer text stands alone."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
