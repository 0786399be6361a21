"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Separators are ASCII bytes, so a text can be cut into words without decoding it. Words get
64-bit hashes; hashes of runs of words follow the Rabin-Karp rule and are built by doubling,
a few vector operations for any run length.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD1342543DE82EF95
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((IDENTITY >= 65) & (IDENTITY <= 90), IDENTITY + 32, IDENTITY).astype(np.uint8)
#: Bytes of words that end at blanks, tabs and line ends.
SPACED = ~np.isin(IDENTITY, _SPACES)
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (
    (IDENTITY >= 128)
    | ((IDENTITY >= 48) & (IDENTITY <= 57))
    | ((IDENTITY >= 65) & (IDENTITY <= 90))
    | ((IDENTITY >= 97) & (IDENTITY <= 122))
)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    start, end = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, np.uint8, end - start, start) if end > start else np.zeros(0, np.uint8)
    return raw, offsets - start


def give_back_memory() -> None:
    """Returns freed memory to the system; Python workers live on beside the executor between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


@dataclass
class Words:
    """Words of the texts in one buffer, in order."""

    start: np.ndarray
    end: np.ndarray
    #: Index of the first word of each text, with the number of all words at the end.
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(
    raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED, fold: np.ndarray = IDENTITY
) -> Words:
    """Finds and hashes the maximal runs of word_bytes in each text; fold maps bytes before hashing."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = word_bytes[raw]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] |= inside[1:-1][filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] |= inside[1:-1][last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, first, hash_spans(raw if fold is IDENTITY else fold[raw], start, end))


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(raw) + 1, np.uint64, padded, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64))
    at, open_ = start, None
    while len(at):
        part = (eights[at] & _LOW_BYTES[np.minimum(left, 8)]) * _BYTE_BASE
        if open_ is None:
            out = mix(out ^ part ^ (part >> np.uint64(32)))
        else:
            out[open_] = mix(out[open_] ^ part ^ (part >> np.uint64(32)))
        more = np.flatnonzero(left > 8)
        open_ = more if open_ is None else open_[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of so many consecutive word hashes, across text borders too."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run, size, out, done = words, 1, None, 0
    while True:
        power = np.uint64(pow(_WORD_BASE, size, 1 << 64))
        if length & size:
            out = run[:n] if out is None else out[:n] * power + run[done : done + n]
            done += size
        if done == length:
            return mix(out)
        run = run[: len(run) - size] * power + run[size:]
        size *= 2


def runs_within(first: np.ndarray, length: int) -> np.ndarray:
    """Indices of the runs of that length that lie within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) - np.repeat(before - first[:-1], counts)
