"""Fast exact encoding with a byte-level tokenizer: each distinct word is encoded once.

Byte-level tokenizers that split texts with the usual word pattern never join ids across the
borders used here (a single space before a word, a single line end, a full stop or comma after
a letter or digit). So a text's ids are its units' ids in a row, and units repeat a lot. Equal
units are found by a 64-bit hash, within a slice of texts and among those seen before.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from geotrend.llm.words import SPACED, give_back_memory, hash_spans, text_buffer

SLICE_BYTES = 16 << 20
#: Encoded units that a worker keeps between tasks; when there are more, it starts anew.
KEPT_UNITS = 1_500_000

# First and last UTF-8 bytes of white space beyond ASCII. No border is set beside them.
_SPACE_FIRST = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_SPACE_LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """First and second column of the batches, in slices of about that many bytes of text."""
    for batch in batches:
        if not len(batch):
            continue
        _, offsets = text_buffer(batch.column(1))
        a = 0
        while a < len(batch):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1)
            yield batch.column(0)[a:b], batch.column(1)[a:b]
            a = b
        give_back_memory()


class UnitEncoder(ABC):
    """Encodes texts unit by unit and remembers the units it has seen.

    Subclasses set the borders of units and encode new ones.
    """

    _loaded: dict[tuple[type, str], UnitEncoder] = {}

    def __init__(self, model_file: str):
        self._forget()

    def _forget(self) -> None:
        # Units seen before: their hashes in order, with the place and number of their ids in one array.
        self.seen, self.seen_first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.seen_count, self.seen_ids = np.zeros(0, np.int32), np.zeros(0, np.uint32)

    @classmethod
    def load(cls, model_file: str):
        """The worker's encoder for that file; Python workers live on between tasks."""
        if (cls, model_file) not in cls._loaded:
            cls._loaded[cls, model_file] = cls(model_file)
        return cls._loaded[cls, model_file]

    @abstractmethod
    def cuts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Borders between units, among them those between texts."""

    @abstractmethod
    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units, all in one array, and their number per unit."""

    def encode(self, raw: np.ndarray, offsets: np.ndarray, end: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a buffer, each text's followed by those of end, and their number per text."""
        cuts = self.cuts(raw, offsets)
        units, hashes = pd.factorize(hash_spans(raw, cuts[:-1], cuts[1:]))
        first = np.empty(len(hashes), np.int64)
        first[units[::-1]] = np.arange(len(units))[::-1]
        place = self._look_up(raw, cuts[first], cuts[first + 1], hashes)
        # One more unit stands for the end of a text.
        sizes, first = np.append(self.seen_count[place], len(end)), np.append(self.seen_first[place], len(self.seen_ids))
        flat = np.append(self.seen_ids, np.array(end, np.uint32))
        filled = np.searchsorted(cuts, offsets)  # units before each text's border
        which = np.insert(units, filled[1:], len(hashes))
        count = sizes[which]
        ends = np.cumsum(count)
        tokens = flat[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first[which] - ends + count, count)]
        text_ends = ends[filled[1:] + np.arange(len(offsets) - 1)]
        return tokens, np.diff(text_ends, prepend=0)

    def _look_up(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where the distinct units at these places are among the seen ones; new ones are encoded first."""
        if len(self.seen) > KEPT_UNITS:
            self._forget()
        place = np.searchsorted(self.seen, hashes)
        known = place < len(self.seen)
        known[known] = self.seen[place[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if not len(new):
            return place
        data, ids, counts = raw.tobytes(), [self.seen_ids], []
        for a in range(0, len(new), 1 << 13):
            part = new[a : a + (1 << 13)]
            coded, count = self.encode_units([data[b:e] for b, e in zip(start[part].tolist(), end[part].tolist())])
            ids.append(coded.astype(np.uint32))
            counts.append(count)
        count = np.concatenate(counts)
        first = np.cumsum(count) - count + len(self.seen_ids)
        order = np.argsort(hashes[new])
        at = place[new[order]]
        self.seen = np.insert(self.seen, at, hashes[new[order]])
        self.seen_first = np.insert(self.seen_first, at, first[order])
        self.seen_count = np.insert(self.seen_count, at, count[order])
        self.seen_ids = np.concatenate(ids)
        return np.searchsorted(self.seen, hashes)


class ByteLevelEncoder(UnitEncoder):
    """Encodes with a byte-level tokenizer in a file of the tokenizers library."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(model_file)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        coded = self.tokenizer.encode_batch_fast([x.decode() for x in units], add_special_tokens=False)
        ids = [x.ids for x in coded]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def cuts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(raw) > 2:
            before, at, after = raw[:-2], raw[1:-1], raw[2:]
            word = SPACED[raw]
            # A single white-space byte between other bytes.
            alone = word[:-2] & ~word[1:-1] & word[2:] & ~_SPACE_LAST[before] & ~_SPACE_FIRST[after]
            line = alone & (at == 10)
            mark = _LETTER[before] & ((at == 46) | (at == 44))
            cuts = np.zeros(len(raw) + 1, bool)
            cuts[1:-2] = (alone & (at == 32)) | line | mark
            cuts[2:-1] |= line
            cuts[offsets] = True
            return np.flatnonzero(cuts)
        return np.unique(offsets)
