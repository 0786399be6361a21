"""Removal of passages that already occurred earlier in the corpus.

Every run of ``window`` consecutive words is hashed with the Rabin-Karp rule. A run whose
words also start earlier (in a smaller id, or further up in the same text) is a repeat, and
the union of a text's repeated runs gives the maximal intervals that are removed.

How it spreads: texts are dealt into chunks of a few megabytes by a hash of their id. A
chunk sends each distinct hash once, sorted and packed, to the task that owns its hash range.
That task finds the earliest document of each hash and answers with one bit per hash. So a
passage that a third of all texts share costs one hash per chunk, and no list of its places
is ever built. Hashes have 64 bits: over n runs, about n**2 / 2**65 are wrongly taken as seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.words import run_hashes, runs_within, split_words, text_buffer

WINDOW_WORDS = 20
CHUNK_BYTES = 4 << 20
_LAST_ID = np.iinfo(np.int64).max

KEPT_SCHEMA = "doc_id bigint, n_words bigint, removed array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per row of docs (doc_id, text): its words, removed word intervals and kept words.

    Words are runs of anything but ASCII blanks, tabs and line ends; kept_text joins the kept
    ones with one space. A null text has no words. Of rows that repeat an id, those with the
    smaller text count as earlier; a null id comes after all others. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(total // chunk_bytes) + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"), "doc_id", "text")

    def chunk_hashes(table: pa.Table) -> pa.Table:
        runs = _Runs(table, window)
        owners = runs.docs[runs.text_of(runs.first_place)]
        cuts = _range_cuts(runs.distinct, chunks)
        kept = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table(
            {
                "part": pa.array([p for p, _, _ in kept], pa.int32()),
                "chunk": pa.array([table["chunk"][0].as_py()] * len(kept), pa.int32()),
                "hashes": pa.array([_pack(np.diff(runs.distinct[a:b], prepend=np.uint64(0))) for _, a, b in kept], pa.binary()),
                "owners": pa.array([_pack(owners[a:b].view(np.uint64)) for _, a, b in kept], pa.binary()),
            }
        )

    def mark_later(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table["hashes"].to_pylist()]
        owners = np.concatenate([_unpack(x).view(np.int64) for x in table["owners"].to_pylist()])
        ends = np.cumsum([len(x) for x in hashes])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        every, owners = every[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        earliest = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(every))))
        later = np.empty(len(every), bool)
        later[order] = owners > earliest
        bits = [np.packbits(x).tobytes() for x in np.split(later, ends[:-1])]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "later": pa.array(bits, pa.binary())})

    def keep_first(table: pa.Table, marks: pa.Table) -> pa.Table:
        runs = _Runs(table, window)
        later = np.zeros(len(runs.distinct), bool)
        cuts = _range_cuts(runs.distinct, chunks)
        for part, bits in zip(marks["part"].to_pylist(), marks["later"].to_pylist()):
            a, b = cuts[part], cuts[part + 1]
            later[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return runs.without_repeats(later)

    marks = (
        texts.groupBy("chunk")
        .applyInArrow(chunk_hashes, "part int, chunk int, hashes binary, owners binary")
        .groupBy("part")
        .applyInArrow(mark_later, "chunk int, part int, later binary")
    )
    return texts.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInArrow(keep_first, KEPT_SCHEMA)


class _Runs:
    """The hashed runs of one chunk's texts, in order of id and text."""

    def __init__(self, table: pa.Table, window: int):
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
        self.ids, self.window = table["doc_id"].combine_chunks(), window
        self.docs = table["doc_id"].fill_null(_LAST_ID).to_numpy().astype(np.int64)
        self.raw, offsets = text_buffer(table["text"])
        self.words = split_words(self.raw, offsets)
        self.start = runs_within(self.words.first, window)
        hashes = run_hashes(self.words.hashes, window)[self.start]
        self.distinct, self.first_place, self.which = np.unique(hashes, return_index=True, return_inverse=True)

    def text_of(self, runs: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.first, self.start[runs], side="right") - 1

    def without_repeats(self, later: np.ndarray) -> pa.Table:
        words, n = self.words, len(self.words.start)
        repeated = later[self.which] | (self.first_place[self.which] != np.arange(len(self.which)))
        edge = np.zeros(n + 1, np.int32)
        edge[self.start[repeated]] += 1
        edge[self.start[repeated] + self.window] -= 1
        removed = np.cumsum(edge[:n]) > 0
        starts_text = np.zeros(n + 1, bool)
        starts_text[words.first] = True
        before = np.concatenate([[False], removed])[:n]
        after = np.concatenate([removed, [False]])[1:]
        opens = np.flatnonzero(removed & (~before | starts_text[:n]))
        closes = np.flatnonzero(removed & (~after | starts_text[1:])) + 1
        at = np.searchsorted(opens, words.first)
        base = np.repeat(words.first[:-1], np.diff(at))
        spans = pa.StructArray.from_arrays(
            [pa.array((opens - base).astype(np.int32)), pa.array((closes - base).astype(np.int32))], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_words": pa.array(words.counts.astype(np.int64)),
                "removed": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), spans),
                "kept_text": self._join(np.flatnonzero(~removed)),
            }
        )

    def _join(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each text, joined by one space."""
        words = self.words
        at = np.searchsorted(kept, words.first)
        size = words.end[kept] - words.start[kept] + 1
        last = at[1:][np.diff(at) > 0] - 1
        size[last] -= 1
        ends = np.cumsum(size)
        place = np.arange(int(size.sum())) + np.repeat(words.start[kept] - ends + size, size)
        out = np.append(self.raw, np.uint8(32))[place]
        joined = np.ones(len(kept), bool)
        joined[last] = False
        out[ends[joined] - 1] = 32
        offsets = np.concatenate([[0], ends])[at].astype(np.int64)
        return pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]
        ).cast(pa.string())


def _range_cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of so many equal ranges of all hashes begins in the sorted hashes."""
    bounds = np.array([p * (1 << 64) // parts for p in range(parts)], np.uint64)
    return np.append(np.searchsorted(hashes, bounds), len(hashes))


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, so that the shuffle's compression drops the empty ones."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
