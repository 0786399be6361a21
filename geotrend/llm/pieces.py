"""SentencePiece encoding and decoding of whole texts with a batched Viterbi search.

The pieces and scores come from a model file. The ids of a text are those of the
segmentation with the highest sum of scores; a character that no piece holds becomes its
UTF-8 bytes. Pieces begin a word or lie within one, so each distinct word is segmented once.

Words of equal length advance together: for each piece length, the hashes of all substrings
probe the sorted hashes of the pieces, and one vectorised maximum per position keeps the best
score and its backpointer for all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geotrend.llm.tokens import UnitEncoder, text_slices
from geotrend.llm.words import hash_spans, text_buffer

_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 2 << 20
_CELLS = 1 << 20  # scores held at once, over words, positions and piece lengths


class PieceEncoder(UnitEncoder):
    """Encoder and decoder for the pieces of a SentencePiece model with byte fallback."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes_of = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.byte_ids = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[self.bytes_of[i][0]] = i
        normal = [i for i in ids if self.bytes_of[i] and not model.is_byte(i) and not model.is_unused(i)]
        scores = np.array([model.get_score(i) for i in normal])
        self.unknown = scores.min() - _UNKNOWN_PENALTY
        hashes, lengths = self._hash([self.bytes_of[i] for i in normal])
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], np.array(normal)[order], scores[order]
        self.lengths = np.unique(lengths)
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array([len(x) for x in self.bytes_of])
        self.first = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def _hash(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(x) for x in texts])
        ends = np.cumsum(lengths)
        return hash_spans(np.frombuffer(b"".join(texts), np.uint8), ends - lengths, ends), lengths

    def cuts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cuts = np.zeros(len(raw) + 1, bool)
        cuts[1:-1] = (raw[1:] == 32) & (raw[:-1] != 32)
        line = np.flatnonzero(raw == 10)  # no piece holds a line end
        cuts[line] = cuts[line + 1] = True
        cuts[offsets] = True
        return np.flatnonzero(cuts)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(x) for x in units])
        order = np.argsort(lengths, kind="stable")
        borders = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        out: list[np.ndarray] = [None] * len(units)
        for a, b in zip(borders, np.append(borders[1:], len(units))):
            size = int(lengths[order[a]])
            step = max(1, _CELLS // (size * int((self.lengths <= size).sum() + 1)))
            for c in range(a, b, step):
                part = order[c : min(b, c + step)]
                for i, ids in zip(part, self._search(np.frombuffer(b"".join(units[i] for i in part), np.uint8), size)):
                    out[i] = ids
        return np.concatenate(out), np.array([len(x) for x in out])

    def _search(self, raw: np.ndarray, size: int) -> list[np.ndarray]:
        """Ids of the best segmentation of each word; all have that size in bytes."""
        n = len(raw) // size
        lengths = self.lengths[self.lengths <= size][::-1]  # of equal sums, the one with the longest last piece
        columns = np.append(lengths, 1)  # the last column is the fallback to a byte
        score = np.full((size, n, len(columns)), -np.inf)
        which = np.zeros((size, n, len(columns)), np.int32)
        for k, length in enumerate(lengths):
            start = (np.arange(size - length + 1)[:, None] + np.arange(n) * size).ravel()
            hashes = hash_spans(raw, start, start + length)
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = np.flatnonzero(self.keys[place] == hashes)
            score[length - 1 :, :, k].reshape(-1)[hit] = self.scores[place[hit]]
            which[length - 1 :, :, k].reshape(-1)[hit] = self.ids[place[hit]]
        letters = raw.reshape(n, size).T
        score[:, :, -1] = np.where(letters & 0xC0 == 0x80, 0.0, self.unknown)  # a character pays at its first byte
        which[:, :, -1] = self.byte_ids[letters]
        best = np.full((size + 1, n), -np.inf)
        best[0] = 0
        back = np.zeros((size + 1, n), np.int64)
        words = np.arange(n)
        for end in range(1, size + 1):
            reach = columns <= end
            total = best[end - columns[reach]].T + score[end - 1][:, reach]
            top = total.argmax(1)
            best[end] = total[words, top]
            back[end] = np.flatnonzero(reach)[top]
        at, steps, taken = np.full(n, size), [], []
        while (open_ := at > 0).any():
            column = back[at, words]
            steps.append(which[at - 1, words, column])
            taken.append(open_)
            at = np.where(open_, at - columns[column], 0)
        ids, used = np.array(steps)[::-1].T, np.array(taken)[::-1].T
        return np.split(ids[used], np.cumsum(used.sum(1))[:-1])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the ids between the offsets."""
        size = self.sizes[ids]
        ends = np.cumsum(size)
        raw = self.flat[np.arange(int(size.sum())) + np.repeat(self.first[ids] - ends + size, size)]
        borders = np.concatenate([[0], ends])[offsets]
        # Each text began with an added space.
        keep = np.ones(len(raw), bool)
        filled = np.diff(borders) > 0
        keep[borders[:-1][filled]] = False
        borders = borders - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(
            pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(raw[keep])]
        )


def encode_pieces(docs: DataFrame, model_file: str, read_back: bool = False) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id and ids, the piece ids of the whole text.

    With read_back there is also text, decoded from the ids as decode_pieces does, but in the
    same worker. A null or empty text has no ids. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.load(model_file)
        for ids, texts in text_slices(batches, _SLICE_BYTES):
            raw, offsets = text_buffer(texts)
            filled = np.diff(offsets) > 0
            raw = np.insert(raw, offsets[:-1][filled], 32)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            pieces, counts = encoder.encode(raw, offsets, [])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            packed = pa.ListArray.from_arrays(pa.array(ends), pa.array(pieces.astype(np.int32)))
            columns = {"doc_id": ids, "ids": packed}
            if read_back:
                columns["text"] = encoder.decode(pieces, ends).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, ids array<int>" + (", text string" if read_back else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of encode_pieces' rows, with doc_id and ids; a null text comes back empty."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceEncoder.load(model_file)
        for batch in batches:
            for a in range(0, len(batch), 1 << 11):
                part = batch.slice(a, 1 << 11)
                ids = part.column("ids").fill_null([]) if part.column("ids").null_count else part.column("ids")
                offsets = ids.offsets.to_numpy()
                texts = decoder.decode(ids.flatten().to_numpy(), offsets - offsets[0])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, texts.cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
