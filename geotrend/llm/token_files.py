"""Token ids of whole texts in compressed files that decode in parallel.

Texts are sorted by id, encoded with a given tokenizer and written as rows of *segments*. A
segment holds the ids of some consecutive texts, coded with a range asymmetric numeral system
(rANS). All blocks of a segment share one static frequency table, each block interleaves many
coder states so that numpy advances them together, and each has a checkpoint (its place in
the payload and in the ids) and a checksum, so any block can be decoded alone.

The container is Parquet: writes go through Spark's commit, so a lost executor leaves no half
file, and readers split the work by row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrend.llm.tokens import ByteLevelEncoder, text_slices
from geotrend.llm.words import text_buffer

TABLE_BITS = 20
LANES = 4096
BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 22
PARTITION_BYTES = 16 << 20
#: The starts of up to so many segments are sent to every executor: 24 bytes each.
BROADCAST_SEGMENTS = 1 << 20
_LOW = np.uint64(1 << 31)

SEGMENT_SCHEMA = (
    "shard int, number int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, symbols binary, "
    "frequencies binary, blocks array<struct<offset: bigint, first_token: bigint, n_tokens: bigint, checksum: bigint>>, "
    "payload binary"
)


@dataclass
class FrequencyTable:
    """Static frequencies of the symbols of a segment; they sum to 2**TABLE_BITS."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        symbols, counts = np.unique(tokens, return_counts=True)
        total = 1 << TABLE_BITS
        if len(symbols) > total // 2:
            raise ValueError(f"{len(symbols)} different ids are too many for a table of {total} slots")
        share = np.maximum(counts * total // counts.sum(), 1)
        excess = int(share.sum()) - total
        order = np.argsort(-share, kind="stable")
        if excess <= 0:
            share[order[0]] -= excess
        else:  # rare ids were rounded up: take the slots from the most frequent ones
            room = share[order] - 1
            share[order] -= np.clip(excess - (np.cumsum(room) - room), 0, room)
        return cls(symbols.astype(np.uint32), share.astype(np.uint32))

    def __post_init__(self):
        self.wide = self.frequencies.astype(np.uint64)
        self.before = np.cumsum(self.wide) - self.wide


def encode_block(places: np.ndarray, table: FrequencyTable) -> bytes:
    """Codes the symbols at these places of the table; the last symbol is pushed first."""
    lanes = min(LANES, len(places))
    states = np.full(lanes, _LOW, np.uint64)
    emitted = []
    for a in range((len(places) - 1) // lanes * lanes, -1, -lanes):
        step = places[a : a + lanes]
        share, before = table.wide[step], table.before[step]
        x = states[: len(step)]
        full = x >= share << np.uint64(63 - TABLE_BITS)
        emitted.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        quotient = x // share
        states[: len(step)] = (quotient << np.uint64(TABLE_BITS)) + (x - quotient * share) + before
    return states.tobytes() + b"".join(x.tobytes() for x in reversed(emitted))


def decode_block(data: bytes, count: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The places coded by encode_block. slots: table_slots(table)."""
    lanes = min(LANES, count)
    states = np.frombuffer(data, np.uint64, lanes).copy()
    stream = np.frombuffer(data, np.uint32, offset=lanes * 8).astype(np.uint64)
    out, read = np.empty(count, np.uint32), 0
    for a in range(0, count, lanes):
        x = states[: min(lanes, count - a)]
        slot = x & np.uint64((1 << TABLE_BITS) - 1)
        place = slots[slot]
        out[a : a + lanes] = place
        x = table.wide[place] * (x >> np.uint64(TABLE_BITS)) + slot - table.before[place]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << np.uint64(32)) | stream[read : read + len(low)]
        read += len(low)
        states[: len(x)] = x
    if read != len(stream) or (states != _LOW).any():
        raise ValueError("a block of token ids does not end where its coder began")
    return out


def table_slots(table: FrequencyTable) -> np.ndarray:
    return np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)


def encode_segment(shard: int, number: int, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> dict:
    table = FrequencyTable.of(tokens)
    place_of = np.zeros(int(table.symbols[-1]) + 1, np.uint32)
    place_of[table.symbols] = np.arange(len(table.symbols))
    places, blocks, payload, offset = place_of[tokens], [], [], 0
    for a in range(0, len(tokens), BLOCK_TOKENS):
        data = encode_block(places[a : a + BLOCK_TOKENS], table)
        count = min(BLOCK_TOKENS, len(tokens) - a)
        blocks.append({"offset": offset, "first_token": a, "n_tokens": count, "checksum": zlib.crc32(data)})
        payload.append(data)
        offset += len(data)
    return {
        "shard": shard,
        "number": number,
        "doc_ids": doc_ids.to_pylist(),
        "doc_tokens": lengths.tolist(),
        "n_tokens": len(tokens),
        "symbols": table.symbols.tobytes(),
        "frequencies": table.frequencies.tobytes(),
        "blocks": blocks,
        "payload": b"".join(payload),
    }


def decode_segment(segment: dict, only: int | None = None) -> np.ndarray:
    """The ids of a segment, or of one of its blocks, as unsigned 32-bit integers."""
    table = FrequencyTable(np.frombuffer(segment["symbols"], np.uint32), np.frombuffer(segment["frequencies"], np.uint32))
    slots, payload = table_slots(table), memoryview(segment["payload"])
    ends = [b["offset"] for b in segment["blocks"][1:]] + [len(payload)]
    out = []
    for k, (block, end) in enumerate(zip(segment["blocks"], ends)):
        if only is not None and k != only:
            continue
        data = payload[block["offset"] : end]
        if zlib.crc32(data) != block["checksum"]:
            raise ValueError(f"block {k} of segment {segment['shard']}/{segment['number']} is damaged")
        out.append(table.symbols[decode_block(data, block["n_tokens"], table, slots)])
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes the ids of every text of docs (doc_id, text), each followed by end_id, in order of doc_id.

    A null text counts as empty. Null ids come first; rows that repeat an id are all kept, in
    order of their text. Other columns are ignored.
    """
    from pyspark import TaskContext

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("number", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())),
            ("n_tokens", pa.int64()),
            ("symbols", pa.binary()),
            ("frequencies", pa.binary()),
            ("blocks", pa.list_(pa.struct([(k, pa.int64()) for k in ("offset", "first_token", "n_tokens", "checksum")]))),
            ("payload", pa.binary()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder.load(tokenizer_file)
        shard, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            ids, lengths, tokens = zip(*held)
            row = encode_segment(shard, number, pa.chunked_array(ids), np.concatenate(lengths), np.concatenate(tokens))
            return pa.RecordBatch.from_pylist([row], schema)

        for ids, texts in text_slices(batches, 4 << 20):
            tokens, lengths = encoder.encode(*text_buffer(texts), [end_id])
            held.append((ids, lengths, tokens))
            size += len(tokens)
            if size >= SEGMENT_TOKENS:
                yield flush()
                number, held, size = number + 1, [], 0
        if held:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange(int(total // PARTITION_BYTES) + 1, "doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per text of the files at path: doc_id, start, n_tokens and ids (packed little-endian, 32 bits each).

    start is the number of ids of all texts before it.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row of three numbers per segment of millions of ids: a few rows even for a large corpus.
    earlier = Window.orderBy("shard", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", "number", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                tokens = decode_segment(segment).astype("<u4", copy=False)
                lengths = np.array(segment["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                step = 1 << 12
                for a in range(0, len(ends), step):
                    part = slice(a, a + step)
                    begin = ends[part] - lengths[part]
                    offsets = np.append(begin, ends[part][-1]) - begin[0]
                    packed = pa.Array.from_buffers(
                        pa.large_binary(),
                        len(begin),
                        [None, pa.py_buffer(offsets * 4), pa.py_buffer(tokens[begin[0] : ends[part][-1]].tobytes())],
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([segment["shard"]] * len(begin), pa.int32()),
                            pa.array([segment["number"]] * len(begin), pa.int32()),
                            pa.array(segment["doc_ids"][part], pa.int64()),
                            pa.array(begin),
                            pa.array(lengths[part]),
                            packed.cast(pa.binary()),
                        ],
                        ["shard", "number", "doc_id", "place", "n_tokens", "ids"],
                    )

    decoded = files.mapInArrow(
        texts, "shard int, number int, doc_id bigint, place bigint, n_tokens bigint, ids binary"
    )
    if files.select("shard").count() <= BROADCAST_SEGMENTS:
        starts = F.broadcast(starts)  # so the ids stay where they were decoded
    return decoded.join(starts, ["shard", "number"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
