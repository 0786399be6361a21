"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by pseudo-random rotations (random signs and a fast Hadamard transform,
three times) and hashed to the signed axis that it then lies nearest to. For larger tables a
second hash over fewer axes makes the buckets finer. Every table holds each vector once; a
query looks into the buckets of its nearest axes, best first, and all vectors found there are
ranked by their exact cosine.

How many buckets a query needs depends on the data, so it is measured: a bounded sample of
queries is compared with all vectors, and the number is set so that the wanted share of their
true neighbours is found. Buckets with many vectors are split into blocks; a query visits them
all, so no bucket binds to one task and none is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.session import scratch_path

TABLES = 2
#: Buckets grow in number until they hold about so many vectors.
BUCKET_ROWS = 512
MOST_BUCKETS = 1 << 16
#: A bucket's vectors are dealt into blocks of about so many.
BLOCK_ROWS = 1 << 14
#: Queries that the number of visited buckets is measured on, and the share of neighbours to find.
SAMPLED_QUERIES = 256
RECALL = 0.96
SEED = 13
_PAIRS_AT_ONCE = 1 << 16

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A pseudo-random rotation of each row, for each of signs' rows: random signs, then a Hadamard transform."""
    out = vectors
    for flips in signs:
        out = out * flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
            half *= 2
        out = out / np.sqrt(out.shape[1])
    return out


@dataclass(frozen=True)
class CrossPolytopes:
    """The hash functions of all tables for vectors of one length."""

    size: int
    #: Axes of the second hash; 0 without one.
    fine_axes: int
    tables: int = TABLES
    seed: int = SEED

    @classmethod
    def of(cls, size: int, rows: int, tables: int = TABLES) -> CrossPolytopes:
        width, fine = 1 << max(size - 1, 0).bit_length(), 0
        while 2 * width * max(2 * fine, 1) * BUCKET_ROWS < rows and fine < width and 2 * width * max(4 * fine, 2) <= MOST_BUCKETS:
            fine = max(2 * fine, 1)
        return cls(size, fine, tables)

    @property
    def width(self) -> int:
        return 1 << max(self.size - 1, 0).bit_length()

    @property
    def buckets(self) -> int:
        return 2 * self.width * max(2 * self.fine_axes, 1)

    def closeness(self, unit: np.ndarray, table: int) -> np.ndarray:
        """How near each bucket's axes are to each vector; a vector belongs to the nearest bucket."""
        signs = np.random.default_rng([self.seed, table]).choice([-1.0, 1.0], (2, 3, self.width))
        padded = np.pad(unit, ((0, 0), (0, self.width - self.size)))
        signed = lambda x: np.concatenate([x, -x], axis=1)
        near = signed(rotate(padded, signs[0]))
        if self.fine_axes:
            fine = signed(rotate(padded, signs[1])[:, : self.fine_axes])
            near = (near[:, :, None] + fine[:, None, :]).reshape(len(unit), -1)
        return near

    def bucket(self, unit: np.ndarray, table: int) -> np.ndarray:
        return _sliced(lambda x: self.closeness(x, table).argmax(axis=1), unit, self.buckets)

    def rank(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many buckets each query must visit in every table to find the vector at the same place of others."""
        ranks = []
        for table in range(self.tables):
            near, at = self.closeness(queries, table), self.bucket(others, table)
            ranks.append(1 + (near > near[np.arange(len(at)), at][:, None]).sum(axis=1))
        return np.min(ranks, axis=0)


def _sliced(function, rows: np.ndarray, width: int) -> np.ndarray:
    step = max(1, (1 << 22) // width)
    parts = [function(rows[a : a + step]) for a in range(0, len(rows), step)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Divided by a power of two, which keeps every bit, so that squares neither overflow nor vanish."""
    return vectors / np.exp2(np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1].astype(np.float64) - 1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the vectors at equal places; each depends on its two vectors alone, to the last bit."""
    a, b = _scaled(a), _scaled(b)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def best_pairs(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the count nearest vectors of each query, and their cosines; ties go to the smaller id.

    Vectors with the query's own id are left out.
    """
    near = unit(queries) @ unit(vectors).T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.full(len(near), -2.0)
    if near.shape[1] > count:
        least = np.maximum(least, np.partition(near, -count, axis=1)[:, -count] - 1e-9)
    q, v = np.nonzero(near >= least[:, None])
    # The last bits of the product depend on its shape, so pairs that may count are measured one by one.
    score = np.zeros(len(q))
    for a in range(0, len(q), _PAIRS_AT_ONCE):
        part = slice(a, a + _PAIRS_AT_ONCE)
        score[part] = cosines(queries[q[part]], vectors[v[part]])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    kept = np.arange(len(q)) - np.searchsorted(q, q) < count
    return q[kept], v[kept], score[kept]


def _rows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, the first two columns of a batch."""
    vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column(0).to_numpy(), vectors.reshape(-1, size)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction: not null or zero, with finite components only."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    direction = F.col("vector").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & direction)


def nearest(found: DataFrame, count: int) -> DataFrame:
    """The count best of all found pairs of each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


@dataclass(frozen=True)
class _Search:
    """Searches among vectors (vec_id, vector, is_query) of one length."""

    vectors: DataFrame
    hashes: CrossPolytopes
    count: int

    def visits_needed(self, recall: float) -> int:
        """Buckets to visit in each table for that share of the neighbours of a sample of queries."""
        size, count = self.hashes.size, self.count
        queries = self.vectors.where("is_query").select("vec_id", "vector")
        sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).toArrow().combine_chunks()
        if not len(sample):
            return 0
        query_ids, wanted = _rows(sample.to_batches()[0], size)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors = np.zeros(0, np.int64), np.zeros((0, size))
            found = None
            for batch in batches:
                if len(batch):
                    more_ids, more = _rows(batch, size)
                    ids, vectors = np.append(ids, more_ids), np.concatenate([vectors, more])
                    q, v, score = best_pairs(query_ids, wanted, ids, vectors, count)
                    kept, place = np.unique(v, return_inverse=True)
                    ids, vectors, found = ids[kept], vectors[kept], (q, place, score)
            if found:
                q, v, score = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q), pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score), pa.array(list(vectors[v]), pa.list_(pa.float64()))],
                    ["place", "query_id", "vec_id", "score", "vector"],
                )

        schema = "place bigint, query_id bigint, vec_id bigint, score double, vector array<double>"
        true = nearest(self.vectors.select("vec_id", "vector").mapInArrow(compare, schema), count).select("place", "vector").collect()
        if not true:
            return 0
        ranks = self.hashes.rank(wanted[[r.place for r in true]], np.array([r.vector for r in true]))
        return int(np.quantile(ranks, recall, method="higher"))

    def blocks(self) -> np.ndarray:
        """Into how many blocks each bucket of each table is split."""
        hashes, size = self.hashes, self.hashes.size

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = np.zeros(hashes.tables * hashes.buckets, np.int64)
            for batch in batches:
                if len(batch):
                    directions = unit(_rows(batch, size)[1])
                    for table in range(hashes.tables):
                        filled += np.bincount(table * hashes.buckets + hashes.bucket(directions, table), minlength=len(filled))
            used = np.flatnonzero(filled)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(filled[used])], ["bucket", "n"])

        counted = self.vectors.select("vec_id", "vector").mapInArrow(count, "bucket bigint, n bigint")
        large = counted.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK_ROWS).collect()
        blocks = np.ones(hashes.tables * hashes.buckets, np.int64)  # at most TABLES * MOST_BUCKETS numbers
        for row in large:
            blocks[row.bucket] = -(-row.n // BLOCK_ROWS)
        return blocks

    def run(self, visits: int, blocks: np.ndarray) -> DataFrame:
        """(query_id, vec_id, score): the nearest vectors in the visited buckets."""
        hashes, size, count = self.hashes, self.hashes.size, self.count
        first_cell = np.cumsum(blocks) - blocks
        kind = self.vectors.schema["vector"].dataType.simpleString()

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["cell", "asks", "vec_id", "vector"]
            for batch in batches:
                if not len(batch):
                    continue
                ids, vectors = _rows(batch, size)
                directions, asking = unit(vectors), np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
                step = max(1, (1 << 22) // hashes.buckets)
                for table in range(hashes.tables):
                    bucket = table * hashes.buckets + hashes.bucket(directions, table)
                    cell = first_cell[bucket] + ids % blocks[bucket]
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.zeros(len(ids), bool)), batch.column(0), batch.column(1)], names)
                    for a in range(0, len(asking), step):
                        rows = asking[a : a + step]
                        near = hashes.closeness(directions[rows], table)
                        best = np.argpartition(-near, visits - 1, axis=1)[:, :visits] if visits < near.shape[1] else np.tile(np.arange(near.shape[1]), (len(rows), 1))
                        bucket = table * hashes.buckets + best.ravel()
                        times = blocks[bucket]
                        ends = np.cumsum(times)
                        cell = np.repeat(first_cell[bucket] - ends + times, times) + np.arange(int(times.sum()))
                        row = np.repeat(np.repeat(rows, best.shape[1]), times)
                        for b in range(0, len(row), 1 << 14):
                            taken = pa.array(row[b : b + (1 << 14)])
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(cell[b : b + (1 << 14)]), pa.array(np.ones(len(taken), bool)), batch.column(0).take(taken), batch.column(1).take(taken)],
                                names,
                            )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come cell by cell, with the vectors before the queries."""
            cell, held, ids, vectors = None, [], None, None
            for batch in batches:
                if not len(batch):
                    continue
                cells, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
                row_ids, rows = _rows(batch.select([2, 3]), size)
                key = cells * 2 + asks
                cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if cells[a] != cell:
                        cell, held, ids = cells[a], [], None
                    if not asks[a]:
                        held.append((row_ids[a:b], rows[a:b]))
                        continue
                    if not held:
                        continue
                    if ids is None:
                        ids, vectors = (np.concatenate(x) for x in zip(*held))
                    step = max(1, (1 << 22) // len(ids))
                    for c in range(a, b, step):
                        part = slice(c, min(b, c + step))
                        q, v, score = best_pairs(row_ids[part], rows[part], ids, vectors, count)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(row_ids[part][q]), pa.array(ids[v]), pa.array(score)], ["query_id", "vec_id", "score"]
                        )

        dealt = self.vectors.select("vec_id", "vector", "is_query").mapInArrow(deal, f"cell bigint, asks boolean, vec_id bigint, vector {kind}")
        found = dealt.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(search, FOUND_SCHEMA)
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest_neighbours(vectors: DataFrame, count: int = 5, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the count nearest vectors of each query, by cosine.

    vectors has the columns vec_id, vector and is_query; others are ignored. Every row is
    searched; a query's own id is left out. Rows without an id take no part, nor do vectors that are
    null, zero or hold a null, infinite or NaN component. Vectors are compared with those of
    the same length. Of equal cosines the smaller id comes first. A query for which the visited
    buckets hold too few vectors is repeated over all of them, so only a table with fewer others
    gives fewer than count. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector", F.coalesce("is_query", F.lit(False)).alias("is_query")))
    result = spark.createDataFrame([], FOUND_SCHEMA)
    for size, rows in usable.groupBy(F.size("vector")).count().collect():  # one row for each length in use
        search = _Search(usable.where(F.size("vector") == size), CrossPolytopes.of(size, rows), count)
        visits = search.visits_needed(recall)
        if not visits:
            continue
        blocks, path = search.blocks(), scratch_path(spark, "neighbours")
        nearest(search.run(visits, blocks), count).drop("rank").write.parquet(path)
        found = spark.read.parquet(path)
        full = found.groupBy("query_id").count().where(F.col("count") >= min(count, rows - 1)).select(F.col("query_id").alias("vec_id"))
        short = search.vectors.where("is_query").select("vec_id").join(full, "vec_id", "left_anti").withColumn("is_short", F.lit(True))
        if not short.isEmpty():
            again = search.vectors.join(short, "vec_id", "left").select("vec_id", "vector", F.col("is_short").isNotNull().alias("is_query"))
            rest = replace(search, vectors=again).run(search.hashes.buckets, blocks)
            found = found.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        result = result.unionByName(found)
    return nearest(result, count).select("query_id", "rank", "vec_id", "score")
