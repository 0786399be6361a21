"""Cell-wide epoch dedup.

Per cell, the first search opens an epoch that ends TTL later; the first
search strictly after that deadline, from any user, opens the next one.
Nothing extends a deadline. Within an epoch only the first search of each
(keyword, user) is kept; the same search in two cells counts in both.

Each epoch start depends on the previous one, so no window frame expresses
the rule. The work is split so the sequential part is small and bounded:

1. Reduce the searches to distinct (geo, ts) with a partial aggregation. Per
   cell this is bounded by the distinct event times, not by the row count.
2. Cut each cell's timeline into runs wherever the gap to the previous time
   exceeds the TTL; such a gap always opens an epoch, so runs are independent
   and spread over tasks.
3. Hash-partition by (geo, run), sort within partitions and scan the sorted
   times with numpy in ``mapInPandas`` (one ``searchsorted`` per epoch), in
   constant memory: no group is ever collected whole.
4. Join the epoch of every time back on (geo, ts) and keep ``min(ts)`` per
   (geo, epoch_start, keyword, user_id), a map-side-combined aggregation.

Where kept searches are counted next, searches and epoch starts meet by cell and block of time
instead of step 4. All searches of an epoch lie together there, and only their counts move on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.operators.searches import NORMALIZED_CTE_SQL

EPOCH_MAP_SCHEMA = "geo string, t long, epoch_start_us long"
# A block of time is so many times as long as an epoch, so few searches lie near its start.
BLOCK_EPOCHS = 60
ALL_FEEDS = "*"


def _epoch_scanner(ttl_us: int):
    """Scan batches sorted by (geo, run, t), carrying the open epoch across batch edges."""

    def scan(batches):
        carry = None  # (geo, run, epoch_start, deadline) of the last row seen
        for pdf in batches:
            if pdf.empty:
                continue
            geo = pdf["geo"].to_numpy(dtype=object)
            run = pdf["run"].to_numpy(dtype=np.int64)
            t = pdf["t"].to_numpy(dtype=np.int64)
            n = len(t)
            new_seg = np.ones(n, dtype=bool)
            new_seg[1:] = (geo[1:] != geo[:-1]) | (run[1:] != run[:-1])
            seg_starts = np.flatnonzero(new_seg)
            seg_ends = np.append(seg_starts[1:], n)
            out = np.empty(n, dtype=np.int64)
            for a, b in zip(seg_starts.tolist(), seg_ends.tolist()):
                seg = t[a:b]
                if a == 0 and carry is not None and carry[0] == geo[0] and carry[1] == run[0]:
                    start, deadline = carry[2], carry[3]
                else:
                    start, deadline = int(seg[0]), int(seg[0]) + ttl_us
                i = 0
                while True:
                    j = int(np.searchsorted(seg, deadline, side="right"))
                    out[a + i : a + j] = start
                    if j >= b - a:
                        break
                    i = j
                    start, deadline = int(seg[j]), int(seg[j]) + ttl_us
                carry = (geo[b - 1], int(run[b - 1]), start, deadline)
            yield pd.DataFrame({"geo": geo, "t": t, "epoch_start_us": out})

    return scan


def epoch_starts(times: DataFrame, ttl_s: int, feeds: tuple[str, ...] = ()) -> DataFrame:
    """(geo, ts, epoch_start) for the distinct (geo, ts) rows of ``times``.

    With ``feeds``, boolean columns named by one letter that tell which feeds have a time, each feed has
    epochs of its own, named in ``feed``. A gap in all times is one in each feed as well, and between
    gaps that hold the same times in every feed, one row stands for all of them (``ALL_FEEDS``).
    """
    ttl_us = int(ttl_s) * 1_000_000
    t = times.select("geo", F.unix_micros("ts").alias("t"), *feeds)
    w = Window.partitionBy("geo").orderBy("t")
    gap_opens = (F.col("t") - F.lag("t").over(w) > F.lit(ttl_us)).cast("int")
    runs = t.withColumn("run", F.sum(F.coalesce(gap_opens, F.lit(1))).over(w).cast("long"))
    spread = runs.repartition("geo", "run")
    if feeds:
        alike = F.min(reduce(Column.__and__, map(F.col, feeds))).over(Window.partitionBy("geo", "run"))
        own = F.array_compact(F.array(*(F.when(F.col(feed), F.lit(feed)) for feed in feeds)))
        spread = spread.withColumn("feed", F.when(alike, F.array(F.lit(ALL_FEEDS))).otherwise(own))
        spread = spread.withColumn("feed", F.explode("feed")).select(F.concat("feed", "geo").alias("geo"), "run", "t")
    ordered = spread.sortWithinPartitions("geo", "run", "t")
    scanned = ordered.mapInPandas(_epoch_scanner(ttl_us), EPOCH_MAP_SCHEMA)
    if feeds:
        scanned = scanned.withColumn("feed", F.substring("geo", 1, 1)).withColumn("geo", F.expr("substring(geo, 2)"))
    return scanned.select(
        "geo",
        F.timestamp_micros("t").alias("ts"),
        F.timestamp_micros("epoch_start_us").alias("epoch_start"),
        *(["feed"] if feeds else []),
    )


def search_times(normalized: DataFrame) -> DataFrame:
    """Distinct (geo, ts) with the number of searches at that instant."""
    return normalized.groupBy("geo", "ts").agg(F.count(F.lit(1)).alias("searches"))


def dedup_epochs(normalized: DataFrame, ttl_s: int = 5) -> DataFrame:
    """One row per (geo, epoch_start) with its deadline and the valid searches inside it."""
    times = search_times(normalized)
    return (
        times.join(epoch_starts(times, ttl_s), ["geo", "ts"])
        .groupBy("geo", "epoch_start")
        .agg(F.sum("searches").alias("searches"))
        .select(
            "geo",
            "epoch_start",
            (F.col("epoch_start") + F.make_dt_interval(secs=F.lit(ttl_s))).alias("deadline"),
            "searches",
        )
    )


def dedup_searches(normalized: DataFrame, ttl_s: int = 5, in_blocks: bool = False, feeds: tuple[str, ...] = ()) -> DataFrame:
    """Kept searches: the first of each (keyword, user_id) per cell epoch, with its time.

    With ``in_blocks`` they lie together by ``geo`` and ``block``, the block of time in which their
    epoch began. ``feeds`` may then name boolean columns, by one letter each, that tell which feeds have
    a search: each feed is deduplicated on its own and named in ``feed``, but a search moves only once.
    """
    if in_blocks:
        return _dedup_in_blocks(normalized, ttl_s, feeds)
    # One exchange serves both the distinct searches and the join with their epochs.
    searches = normalized.select("geo", "ts", "keyword", "user_id").repartition("geo", "ts").distinct()
    epochs = epoch_starts(normalized.select("geo", "ts").distinct(), ttl_s)
    return (
        searches.join(epochs, ["geo", "ts"])
        .groupBy("geo", "epoch_start", "keyword", "user_id")
        .agg(F.min("ts").alias("ts"))
    )


def _dedup_in_blocks(normalized: DataFrame, ttl_s: int, feeds: tuple[str, ...]) -> DataFrame:
    block = lambda second: F.floor(second / F.lit(BLOCK_EPOCHS * max(ttl_s, 1)))
    second = F.unix_seconds("ts")
    # The epoch of a search may have begun in the block before: it goes to both, and is in an epoch of one.
    blocks = F.explode(F.sequence(block(second - F.lit(ttl_s)), block(second))).alias("block")
    searches = normalized.select("geo", blocks, "ts", "keyword", "user_id", *feeds)
    epochs = epoch_starts(normalized.select("geo", "ts", *feeds).distinct(), ttl_s, feeds).where(F.col("ts") == F.col("epoch_start"))
    opened = epochs.select("geo", block(second).alias("block"), "ts", F.col("ts").alias("opened"), *(["feed"] if feeds else []))
    # They are sorted, deduplicated and counted in the same tasks, so there are twice as many, which need less memory.
    tasks = 2 * int(normalized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lying = searches.unionByName(opened, allowMissingColumns=True).repartition(tasks, "geo", "block")

    so_far = Window.partitionBy("geo", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if feeds:
        latest = {f"{feed}_epoch": F.max(F.when(F.col("feed").isin(feed, ALL_FEEDS), F.col("opened"))).over(so_far) for feed in feeds}
        own = F.array(*(F.when(F.col(feed), F.struct(F.lit(feed).alias("feed"), F.col(f"{feed}_epoch").alias("epoch_start"))) for feed in feeds))
        found = lying.withColumns(latest).where(F.col("opened").isNull())
        found = found.select("geo", "block", "ts", "keyword", "user_id", F.inline(F.array_compact(own)))
    else:
        found = lying.withColumn("epoch_start", F.max("opened").over(so_far)).where(F.col("opened").isNull())
    found = found.where(F.col("ts") <= F.col("epoch_start") + F.make_dt_interval(secs=F.lit(ttl_s)))
    keys = ["geo", "block", *(["feed"] if feeds else []), "keyword", "user_id"]
    before = F.lag("epoch_start").over(Window.partitionBy(*keys).orderBy("ts"))
    return found.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("epoch_start"))).select(*keys, "epoch_start", "ts")


BLOOM_SCHEMA = "geo string, epoch_us long, keyword string, user_id string, t long"
BLOOM_MIN_BITS = 512


def bloom_hashes(fp_rate: float) -> int:
    """Hash count k with 2**-k <= ``fp_rate``: with m = n*k/ln 2 bits, the error rate is 2**-k."""
    return max(1, int(np.ceil(-np.log2(fp_rate))))


def bloom_bits(members: np.ndarray, k: int) -> np.ndarray:
    """Filter size per segment: twice the power of two that holds n*k/ln 2 bits for n members.

    With a power of two and an odd step, a member's bits never fall on one place, and small
    filters need the spare room to keep the error rate.
    """
    n = np.maximum(members.astype(np.float64), 1.0)
    return np.maximum(BLOOM_MIN_BITS, 2 ** (np.ceil(np.log2(n * k / np.log(2.0))) + 1)).astype(np.int64)


def bloom_positions(h1: np.ndarray, h2: np.ndarray, m: np.ndarray, k: int) -> np.ndarray:
    """Bit positions (rows x k) by double hashing, (h1 + i * h2) mod m, with h2 made odd."""
    a = h1.astype(np.int64).astype(np.uint64)[:, None]
    b = (h2.astype(np.int64).astype(np.uint64) | np.uint64(1))[:, None]
    steps = np.arange(k, dtype=np.uint64)[None, :]
    return ((a + steps * b) % m.astype(np.uint64)[:, None]).astype(np.int64)


def _bloom_scanner(fp_rate: float):
    """Scan rows sorted by (geo, epoch, ts): keep a row unless its epoch's filter reports it seen.

    A row the filter reports seen has all its bits set already, so adding it
    changes nothing: the bits before row ``i`` are exactly those of every
    earlier row of its epoch. Row ``i`` is therefore kept iff one of its bits is
    first set by ``i`` itself. Every epoch of a batch gets its own slice of one
    bit array, so a whole batch is decided by one ``np.unique``; the bits of the
    epoch still open at a batch edge carry over to the next batch.
    """
    k = bloom_hashes(fp_rate)

    def scan(batches):
        carry_key, carry_bits = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            geo = pdf["geo"].to_numpy(dtype=object)
            epoch = pdf["epoch_us"].to_numpy(dtype=np.int64)
            n = len(pdf)
            new_seg = np.ones(n, dtype=bool)
            new_seg[1:] = (geo[1:] != geo[:-1]) | (epoch[1:] != epoch[:-1])
            starts = np.flatnonzero(new_seg)
            seg = np.cumsum(new_seg) - 1
            m = bloom_bits(pdf["members"].to_numpy(dtype=np.int64)[starts], k)
            offset = np.concatenate(([0], np.cumsum(m)[:-1]))
            pos = bloom_positions(
                pdf["h1"].to_numpy(dtype=np.int64), pdf["h2"].to_numpy(dtype=np.int64), m[seg], k
            ) + offset[seg][:, None]
            first = np.full(int(m.sum()), n, dtype=np.int64)
            flat = pos.ravel()
            where, at = np.unique(flat, return_index=True)
            first[where] = at // k
            if carry_key == (geo[0], int(epoch[0])):
                first[: m[0]][carry_bits] = -1
            keep = (first[pos] == np.arange(n)[:, None]).any(axis=1)
            last = slice(int(offset[-1]), int(offset[-1] + m[-1]))
            carry_key, carry_bits = (geo[-1], int(epoch[-1])), first[last] < n
            yield pdf.loc[keep, ["geo", "epoch_us", "keyword", "user_id", "t"]]

    return scan


def dedup_searches_bloom(normalized: DataFrame, ttl_s: int = 5, fp_rate: float = 0.001) -> DataFrame:
    """Dedup with approximate epoch membership, as a compact filter per epoch gives.

    Epochs are exact. Within an epoch, (keyword, user_id) membership is kept
    in a Bloom filter sized for the epoch's rows at ``fp_rate``, so a first
    search can wrongly be reported as seen and dropped, never the reverse.
    One shuffle on (geo, epoch_start) puts each epoch in one task; the member
    count is a window over that same partitioning, hashes are computed in the
    JVM, and the filter scan streams each partition in Arrow batches.
    """
    searches = normalized.select("geo", "ts", "keyword", "user_id").distinct()
    epochs = epoch_starts(searches.select("geo", "ts").distinct(), ttl_s)
    by_epoch = searches.join(epochs, ["geo", "ts"]).repartition("geo", "epoch_start")
    # Rows are distinct (geo, ts, keyword, user_id), so the row count bounds the
    # distinct pairs from above and the filter is never undersized.
    members = F.count(F.lit(1)).over(Window.partitionBy("geo", "epoch_start"))
    prepared = (
        by_epoch.withColumn("members", members)
        .sortWithinPartitions("geo", "epoch_start", "ts", "keyword", "user_id")
        .select(
            "geo",
            F.unix_micros("epoch_start").alias("epoch_us"),
            "keyword",
            "user_id",
            F.unix_micros("ts").alias("t"),
            "members",
            F.xxhash64("keyword", "user_id").alias("h1"),
            F.hash("user_id", "keyword").cast("long").alias("h2"),
        )
    )
    scanned = prepared.mapInPandas(_bloom_scanner(fp_rate), BLOOM_SCHEMA)
    return scanned.select(
        "geo",
        F.timestamp_micros("epoch_us").alias("epoch_start"),
        "keyword",
        "user_id",
        F.timestamp_micros("t").alias("ts"),
    )


# Reference statement of the epoch rule in DuckDB SQL over the search_log view:
# each distinct time's successor opener (the first time past its deadline) by
# a window over times and deadlines, then the chain of openers from each
# cell's first time, and every time's epoch as the running latest opener.
DEDUP_CTE_SQL = f"""{NORMALIZED_CTE_SQL},
times AS (SELECT DISTINCT geo, ts FROM normalized),
successor AS (
    SELECT geo, ts, next_start FROM (
        SELECT geo, ts, kind,
               min(CASE WHEN kind = 0 THEN v END) OVER (
                   PARTITION BY geo ORDER BY v, kind ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
               ) AS next_start
        FROM (
            SELECT geo, ts, ts AS v, 0 AS kind FROM times
            UNION ALL
            SELECT geo, ts, ts + INTERVAL 5 SECOND AS v, 1 AS kind FROM times
        )
    )
    WHERE kind = 1
),
epochs AS (
    SELECT geo, min(ts) AS epoch_start FROM times GROUP BY geo
    UNION ALL
    SELECT s.geo, s.next_start
    FROM epochs e JOIN successor s ON s.geo = e.geo AND s.ts = e.epoch_start
    WHERE s.next_start IS NOT NULL
),
epoch_of AS (
    SELECT geo, ts, max(opener) OVER (PARTITION BY geo ORDER BY ts ROWS UNBOUNDED PRECEDING) AS epoch_start
    FROM (
        SELECT t.geo, t.ts, e.epoch_start AS opener
        FROM times t LEFT JOIN epochs e ON e.geo = t.geo AND e.epoch_start = t.ts
    )
),
kept AS (
    SELECT n.geo, o.epoch_start, n.keyword, n.user_id, min(n.ts) AS ts
    FROM normalized n JOIN epoch_of o ON n.geo = o.geo AND n.ts = o.ts
    GROUP BY n.geo, o.epoch_start, n.keyword, n.user_id
)"""

DEDUP_EPOCHS_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL}
SELECT n.geo, o.epoch_start, o.epoch_start + INTERVAL 5 SECOND AS deadline, count(*) AS searches
FROM normalized n JOIN epoch_of o ON n.geo = o.geo AND n.ts = o.ts
GROUP BY n.geo, o.epoch_start"""

DEDUP_SEARCHES_SQL = f"WITH RECURSIVE {DEDUP_CTE_SQL} SELECT geo, epoch_start, keyword, user_id, ts FROM kept"
