"""Operators that take searches in arrival (``received_at``) order.

Both need a running maximum of event time in arrival order. A single ordered
window would put a whole cell, or the whole table, into one task, so the
maximum is built in two levels: arrival time is cut into chunks, each chunk
contributes its own maximum, a prefix maximum runs over the (few) chunks,
and a window inside each chunk finishes the job. Every task then holds at
most one chunk of one key.

Arrival-order dedup reduces to the event-time epoch scan: the running
maximum of earlier event times never exceeds the current epoch's deadline,
so only a row that raises the maximum can open an epoch, and a row belongs
to the epoch of its (inclusive) running maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.operators.dedup import epoch_starts
from geotrend.operators.searches import EVENT_TIME_SQL, GEOHASH5_SQL, REJECT_REASON_SQL

ARRIVAL_ORDER = ("received_at", "ts", "keyword", "user_id")


def _chunk(received_at: Column, chunk_s: int) -> Column:
    return F.floor(F.unix_micros(received_at) / F.lit(chunk_s * 1_000_000))


def running_max_ts(
    rows: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    out: str,
    inclusive: bool,
    chunk_s: int = 60,
) -> DataFrame:
    """``rows`` plus ``out``: the greatest ``ts`` of earlier rows per ``keys`` in ``order``.

    ``order`` starts with ``received_at``. With ``inclusive`` the row itself
    counts; without it only rows with a strictly smaller ``received_at`` do.
    """
    with_chunk = rows.withColumn("__chunk", _chunk(F.col("received_at"), chunk_s))
    chunk_max = with_chunk.groupBy(*keys, "__chunk").agg(F.max("ts").alias("__chunk_max"))
    w_prev = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(*keys, "__chunk", F.max("__chunk_max").over(w_prev).alias("__before"))
    if inclusive:
        w_in = Window.partitionBy(*keys, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        inner = F.max("ts").over(w_in)
    else:
        w_in = (
            Window.partitionBy(*keys, "__chunk")
            .orderBy(F.unix_micros("received_at"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        inner = F.max("ts").over(w_in)
    joined = with_chunk.withColumn("__inner", inner).join(prefix, [*keys, "__chunk"])
    return joined.withColumn(out, F.greatest("__before", "__inner")).drop("__chunk", "__before", "__inner")


def dedup_searches_arrival_order(normalized: DataFrame, ttl_s: int = 5, chunk_s: int = 60) -> DataFrame:
    """Kept searches when each cell's rows are taken in arrival order.

    ``normalized`` carries ``received_at``. A row whose (keyword, user_id) was
    already kept in the current epoch is dropped; older rows join the open epoch.
    """
    rows = normalized.select("geo", "ts", "keyword", "user_id", "received_at")
    with_max = running_max_ts(rows, ("geo",), ARRIVAL_ORDER, "reach", inclusive=True, chunk_s=chunk_s)
    epochs = epoch_starts(
        with_max.select("geo", F.col("reach").alias("ts")).distinct(), ttl_s
    ).withColumnRenamed("ts", "reach")
    return (
        with_max.join(epochs, ["geo", "reach"])
        .groupBy("geo", "epoch_start", "keyword", "user_id")
        .agg(F.min_by("ts", F.struct("received_at", "ts")).alias("ts"))
    )


def with_watermark(normalized: DataFrame, delay_s: int = 20, chunk_s: int = 60) -> DataFrame:
    """Rows with the watermark that a live job has when they arrive.

    It is the greatest event time among all rows received strictly earlier, minus ``delay_s``; null for the first.
    """
    rows = normalized.withColumn("__all", F.lit(0))
    with_max = running_max_ts(rows, ("__all",), ARRIVAL_ORDER, "__seen", inclusive=False, chunk_s=chunk_s)
    return with_max.withColumn("watermark", F.col("__seen") - F.make_dt_interval(secs=F.lit(delay_s))).drop("__all", "__seen")


def late_searches(normalized: DataFrame, delay_s: int = 20, chunk_s: int = 60) -> DataFrame:
    """Rows at or behind the watermark, which a live job would drop as late."""
    late = with_watermark(normalized, delay_s, chunk_s).where(F.col("ts") <= F.col("watermark"))
    return late.select(
        "ts",
        "geo",
        "keyword",
        "user_id",
        "received_at",
        "watermark",
        (F.unix_seconds("watermark") - F.unix_seconds("ts")).alias("lag_s"),
    )


# Reference statements in DuckDB SQL over the search_log view: the valid
# searches with their arrival time.
ARRIVAL_VALID_CTE_SQL = f"""valid AS (
    SELECT {EVENT_TIME_SQL} AS ts, {GEOHASH5_SQL} AS geo, search_keyword AS keyword, hash AS user_id, received_at
    FROM search_log
    WHERE ({REJECT_REASON_SQL}) IS NULL
)"""

# Late rows for a 20-second delay: the watermark of a row is the greatest event
# time of the valid rows received strictly before it, less the delay.
LATE_SEARCHES_BY_ARRIVAL_SQL = f"""
WITH {ARRIVAL_VALID_CTE_SQL},
arrivals AS (SELECT received_at, max(ts) AS top FROM valid GROUP BY received_at),
marks AS (
    SELECT received_at,
           max(top) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 20 SECOND AS watermark
    FROM arrivals
)
SELECT v.ts, v.geo, v.keyword, v.user_id, v.received_at, m.watermark, date_diff('second', v.ts, m.watermark) AS lag_s
FROM valid v JOIN marks m ON m.received_at = v.received_at
WHERE v.ts <= m.watermark
"""

# Arrival-order dedup with a 5-second TTL: a walk over each cell's rows in
# arrival order carries the open epoch from one row to the next.
DEDUP_SEARCHES_ARRIVAL_ORDER_SQL = f"""
WITH RECURSIVE {ARRIVAL_VALID_CTE_SQL},
ordered AS (
    SELECT geo, ts, keyword, user_id,
           row_number() OVER (PARTITION BY geo ORDER BY received_at, ts, keyword, user_id) AS rn
    FROM valid
),
walk AS (
    SELECT geo, rn, ts AS epoch_start, ts + INTERVAL 5 SECOND AS deadline FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.geo, o.rn,
           CASE WHEN o.ts > w.deadline THEN o.ts ELSE w.epoch_start END,
           CASE WHEN o.ts > w.deadline THEN o.ts + INTERVAL 5 SECOND ELSE w.deadline END
    FROM walk w JOIN ordered o ON o.geo = w.geo AND o.rn = w.rn + 1
)
SELECT o.geo, w.epoch_start, o.keyword, o.user_id, arg_min(o.ts, o.rn) AS ts
FROM ordered o JOIN walk w ON w.geo = o.geo AND w.rn = o.rn
GROUP BY o.geo, w.epoch_start, o.keyword, o.user_id
"""
