"""Keyword counts over epoch-aligned, half-open sliding windows.

Counting row by row with ``window(ts, size, slide)`` expands every search
into size/slide copies before the partial aggregation. Instead we first count
kept searches per (geo, keyword, bucket), where the bucket grain divides every
window size and slide, and expand only those bucket counts into the windows
that contain them. The expensive pass over all searches is then one
map-side-combined aggregation, and both the list windows and the baseline
windows are cut from the same bucket counts.

A keyword's windows are made only where its bucket counts already lie together,
each by the last bucket in it, so no exchange ever carries a row per window.
Where a window's keywords are needed together, bucket counts go straight to the parts of
their cell's time in which their windows end.

A window is [window_start, window_end) with window_start a multiple of the
slide counted from the Unix epoch, so a search belongs to size/slide windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.operators.dedup import DEDUP_CTE_SQL

WINDOW_COLUMNS = ("geo", "window_start", "window_end", "keyword", "cnt")
PART_S = 6 * 3600


def check_window(size_s: int, slide_s: int) -> None:
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_s > size_s:
        raise ValueError("a window's slide must not be longer than the window")


def bucket_counts(kept: DataFrame, bucket_s: int) -> DataFrame:
    """(geo, keyword, bucket, cnt): kept searches per bucket of ``bucket_s`` seconds.

    Searches that lie together by ``block`` (and ``feed``) are counted there, so a bucket that several
    blocks share has a row for each. Windows are made of such rows as well.
    """
    bucket = F.floor(F.unix_seconds("ts") / F.lit(bucket_s)) * F.lit(bucket_s)
    lying = [c for c in ("block", "feed") if c in kept.columns]
    return kept.groupBy("geo", *lying, "keyword", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to ``spark.sql.shuffle.partitions`` tasks.

    Rows multiply after this exchange. Left to itself, Spark would merge partitions by their
    size before that, and the tasks would spill.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def closing_windows(size_s: int, slide_s: int, bucket_s: int, keys: tuple[str, ...] = ("geo", "keyword")) -> Column:
    """Array of (end_s, cnt): a bucket row's windows that hold no later bucket of the keyword.

    To be selected from bucket counts; every non-empty window appears in exactly one row of its ``keys``.
    """
    check_window(size_s, slide_s)
    if size_s % bucket_s or slide_s % bucket_s:
        raise ValueError("bucket grain must divide the window size and slide")
    by_time = Window.partitionBy(*keys).orderBy("bucket")
    first_k = lambda b: F.floor((b - F.lit(size_s)) / F.lit(slide_s)) + F.lit(1)
    first = first_k(F.col("bucket"))
    last = F.least(F.floor(F.col("bucket") / F.lit(slide_s)), first_k(F.lead("bucket").over(by_time)) - F.lit(1))
    near = F.collect_list(F.struct("bucket", "cnt")).over(by_time.rangeBetween(bucket_s - size_s, 0))

    def window(k: Column) -> Column:
        inside = lambda total, x: total + F.when(x["bucket"] >= k * F.lit(slide_s), x["cnt"]).otherwise(F.lit(0))
        return F.struct(
            (k * F.lit(slide_s) + F.lit(size_s)).alias("end_s"), F.aggregate(near, F.lit(0).cast("long"), inside).alias("cnt")
        )

    return F.when(first <= last, F.transform(F.sequence(first, last), window))


def part_of(end_s: Column) -> Column:
    return F.floor((end_s - F.lit(1)) / F.lit(PART_S))


def buckets_by_part(buckets: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """Bucket counts brought together by cell and ``part`` of its time, in each part where a window with them ends."""
    check_window(size_s, slide_s)
    begun = lambda second: F.floor(second / F.lit(slide_s)) * F.lit(slide_s)
    first_end, last_end = begun(F.col("bucket") - F.lit(size_s)) + F.lit(slide_s + size_s), begun(F.col("bucket")) + F.lit(size_s)
    return together(buckets.withColumn("part", F.explode(F.sequence(part_of(first_end), part_of(last_end)))), "geo", "part")


def by_part(windows: DataFrame, slide_s: int) -> DataFrame:
    """Rows with an array ``windows`` (end_s, cnt), brought together by cell and part of its time (``part``).

    The windows of a row follow each other by one slide, so only the first end moves with the counts.
    Rows that have a ``part`` lie there already and keep their windows in it.
    """
    inside = F.filter("windows", lambda x: part_of(x["end_s"]) == F.col("part"))
    if "part" in windows.columns:
        return windows.withColumn("windows", inside)
    parts = F.array_distinct(F.transform("windows", lambda x: part_of(x["end_s"])))
    others = [c for c in windows.columns if c != "windows"]
    dealt = windows.select("*", F.explode(parts).alias("part")).withColumn("windows", inside)
    packed = dealt.select(*others, "part", F.col("windows")[0]["end_s"].alias("first_end"), F.col("windows.cnt").alias("cnts"))
    ends = lambda cnt, i: F.struct((F.col("first_end") + i * F.lit(slide_s)).alias("end_s"), cnt.alias("cnt"))
    return together(packed, "geo", "part").select(*others, "part", F.transform("cnts", ends).alias("windows"))


def list_keys(rows: DataFrame) -> list[str]:
    """What tells lists apart: with its ``part``, rows that already lie together needn't move."""
    return ["geo", "part", "window_end"] if "part" in rows.columns else ["geo", "window_end"]


def windows_from_buckets(buckets: DataFrame, size_s: int, slide_s: int, bucket_s: int) -> DataFrame:
    """Window counts from bucket counts; every bucket lies wholly inside or outside a window."""
    windows = closing_windows(size_s, slide_s, bucket_s).alias("windows")
    return together(buckets, "geo", "keyword").select("geo", "keyword", windows).select("geo", "keyword", F.inline("windows")).select(
        "geo",
        F.timestamp_seconds(F.col("end_s") - F.lit(size_s)).alias("window_start"),
        F.timestamp_seconds("end_s").alias("window_end"),
        "keyword",
        "cnt",
    )


def window_counts(kept: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """(geo, window_start, window_end, keyword, cnt) for every window with cnt > 0."""
    check_window(size_s, slide_s)
    grain = math.gcd(size_s, slide_s)
    return windows_from_buckets(bucket_counts(kept, grain), size_s, slide_s, grain)


def keyword_counts(kept: DataFrame) -> DataFrame:
    """Kept searches per (geo, keyword) over the whole input."""
    return kept.groupBy("geo", "keyword").agg(F.count(F.lit(1)).alias("cnt"))


def window_count_maps(kept: DataFrame, size_s: int | None = None, slide_s: int | None = None) -> DataFrame:
    """One (geo, window) row whose ``counts`` maps each keyword to its count.

    Without a size and slide, the rows given are window counts already.
    """
    if size_s is None or slide_s is None:
        entries = F.collect_list(F.struct("keyword", "cnt"))
        return kept.groupBy("geo", "window_start", "window_end").agg(F.map_from_entries(entries).alias("counts"))
    grain = math.gcd(size_s, slide_s)
    buckets = together(bucket_counts(kept, grain), "geo", "keyword")
    windows = buckets.select("geo", "keyword", closing_windows(size_s, slide_s, grain).alias("windows"))
    return by_part(windows, slide_s).select("geo", "part", "keyword", F.inline("windows")).groupBy("geo", "part", "end_s").agg(
        F.map_from_entries(F.collect_list(F.struct("keyword", "cnt"))).alias("counts")
    ).select(
        "geo",
        F.timestamp_seconds(F.col("end_s") - F.lit(size_s)).alias("window_start"),
        F.timestamp_seconds("end_s").alias("window_end"),
        "counts",
    )


# Reference statements of the window counts in DuckDB SQL over the search_log
# view: each kept search is placed in every window containing it.
def window_counts_select_sql(size_s: int, slide_s: int) -> str:
    """A SELECT of (geo, window_start, window_end, keyword, cnt) over the ``kept`` CTE."""
    last_start = f"ts - to_microseconds(epoch_us(ts) % {slide_s * 1_000_000})"
    return f"""SELECT geo, window_start, window_start + to_seconds({size_s}) AS window_end, keyword, count(*) AS cnt
FROM (
    SELECT geo, keyword, {last_start} - to_seconds(i * {slide_s}) AS window_start
    FROM kept, range({size_s // slide_s}) AS r(i)
)
GROUP BY geo, window_start, keyword"""


KEYWORD_COUNTS_SQL = f"WITH RECURSIVE {DEDUP_CTE_SQL} SELECT geo, keyword, count(*) AS cnt FROM kept GROUP BY geo, keyword"
SLIDING_QUERY_COUNTS_SQL = f"WITH RECURSIVE {DEDUP_CTE_SQL} {window_counts_select_sql(3600, 300)}"
BASELINE_WINDOW_COUNTS_SQL = f"WITH RECURSIVE {DEDUP_CTE_SQL} {window_counts_select_sql(7200, 3600)}"
TUMBLING_QUERY_COUNTS_SQL = f"WITH RECURSIVE {DEDUP_CTE_SQL} {window_counts_select_sql(3600, 3600)}"
