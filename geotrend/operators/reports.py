"""Monitoring and analysis reports over searches, counts and lists.

Each report is one or two aggregations. Ratios divide by totals computed in
their own (map-side combined) aggregation and joined back, rather than by a
window over every row of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.functions.event_time import floor_to, utc_date
from geotrend.operators.dedup import DEDUP_CTE_SQL
from geotrend.operators.ranking import BY_KEYWORD_SQL
from geotrend.operators.searches import REJECT_REASON_SQL
from geotrend.operators.windows import window_counts_select_sql

RAW_COLUMNS = ("timestamp", "search_keyword", "hash", "lat", "lng", "received_at")


def repeated_search_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with their number of copies.

    Grouping compares null with null and NaN with NaN, and text exactly.
    """
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def busiest_cells(kept: DataFrame) -> DataFrame:
    """Kept searches per UTC day and cell, each cell's share of the day and its rank."""
    per_cell = kept.groupBy(utc_date("ts").alias("event_date"), "geo").agg(F.count(F.lit(1)).alias("kept"))
    per_day = per_cell.groupBy("event_date").agg(F.sum("kept").alias("day_total"))
    w = Window.partitionBy("event_date").orderBy(F.col("kept").desc(), F.col("geo").asc())
    return (
        per_cell.join(per_day, "event_date")
        .select(
            "event_date",
            "geo",
            "kept",
            (F.col("kept") / F.col("day_total")).alias("share"),
            F.row_number().over(w).cast("int").alias("day_rank"),
        )
    )


def dedup_drop_summary(normalized: DataFrame, kept: DataFrame) -> DataFrame:
    """Per cell and UTC hour: valid searches, searches kept by dedup and searches dropped."""
    valid = normalized.groupBy("geo", floor_to("ts", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("valid"))
    kept_h = kept.groupBy("geo", floor_to("ts", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("kept"))
    return valid.join(kept_h, ["geo", "hour"], "left").select(
        "geo",
        "hour",
        "valid",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        (F.col("valid") - F.coalesce("kept", F.lit(0))).alias("dropped"),
    )


def baseline_gaps(long_counts: DataFrame, slide_s: int = 3600) -> DataFrame:
    """Consecutive non-empty long windows of a cell further apart than one slide."""
    ends = long_counts.select("geo", "window_end").distinct()
    w = Window.partitionBy("geo").orderBy("window_end")
    with_prev = ends.withColumn("prev_window_end", F.lag("window_end").over(w))
    gap = F.unix_seconds("window_end") - F.unix_seconds("prev_window_end")
    return with_prev.where(gap > F.lit(slide_s)).select(
        "geo",
        "prev_window_end",
        "window_end",
        (gap / F.lit(slide_s) - F.lit(1)).cast("long").alias("silent_windows"),
    )


def truncated_snapshots(short_counts: DataFrame, list_length: int = 20) -> DataFrame:
    """List windows with more distinct keywords than the list holds, and how many are cut."""
    per_window = short_counts.groupBy("geo", "window_end").agg(F.count(F.lit(1)).alias("keywords"))
    return per_window.where(F.col("keywords") > F.lit(list_length)).select(
        "geo", "window_end", "keywords", (F.col("keywords") - F.lit(list_length)).alias("cut")
    )


def keyword_movement_summary(trend: DataFrame) -> DataFrame:
    """Per cell and keyword: lists it appeared in, its movements and best ranking."""

    def count_symbol(symbol: str):
        return F.count(F.when(F.col("change_symbol") == F.lit(symbol), F.lit(1)))

    return trend.groupBy("geo", "keyword").agg(
        F.count(F.lit(1)).alias("lists"),
        count_symbol("new").alias("new_count"),
        count_symbol("up").alias("up_count"),
        count_symbol("down").alias("down_count"),
        count_symbol("-").alias("same_count"),
        F.min("ranking").cast("int").alias("best_ranking"),
        F.min("window_end").alias("first_listed"),
        F.max("window_end").alias("last_listed"),
    )


def keyword_first_seen(kept: DataFrame) -> DataFrame:
    """First and last kept search of each keyword in each cell, with the count."""
    return kept.groupBy("geo", "keyword").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("cnt")
    )


def keyword_spread(trend: DataFrame) -> DataFrame:
    """Per list window and keyword: how many cells list it and its best ranking there.

    A cell lists a keyword once per window, so counting rows counts cells.
    """
    return trend.groupBy("window_end", "keyword").agg(
        F.count("geo").alias("cells"), F.min("ranking").cast("int").alias("best_ranking")
    )


def cell_prefix_counts(kept: DataFrame, max_len: int = 5) -> DataFrame:
    """Kept-search counts per keyword rolled up over geohash prefixes of length 1..max_len."""
    per_cell = kept.groupBy("geo", "keyword").agg(F.count(F.lit(1)).alias("cnt"))
    expanded = per_cell.select(
        "keyword", "cnt", "geo", F.explode(F.sequence(F.lit(1), F.lit(max_len))).alias("prefix_len")
    )
    return expanded.groupBy(
        F.col("prefix_len").cast("int").alias("prefix_len"),
        F.substring(F.col("geo"), F.lit(1), F.col("prefix_len")).alias("prefix"),
        "keyword",
    ).agg(F.sum("cnt").cast("long").alias("cnt"))


def arrival_lateness_profile(normalized: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC event date: rows, approximate delay quantiles and rows over 20 s late."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    rows = normalized.select(utc_date("ts").alias("event_date"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        q.alias("q"),
        F.count(F.when(F.col("delay") > F.lit(20.0), F.lit(1))).alias("late_20s"),
    ).select(
        "event_date",
        "rows",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"),
        "late_20s",
    )


def quarantine_summary(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected rows per UTC receive day and reason, with their share of the day's rows."""
    per_reason = rejected.groupBy(utc_date("received_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    per_day = raw.groupBy(utc_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("day_rows"))
    return per_reason.join(per_day, "day").select(
        "day", "reason", "rejected", (F.col("rejected") / F.col("day_rows")).alias("share")
    )


# Reference statements of the reports in DuckDB SQL over the search_log view.
REPEATED_SEARCH_ROWS_SQL = """
SELECT timestamp, search_keyword, hash, lat, lng, received_at, count(*) AS copies
FROM search_log
GROUP BY timestamp, search_keyword, hash, lat, lng, received_at
HAVING count(*) > 1
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH daily AS (
    SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, {REJECT_REASON_SQL} AS reason
    FROM search_log
)
SELECT day, reason, count(*) AS rejected,
       count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS total FROM daily)
WHERE reason IS NOT NULL
GROUP BY day, reason
"""

BUSIEST_CELLS_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL}
SELECT event_date, geo, kept,
       kept / sum(kept) OVER (PARTITION BY event_date) AS share,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY kept DESC, geo) AS INTEGER) AS day_rank
FROM (SELECT CAST(ts AS DATE) AS event_date, geo, count(*) AS kept FROM kept GROUP BY ALL)
"""

KEYWORD_FIRST_SEEN_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL}
SELECT geo, keyword, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS cnt FROM kept GROUP BY geo, keyword
"""

DEDUP_DROP_SUMMARY_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL},
valid AS (SELECT geo, date_trunc('hour', ts) AS hour, count(*) AS valid FROM normalized GROUP BY ALL),
kept_hours AS (SELECT geo, date_trunc('hour', ts) AS hour, count(*) AS kept FROM kept GROUP BY ALL)
SELECT v.geo, v.hour, v.valid, coalesce(k.kept, 0) AS kept, v.valid - coalesce(k.kept, 0) AS dropped
FROM valid v LEFT JOIN kept_hours k ON v.geo = k.geo AND v.hour = k.hour
"""

CELL_PREFIX_COUNTS_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL}
SELECT CAST(l AS INTEGER) AS prefix_len, substr(geo, 1, l) AS prefix, keyword, count(*) AS cnt
FROM kept, range(1, 6) AS r(l)
GROUP BY ALL
"""

TRUNCATED_SNAPSHOTS_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL},
short_counts AS ({window_counts_select_sql(3600, 300)})
SELECT geo, window_end, count(*) AS keywords, count(*) - 20 AS cut
FROM short_counts GROUP BY geo, window_end HAVING count(*) > 20
"""

BASELINE_GAPS_SQL = f"""WITH RECURSIVE {DEDUP_CTE_SQL},
long_ends AS (SELECT DISTINCT geo, window_end FROM ({window_counts_select_sql(7200, 3600)}))
SELECT geo, prev_window_end, window_end, CAST(date_diff('second', prev_window_end, window_end) / 3600 - 1 AS BIGINT) AS silent_windows
FROM (SELECT geo, lag(window_end) OVER (PARTITION BY geo ORDER BY window_end) AS prev_window_end, window_end FROM long_ends)
WHERE date_diff('second', prev_window_end, window_end) > 3600
"""

KEYWORD_MOVEMENT_SUMMARY_SQL = f"""WITH RECURSIVE {BY_KEYWORD_SQL}
SELECT geo, keyword, count(*) AS lists,
       count(*) FILTER (WHERE change_symbol = 'new') AS new_count,
       count(*) FILTER (WHERE change_symbol = 'up') AS up_count,
       count(*) FILTER (WHERE change_symbol = 'down') AS down_count,
       count(*) FILTER (WHERE change_symbol = '-') AS same_count,
       min(ranking) AS best_ranking, min(window_end) AS first_listed, max(window_end) AS last_listed
FROM moves GROUP BY geo, keyword
"""

KEYWORD_SPREAD_SQL = f"""WITH RECURSIVE {BY_KEYWORD_SQL}
SELECT window_end, keyword, count(*) AS cells, min(ranking) AS best_ranking FROM moves GROUP BY window_end, keyword
"""
