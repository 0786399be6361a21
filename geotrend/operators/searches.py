"""Validation and normalization of raw search records.

A raw search is (timestamp text, keyword, user hash, lat, lng). A row is
valid when its time parses strictly, keyword and user are present, latitude is
a number in [-90, 90) and longitude is finite (it wraps). Invalid rows are
quarantined with the first reason they fail; valid rows become
(ts, geo, keyword, user_id) with the keyword and user kept exactly as typed.
All of it is one projection and filter, fused into the Parquet scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.functions.event_time import parse_event_time
from geotrend.functions.geohash import GEOHASH_ALPHABET, with_geohash

REASONS = ("bad_timestamp", "null_keyword", "null_user", "bad_lat", "bad_lng")


def invalid_reason(
    ts: Column, keyword: Column, user: Column, lat: Column, lng: Column
) -> Column:
    """First failing check of a parsed search, or null when the search is valid."""
    bad_lat = lat.isNull() | F.isnan(lat) | (lat < F.lit(-90.0)) | (lat >= F.lit(90.0))
    bad_lng = lng.isNull() | F.isnan(lng) | (F.abs(lng) == F.lit(float("inf")))
    return (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(keyword.isNull(), F.lit("null_keyword"))
        .when(user.isNull(), F.lit("null_user"))
        .when(bad_lat, F.lit("bad_lat"))
        .when(bad_lng, F.lit("bad_lng"))
    )


def with_checks(raw: DataFrame, params: TrendParams = TrendParams()) -> DataFrame:
    """Raw rows plus ``ts`` and ``reason`` (null for valid rows)."""
    ts = parse_event_time(F.col("timestamp"), params.time_zone)
    return raw.withColumn("ts", ts).withColumn(
        "reason",
        invalid_reason(F.col("ts"), F.col("search_keyword"), F.col("hash"), F.col("lat"), F.col("lng")),
    )


def validate_searches(raw: DataFrame, params: TrendParams = TrendParams()) -> DataFrame:
    """Invalid rows with their raw columns and the first reason they fail."""
    return (
        with_checks(raw, params)
        .where(F.col("reason").isNotNull())
        .select(*raw.columns, "reason")
    )


def normalize_searches(
    raw: DataFrame, params: TrendParams = TrendParams(), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid rows as (ts, geo, keyword, user_id) plus the raw columns named in ``keep``."""
    checked = with_checks(raw, params).where(F.col("reason").isNull())
    return with_geohash(checked, "lat", "lng", "geo", params.precision, checked=True).select(
        "ts",
        "geo",
        F.col("search_keyword").alias("keyword"),
        F.col("hash").alias("user_id"),
        *keep,
    )


def geohash_cells(raw: DataFrame, precision: int = 5) -> DataFrame:
    """(lat, lng, geo) for rows with numeric coordinates; geo is null off the latitude range."""
    valid = raw.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & ~F.isnan("lat") & ~F.isnan("lng")
    )
    return with_geohash(valid, "lat", "lng", "geo", precision).select("lat", "lng", "geo")


def parse_event_times(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """(timestamp, ts) for every raw row, ts null where the text is not a valid time."""
    return raw.select("timestamp", parse_event_time(F.col("timestamp"), time_zone).alias("ts"))


# Reference statements of the rules above in DuckDB SQL, over a view named
# search_log. Tests run them on the same tables and compare with the jobs.

# Strict event time: the whole text must have the shape, then be a real date and time.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(timestamp, "
    "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
    "THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"
)

REJECT_REASON_SQL = f"""CASE
    WHEN {EVENT_TIME_SQL} IS NULL THEN 'bad_timestamp'
    WHEN search_keyword IS NULL THEN 'null_keyword'
    WHEN hash IS NULL THEN 'null_user'
    WHEN lat IS NULL OR isnan(lat) OR lat < -90 OR lat >= 90 THEN 'bad_lat'
    WHEN lng IS NULL OR isnan(lng) OR isinf(lng) THEN 'bad_lng'
END"""


def _geohash5_sql(x: str, y: str) -> str:
    """Precision-5 geohash text from 13 longitude bits ``x`` and 12 latitude bits ``y``."""
    p = "(5 * c + j)"  # bit position from the top; even positions carry longitude
    bit = f"(CASE WHEN {p} % 2 = 0 THEN {x} >> (12 - {p} // 2) ELSE {y} >> (11 - {p} // 2) END) & 1"
    char = f"substr('{GEOHASH_ALPHABET}', (1 + list_sum(list_transform(range(5), lambda j: ({bit}) << (4 - j))))::BIGINT, 1)"
    return f"array_to_string(list_transform(range(5), lambda c: {char}), '')"


GEOHASH_X_SQL = "least(greatest(floor((lng - 360 * floor((lng + 180) / 360) + 180) / 360 * 8192), 0), 8191)::BIGINT"
GEOHASH_Y_SQL = "least(greatest(floor((lat + 90) / 180 * 4096), 0), 4095)::BIGINT"

PARSE_EVENT_TIME_SQL = f"SELECT timestamp, {EVENT_TIME_SQL} AS ts FROM search_log"

VALIDATE_SEARCHES_SQL = f"""
SELECT timestamp, search_keyword, hash, lat, lng, received_at, reason
FROM (SELECT *, {REJECT_REASON_SQL} AS reason FROM search_log)
WHERE reason IS NOT NULL
"""

GEOHASH_CELLS_SQL = f"""
SELECT lat, lng,
       CASE WHEN lat >= -90 AND lat < 90 AND NOT isinf(lng) THEN {_geohash5_sql('gx', 'gy')} END AS geo
FROM (
    SELECT lat, lng,
           CASE WHEN isinf(lng) THEN 0 ELSE {GEOHASH_X_SQL} END AS gx,
           CASE WHEN lat >= -90 AND lat < 90 THEN {GEOHASH_Y_SQL} ELSE 0 END AS gy
    FROM search_log
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
)
"""

GEOHASH5_SQL = _geohash5_sql(GEOHASH_X_SQL, GEOHASH_Y_SQL)

# The valid searches as (ts, geo, keyword, user_id): a CTE that later statements extend.
NORMALIZED_CTE_SQL = f"""normalized AS (
    SELECT {EVENT_TIME_SQL} AS ts, {GEOHASH5_SQL} AS geo,
           search_keyword AS keyword, hash AS user_id
    FROM search_log
    WHERE ({REJECT_REASON_SQL}) IS NULL
)"""

NORMALIZE_SEARCHES_SQL = f"WITH {NORMALIZED_CTE_SQL} SELECT ts, geo, keyword, user_id FROM normalized"
