import datetime

from geotrend.sources.tables import SEARCH_LOG_SCHEMA

BASE = datetime.datetime(2025, 2, 1, 12, 0, 0)


def at(seconds: float) -> str:
    return (BASE + datetime.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def raw_rows(spark, triples, lat=48.1, lng=11.5):
    """Raw search rows from (second offset, user, keyword) triples in one cell."""
    rows = [(at(s), kw, user, lat, lng, BASE + datetime.timedelta(seconds=s)) for s, user, kw in triples]
    return spark.createDataFrame(rows, SEARCH_LOG_SCHEMA)


def as_dicts(rows):
    return [dict(zip(("timestamp", "search_keyword", "hash", "lat", "lng", "received_at"), r)) for r in rows]
