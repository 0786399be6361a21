import math

from pyspark.sql import functions as F

from geotrend.functions.event_time import parse_event_time
from geotrend.functions.geohash import geohash, with_geohash
from tests import model


def test_geohash_published_vectors(spark):
    pts = [(42.6, -5.6), (57.64911, 10.40744), (0.0, 0.0), (-90.0, -180.0), (37.0, 180.0), (37.0, -180.0), (90.0, 0.0), (91.25, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    got = [r.g for r in df.select(geohash("lat", "lng", 5).alias("g")).collect()]
    assert got[:4] == ["ezs42", "u4pru", "s0000", "00000"]
    assert got[4] == got[5]
    assert got[6] is None and got[7] is None
    staged = [r.geo for r in with_geohash(df, "lat", "lng").collect()]
    assert staged == got


def test_geohash_matches_model_on_many_points(spark):
    pts = [(-89.9 + i * 1.7931, -359.0 + i * 3.731) for i in range(100)] + [(37.0, 359.0), (-17.5, 181.5)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    for p in (4, 5, 7):
        got = [r.g for r in df.select(geohash("lat", "lng", p).alias("g")).collect()]
        assert got == [model.geohash(a, b, p) for a, b in pts]


def test_parse_event_time_is_strict(spark):
    texts = [
        "2025-3-4 5:6:7", "2025-03-04 05:06:07", "2025-02-30 01:02:03", "2025-02-28 24:00:00",
        "2025-02-28 23:59:60", "2025-3-4 5:6", " 2025-3-4 5:6:7", "2025-03-04T05:06:07Z",
        "1741064767", "", None, "04-03-2025 01:02:03", "2024-02-29 23:59:59", "2025-03-04 05:06:07 ",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(F.unix_seconds(parse_event_time("t")).alias("s")).collect()]
    assert got == [model.parse_time(t) for t in texts]
    assert got[0] == got[1] == 1741064767


def test_parse_event_time_zone_parameter(spark):
    df = spark.createDataFrame([("2025-03-04 09:00:00",)], "t string")
    utc = df.select(F.unix_seconds(parse_event_time("t", "UTC"))).first()[0]
    seoul = df.select(F.unix_seconds(parse_event_time("t", "Asia/Seoul"))).first()[0]
    assert utc - seoul == 9 * 3600
