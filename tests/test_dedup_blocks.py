"""Searches kept by cell and block of time, and their counts, are those made without blocks."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from geotrend.operators.dedup import dedup_searches
from geotrend.operators.windows import window_count_maps, window_counts

KEPT = ["geo", "epoch_start", "keyword", "user_id", "ts"]


def searches(spark, n=3000):
    """Made up for the tests: crowded and quiet times, repeated rows, an empty keyword, parts of a second."""
    dice, start, second, rows = random.Random(7), datetime.datetime(2025, 3, 3), 0.0, []
    for _ in range(n):
        second += dice.choice([0, 0.25, 1, 2, 5, 5.5, 40])
        row = (start + datetime.timedelta(seconds=second), dice.choice("ab"), dice.choice(["", "k", "K"]), dice.choice("uvw"))
        rows += [(*row, dice.random() < 0.2)] * dice.choice([1, 1, 2])
    return spark.createDataFrame(rows, "ts timestamp, geo string, keyword string, user_id string, late boolean")


def rows_of(kept):
    return sorted(map(tuple, kept.select(*KEPT).collect()))


@pytest.mark.parametrize("ttl_s", [0, 1, 5, 90])
def test_blocks_change_nothing(spark, ttl_s):
    rows = searches(spark)
    kept = rows_of(dedup_searches(rows, ttl_s))
    assert kept == rows_of(dedup_searches(rows, ttl_s, in_blocks=True)) and len(kept) > 100


def test_each_feed_has_epochs_of_its_own(spark):
    rows = searches(spark)
    feeds = rows.withColumns({"f": F.lit(True), "l": ~F.col("late")})
    kept = dedup_searches(feeds, 5, in_blocks=True, feeds=("f", "l"))
    full, live = (rows_of(kept.where(F.col("feed") == feed)) for feed in "fl")
    assert full == rows_of(dedup_searches(rows)) and live == rows_of(dedup_searches(rows.where("not late"))) and full != live


@pytest.mark.parametrize("size_s, slide_s", [(3600, 300), (5400, 1200), (100_000, 50_000)])
def test_maps_hold_the_window_counts(spark, size_s, slide_s):
    """Windows shorter and longer than a part of a cell's time."""
    rows = searches(spark)
    maps = window_count_maps(dedup_searches(rows, in_blocks=True), size_s, slide_s).collect()
    counts = window_counts(dedup_searches(rows), size_s, slide_s).collect()
    assert len(maps) == len({(r.geo, r.window_end) for r in counts})
    found = {(r.geo, r.window_start, r.window_end, keyword, cnt) for r in maps for keyword, cnt in r.counts.items()}
    assert found == {(r.geo, r.window_start, r.window_end, r.keyword, r.cnt) for r in counts}
