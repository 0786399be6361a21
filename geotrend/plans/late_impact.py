"""What published lists would look like if late searches were lost.

Late rows go before dedup, so a cell that has some gets new epochs, counts and lists. Both runs are
worked out in one pass: a search moves once for both, and so do the counts of a keyword, one beside
the other. Their lists are compared where the counts of both lie together, so no list moves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.config import RANK_BY_KEYWORD, TrendParams
from geotrend.operators.arrival import with_watermark
from geotrend.operators.dedup import dedup_searches
from geotrend.operators.ranking import list_order
from geotrend.operators.windows import bucket_counts, buckets_by_part, by_part, closing_windows
from geotrend.plans.trending import windows_from_kept
from geotrend.session import stored

FULL, LIVE = "f", "l"


def _windows(kept: DataFrame, params: TrendParams) -> DataFrame:
    """(geo, part, feed, keyword, ema, windows): list-window counts, with their baseline where the lists depend on it."""
    if params.rank_by != RANK_BY_KEYWORD:
        cells = kept.select(F.concat("feed", "geo").alias("geo"), "epoch_start", "keyword", "user_id", "ts")
        feed, geo = F.substring("geo", 1, 1).alias("feed"), F.expr("substring(geo, 2)").alias("geo")
        return by_part(windows_from_kept(cells, params).select(feed, geo, "keyword", "ema", "windows"), params.short_slide_s)
    size, slide = params.short_size_s, params.short_slide_s
    grain = math.gcd(size, slide)
    of_feed = lambda feed: F.sum(F.when(F.col("feed") == feed, F.col("cnt"))).alias(feed)
    both = bucket_counts(kept, grain).groupBy("geo", "block", "keyword", "bucket").agg(of_feed(FULL), of_feed(LIVE))
    each = F.inline(F.array(*(F.struct(F.lit(feed).alias("feed"), F.col(feed).alias("cnt")) for feed in (FULL, LIVE))))
    counts = buckets_by_part(both, size, slide).select("geo", "part", "keyword", "bucket", each).where(F.col("cnt").isNotNull())
    windows = closing_windows(size, slide, grain, ("geo", "part", "feed", "keyword")).alias("windows")
    return by_part(counts.select("geo", "part", "feed", "keyword", F.lit(0.0).alias("ema"), windows), slide)


def compare_without_late(searches: DataFrame, params: TrendParams = TrendParams()) -> DataFrame:
    """One row per list of either run: their lengths, keywords missing, extra and moved, and searches counted.

    ``searches`` (ts, geo, keyword, user_id, received_at) are all valid ones, late or not.
    """
    late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    marked = with_watermark(searches, params.watermark_s).select("ts", "geo", "keyword", "user_id", late.alias("late"))
    marked = stored(marked, searches.sparkSession, "arrivals")
    feeds = marked.select("ts", "geo", "keyword", "user_id", F.lit(True).alias(FULL), (~F.col("late")).alias(LIVE))
    kept = dedup_searches(feeds, params.dedup_ttl_s, in_blocks=True, feeds=(FULL, LIVE))
    windows = _windows(kept, params)

    # One order for both, so that the counts are sorted once.
    a_list = Window.partitionBy("geo", "part", "end_s", "feed").orderBy(*list_order(params.rank_by))
    whole_list = a_list.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = windows.select("geo", "part", "feed", "keyword", "ema", F.inline("windows")).withColumn("score", F.col("cnt") - F.col("ema"))
    listed = (
        counts.withColumn("total", F.sum("cnt").over(whole_list))
        .withColumn("rn", F.row_number().over(a_list))
        .where(F.col("rn") <= F.lit(params.list_length))
    )
    items = lambda feed: F.map_from_entries(F.collect_list(F.when(F.col("feed") == feed, F.struct("keyword", "rn"))))
    total = lambda feed: F.coalesce(F.max(F.when(F.col("feed") == feed, F.col("total"))), F.lit(0))
    both = listed.groupBy("geo", "part", "end_s").agg(
        items(FULL).alias("full"), items(LIVE).alias("live"), total(FULL).alias("full_cnt"), total(LIVE).alias("live_cnt")
    )
    number = lambda column, name: F.size(column).cast("bigint").alias(name)
    return both.select(
        "geo",
        F.timestamp_seconds("end_s").alias("window_end"),
        number("full", "full_items"),
        number("live", "live_items"),
        number(F.array_except(F.map_keys("full"), F.map_keys("live")), "missing"),
        number(F.array_except(F.map_keys("live"), F.map_keys("full")), "extra"),
        number(F.map_filter("full", lambda k, v: F.coalesce(F.col("live")[k] != v, F.lit(False))), "moved"),
        "full_cnt",
        "live_cnt",
    )
