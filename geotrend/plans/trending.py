"""The trending-search batch job as one declarative plan.

    raw searches -> validate -> normalize (ts, geo, keyword, user_id)
      -> cell-epoch dedup -> bucket counts per (geo, keyword, grain)
           |-> baseline windows (2 h / 1 h) -> EMA per step --------|
           |-> list windows (1 h / 5 min) --------------------------|
      -> as-of join (latest step ending no later) -> score = cnt - ema
      -> first N per (geo, window_end) -> movement against previous list

Catalyst sees the whole chain, prunes the scan to the five columns it needs,
and cuts both kinds of window from one bucket aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.operators.baseline import latest_baseline_join, trend_scores, windows_with_baseline
from geotrend.operators.dedup import dedup_searches
from geotrend.operators.ranking import rank_changes, top_keywords
from geotrend.operators.searches import normalize_searches
from geotrend.operators.windows import bucket_counts, by_part

TREND_COLUMNS = ("geo", "window_end", "ranking", "keyword", "score", "change_symbol")


def kept_searches(normalized: DataFrame, params: TrendParams = TrendParams(), in_blocks: bool = False) -> DataFrame:
    return dedup_searches(normalized, params.dedup_ttl_s, in_blocks)


def windows_from_kept(
    kept: DataFrame, params: TrendParams = TrendParams(), seeds: DataFrame | None = None
) -> DataFrame:
    """List-window counts with the baseline they are measured against, packed by keyword."""
    return windows_with_baseline(bucket_counts(kept, params.bucket_s), params, seeds)


def scores_from_kept(
    kept: DataFrame, params: TrendParams = TrendParams(), seeds: DataFrame | None = None
) -> DataFrame:
    """(geo, window_end, keyword, score) for every keyword of every list window."""
    return trend_scores(latest_baseline_join(windows_from_kept(kept, params, seeds)))


def lists_from_kept(
    kept: DataFrame, params: TrendParams = TrendParams(), seeds: DataFrame | None = None
) -> DataFrame:
    """(geo, part, window_end, ranking, keyword, score): the ranked lists, together by cell and part of its time."""
    scores = trend_scores(latest_baseline_join(by_part(windows_from_kept(kept, params, seeds), params.short_slide_s)))
    return top_keywords(scores, params.list_length, params.rank_by)


def trending_from_kept(
    kept: DataFrame,
    params: TrendParams = TrendParams(),
    seeds: DataFrame | None = None,
    seed_lists: DataFrame | None = None,
) -> DataFrame:
    """Ranked lists with movement from kept (deduplicated) searches."""
    return rank_changes(lists_from_kept(kept, params, seeds), seed_lists).select(*TREND_COLUMNS)


def trending_from_normalized(
    normalized: DataFrame,
    params: TrendParams = TrendParams(),
    seeds: DataFrame | None = None,
    seed_lists: DataFrame | None = None,
) -> DataFrame:
    """Ranked lists with movement from normalized searches."""
    return trending_from_kept(kept_searches(normalized, params), params, seeds, seed_lists)


def trending_searches(
    raw: DataFrame,
    params: TrendParams = TrendParams(),
    seeds: DataFrame | None = None,
    seed_lists: DataFrame | None = None,
) -> DataFrame:
    """Ranked lists with movement from raw search records (invalid rows are left out)."""
    return trending_from_normalized(normalize_searches(raw, params), params, seeds, seed_lists)


def final_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "geo", "window_end", F.col("ranking").cast("int"), "keyword", "score", "change_symbol"
    )
