"""Every job of the package over a folder of input tables.

Each function takes a Spark session and the folder holding ``search_log``,
``search_messages``, ``trend_store`` and ``baseline_state`` as Parquet, and
returns the job's result as a DataFrame. Jobs that write (ingest, publish,
upserts, streams) write under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.config import RANK_BY_SCORE, TrendParams
from geotrend.operators import arrival as A
from geotrend.operators import baseline as B
from geotrend.operators import dedup as D
from geotrend.operators import ranking as R
from geotrend.operators import reports as Rep
from geotrend.operators import searches as S
from geotrend.operators import snapshots as Snap
from geotrend.operators import windows as W
from geotrend.operators.aliases import keyword_aliases as aliases
from geotrend.operators.episodes import trend_episodes as episodes
from geotrend.operators.user_support import trend_user_support as support
from geotrend.plans import jobs as Jobs
from geotrend.plans import trending as P
from geotrend.plans.late_impact import compare_without_late
from geotrend.session import scratch_path, stored
from geotrend.sources import messages as M
from geotrend.sources import tables as T

DEFAULTS = TrendParams()
BACKTEST_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5)


def _normalized(spark: SparkSession, tables_dir: str, params: TrendParams = DEFAULTS) -> DataFrame:
    return S.normalize_searches(T.search_log(spark, tables_dir), params)


def _kept(spark: SparkSession, tables_dir: str, params: TrendParams = DEFAULTS, in_blocks: bool = False) -> DataFrame:
    return P.kept_searches(_normalized(spark, tables_dir, params), params, in_blocks)


def _scores(spark: SparkSession, tables_dir: str, params: TrendParams = DEFAULTS) -> DataFrame:
    return P.scores_from_kept(_kept(spark, tables_dir, params), params)


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_event_times(T.search_log(spark, tables_dir), DEFAULTS.time_zone)


def geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.geohash_cells(T.search_log(spark, tables_dir), DEFAULTS.precision)


def validate_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.validate_searches(T.search_log(spark, tables_dir), DEFAULTS)


def normalize_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir)


def dedup_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_epochs(_normalized(spark, tables_dir), DEFAULTS.dedup_ttl_s)


def dedup_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).select("geo", "epoch_start", "keyword", "user_id", "ts")


def dedup_searches_bloom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_searches_bloom(_normalized(spark, tables_dir), DEFAULTS.dedup_ttl_s)


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.keyword_counts(_kept(spark, tables_dir))


def sliding_query_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_counts(_kept(spark, tables_dir), DEFAULTS.short_size_s, DEFAULTS.short_slide_s)


def baseline_window_counts(spark: SparkSession, tables_dir: str, in_blocks: bool = False) -> DataFrame:
    return W.window_counts(_kept(spark, tables_dir, in_blocks=in_blocks), DEFAULTS.long_size_s, DEFAULTS.long_slide_s)


def tumbling_query_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_counts(_kept(spark, tables_dir), 3600, 3600)


def window_count_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_count_maps(_kept(spark, tables_dir, in_blocks=True), DEFAULTS.short_size_s, DEFAULTS.short_slide_s)


def keyword_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.keyword_ema(baseline_window_counts(spark, tables_dir), DEFAULTS.alpha)


def latest_baseline_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.latest_baseline_join(P.windows_from_kept(_kept(spark, tables_dir), DEFAULTS)).select(
        "geo", "window_end", "keyword", "cnt", "ema_window_end", "ema"
    )


def trend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir)


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.lists_from_kept(_kept(spark, tables_dir), DEFAULTS).drop("part")


def top_keywords_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.lists_from_kept(_kept(spark, tables_dir), DEFAULTS.with_(rank_by=RANK_BY_SCORE)).drop("part")


def rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rank_changes(P.lists_from_kept(_kept(spark, tables_dir), DEFAULTS)).select(
        "geo", "window_end", "ranking", "keyword", "prev_ranking", "change_symbol"
    )


def trending_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.trending_searches(T.search_log(spark, tables_dir), DEFAULTS)


def trending_searches_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.trending_searches(T.search_log(spark, tables_dir), DEFAULTS.with_(rank_by=RANK_BY_SCORE))


def trending_searches_equal_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = DEFAULTS.with_(long_size_s=3600, long_slide_s=3600)
    return P.trending_searches(T.search_log(spark, tables_dir), params)


def trending_searches_coarse_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.trending_searches(T.search_log(spark, tables_dir), DEFAULTS.with_(precision=4))


# ---------------------------------------------------------------- arrival order

def _normalized_with_arrival(spark: SparkSession, tables_dir: str, params: TrendParams = DEFAULTS) -> DataFrame:
    return S.normalize_searches(T.search_log(spark, tables_dir), params, keep=("received_at",))


def dedup_searches_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dedup_searches_arrival_order(_normalized_with_arrival(spark, tables_dir), DEFAULTS.dedup_ttl_s)


def late_searches_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_searches(_normalized_with_arrival(spark, tables_dir), DEFAULTS.watermark_s)


# ---------------------------------------------------------------- reports

def repeated_search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.repeated_search_rows(T.search_log(spark, tables_dir))


def busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.busiest_cells(_kept(spark, tables_dir))


def dedup_drop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = _normalized(spark, tables_dir)
    return Rep.dedup_drop_summary(normalized, P.kept_searches(normalized, DEFAULTS))


def baseline_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.baseline_gaps(baseline_window_counts(spark, tables_dir), DEFAULTS.long_slide_s)


def truncated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.truncated_snapshots(sliding_query_counts(spark, tables_dir), DEFAULTS.list_length)


def keyword_movement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.keyword_movement_summary(trending_searches(spark, tables_dir))


def keyword_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.keyword_first_seen(_kept(spark, tables_dir))


def global_top_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.global_top(_scores(spark, tables_dir), DEFAULTS.list_length)


def keyword_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.keyword_spread(trending_searches(spark, tables_dir))


def cell_prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.cell_prefix_counts(_kept(spark, tables_dir), DEFAULTS.precision)


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Rep.arrival_lateness_profile(_normalized_with_arrival(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = T.search_log(spark, tables_dir)
    return Rep.quarantine_summary(raw, S.validate_searches(raw, DEFAULTS))


def trend_user_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = stored(_kept(spark, tables_dir), spark, "kept")
    return support(P.trending_from_kept(kept, DEFAULTS), kept, DEFAULTS)


def keyword_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aliases(_kept(spark, tables_dir))


def trend_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes(_scores(spark, tables_dir), DEFAULTS.short_slide_s)


def ema_alpha_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = stored(baseline_window_counts(spark, tables_dir, in_blocks=True), spark, "baseline-counts")
    return B.backtest_alphas(counts, DEFAULTS.long_size_s, BACKTEST_ALPHAS)


def late_data_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_without_late(_normalized_with_arrival(spark, tables_dir), DEFAULTS)


# ---------------------------------------------------------------- store and baseline

def trend_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Snap.trend_store_audit(T.trend_store(spark, tables_dir), DEFAULTS.key_prefix, DEFAULTS.precision)


def trend_store_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Snap.trend_store_items(T.trend_store(spark, tables_dir), DEFAULTS.key_prefix, DEFAULTS.precision)


def publish_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "published")
    Jobs.publish(trending_searches(spark, tables_dir), root, DEFAULTS.key_prefix)
    return Jobs.read_published(spark, root)


def latest_snapshot_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Snap.latest_per_key(publish_snapshots(spark, tables_dir))


def latest_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store_root = scratch_path(spark, "store")
    Jobs.seed_table(T.trend_store(spark, tables_dir), store_root)
    records = Snap.publish_snapshots(trending_searches(spark, tables_dir), DEFAULTS.key_prefix)
    Jobs.upsert_store(spark, store_root, records)
    return Jobs.read_store(spark, store_root)


def baseline_state_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "baseline")
    Jobs.export_baseline(B.final_baseline(baseline_window_counts(spark, tables_dir), DEFAULTS.alpha), root)
    return Jobs.read_baseline(spark, root)


def baseline_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "baseline")
    Jobs.seed_table(T.baseline_state(spark, tables_dir), root)
    new = B.final_baseline(baseline_window_counts(spark, tables_dir), DEFAULTS.alpha)
    Jobs.upsert_baseline(spark, root, new)
    return Jobs.read_baseline(spark, root)


def trending_searches_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continues from the saved baseline and the store, and brings copies of both up to date."""
    baseline_root, store_root = scratch_path(spark, "baseline"), scratch_path(spark, "store")
    Jobs.seed_table(T.baseline_state(spark, tables_dir), baseline_root)
    Jobs.seed_table(T.trend_store(spark, tables_dir), store_root)
    return Jobs.resume(spark, _normalized(spark, tables_dir), baseline_root, store_root, DEFAULTS)


# ---------------------------------------------------------------- ingest and messages

def ingest_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "searches")
    quarantine = scratch_path(spark, "quarantine")
    Jobs.ingest_search_log(spark, T.table_path(tables_dir, "search_log"), out, quarantine, DEFAULTS)
    return Jobs.read_searches(spark, out).select("ts", "geo", "keyword", "user_id", "received_at")


def decode_search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_search_messages(T.search_messages(spark, tables_dir), DEFAULTS)


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.message_quarantine(T.search_messages(spark, tables_dir), DEFAULTS)


def search_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the search log as a topic table that live jobs can read, and returns that."""
    return stored(M.encode_search_messages(T.search_log(spark, tables_dir)), spark, "replayed-messages")


def window_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    normalized = _normalized_with_arrival(spark, tables_dir)
    cutoff = F.timestamp_seconds(F.lit(1_741_564_800))  # 2025-03-10 00:00:00 UTC
    before = normalized.where(F.col("received_at") < cutoff)
    after = normalized.where(F.col("received_at") >= cutoff)
    root = scratch_path(spark, "window_counts")
    Jobs.build_window_counts(before, root, DEFAULTS)
    Jobs.merge_window_counts(spark, root, before, after, DEFAULTS)
    return Jobs.read_window_counts(spark, root)
