"""Jobs that read files and write tables: ingest, publish, upserts, merges.

Every write goes through :mod:`geotrend.sinks.versioned`, so a table is
replaced in one visible step and a rerun never duplicates or half-writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrend.config import TrendParams
from geotrend.functions.event_time import utc_date
from geotrend.operators import baseline as B
from geotrend.operators import snapshots as Snap
from geotrend.operators.dedup import dedup_searches
from geotrend.operators.searches import normalize_searches, validate_searches
from geotrend.operators.windows import window_counts
from geotrend.plans.trending import trending_from_kept
from geotrend.session import stored
from geotrend.sinks.versioned import changes_since, read_current, read_log, write_change, write_version
from geotrend.sources.tables import (
    BASELINE_STATE_SCHEMA,
    TREND_STORE_SCHEMA,
    read_search_log,
)

RECORD_KEY = ("key", "window_end")
STORE_CHANGES = 32


# ---------------------------------------------------------------- ingest

def ingest_search_log(
    spark: SparkSession, source: str, out_root: str, quarantine_root: str, params: TrendParams = TrendParams()
) -> None:
    """Normalize raw search files into a table partitioned by UTC event date.

    Invalid rows go to the quarantine table with their reason. Both tables
    get a new version, so a rerun on the same files replaces the output.
    """
    raw = read_search_log(spark, source)
    searches = normalize_searches(raw, params, keep=("received_at",)).withColumn(
        "event_date", utc_date("ts")
    )
    write_version(searches, out_root, partition_by=("event_date",))
    write_version(validate_searches(raw, params), quarantine_root)


def read_searches(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root)


# ---------------------------------------------------------------- published records

def publish(trend: DataFrame, root: str, key_prefix: str = "ts-v2:") -> None:
    """Append every list as a published record to the record log at ``root``."""
    write_version(Snap.publish_snapshots(trend, key_prefix), root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Published records, one per (key, window_end); a rerun's records replace earlier ones."""
    schema = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("window_end", T.TimestampType()), T.StructField("value", T.StringType())]
    )
    return read_log(spark, root, RECORD_KEY, schema)


# ---------------------------------------------------------------- key-value store

def seed_table(df: DataFrame, root: str) -> None:
    """Write ``df`` as the first version of a table (for example an exported store)."""
    write_version(df, root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's newest version with all changes since: per key the later window_end wins."""
    store, changes = read_current(spark, root, TREND_STORE_SCHEMA), changes_since(spark, root)
    if not changes:
        return store
    return Snap.upsert_latest(store, spark.read.schema(TREND_STORE_SCHEMA).parquet(*changes))


def change_store(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Merge ``records`` into the store by writing them alone.

    After ``STORE_CHANGES`` changes the store gets a new version that takes them in. Only one
    job may write to a store at a time.
    """
    write_change(Snap.latest_per_key(records), root)
    if len(changes_since(spark, root)) >= STORE_CHANGES:
        write_version(read_store(spark, root), root)


def upsert_store(spark: SparkSession, root: str, records: DataFrame) -> None:
    """Merge ``records`` into the store: per key the later window_end wins."""
    write_version(Snap.upsert_latest(read_store(spark, root), records), root)


# ---------------------------------------------------------------- saved baseline

def read_baseline(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, BASELINE_STATE_SCHEMA)


def export_baseline(final: DataFrame, root: str) -> None:
    """Save each cell's final EMA per keyword as a new version of the baseline table."""
    write_version(final.select("geo", "keyword", "ema", "window_end"), root)


def upsert_baseline(spark: SparkSession, root: str, new: DataFrame) -> None:
    """Merge this run's final baseline into the saved one, newest value per (geo, keyword)."""
    write_version(Snap.upsert_baseline(read_baseline(spark, root), new), root)


# ---------------------------------------------------------------- window counts kept current

def build_window_counts(searches: DataFrame, root: str, params: TrendParams = TrendParams()) -> None:
    """Write list-window counts of normalized ``searches`` as the table at ``root``."""
    kept = dedup_searches(searches, params.dedup_ttl_s)
    write_version(window_counts(kept, params.short_size_s, params.short_slide_s), root)


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root)


def merge_window_counts(
    spark: SparkSession, root: str, searches: DataFrame, new_searches: DataFrame, params: TrendParams = TrendParams()
) -> None:
    """Merge searches received after the table was built.

    Late rows can move a cell's dedup epochs, so every cell that received new
    rows is recounted from all of its searches; other cells keep their rows.
    Windows whose count falls to zero vanish, and merging the same rows again
    changes nothing, since exact repeats never change dedup.
    """
    current = read_window_counts(spark, root)
    touched = new_searches.select("geo").distinct()
    cells = searches.unionByName(new_searches).join(touched, "geo", "left_semi")
    recounted = window_counts(
        dedup_searches(cells, params.dedup_ttl_s), params.short_size_s, params.short_slide_s
    )
    untouched = current.join(touched, "geo", "left_anti")
    write_version(untouched.unionByName(recounted.select(*current.columns)), root)


# ---------------------------------------------------------------- resumed runs

def resume(
    spark: SparkSession, searches: DataFrame, baseline_root: str, store_root: str, params: TrendParams = TrendParams()
) -> DataFrame:
    """Lists of normalized ``searches`` that go on from a saved baseline and the store's last lists.

    Afterwards both tables hold the state at the end of this run, so that the next one can go on from there.
    """
    seeds = B.latest_seeds(read_baseline(spark, baseline_root))
    seed_lists = Snap.seed_lists(read_store(spark, store_root), params.key_prefix, params.precision)
    kept = stored(dedup_searches(searches, params.dedup_ttl_s), spark, "kept")
    lists = stored(trending_from_kept(kept, params, seeds, seed_lists), spark, "lists")
    upsert_store(spark, store_root, Snap.publish_snapshots(lists, params.key_prefix))
    counts = window_counts(kept, params.long_size_s, params.long_slide_s)
    upsert_baseline(spark, baseline_root, B.final_baseline(counts, params.alpha, seeds))
    return lists
