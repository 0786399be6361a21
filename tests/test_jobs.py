"""Jobs that write tables, and runs that go on from earlier ones."""

import datetime

from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.operators import searches as S
from geotrend.operators import windows as W
from geotrend.plans import batch_command
from geotrend.plans import jobs as Jobs
from geotrend.plans import table_jobs as J
from geotrend.plans.trending import kept_searches, trending_from_normalized
from geotrend.sources import tables as T

LISTS = ["geo", "window_end", "ranking", "keyword", "round(score, 9) AS score", "change_symbol"]


def equal(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_resumed_run_equals_one_run(spark, data_dir, tmp_path):
    """Between the halves nothing is searched for longer than a window, so that no window holds searches of both."""
    searches = J.normalize_searches(spark, f"{data_dir}/sf0.001").persist()
    pause = datetime.timedelta(hours=3)
    middle = datetime.datetime(2025, 3, 10)
    first, second = searches.where(F.col("ts") < F.lit(middle)), searches.where(F.col("ts") >= F.lit(middle + pause))
    baseline, store = str(tmp_path / "baseline"), str(tmp_path / "store")
    Jobs.seed_table(spark.createDataFrame([], T.BASELINE_STATE_SCHEMA), baseline)
    Jobs.seed_table(spark.createDataFrame([], T.TREND_STORE_SCHEMA), store)
    halves = [Jobs.resume(spark, half, baseline, store) for half in (first, second)]
    whole = trending_from_normalized(first.unionByName(second))
    assert equal(halves[0].unionByName(halves[1]).selectExpr(*LISTS), whole.selectExpr(*LISTS))
    latest = whole.groupBy(F.concat(F.lit("ts-v2:"), "geo").alias("key")).agg(F.max("window_end").alias("window_end"))
    assert equal(Jobs.read_store(spark, store).select("key", "window_end"), latest)


def test_merged_window_counts_equal_a_fresh_count(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        merged = J.window_counts_merge(spark, f"{data_dir}/{scale}")
        assert equal(merged, J.sliding_query_counts(spark, f"{data_dir}/{scale}").select(*merged.columns))


def test_window_count_maps_hold_all_counts(spark, data_dir):
    counts = J.sliding_query_counts(spark, f"{data_dir}/odd")
    maps = W.window_count_maps(counts).select("geo", "window_start", "window_end", F.explode("counts").alias("keyword", "cnt"))
    assert equal(maps, counts.select(*maps.columns))


def test_batch_command(spark, data_dir, tmp_path):
    root, log = str(tmp_path), f"{data_dir}/sf0.001/search_log.parquet"
    where = ["--search-log", log, "--published", f"{root}/published", "--store", f"{root}/store"]
    args = batch_command.parse_args([*where, "--quarantine", f"{root}/bad", "--baseline", f"{root}/baseline"])
    for _ in range(2):  # a rerun replaces what the first run wrote
        batch_command.run(spark, args)
    raw = T.search_log(spark, f"{data_dir}/sf0.001")
    lists = trending_from_normalized(S.normalize_searches(raw))
    published = Jobs.read_published(spark, f"{root}/published")
    assert published.count() == lists.select("geo", "window_end").distinct().count()
    assert Jobs.read_store(spark, f"{root}/store").count() == lists.select("geo").distinct().count()
    kept = kept_searches(S.normalize_searches(raw), TrendParams())
    assert Jobs.read_baseline(spark, f"{root}/baseline").count() == W.keyword_counts(kept).count()
    assert spark.read.parquet(f"{root}/bad/version=*").count() == 2 * S.validate_searches(raw).count()


def test_ingested_searches_equal_normalized_ones(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert equal(J.ingest_search_log(spark, folder).drop("received_at"), J.normalize_searches(spark, folder))
