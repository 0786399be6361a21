"""A search lies in twelve list windows; none of the jobs may send a row for each of them between tasks."""

import re

import pytest

from geotrend.plans import table_jobs as jobs
from tests.helpers import raw_rows


def exchanged(df, *metrics):
    """The given metrics of each exchange of the plan that ran."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            found.append(tuple(node.metrics().apply(name).value() for name in metrics))
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def exchanged_rows(df):
    return [rows for (rows,) in exchanged(df, "shuffleRecordsWritten")]


@pytest.mark.parametrize("name", ["trending_searches", "trend_scores", "sliding_query_counts", "window_count_maps", "late_data_impact"])
def test_no_exchange_carries_a_row_per_window(spark, tmp_path, name):
    searches = [(7 * i, f"user {i}", f"keyword {i}") for i in range(400)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    rows = exchanged_rows(getattr(jobs, name)(spark, str(tmp_path)))
    assert rows and max(rows) <= 3 * len(searches)


def test_moving_averages_are_written_out_after_the_last_exchange(spark, tmp_path):
    """Each of the keywords keeps decaying for days, whether or not the tables are small enough to broadcast."""
    searches = [(3600 * i, f"user {i}", f"keyword {i}") for i in range(100)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        averages = jobs.keyword_ema(spark, str(tmp_path))
        assert max(exchanged_rows(averages)) <= 5 * len(searches) < averages.count() / 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_windows_of_a_keyword_move_as_counts_alone(spark, tmp_path):
    """Twelve windows with their ends would take 32 bytes each."""
    searches = [(7 * i, f"user {i}", f"keyword {i}") for i in range(400)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    lists = jobs.top_keywords(spark, str(tmp_path))
    sizes = [size / rows for size, rows in exchanged(lists, "dataSize", "shuffleRecordsWritten") if rows]
    assert sizes and max(sizes) < 12 * 32


def test_forecasts_are_not_written_out_per_step(spark, tmp_path):
    """Each of the keywords is forecast for days, by five settings."""
    searches = [(3600 * i, f"user {i}", f"keyword {i}") for i in range(100)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    errors = jobs.ema_alpha_backtest(spark, str(tmp_path))
    assert max(exchanged_rows(errors)) <= 5 * len(searches) < errors.first().forecasts / 5


def test_lists_move_once_where_movement_is_not_asked_for(spark, tmp_path):
    raw_rows(spark, [(7, "user", "keyword")]).write.parquet(f"{tmp_path}/search_log.parquet")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = jobs.keyword_spread(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(set(re.findall(r"hashpartitioning\(geo#\d+, part#\d+L, \d+\), REPARTITION_BY_NUM, \[plan_id=(\d+)", plan))) == 1


def test_late_searches_do_not_double_what_moves(spark, tmp_path):
    """The lists with and without late searches are worked out from the same exchanged rows."""
    searches = [(7 * i, f"user {i}", f"keyword {i}") for i in range(400)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    assert sum(exchanged_rows(jobs.late_data_impact(spark, str(tmp_path)))) <= 8 * len(searches)


def test_searches_move_once_before_they_are_counted(spark, tmp_path):
    """Three exchanges carry times alone, one the searches, and two their counts."""
    searches = [(7 * i, f"user {i}", f"keyword {i}") for i in range(400)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    assert len([rows for rows in exchanged_rows(jobs.window_count_maps(spark, str(tmp_path))) if rows]) <= 6


def test_forecast_counts_move_once_as_searches(spark, tmp_path):
    searches = [(7 * i, f"user {i}", f"keyword {i}") for i in range(400)]  # made up for this test
    raw_rows(spark, searches).write.parquet(f"{tmp_path}/search_log.parquet")
    counts = jobs.baseline_window_counts(spark, str(tmp_path), in_blocks=True)
    assert len([rows for rows in exchanged_rows(counts) if rows]) <= 5
    assert sorted(counts.collect()) == sorted(jobs.baseline_window_counts(spark, str(tmp_path)).collect())
