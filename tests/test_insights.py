"""Reports on users, spellings, episodes, forecasts and late rows, by their laws and by small worked cases."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.operators import arrival as A
from geotrend.operators import baseline as B
from geotrend.operators import searches as S
from geotrend.operators.aliases import fold_keyword, keyword_aliases
from geotrend.operators.episodes import trend_episodes
from geotrend.operators.windows import window_counts
from geotrend.plans.late_impact import compare_without_late
from geotrend.plans.trending import kept_searches, scores_from_kept, trending_from_kept, trending_from_normalized
from geotrend.sources import tables as T

from tests.helpers import BASE, raw_rows


def kept_rows(spark, triples):
    return kept_searches(S.normalize_searches(raw_rows(spark, triples)))


@pytest.mark.parametrize(
    "typed,folded",
    [
        ("Straße", "strasse"),
        ("STRASSE", "strasse"),
        ("École", "école"),
        ("　Tokyo   TOWER\t", "tokyo tower"),
        ("ΣΊΣΥΦΟΣ", "σίσυφοσ"),
        ("ᾳ", "αι"),
        ("x​y", "x​y"),
        ("  ", ""),
        ("café!", "café!"),
    ],
)
def test_folded_keywords(typed, folded):
    assert fold_keyword(typed) == folded


def test_preferred_spelling(spark):
    typed = ["Rain", "rain", "rain", "RAIN", "RAIN", "sun", "", "  "]
    rows = keyword_aliases(kept_rows(spark, [(10 * i, "u", k) for i, k in enumerate(typed)])).collect()
    got = {r.keyword: (r.folded, r.cnt, r.group_cnt, r.preferred) for r in rows}
    assert got["Rain"] == ("rain", 1, 5, "RAIN") and got["rain"] == ("rain", 2, 5, "RAIN") and got["sun"] == ("sun", 1, 1, "sun")
    assert sum(r.cnt for r in rows) == len([k for k in typed if k in got])


def test_single_search_makes_one_episode(spark):
    (row,) = trend_episodes(scores_from_kept(kept_rows(spark, [(300, "u", "A")]))).collect()
    at = lambda minutes: BASE + datetime.timedelta(minutes=minutes)
    assert tuple(row)[2:] == (at(10), at(65), 12, 1.0, at(10))


def test_one_forecast(spark):
    at = lambda hour: datetime.datetime(2025, 3, 3, hour)
    counts = spark.createDataFrame(
        [("u", at(h), "k", n) for h, n in ((10, 1), (11, 2), (12, 1))], "geo string, window_end timestamp, keyword string, cnt bigint"
    )
    (row,) = B.backtest_alphas(counts, 7200, (0.1,)).collect()
    assert (row.alpha, row.forecasts) == (0.1, 1) and row.mae == pytest.approx(0.9) == row.rmse


@pytest.mark.parametrize("scale, rank_by", [("sf0.001", "keyword"), ("odd", "keyword"), ("sf0.001", "score")])
def test_late_rows_change_lists(spark, data_dir, scale, rank_by):
    """The comparison of two whole runs, made from their published rows."""
    searches = S.normalize_searches(T.search_log(spark, f"{data_dir}/{scale}"), keep=("received_at",)).persist()
    params = TrendParams(rank_by=rank_by)
    in_time = A.with_watermark(searches).where("watermark is null or ts > watermark")
    runs = []
    for rows in (searches, in_time):
        lists = {}
        for r in trending_from_normalized(rows, params).collect():
            lists.setdefault((r.geo, r.window_end), {})[r.keyword] = r.ranking
        counts = window_counts(kept_searches(rows), 3600, 300).groupBy("geo", "window_end").agg(F.sum("cnt").alias("n")).collect()
        runs.append((lists, {(r.geo, r.window_end): r.n for r in counts}))
    (full, full_cnt), (live, live_cnt) = runs
    want = {}
    for key in full.keys() | live.keys():
        a, b = full.get(key, {}), live.get(key, {})
        moved = sum(a[k] != b[k] for k in a.keys() & b.keys())
        want[key] = (len(a), len(b), len(a.keys() - b.keys()), len(b.keys() - a.keys()), moved, full_cnt.get(key, 0), live_cnt.get(key, 0))
    rows = compare_without_late(searches, params).collect()
    assert len(rows) == len(want) and {(r.geo, r.window_end): tuple(r)[2:] for r in rows} == want
    assert any(r.missing for r in rows)
