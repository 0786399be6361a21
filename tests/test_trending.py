"""Golden sample, edge cases and a comparison with the sequential model."""

import datetime

import pytest
from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.operators import baseline as B
from geotrend.operators import dedup as D
from geotrend.operators import ranking as R
from geotrend.operators import searches as S
from geotrend.operators import windows as W
from geotrend.plans.trending import trending_searches
from geotrend.sources.tables import search_log
from tests import model
from tests.helpers import BASE, as_dicts, raw_rows

# Made-up searches of one user: seconds after BASE, and keyword.
SEARCHES = [(0, "tea"), (3, "tea"), (9, "tea"), (12, "bread"), (13, "tea")]


def two_cells(spark):
    rows = [[(s, f"u{lat}", keyword) for s, keyword in SEARCHES] for lat in (48, 49)]
    return raw_rows(spark, rows[0], lat=48.1).unionByName(raw_rows(spark, rows[1], lat=49.1))


def test_small_table_by_hand(spark):
    raw = two_cells(spark)
    searches = S.normalize_searches(raw)
    # Epochs begin at 0 and 9 s: the searches at 3 and 13 s repeat. With a long epoch, each keyword counts once.
    assert D.dedup_searches(searches, 5).count() == 6
    assert D.dedup_searches(searches, 1200).count() == 4
    lists = {}
    for r in trending_searches(raw).orderBy("geo", "window_end", "ranking").collect():
        lists.setdefault((r.geo, r.window_end), []).append((r.keyword, round(r.score, 9), r.change_symbol))
    # Twelve windows of one hour per cell. The last ends with the first baseline window: a tenth of the counts.
    assert len(lists) == 24 and len({geo for geo, _ in lists}) == 2
    assert lists[min(lists)] == [("bread", 1.0, "new"), ("tea", 2.0, "new")]
    assert lists[max(lists)] == [("bread", 0.9, "-"), ("tea", 1.8, "-")]


def test_shared_epoch(spark):
    triples = [(0, "u1", "A"), (4, "u2", "B"), (5, "u1", "A"), (6, "u2", "B"), (11, "u2", "B"), (12, "u2", "B")]
    kept = D.dedup_searches(S.normalize_searches(raw_rows(spark, triples)), 5)
    got = sorted(int((r.ts - BASE).total_seconds()) for r in kept.collect())
    assert got == [0, 4, 6, 12]


def test_same_search_in_two_cells(spark):
    a = raw_rows(spark, [(0, "u1", "A")], lat=48.1)
    b = raw_rows(spark, [(0, "u1", "A")], lat=49.1)
    assert D.dedup_searches(S.normalize_searches(a.unionByName(b)), 5).count() == 2




def test_rank_order_by_keyword_and_score(spark):
    scores = spark.createDataFrame(
        [("g", BASE, "A", 1.0), ("g", BASE, "B", 5.0), ("g", BASE, "C", 3.0)],
        "geo string, window_end timestamp, keyword string, score double",
    )
    by_kw = [r.keyword for r in R.top_keywords(scores, 2).orderBy("ranking").collect()]
    by_score = [r.keyword for r in R.top_keywords(scores, 2, "score").orderBy("ranking").collect()]
    assert by_kw == ["A", "B"] and by_score == ["B", "C"]


def test_movement_against_previous_list(spark):
    rows = []
    for i, kws in enumerate([["B", "C"], ["A", "B"], ["B", "C"], ["B", "C"]]):
        for rank, kw in enumerate(kws):
            rows.append(("g", BASE + datetime.timedelta(minutes=5 * i), rank, kw))
    lists = spark.createDataFrame(rows, "geo string, window_end timestamp, ranking int, keyword string")
    got = R.rank_changes(lists).orderBy("window_end", "ranking").collect()
    symbols = [r.change_symbol for r in got]
    assert symbols == ["new", "new", "new", "down", "up", "new", "-", "-"]


def test_ema_steps_per_non_empty_window(spark):
    t0 = datetime.datetime(2024, 1, 1, 0, 30, 0)
    rows = [
        ("g", t0, "A", "u"),
        ("g", t0 + datetime.timedelta(hours=10), "B", "u"),
    ]
    kept = spark.createDataFrame(rows, "geo string, ts timestamp, keyword string, user_id string")
    long = W.window_counts(kept, 7200, 3600)
    ema = {(r.window_end.hour, r.keyword): r.ema for r in B.keyword_ema(long, 0.1).collect()}
    assert ema[(1, "A")] == pytest.approx(0.1)
    assert ema[(2, "A")] == pytest.approx(0.19)
    assert ema[(11, "A")] == pytest.approx(0.171)
    assert ema[(12, "A")] == pytest.approx(0.1539)
    assert ema[(11, "B")] == pytest.approx(0.1) and ema[(12, "B")] == pytest.approx(0.19)


def test_old_baseline_is_read_as_of(spark):
    triples = [(1800, f"u{i}", "A") for i in range(10)] + [(37800, "u0", "A")]
    raw = raw_rows(spark, triples)
    out = trending_searches(raw).collect()
    at_1035 = [r for r in out if r.window_end == BASE.replace(hour=22, minute=35)]
    assert len(at_1035) == 1 and at_1035[0].score == pytest.approx(-0.9)


def test_window_edge(spark):
    kept = spark.createDataFrame([("g", BASE.replace(minute=5), "A", "u")], "geo string, ts timestamp, keyword string, user_id string")
    ends = sorted(r.window_end for r in W.window_counts(kept, 3600, 300).collect())
    assert ends[0] == BASE.replace(minute=10) and ends[-1] == BASE.replace(hour=13, minute=5) and len(ends) == 12


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError):
        TrendParams(short_size_s=300, short_slide_s=600)


@pytest.mark.parametrize("by_score", [False, True])
def test_trending_matches_sequential_model(spark, data_dir, by_score):
    raw = search_log(spark, f"{data_dir}/sf0.01")
    rows = as_dicts(raw.collect())
    expected = model.trending(rows, by_score=by_score)
    params = TrendParams(rank_by="score" if by_score else "keyword")
    got = trending_searches(raw, params).select(
        "geo", F.unix_seconds("window_end").alias("end"), "ranking", "keyword", "score", "change_symbol"
    ).collect()
    assert len(got) == len(expected)
    exp = {(g, e, r): (k, s, c) for g, e, r, k, s, c in expected}
    for row in got:
        k, s, c = exp[(row.geo, row.end, row.ranking)]
        assert row.keyword == k and row.change_symbol == c
        assert row.score == pytest.approx(s, rel=1e-9, abs=1e-9)


def test_repeats_never_change_the_result(spark, data_dir):
    raw = search_log(spark, f"{data_dir}/sf0.001")
    once = trending_searches(raw).collect()
    twice = trending_searches(raw.unionByName(raw)).collect()
    assert sorted(once) == sorted(twice)
