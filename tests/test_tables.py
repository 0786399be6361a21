"""Store, baseline, audit, messages and arrival-order operators on small made-up rows."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from geotrend.operators import arrival as A
from geotrend.operators import searches as S
from geotrend.plans import jobs as Jobs
from geotrend.sinks.versioned import committed_versions
from geotrend.sources.tables import TREND_STORE_SCHEMA, search_log
from geotrend.session import scratch_path
from tests import model
from tests.helpers import BASE, as_dicts

T0 = datetime.datetime(2025, 3, 1)


def test_versioned_table_replaces_in_one_step(spark):
    root = scratch_path(spark, "table")
    df = spark.createDataFrame([("k", T0, "v1")], TREND_STORE_SCHEMA)
    Jobs.seed_table(df, root)
    Jobs.upsert_store(spark, root, spark.createDataFrame([("k", T0 + datetime.timedelta(hours=1), "v2")], TREND_STORE_SCHEMA))
    assert len(committed_versions(spark, root)) == 2
    assert [r.value for r in Jobs.read_store(spark, root).collect()] == ["v2"]


def _arrival_model(rows, ttl=5):
    by_cell = {}
    for r in rows:
        by_cell.setdefault(r[1], []).append(r)
    kept = set()
    for geo, items in by_cell.items():
        items.sort(key=lambda r: (r[4], r[0], r[2], r[3]))
        start = deadline = None
        seen = set()
        for ts, _, kw, user, _ in items:
            if deadline is None or ts > deadline:
                start, deadline, seen = ts, ts + ttl, set()
            if (kw, user) not in seen:
                seen.add((kw, user))
                kept.add((geo, start, kw, user, ts))
    return kept


def test_arrival_order_dedup_matches_sequential_scan(spark, data_dir):
    raw = search_log(spark, f"{data_dir}/sf0.01")
    norm = S.normalize_searches(raw, keep=("received_at",))
    got = {
        (r.geo, r.es, r.keyword, r.user_id, r.t)
        for r in A.dedup_searches_arrival_order(norm, 5, chunk_s=3600)
        .select("geo", F.unix_seconds("epoch_start").alias("es"), "keyword", "user_id", F.unix_seconds("ts").alias("t"))
        .collect()
    }
    rows = [(r.t, r.geo, r.keyword, r.user_id, r.ra) for r in norm.select(F.unix_seconds("ts").alias("t"), "geo", "keyword", "user_id", F.unix_micros("received_at").alias("ra")).collect()]
    assert got == _arrival_model(rows)


def test_late_searches_match_brute_force(spark, data_dir):
    raw = search_log(spark, f"{data_dir}/sf0.01")
    norm = S.normalize_searches(raw, keep=("received_at",))
    got = sorted(
        (r.t, r.ra, r.lag_s)
        for r in A.late_searches(norm, 20, chunk_s=600)
        .select(F.unix_seconds("ts").alias("t"), F.unix_micros("received_at").alias("ra"), "lag_s")
        .collect()
    )
    rows = sorted((r.ra, r.t) for r in norm.select(F.unix_seconds("ts").alias("t"), F.unix_micros("received_at").alias("ra")).collect())
    expected, best, i = [], None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for ra, t in rows[i:j]:
            if best is not None and t <= best - 20:
                expected.append((t, ra, best - 20 - t))
        for _, t in rows[i:j]:
            best = t if best is None else max(best, t)
        i = j
    assert got == sorted(expected)


def test_validation_reasons_match_model(spark, data_dir):
    raw = search_log(spark, f"{data_dir}/sf0.01")
    got = sorted((r.timestamp or "", r.reason) for r in S.validate_searches(raw).collect())
    expected = sorted((d["timestamp"] or "", model.reason(d)) for d in as_dicts(raw.collect()) if model.reason(d))
    assert got == expected
