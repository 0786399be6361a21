"""Approximate dedup: a Bloom filter per epoch in place of the exact seen-set."""

import numpy as np
from pyspark.sql import functions as F

from geotrend.operators import dedup as D
from geotrend.operators import searches as S
from geotrend.sources.tables import search_log
from tests import model
from tests.helpers import BASE, raw_rows


def _pairs(spark, rows):
    """Spark's two hashes of each (keyword, user), as the filter computes them."""
    df = spark.createDataFrame(sorted({(kw, u) for _, u, kw in rows}), "keyword string, user_id string")
    got = df.select("keyword", "user_id", F.xxhash64("keyword", "user_id").alias("h1"), F.hash("user_id", "keyword").cast("long").alias("h2"))
    return {(r.keyword, r.user_id): (r.h1, r.h2) for r in got.collect()}


def test_bloom_equals_sequential_filter_with_many_false_positives(spark):
    # Made-up searches: epochs of some 500 searches, enough for a 30% error rate to drop first searches.
    rng = np.random.default_rng(7)
    rows = [(int(s), f"u{int(u)}", f"kw{int(w)}") for s, u, w in zip(rng.integers(0, 40, 4000), rng.integers(0, 60, 4000), rng.integers(0, 30, 4000))]
    rows += rows[:25]  # exact repeats
    raw = raw_rows(spark, rows)
    fp = 0.3
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {
            (r.geo, int((r.epoch_start - BASE).total_seconds()), r.keyword, r.user_id, int((r.ts - BASE).total_seconds()))
            for r in D.dedup_searches_bloom(S.normalize_searches(raw), 5, fp).collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    k = D.bloom_hashes(fp)
    expected = model.bloom_dedup(
        [(s, "u281t", kw, u) for s, u, kw in rows],
        _pairs(spark, rows),
        k,
        lambda n: int(D.bloom_bits(np.array([n]), k)[0]),
    )
    exact = set(model.dedup([(s, "u281t", kw, u) for s, u, kw in set(rows)]))
    assert got == set(expected)
    assert got < exact and len(exact) - len(got) > 10


def test_bloom_sizes_meet_the_rate():
    for fp in (0.001, 0.01, 0.3):
        k = D.bloom_hashes(fp)
        assert 0.5**k <= fp
        m = D.bloom_bits(np.array([1, 10, 1000, 100000]), k)
        n = np.array([1, 10, 1000, 100000])
        assert ((1 - np.exp(-k * n / m)) ** k <= fp).all()


def test_bloom_stays_within_the_allowed_error(spark, data_dir):
    norm = S.normalize_searches(search_log(spark, f"{data_dir}/sf0.01"))
    key = ["geo", "epoch_start", "keyword", "user_id"]
    bloom = D.dedup_searches_bloom(norm, 5).withColumnRenamed("ts", "bts")
    exact = D.dedup_searches(norm, 5)
    assert bloom.groupBy(*key).count().filter("count > 1").count() == 0
    assert bloom.join(exact, key, "left_anti").count() == 0
    both = exact.join(bloom, key, "left")
    total = exact.count()
    off = both.filter(F.col("bts").isNull() | (F.col("bts") > F.col("ts"))).count()
    assert both.filter(F.col("bts") < F.col("ts")).count() == 0
    assert off <= 0.002 * total
