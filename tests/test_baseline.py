"""The running sum against a plain fold of the EMA rule."""

import datetime
import random

import pytest

from geotrend.operators import baseline as B

START = datetime.datetime(2025, 3, 3)


def folded(counts, alpha, seeds):
    """(step, keyword): EMA of one cell, step by step."""
    ema, out = dict(seeds), {}
    for step, window in enumerate(sorted({w for w, _ in counts}), 1):
        for keyword in set(ema) | {k for w, k in counts if w == window}:
            ema[keyword] = alpha * counts.get((window, keyword), 0) + (1 - alpha) * ema.get(keyword, 0.0)
            out[window, keyword] = ema[keyword]
    return out


@pytest.mark.parametrize("alpha,windows,seeded", [(0.1, 40, True), (0.5, 900, False), (0.9, 500, True), (1.0, 30, True)])
def test_equals_fold(spark, alpha, windows, seeded):
    """With an alpha of 0.5 or more, the windows fill several spans."""
    rng = random.Random(windows)
    counts = {(w, k): rng.randint(1, 50) for w in range(windows) for k in "abc" if rng.random() < 0.05 + 0.4 * (k == "a")}
    at = lambda w: START + datetime.timedelta(hours=w)
    long = spark.createDataFrame(
        [("u", at(w - 2), at(w), k, n) for (w, k), n in counts.items()],
        "geo string, window_start timestamp, window_end timestamp, keyword string, cnt bigint",
    )
    old = {"b": 7.5, "old": 3.0} if seeded else {}
    seeds = spark.createDataFrame([("u", k, v, at(-5)) for k, v in old.items()], "geo string, keyword string, ema double, window_end timestamp")
    want = folded(counts, alpha, old)
    got = {(r.window_end, r.keyword): r.ema for r in B.keyword_ema(long, alpha, seeds if seeded else None).collect()}
    assert got.keys() == {(at(w), k) for w, k in want}
    assert all(got[at(w), k] == pytest.approx(v, rel=1e-9, abs=1e-12) for (w, k), v in want.items())
    last = max(w for w, _ in counts)
    final = {r.keyword: r.ema for r in B.final_baseline(long, alpha, seeds if seeded else None).collect()}
    assert final == {k: pytest.approx(v, rel=1e-9, abs=1e-12) for (w, k), v in want.items() if w == last}
