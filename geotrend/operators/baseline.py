"""Exponential moving average baseline and the as-of join that reads it.

The EMA of a cell steps once per non-empty long window, in window_end order.
At each step every keyword the cell has counted so far moves to
``alpha * cnt + (1 - alpha) * previous`` with cnt 0 when the keyword is
absent, so absent keywords decay but a silent cell never decays.

At step s a keyword's EMA is therefore the sum of ``alpha * cnt * (1 - alpha)^(s - j)`` over
its own counts at steps j <= s. A running sum over sorted rows gives it at any step in one
pass, linear in the number of rows: counts and the places where the EMA is read go into one
stream per (geo, keyword), and no keyword is expanded over the steps in which it is absent.
Only ``keyword_ema``, whose output is vocabulary times steps, expands, after its last exchange.

Steps are numbered per cell over its distinct window ends, a short time axis. There each bucket
of time learns which steps its windows can read, before the counts of a keyword come together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.config import TrendParams
from geotrend.operators.dedup import DEDUP_CTE_SQL
from geotrend.operators.windows import closing_windows, together, window_counts_select_sql

SEED_STEP = 0
# Rows of a running sum, in their order within a step: what is added, what is added and read, what only reads.
TERM, TERM_AND_READER, READER = 0, 1, 2


def cell_steps(long_counts: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """(geo, window_end, step): each cell's non-empty long windows numbered from 1.

    With ``seeds`` (geo, keyword, ema, window_end) from an earlier run, the
    cell's seed instant is added as step 0.
    """
    ends = long_counts.select("geo", "window_end").distinct()
    w = Window.partitionBy("geo").orderBy("window_end")
    steps = ends.withColumn("step", F.row_number().over(w).cast("long"))
    if seeds is not None:
        seed_steps = seeds.groupBy("geo").agg(F.max("window_end").alias("window_end")).select(
            "geo", "window_end", F.lit(SEED_STEP).cast("long").alias("step")
        )
        steps = steps.unionByName(seed_steps)
    return steps


def counted(long_counts: DataFrame, steps: DataFrame, alpha: float, seeds: DataFrame | None = None) -> DataFrame:
    """(geo, keyword, step, term): what each count, or a seed, adds to the EMA at its own step."""
    terms = long_counts.join(steps.where(F.col("step") > F.lit(SEED_STEP)), ["geo", "window_end"]).select(
        "geo", "keyword", "step", (F.lit(float(alpha)) * F.col("cnt")).alias("term")
    )
    if seeds is None:
        return terms
    return terms.unionByName(
        seeds.select("geo", "keyword", F.lit(SEED_STEP).cast("long").alias("step"), F.col("ema").alias("term"))
    )


def span_of(alpha: float) -> int:
    """Steps over which (1 - alpha) falls by 150 decimal places; what is older adds nothing to a double."""
    kept = 1.0 - alpha
    return max(1, math.floor(-150 / math.log10(kept))) if kept > 0 else 1


def ema_at(readers: DataFrame, terms: DataFrame, alpha: float) -> DataFrame:
    """``readers`` (geo, keyword, step, ...) with the keyword's ``ema`` at that step, 0 before its first count."""
    return _decayed_sums(_one_stream(readers, terms), ("geo", "keyword"), F.lit(1.0 - alpha), F.lit(span_of(alpha)))


def _one_stream(readers: DataFrame, terms: DataFrame) -> DataFrame:
    rows = readers.withColumn("_reads", F.lit(READER)).unionByName(terms.withColumn("_reads", F.lit(TERM)), allowMissingColumns=True)
    return rows.repartition("geo", "keyword")  # one exchange serves all windows that follow


def _decayed_sums(rows: DataFrame, keys: tuple[str, ...], kept: Column, span: Column) -> DataFrame:
    """The readers among ``rows`` with the sum of all terms so far, each times ``kept`` for every step since.

    Sums of growing powers would overflow on long histories, so steps are cut into spans. Each
    span is summed on its own and takes over the value at the end of the one before.
    """
    rows = rows.withColumn("_span", F.floor(F.col("step") / span))
    place = F.col("step") - F.col("_span") * span
    in_span = Window.partitionBy(*keys, "_span").orderBy("step", "_reads").rowsBetween(Window.unboundedPreceding, 0)
    in_all = Window.partitionBy(*keys).orderBy("_span", "step", "_reads")
    before = F.struct(F.lag("_own").over(in_all).alias("ema"), F.lag("step").over(in_all).alias("step"))
    carried = F.col("_before.ema") * F.pow(kept, F.col("step") - F.col("_before.step"))
    return (
        rows.withColumn("_own", F.pow(kept, place) * F.coalesce(F.sum(F.col("term") / F.pow(kept, place)).over(in_span), F.lit(0.0)))
        .withColumn("_before", before)
        .withColumn("_before", F.first("_before").over(in_span))
        .where(F.col("_reads") > TERM)
        .withColumn("ema", F.col("_own") + F.coalesce(carried, F.lit(0.0)))
        .drop("_reads", "_span", "_own", "_before", "term")
    )


def keyword_ema(long_counts: DataFrame, alpha: float, seeds: DataFrame | None = None) -> DataFrame:
    """(geo, window_end, keyword, ema) at every step of every keyword the cell has seen.

    The EMA is worked out where a keyword is counted. From there to its next count it only decays,
    which is written out last, from the cell's list of steps, so that no such row moves.
    """
    steps = cell_steps(long_counts, seeds)
    terms = counted(long_counts, steps, alpha, seeds)
    found = ema_at(terms.select("geo", "keyword", "step"), terms, alpha)
    until = F.lead("step").over(Window.partitionBy("geo", "keyword").orderBy("step"))
    runs = found.withColumn("until", until).groupBy("geo", "keyword").agg(F.collect_list(F.struct("step", "until", "ema")).alias("runs"))
    ends = steps.where(F.col("step") > F.lit(SEED_STEP)).groupBy("geo").agg(
        F.sort_array(F.collect_list(F.struct("step", "window_end"))).alias("ends")
    )

    def written_out(run: Column) -> Column:
        first = F.greatest(run["step"], F.lit(SEED_STEP + 1))
        number = F.coalesce(run["until"], F.size("ends") + F.lit(1)) - first
        decayed = lambda end: run["ema"] * F.pow(F.lit(1.0 - alpha), end["step"] - run["step"])
        return F.transform(
            F.slice("ends", first.cast("int"), number.cast("int")), lambda end: F.struct(end["window_end"].alias("window_end"), decayed(end).alias("ema"))
        )

    every = F.flatten(F.transform("runs", written_out))
    return runs.join(ends, "geo").select("geo", "keyword", F.inline(every)).select("geo", "window_end", "keyword", "ema")


def _marked_buckets(buckets: DataFrame, params: TrendParams, seeds: DataFrame | None) -> DataFrame:
    """Bucket counts with ``marks`` (us, step): the cell's steps that the bucket's windows can touch, in order.

    The first mark is the latest step that had ended at the bucket; step -1 stands for none.
    """
    size_s, slide_s = params.long_size_s, params.long_slide_s
    cell_buckets = buckets.select("geo", "bucket").distinct()
    b = F.col("bucket")
    ks = F.sequence(F.floor((b - F.lit(size_s)) / F.lit(slide_s)) + F.lit(1), F.floor(b / F.lit(slide_s)))
    ends = cell_buckets.select("geo", F.explode(ks).alias("k")).select(
        "geo", F.timestamp_seconds(F.col("k") * F.lit(slide_s) + F.lit(size_s)).alias("window_end")
    )
    steps = cell_steps(ends, seeds).select("geo", F.unix_micros("window_end").alias("us"), "step")
    axis = cell_buckets.select("geo", "bucket", (b * F.lit(1_000_000)).alias("us")).unionByName(steps, allowMissingColumns=True)
    mark = F.when(F.col("step").isNotNull(), F.struct("us", "step"))
    on_axis = Window.partitionBy("geo").orderBy("us")
    reach = max(size_s, params.short_size_s) * 1_000_000
    ended = F.last(mark, ignorenulls=True).over(on_axis.rangeBetween(Window.unboundedPreceding, 0))
    none = F.struct(F.lit(None).cast("long").alias("us"), F.lit(SEED_STEP - 1).cast("long").alias("step"))
    marks = F.concat(F.array(F.coalesce(ended, none)), F.collect_list(mark).over(on_axis.rangeBetween(1, reach)))
    marked = axis.select("geo", "bucket", marks.alias("marks")).where(F.col("bucket").isNotNull())
    return buckets.join(marked, ["geo", "bucket"])


def windows_with_baseline(buckets: DataFrame, params: TrendParams, seeds: DataFrame | None = None) -> DataFrame:
    """(geo, keyword, ema_us, ema, windows): list windows (end_s, cnt) that read the same EMA, in one row.

    A window reads the keyword's EMA at the cell's latest step that ends no later than the window.
    """
    rows = _marked_buckets(buckets, params, seeds).withColumn("seed", F.lit(None).cast("double"))
    if seeds is not None:
        rows = rows.unionByName(seeds.select("geo", "keyword", F.col("ema").alias("seed")), allowMissingColumns=True)
    closing = closing_windows(params.short_size_s, params.short_slide_s, params.bucket_s)
    rows = together(rows, "geo", "keyword").select("geo", "keyword", "bucket", "cnt", "marks", "seed", closing.alias("windows"))

    none = F.lit(None).cast("array<struct<end_s:bigint,cnt:bigint>>")
    entry = lambda step, reads, term, us, windows: F.struct(
        step.alias("step"), F.lit(reads).alias("_reads"), term.cast("double").alias("term"), us.cast("long").alias("ema_us"), windows.alias("windows")
    )
    begun, ended = F.col("bucket") * F.lit(1_000_000), (F.col("bucket") + F.lit(params.long_size_s)) * F.lit(1_000_000)
    holds = lambda m: (m["step"] > F.lit(SEED_STEP)) & (m["us"] > begun) & (m["us"] <= ended)
    term = F.lit(float(params.alpha)) * F.col("cnt")
    terms = F.transform(F.filter("marks", holds), lambda m: entry(m["step"], TERM, term, F.lit(None), none))

    def reader(m: Column, i: Column) -> Column:
        after = F.get(F.col("marks"), i + F.lit(1))["us"]
        at = lambda x: x["end_s"] * F.lit(1_000_000)
        reads = lambda x: F.coalesce(at(x) >= m["us"], F.lit(True)) & F.coalesce(at(x) < after, F.lit(True))
        return entry(m["step"], READER, F.lit(None), m["us"], F.filter("windows", reads))

    readers = F.when(F.col("windows").isNotNull(), F.filter(F.transform("marks", reader), lambda r: F.size(r["windows"]) > 0))
    seed = F.array(entry(F.lit(SEED_STEP).cast("long"), TERM, F.col("seed"), F.lit(None), none))
    stream = F.when(F.col("seed").isNotNull(), seed).otherwise(F.concat(terms, F.coalesce(readers, F.array().cast(ENTRIES))))
    found = _decayed_sums(
        rows.select("geo", "keyword", F.inline(stream)), ("geo", "keyword"), F.lit(1.0 - params.alpha), F.lit(span_of(params.alpha))
    )
    return found.select("geo", "keyword", "ema_us", "ema", "windows")


ENTRIES = "array<struct<step:bigint,_reads:int,term:double,ema_us:bigint,windows:array<struct<end_s:bigint,cnt:bigint>>>>"


def latest_baseline_join(windows: DataFrame) -> DataFrame:
    """Each list-window count with the keyword's EMA at the cell's latest step ending no later."""
    return windows.select(*(c for c in windows.columns if c != "windows"), F.inline("windows")).select(
        "geo",
        F.timestamp_seconds("end_s").alias("window_end"),
        "keyword",
        "cnt",
        F.timestamp_micros("ema_us").alias("ema_window_end"),
        "ema",
        *(c for c in windows.columns if c == "part"),
    )


def trend_scores(joined: DataFrame) -> DataFrame:
    """score = cnt - ema for every keyword of every list window; negative scores stay."""
    return joined.select(
        "geo", "window_end", "keyword", (F.col("cnt").cast("double") - F.col("ema")).alias("score"), *(c for c in joined.columns if c == "part")
    )


def final_baseline(long_counts: DataFrame, alpha: float, seeds: DataFrame | None = None) -> DataFrame:
    """(geo, keyword, ema, window_end): every keyword's EMA at its cell's last step."""
    steps = cell_steps(long_counts, seeds)
    last = steps.groupBy("geo").agg(F.max_by("window_end", "step").alias("window_end"), F.max("step").alias("last_step"))
    decayed = F.col("term") * F.pow(F.lit(1.0 - alpha), F.col("last_step") - F.col("step"))
    return (
        counted(long_counts, steps, alpha, seeds)
        .join(last, "geo")
        .groupBy("geo", "keyword", "window_end")
        .agg(F.sum(decayed).alias("ema"))
        .select("geo", "keyword", "ema", "window_end")
    )


def backtest_alphas(long_counts: DataFrame, size_s: int, alphas: tuple[float, ...]) -> DataFrame:
    """(alpha, forecasts, mae, rmse): how well the EMA foretells later counts, for several alphas in one pass.

    A row of ``keyword_ema`` is forecast by the keyword's EMA at the cell's latest step that ends
    by the start of the row's window, so that no search counts on both sides. Where the keyword
    has no EMA yet at that step, there is no forecast.

    Most forecasts are for steps without the keyword, where the error is the EMA itself. The sum of
    a cell's EMAs decays as each of them does, and so does the sum of their squares, so those errors
    are summed by cell and step. Only steps with a count are compared one by one.
    """
    steps = cell_steps(long_counts)
    # On each cell's time axis: the latest step that had ended when a step's window began.
    begun = (F.col("window_end") - F.make_dt_interval(secs=F.lit(size_s))).alias("at")
    axis = steps.select("geo", begun, "window_end", F.col("step").alias("target"), F.lit(1).alias("kind")).unionByName(
        steps.select("geo", F.col("window_end").alias("at"), "step", F.lit(0).alias("kind")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("geo").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    known = axis.withColumn("known", F.last("step", ignorenulls=True).over(so_far)).where("kind = 1")

    def row(step: str, term: Column, reads: int) -> Column:
        counts = reads == TERM_AND_READER
        return F.struct(F.col(step).alias("step"), term.cast("double").alias("term"), F.lit(counts).alias("counts"), F.lit(reads).alias("_reads"))

    counts = long_counts.join(known.select("geo", "window_end", "target", "known"), ["geo", "window_end"])
    settings = F.array(*(F.struct(F.lit(float(a)).alias("alpha"), F.lit(span_of(a)).alias("span")) for a in alphas))
    rows = (
        together(counts.select("geo", "keyword", "target", "known", F.col("cnt").cast("double").alias("actual")), "geo", "keyword")
        .withColumn("first", F.min("target").over(Window.partitionBy("geo", "keyword")))
        .select("geo", "keyword", "actual", "first", F.inline(F.array(row("target", F.col("actual"), TERM_AND_READER), row("known", F.lit(None), READER))))
        .where(F.col("step") >= F.col("first"))
        .select("*", F.inline(settings))
    )
    found = _decayed_sums(rows, ("geo", "keyword", "alpha"), 1 - F.col("alpha"), F.col("span"))

    actual, ema, added = F.col("actual"), F.col("alpha") * F.col("ema"), F.col("alpha") * F.col("actual")
    once = F.col("counts") & (F.col("alpha") == F.lit(float(alphas[0])))
    sums = {"cnt": F.when(once, actual), "new": F.when(once & (F.col("step") == F.col("first")), F.lit(1))}
    for i, alpha in enumerate(alphas):
        counted_here = F.col("counts") & (F.col("alpha") == F.lit(float(alpha)))
        forecast_here = ~F.col("counts") & (F.col("alpha") == F.lit(float(alpha)))
        sums[f"square_{i}"] = F.when(counted_here, added * (2 * ema - added))
        # What a count changes in the error that its step would have without it.
        sums[f"error1_{i}"] = F.when(forecast_here, F.abs(actual - ema) - ema)
        sums[f"error2_{i}"] = F.when(forecast_here, actual * (actual - 2 * ema))
    # The latter belong to no step, so each task has one row of them.
    by_step = found.groupBy(F.when(F.col("counts"), F.col("geo")).alias("geo"), F.when(F.col("counts"), F.col("step")).alias("step")).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    targets = known.where(F.col("known").isNotNull()).select("geo", F.col("known").alias("step"), F.lit(READER).alias("_reads"))
    reads = F.when(F.col("step").isNull(), F.lit(READER)).otherwise(F.lit(TERM))
    cells = together(by_step.withColumn("_reads", reads).unionByName(targets, allowMissingColumns=True), "geo")
    seen = F.sum("new").over(Window.partitionBy("geo").orderBy("step", "_reads").rowsBetween(Window.unboundedPreceding, 0))

    def moment(i: int, power: int) -> Column:
        alpha = float(alphas[i])
        term = F.lit(alpha) * F.col("cnt") if power == 1 else F.col(f"square_{i}")
        kept = F.lit((1.0 - alpha) ** power)
        return F.struct(
            F.lit(alpha).alias("alpha"), F.lit(power).alias("power"), kept.alias("kept"), F.lit(span_of(alpha)).alias("span"),
            term.alias("term"), F.col(f"error{power}_{i}").alias("error"),
        )

    moments = F.array(*(moment(i, power) for i in range(len(alphas)) for power in (1, 2)))
    rows = cells.withColumn("seen", seen).select("geo", F.coalesce("step", F.lit(0)).alias("step"), "_reads", "seen", F.inline(moments))
    errors = _decayed_sums(rows, ("geo", "alpha", "power"), F.col("kept"), F.col("span"))
    total = lambda power: F.sum(F.when(F.col("power") == power, F.col("ema") + F.coalesce("error", F.lit(0.0))))
    return (
        errors.groupBy("alpha")
        .agg(F.sum(F.when(F.col("power") == 1, F.col("seen"))).alias("forecasts"), total(1).alias("absolute"), total(2).alias("squared"))
        .where(F.col("forecasts") > 0)
        .select(
            "alpha",
            "forecasts",
            (F.greatest("absolute", F.lit(0.0)) / F.col("forecasts")).alias("mae"),
            F.sqrt(F.greatest("squared", F.lit(0.0)) / F.col("forecasts")).alias("rmse"),
        )
    )


def latest_seeds(baseline_state: DataFrame) -> DataFrame:
    """One saved value per (geo, keyword): the greatest window_end, then the greatest ema."""
    return baseline_state.groupBy("geo", "keyword").agg(
        F.max_by(F.struct("ema", "window_end"), F.struct("window_end", "ema")).alias("best")
    ).select("geo", "keyword", "best.ema", "best.window_end")


# Reference statements of the baseline in DuckDB SQL over the search_log view,
# for the default windows and alpha 0.1. The EMA uses its closed form: at step
# s, alpha * sum of cnt_j * (1 - alpha)^(s - j) over the keyword's steps j <= s.
def scores_cte_sql(long_size_s: int = 7200, long_slide_s: int = 3600) -> str:
    return f"""{DEDUP_CTE_SQL},
short_counts AS ({window_counts_select_sql(3600, 300)}),
long_counts AS ({window_counts_select_sql(long_size_s, long_slide_s)}),
steps AS (
    SELECT geo, window_end, row_number() OVER (PARTITION BY geo ORDER BY window_end) AS step
    FROM (SELECT DISTINCT geo, window_end FROM long_counts)
),
occurrences AS (SELECT l.geo, l.keyword, s.step, l.cnt FROM long_counts l JOIN steps s USING (geo, window_end)),
first_steps AS (SELECT geo, keyword, min(step) AS first_step FROM occurrences GROUP BY geo, keyword),
keyword_ema AS (
    SELECT s.geo, s.window_end, f.keyword, 0.1 * sum(o.cnt * pow(0.9, s.step - o.step)) AS ema
    FROM steps s
    JOIN first_steps f ON f.geo = s.geo AND s.step >= f.first_step
    JOIN occurrences o ON o.geo = s.geo AND o.keyword = f.keyword AND o.step <= s.step
    GROUP BY s.geo, s.window_end, f.keyword
),
as_of AS (
    SELECT c.geo, c.window_end, max(s.window_end) AS ema_window_end
    FROM (SELECT DISTINCT geo, window_end FROM short_counts) c
    LEFT JOIN steps s ON s.geo = c.geo AND s.window_end <= c.window_end
    GROUP BY c.geo, c.window_end
),
joined AS (
    SELECT c.geo, c.window_end, c.keyword, c.cnt, a.ema_window_end, coalesce(e.ema, 0.0) AS ema
    FROM short_counts c
    JOIN as_of a ON a.geo = c.geo AND a.window_end = c.window_end
    LEFT JOIN keyword_ema e ON e.geo = c.geo AND e.keyword = c.keyword AND e.window_end = a.ema_window_end
),
scores AS (SELECT geo, window_end, keyword, CAST(cnt AS DOUBLE) - ema AS score FROM joined)"""


SCORES_CTE_SQL = scores_cte_sql()

KEYWORD_EMA_SQL = f"WITH RECURSIVE {SCORES_CTE_SQL} SELECT geo, window_end, keyword, ema FROM keyword_ema"
LATEST_BASELINE_JOIN_SQL = (
    f"WITH RECURSIVE {SCORES_CTE_SQL} SELECT geo, window_end, keyword, cnt, ema_window_end, ema FROM joined"
)
TREND_SCORES_SQL = f"WITH RECURSIVE {SCORES_CTE_SQL} SELECT geo, window_end, keyword, score FROM scores"

EMA_ALPHA_BACKTEST_SQL = f"""WITH RECURSIVE {SCORES_CTE_SQL},
alphas AS (SELECT unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS alpha),
targets AS (
    SELECT f.geo, f.keyword, s.window_end, coalesce(l.cnt, 0) AS actual, f.first_step,
           (SELECT max(p.step) FROM steps p WHERE p.geo = s.geo AND p.window_end <= s.window_end - INTERVAL 2 HOUR) AS known
    FROM steps s
    JOIN first_steps f ON f.geo = s.geo AND s.step >= f.first_step
    LEFT JOIN long_counts l ON l.geo = s.geo AND l.window_end = s.window_end AND l.keyword = f.keyword
),
errors AS (
    SELECT a.alpha, t.actual - a.alpha * sum(o.cnt * pow(1 - a.alpha, t.known - o.step)) AS error
    FROM targets t
    JOIN occurrences o ON o.geo = t.geo AND o.keyword = t.keyword AND o.step <= t.known
    CROSS JOIN alphas a
    WHERE t.known >= t.first_step
    GROUP BY a.alpha, t.geo, t.keyword, t.window_end, t.actual
)
SELECT alpha, count(*) AS forecasts, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY alpha"""
