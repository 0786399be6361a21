"""Quality rules: fixed limits, and robust multivariate outliers among a text's peers.

Each text gets a few statistics. Texts of one language and source are peers. For each group of
peers, each language and all texts the minimum covariance determinant method finds the centre and
spread of the most compact part, so junk can't widen the limits that it is judged by. A few texts
say little about their kind: the smaller a group is, the more its estimates are drawn towards
those of its language, and these towards those of all texts. A text is rejected when its
Mahalanobis distance is beyond the cutoff.

Only DataFrame functions are used. A group of any size is only ever summed up, never gathered.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.session import scratch_path

RUN_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Share of a group that its centre and spread are taken from.
CORE_SHARE = 0.5
STEPS = 3
#: A group of so many texts counts as much as the wider group that its estimates are drawn towards.
PRIOR_TEXTS = 200
#: Squared distance beyond which a text is rejected; for five normal features, one in 1,000.
CUTOFF = 20.515
#: Median of the squared distance for five normal features.
_MEDIAN_SQUARED = 4.351

#: Features, each with the spread below which differences don't count.
FEATURES = {
    "log_words": 0.5,
    "word_length": 0.5,
    "symbol_share": 0.035,
    "repeated_line_share": 0.15,
    "repeated_word_share": 0.15,
}
#: Estimates of up to so many groups, of 200 bytes each, are sent to every executor.
BROADCAST_GROUPS = 100_000
_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
_GROUP = ("group", "wider", "level")
_SOURCE = lambda: F.to_json(F.array("lang", "source"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of column text.

    Words are runs of anything but ASCII blanks, tabs and line ends. n_repeat_words counts the
    words that lie in a run of five words found twice or more in the text. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))

    def run_hash(i: Column) -> Column:
        return F.xxhash64(*(F.get("_words", i + k) for k in range(RUN_WORDS)))

    def beside(x: Column, i: Column) -> Column:
        return F.get("_sorted", i - 1)["run"].eqNullSafe(x["run"]) | F.get("_sorted", i + 1)["run"].eqNullSafe(x["run"])

    none = F.array().cast("array<bigint>")
    out = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, r"\s+"), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
        }
    )
    out = out.withColumn(
        "_runs",
        F.when(F.size("_words") >= RUN_WORDS, F.transform(F.sequence(F.lit(0), F.size("_words") - RUN_WORDS), run_hash)).otherwise(none),
    )
    out = out.withColumn(  # most texts repeat nothing and are done here
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))),
        ),
    )
    out = out.withColumn(
        "_places", F.sort_array(F.transform(F.filter("_sorted", beside), lambda x: x["at"]))
    )
    covered = F.transform(
        "_places", lambda p, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get("_places", i + 1) - p, F.lit(RUN_WORDS))).cast("bigint")
    )
    return out.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0).cast("bigint")),
            "n_lines": F.size("_lines").cast("bigint"),
        }
    ).drop("_words", "_lines", "_runs", "_sorted", "_places")


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of docs (doc_id, text, lang, source) with its statistics and verdict.

    base_failed: fewer than 10 words, or over 20 % of them repeated. kept: neither that nor an
    outlier. distance: squared, from the centre of a text's peers. text_hash tells
    apart rows that repeat an id. Texts of a null language or source are peers of each other.
    Other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    texts = docs.select("doc_id", "text", "lang", "source")
    stats = text_statistics(texts).withColumns({"text_hash": F.xxhash64("text"), "base_failed": failed}).drop("text")
    rated = _with_distance(_with_features(_stored(stats)))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return rated.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        kept.alias("kept"),
    )


def drop_low_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of docs, with all their columns, that judge_quality keeps."""
    bad = judge_quality(docs, cutoff).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_hash"])
    return docs.join(bad, same, "left_anti")


def _with_features(stats: DataFrame) -> DataFrame:
    """Adds the features as differences from the peers' medians, drawn towards these where a text is short."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    raw = {
        "log_words": F.log(words),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeated_line_share": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "repeated_word_share": F.sqrt(F.col("n_repeat_words") / words),
    }
    stats = stats.withColumns(raw | {"peers": _SOURCE()})
    middle = _in_groups(stats).groupBy(*_GROUP).agg(
        F.count("*").alias("n_group"), *(F.percentile_approx(f, 0.5).alias(f"_mid_{f}") for f in FEATURES)
    )
    middle = _stored(_drawn(middle, [f"_mid_{f}" for f in FEATURES]))
    # The mean over a few words says little: fifty words count half.
    weight = {f: F.lit(1.0) if f == "log_words" else F.col("n_words") / (F.col("n_words") + 50) for f in FEATURES}
    return _beside(stats, middle, "peers").withColumns({f: (F.col(f) - F.col(f"_mid_{f}")) * weight[f] for f in FEATURES})


def _in_groups(texts: DataFrame) -> DataFrame:
    """The features of each text three times: in its source, its language and all texts."""
    groups = [_SOURCE(), F.to_json(F.array("lang")), F.lit("[]")]
    levels = [F.struct(F.lit(2 - i).alias("level"), g.alias("group"), w.alias("wider")) for i, (g, w) in enumerate(zip(groups, [*groups[1:], F.lit("")]))]
    return texts.select(*FEATURES, F.inline(F.array(*levels)))


def _drawn(groups: DataFrame, estimates: list[str]) -> DataFrame:
    """Estimates for each source, drawn towards those of its language, and these towards those of all texts."""
    groups = _stored(groups)
    out = groups.where("level = 0").select("group", *estimates)
    own = F.col("n_group") / (F.col("n_group") + PRIOR_TEXTS)
    for level in (1, 2):
        wider = out.select(F.col("group").alias("wider"), *(F.col(e).alias(f"_wider{e}") for e in estimates))
        narrow = groups.where(F.col("level") == level).join(wider, "wider")
        out = narrow.select("group", *((own * F.col(e) + (1 - own) * F.col(f"_wider{e}")).alias(e) for e in estimates))
    return out.withColumnRenamed("group", "peers")


def _with_distance(texts: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance from the compact core of each text's peers."""
    texts = _stored(texts)
    members = _in_groups(texts)
    # First distances: from the medians, with the features taken on their own scale.
    rated = members.withColumn("_far", sum((F.col(f) / s) ** 2 for f, s in FEATURES.items()))
    for _ in range(STEPS):
        reach = _stored(rated.groupBy("group").agg(F.percentile_approx("_far", CORE_SHARE, 1000).alias("_reach")))
        core = _beside(rated, reach, "group").where(F.col("_far") <= F.col("_reach"))
        rated = _beside(members, _whitened(_spread(core), "group"), "group").withColumn("_far", _distance())
    typical = _stored(rated.groupBy(*_GROUP).agg(F.count("*").alias("n_group"), F.percentile_approx("_far", 0.5, 1000).alias("_typical")))
    # The core varies less than its group, so the last estimates are taken from all texts that aren't outliers to it.
    reach = CUTOFF * F.greatest(F.col("_typical") / _MEDIAN_SQUARED, F.lit(1.0))
    inner = _beside(rated, typical.select("group", reach.alias("_reach")), "group").where(F.col("_far") <= F.col("_reach"))
    estimates = _spread(inner).join(typical, "group")
    means, spreads = [f"_mean{i}" for i in range(len(FEATURES))], ["_cov%d%d" % pair for pair in _PAIRS]
    drawn = _stored(_drawn(estimates, means + spreads))
    return _beside(texts, _whitened(drawn, "peers"), "peers").withColumn("distance", _distance())


def _spread(texts: DataFrame) -> DataFrame:
    """Means and covariances of the features in each group."""
    spread = texts.groupBy("group").agg(
        *(F.avg(f).alias(f"_mean{i}") for i, f in enumerate(FEATURES)),
        *(F.covar_pop(*(list(FEATURES)[k] for k in pair)).alias("_cov%d%d" % pair) for pair in _PAIRS),
    )
    # A feature that hardly varies among the peers still has a least spread.
    return _stored(spread.withColumns({f"_cov{i}{i}": F.col(f"_cov{i}{i}") + F.lit(s * s) for i, s in enumerate(FEATURES.values())}))


def _beside(texts: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Joins the estimates of each text's group.

    One group may hold all texts, so these stay where they are. Only beyond BROADCAST_GROUPS are both
    sides dealt by group, and then Spark splits the large ones.
    """
    return texts.join(F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups, key)


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder so that later steps don't compute them again."""
    path = scratch_path(rows.sparkSession, "text-quality")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _whitened(spread: DataFrame, key: str) -> DataFrame:
    """Replaces each group's covariance by the inverse of its Cholesky factor, entries _w{row}{column}."""
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"_cov{j}{i}") - sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            spread = spread.withColumn(f"_l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}{j}"))
    for i in range(n):
        for j in range(i + 1):
            rest = F.lit(1.0) if i == j else -sum(F.col(f"_l{i}{k}") * F.col(f"_w{k}{j}") for k in range(j, i))
            spread = spread.withColumn(f"_w{i}{j}", rest / F.col(f"_l{i}{i}"))
    return spread.select(key, *(f"_mean{i}" for i in range(n)), *(f"_w{i}{j}" for i in range(n) for j in range(i + 1)))


def _distance() -> Column:
    off = [F.col(f) - F.col(f"_mean{i}") for i, f in enumerate(FEATURES)]
    return sum((sum(F.col(f"_w{i}{j}") * off[j] for j in range(i + 1)) ** 2 for i in range(len(FEATURES))), F.lit(0.0))
