"""Ranked lists per cell and window, and rank movement between lists.

A list holds the first ``n`` keywords of a (geo, window_end) in one of two
orders: by keyword code point (the original job's order) or by score
descending with keyword as tie-break. ``row_number() <= n`` lets Spark apply a
group limit before the shuffle, so a cell window with a huge vocabulary never
ships more than ``n`` rows per task.

Movement compares each list with the cell's previous list, however old: the
list with the greatest earlier window_end. Each list is packed into one row, so that ``lag``
over the cell's windows brings the previous list alongside, and the old ranking is looked up there.

A cell's time is cut into parts, which spread over tasks. Counts move to their part before they
are written out per window, and of the finished lists only the last of each part moves on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.config import RANK_BY_KEYWORD, RANK_BY_SCORE
from geotrend.operators.baseline import SCORES_CTE_SQL, scores_cte_sql
from geotrend.operators.windows import list_keys, part_of, together

SCORE_DECIMALS = 9


def rounded_score(score: Column) -> Column:
    return F.round(score, SCORE_DECIMALS)


def list_order(rank_by: str) -> list[Column]:
    if rank_by == RANK_BY_KEYWORD:
        return [F.col("keyword").asc()]
    if rank_by == RANK_BY_SCORE:
        return [rounded_score(F.col("score")).desc(), F.col("keyword").asc()]
    raise ValueError(f"unknown order {rank_by!r}")


def top_keywords(scores: DataFrame, n: int = 20, rank_by: str = RANK_BY_KEYWORD) -> DataFrame:
    """(geo, window_end, ranking, keyword, score): the first ``n`` per list, ranked from 0."""
    w = Window.partitionBy(*list_keys(scores)).orderBy(*list_order(rank_by))
    return (
        scores.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= F.lit(n))
        .select(*list_keys(scores), (F.col("rn") - 1).cast("int").alias("ranking"), "keyword", "score")
    )


def change_symbol(ranking: Column, prev_ranking: Column) -> Column:
    return (
        F.when(prev_ranking.isNull(), F.lit("new"))
        .when(ranking < prev_ranking, F.lit("up"))
        .when(ranking > prev_ranking, F.lit("down"))
        .otherwise(F.lit("-"))
    )


def rank_changes(lists: DataFrame, seed_lists: DataFrame | None = None) -> DataFrame:
    """Each listed keyword with its ranking in the cell's previous list and its movement.

    ``seed_lists`` (geo, window_end, keyword, ranking) holds a cell's last list from an earlier
    run; it serves only as the previous list of the cell's first list, and only when it ends
    strictly earlier.
    """
    values = [name for name in ("ranking", "keyword", "score") if name in lists.columns]
    if "part" not in lists.columns:
        lists = together(lists.withColumn("part", part_of(F.unix_seconds("window_end"))), "geo", "part")
    # Said here, the same holds for both uses of the lists below, so that they share one exchange. That no
    # last list is empty needs its items, which Spark would else leave out of one use where movement isn't asked for.
    lists = lists.where(F.col("geo").isNotNull() & F.col("part").isNotNull())
    packed = lists.groupBy("geo", "part", "window_end").agg(F.collect_list(F.struct(*values)).alias("items"))
    last = packed.groupBy("geo", "part").agg(F.max_by("items", "window_end").alias("items")).where(F.size("items") > 0)
    carried = last.select("geo", "part", F.lag("items").over(Window.partitionBy("geo").orderBy("part")).alias("carried"))
    within = F.lag("items").over(Window.partitionBy("geo", "part").orderBy("window_end"))
    ranks = lambda items: F.transform(items, lambda x: F.struct(x["keyword"].alias("keyword"), x["ranking"].cast("int").alias("ranking")))
    old = ranks(F.coalesce("within", "carried"))
    if seed_lists is not None:
        seeds = seed_lists.groupBy("geo", F.col("window_end").alias("seed_end")).agg(
            F.collect_list(F.struct("keyword", F.col("ranking").cast("int").alias("ranking"))).alias("seed")
        )
        carried = carried.join(seeds, "geo", "left")
        old = F.coalesce(old, F.when(F.col("seed_end") < F.col("window_end"), F.col("seed")))
    previous = packed.withColumn("within", within).join(carried, ["geo", "part"]).withColumn("old", old)
    items = previous.select("geo", "window_end", "old", F.explode("items").alias("x")).select("geo", "window_end", "old", "x.*")
    same = F.filter("old", lambda o: o["keyword"] == F.col("keyword"))
    return items.withColumn("prev_ranking", F.array_min(F.transform(same, lambda o: o["ranking"]))).select(
        "geo", "window_end", *values, "prev_ranking", change_symbol(F.col("ranking"), F.col("prev_ranking")).alias("change_symbol")
    )


def global_top(scores: DataFrame, n: int = 20) -> DataFrame:
    """Per window_end, the ``n`` best (geo, keyword) pairs across all cells by score."""
    w = Window.partitionBy("window_end").orderBy(
        rounded_score(F.col("score")).desc(), F.col("geo").asc(), F.col("keyword").asc()
    )
    return (
        scores.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= F.lit(n))
        .select("window_end", (F.col("rn") - 1).cast("int").alias("ranking"), "geo", "keyword", "score")
    )


# Reference statements of the lists in DuckDB SQL over the search_log view,
# for lists of 20 and the default windows.
def _lists_cte_sql(order: str, scores: str = SCORES_CTE_SQL) -> str:
    return f"""{scores},
lists AS (
    SELECT geo, window_end,
           CAST(row_number() OVER (PARTITION BY geo, window_end ORDER BY {order}) - 1 AS INTEGER) AS ranking,
           keyword, score
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY geo, window_end ORDER BY {order}) <= 20
),
list_ends AS (
    SELECT geo, window_end, lag(window_end) OVER (PARTITION BY geo ORDER BY window_end) AS prev_end
    FROM (SELECT DISTINCT geo, window_end FROM lists)
),
moves AS (
    SELECT l.geo, l.window_end, l.ranking, l.keyword, l.score, p.ranking AS prev_ranking,
           CASE WHEN p.ranking IS NULL THEN 'new' WHEN l.ranking < p.ranking THEN 'up'
                WHEN l.ranking > p.ranking THEN 'down' ELSE '-' END AS change_symbol
    FROM lists l
    JOIN list_ends e ON e.geo = l.geo AND e.window_end = l.window_end
    LEFT JOIN lists p ON p.geo = l.geo AND p.window_end = e.prev_end AND p.keyword = l.keyword
)"""


BY_KEYWORD_SQL = _lists_cte_sql("keyword")
BY_SCORE_SQL = _lists_cte_sql("round(score, 9) DESC, keyword")

TOP_KEYWORDS_SQL = f"WITH RECURSIVE {BY_KEYWORD_SQL} SELECT geo, window_end, ranking, keyword, score FROM lists"
TOP_KEYWORDS_BY_SCORE_SQL = f"WITH RECURSIVE {BY_SCORE_SQL} SELECT geo, window_end, ranking, keyword, score FROM lists"
RANK_CHANGES_SQL = (
    f"WITH RECURSIVE {BY_KEYWORD_SQL} SELECT geo, window_end, ranking, keyword, prev_ranking, change_symbol FROM moves"
)
TRENDING_SEARCHES_SQL = (
    f"WITH RECURSIVE {BY_KEYWORD_SQL} SELECT geo, window_end, ranking, keyword, score, change_symbol FROM moves"
)
TRENDING_SEARCHES_EQUAL_WINDOWS_SQL = (
    f"WITH RECURSIVE {_lists_cte_sql('keyword', scores_cte_sql(3600, 3600))} "
    "SELECT geo, window_end, ranking, keyword, score, change_symbol FROM moves"
)
GLOBAL_TOP_TRENDING_SQL = f"""WITH RECURSIVE {SCORES_CTE_SQL}
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY round(score, 9) DESC, geo, keyword) - 1 AS INTEGER) AS ranking,
       geo, keyword, score
FROM scores
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY round(score, 9) DESC, geo, keyword) <= 20"""
TRENDING_SEARCHES_BY_SCORE_SQL = (
    f"WITH RECURSIVE {BY_SCORE_SQL} SELECT geo, window_end, ranking, keyword, score, change_symbol FROM moves"
)
