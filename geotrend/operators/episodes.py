"""Stretches of time in which a keyword stood above its baseline in a cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.operators.baseline import SCORES_CTE_SQL
from geotrend.operators.ranking import rounded_score


def trend_episodes(scores: DataFrame, slide_s: int = 300) -> DataFrame:
    """One row per longest run of adjacent windows in which the keyword's score is above 0.

    In such a run, the number of the window minus the number of the row stays the same, which
    tells the runs apart in one sorted pass.
    """
    rising = scores.withColumn("score", rounded_score(F.col("score"))).where(F.col("score") > 0)
    end = F.unix_seconds("window_end")
    order = Window.partitionBy("geo", "keyword").orderBy("window_end")
    runs = rising.withColumn("run", end / slide_s - F.row_number().over(order))
    return (
        runs.groupBy("geo", "keyword", "run")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count(F.lit(1)).alias("windows"),
            F.max("score").alias("peak_score"),
            F.max_by("window_end", F.struct("score", -end)).alias("peak_window_end"),
        )
        .drop("run")
    )


TREND_EPISODES_SQL = f"""WITH RECURSIVE {SCORES_CTE_SQL},
rising AS (SELECT geo, keyword, window_end, round(score, 9) AS score FROM scores WHERE round(score, 9) > 0),
opened AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY geo, keyword ORDER BY window_end) IS DISTINCT FROM INTERVAL 5 MINUTE AS opens
    FROM rising
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY geo, keyword ORDER BY window_end) AS episode FROM opened)
SELECT geo, keyword, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       max(score) AS peak_score, first(window_end ORDER BY score DESC, window_end) AS peak_window_end
FROM numbered
GROUP BY geo, keyword, episode"""
