"""Spellings of one keyword that differ in case, blanks or Unicode form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All characters with the Unicode property White_Space.
_BLANKS = re.compile("[\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_keyword(keyword: str) -> str:
    """Decomposed, case-folded, composed again, and with single blanks between words only."""
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFD", keyword).casefold())
    return _BLANKS.sub(" ", folded).strip(" ")


def _fold_all(keywords: pd.Series) -> pd.Series:
    return keywords.map(fold_keyword)


def keyword_aliases(kept: DataFrame) -> DataFrame:
    """(keyword, folded, cnt, group_cnt, preferred) for every keyword as typed.

    ``preferred`` is the most searched spelling, of equal ones the first by code point. Spark has
    no Unicode folding of its own, so Python folds each distinct keyword once.
    """
    counts = kept.groupBy("keyword").agg(F.count(F.lit(1)).alias("cnt"))
    folded = counts.withColumn("folded", F.pandas_udf(_fold_all, "string")("keyword"))
    groups = folded.groupBy("folded").agg(
        F.sum("cnt").alias("group_cnt"), F.min_by("keyword", F.struct(-F.col("cnt"), "keyword")).alias("preferred")
    )
    return folded.join(groups, "folded").select("keyword", "folded", "cnt", "group_cnt", "preferred")
