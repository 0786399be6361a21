"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. The repair keeps, deletes and reroles turns and inserts empty ones at the
lowest cost. It is found by a generalised LR parser: all partial parses advance together over a
graph-structured stack, and parses with the same stack top are merged into the one with the
least (cost, audit), where the audit spells the edits so far. Merging loses nothing: audits of
equal cost have consumed the same turns, so none is the beginning of another, and what follows
cannot change their order.

Texts stay spread over all tasks. The turns are range-partitioned into one global order, the
parser sees one character per turn, and the edits are joined back to the texts by their place
in that order.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.session import scratch_path

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NAMES = {"u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\x0c\r"
_LEGAL_NEIGHBOURS = ("su", "ua", "au")

#: Stack tops. An assistant turn completes a pair, which is reduced to TALK at once.
START, SYSTEM, ASKED, TALK = range(4)
_SHIFT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (TALK, "u"): ASKED, (ASKED, "a"): TALK}
_ACCEPTED = (START, TALK)
#: The role that a new or changed turn gets on each stack top.
_NEXT_ROLE = {START: "u", SYSTEM: "u", TALK: "u", ASKED: "a"}
#: From any stack top, the future of any other can be had for this much: two inserted turns and a deleted one.
_MARGIN = 2 * INSERT_COST + DELETE_COST
_MUST_GO = "-"


def _merge(tops: dict, top: int | None, cost: int, audit: str) -> bool:
    if top is None or (top in tops and tops[top] <= (cost, audit)):
        return False
    tops[top] = (cost, audit)
    return True


def _with_inserts(tops: dict) -> dict:
    again = True
    while again:
        again = False
        for top, (cost, audit) in list(tops.items()):
            again |= _merge(tops, _SHIFT[top, _NEXT_ROLE[top]], cost + INSERT_COST, audit + "I")
    least = min(cost for cost, _ in tops.values())
    return {top: x for top, x in tops.items() if x[0] <= least + _MARGIN}


@lru_cache(1 << 14)
def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest repair; of equal ones the least in ASCII.

    marks has one character per turn: the initial of its role (or ``o``), as a capital where
    the text is truncated, or ``-`` for a turn that must go.
    """
    tops, settled = _with_inserts({START: (0, "")}), []
    for place, mark in enumerate(marks):
        grown: dict = {}
        role, extra = mark.lower(), TRUNCATED_COST * mark.isupper()
        for top, (cost, audit) in tops.items():
            _merge(grown, top, cost + DELETE_COST, audit + "D")
            if mark != _MUST_GO:
                _merge(grown, _SHIFT.get((top, role)), cost + extra, audit + "K")
                _merge(grown, _SHIFT[top, _NEXT_ROLE[top]], cost + REROLE_COST + extra, audit + "R")
        tops = _with_inserts(grown)
        if place % 64 == 63:  # what all parses agree on is set aside, so that long conversations stay linear
            shared = os.path.commonprefix([audit for _, audit in tops.values()])
            settled.append(shared)
            tops = {top: (cost, audit[len(shared) :]) for top, (cost, audit) in tops.items()}
    cost, audit = min(tops[top] for top in _ACCEPTED if top in tops)
    return cost, "".join([*settled, audit])


def edited_turns(marks: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: place of the original (None if inserted) and new role (None if kept)."""
    top, place, out = START, 0, []
    for edit in audit:
        role = marks[place].lower() if edit == "K" else _NEXT_ROLE[top]
        if edit != "D":
            out.append((None if edit == "I" else place, None if edit == "K" else NAMES[role]))
            top = _SHIFT[top, role]
        place += edit != "I"
    return out


def _repairs(marks: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(x) for x in marks]
    edited = [[{"place": p, "role": r} for p, r in edited_turns(x, audit)] for x, (_, audit) in zip(marks, found)]
    return pd.DataFrame({"cost": [c for c, _ in found], "audit": [a for _, a in found], "edited": edited})


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of conversations given as rows (conv_id, turn, role, text).

    The reports hold one row per conversation: gaps in its turn numbers, its blank, duplicate
    and truncated turns (the first fault of a turn counts), neighbours whose roles can't follow
    each other, and the cost and audit of its repair. The repaired turns are rows
    (conv_id, place, role, text), with place counted from 0 in each conversation.

    Turns come in order of their number, nulls first, and then of role and text. A null role or
    text counts as empty, a null conv_id as a conversation of its own. Other columns are
    ignored; an empty table gives empty results.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    path = scratch_path(spark, "ordered-turns")
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    plain.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "seq", F.monotonically_increasing_id()
    ).write.parquet(path)
    ordered = spark.read.parquet(path)

    body = F.rtrim("text", F.lit(_BLANKS))
    facts = ordered.select(
        "conv_id",
        "turn",
        "seq",
        F.substring("role", 1, 1).alias("initial"),
        (body == "").alias("blank"),
        (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("cut"),
        "role",
        F.md5("text").alias("said"),
    )
    first = facts.groupBy("conv_id", "role", "said").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("is_first"))
    blank, repeated = F.col("blank"), F.col("is_first").isNull() & ~F.col("blank")
    truncated = F.col("cut") & ~blank & ~repeated
    repairs = F.pandas_udf(_repairs, "cost bigint, audit string, edited array<struct<place: int, role: string>>")
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    mark = F.when(blank | repeated, F.lit(_MUST_GO)).when(truncated, F.upper(kind)).otherwise(kind)
    n, initials = F.size("_turns"), F.transform("_turns", lambda t: t["initial"])
    neighbours = F.zip_with(F.slice(initials, 1, n - 1), F.slice(initials, 2, n - 1), lambda a, b: F.concat(a, b))
    numbers = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    talks = (
        facts.join(first, "seq", "left")
        .groupBy("conv_id")
        .agg(
            F.coalesce(numbers, F.lit(0)).cast("bigint").alias("gaps"),
            F.count_if(blank).alias("blank"),
            F.count_if(repeated).alias("duplicate"),
            F.count_if(truncated).alias("truncated"),
            F.array_sort(F.collect_list(F.struct("seq", mark.alias("mark"), "initial"))).alias("_turns"),
        )
        .withColumn("illegal", F.size(F.filter(neighbours, lambda pair: ~pair.isin(*_LEGAL_NEIGHBOURS))).cast("bigint"))
        .withColumn("_repair", repairs(F.array_join(F.transform("_turns", lambda t: t["mark"]), "")))
    )
    planned = scratch_path(spark, "turn-repairs")
    talks.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_repair.cost", "_repair.audit",
        F.transform("_repair.edited", lambda e: F.struct(F.get("_turns.seq", e["place"]).alias("seq"), e["role"].alias("role"))).alias("edited"),
    ).write.parquet(planned)
    plans = spark.read.parquet(planned)

    edited = plans.select("conv_id", F.posexplode("edited").alias("place", "_edit"))
    originals = ordered.select("seq", F.col("role").alias("_role"), "text")
    repaired = edited.withColumn("seq", F.col("_edit.seq")).join(originals, "seq", "left").select(
        "conv_id",
        F.col("place").cast("bigint").alias("place"),
        F.coalesce("_edit.role", "_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return plans.drop("edited"), repaired


def repair_digests(turns: DataFrame) -> DataFrame:
    """The reports of repair_conversations with a digest of each repaired conversation."""
    reports, repaired = repair_conversations(turns)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"])
    digests = repaired.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    same = reports["conv_id"].eqNullSafe(digests["conv_id"])
    return reports.join(digests, same, "left").select(
        reports["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
