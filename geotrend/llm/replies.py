"""Conversations from reply trees, as training text with a loss mask.

Messages answer other messages. Iterative self-joins find each message's 1st, 2nd, 4th, ...
ancestor, twice as far each time, and with these jumps every message without an answer lists the
whole path above it. So the number of joins grows with the logarithm of the depth. A tree's paths
are ranked by the mean score of their messages, and each chosen one becomes one conversation.

A conversation is a run of turns ``### role: text</turn>`` and a line end. A text that holds
``###`` or ``</turn>`` can't forge a turn: both are escaped, and read_turns restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.session import stored

TURN_START, TURN_END = "### ", "</turn>\n"
LEVELS_PER_JOB = 4


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("###"), F.lit("\\h\\h\\h"))
    return F.replace(text, F.lit("</turn>"), F.lit("\\l/turn>"))


def unescaped(text: Column) -> Column:
    def restored(part: Column) -> Column:
        for code, letter in (("\\h", "#"), ("\\l", "<"), ("\\c", ":")):
            part = F.replace(part, F.lit(code), F.lit(letter))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restored), "\\")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every path from a message without an answer up to the first message of its tree.

    messages: tree_id, message_id, parent_id, score. Gives tree_id, leaf_id, path (ids from the
    top) and score (mean; a null score counts as 0). A message whose parent is null or missing
    is a first one. Where replies run in a circle, nobody is a leaf, or the climb stops at the
    first id that it has already passed. (tree_id, message_id) must be unique and not null.
    """
    spark = messages.sparkSession
    steps = stored(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")), spark, "replies")
    answered = steps.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = steps.join(answered, ["tree_id", "message_id"], "left_anti")
    largest = steps.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0

    known = steps.select("tree_id", F.col("message_id").alias("up"))
    jump = steps.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"])
    jumps: list[DataFrame] = []
    while True:
        jump = stored(jump, spark, "reply-jumps")
        if 1 << len(jumps) >= largest or jump.isEmpty():
            break
        jumps.append(jump)
        further = jump.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_further"))
        jump = jump.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("_further").alias("up"))

    # Who has as many messages above as the tree holds runs into a circle.
    in_circle = jump.select("tree_id", "message_id")
    places = leaves.join(in_circle, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("height")
    )
    for k, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message_id", "height")
        above = F.struct(F.col("up").alias("message_id"), (F.col("height") + (1 << k)).alias("height"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        places = places.join(jump, ["tree_id", "message_id"], "left").select("tree_id", "leaf_id", F.inline(both))
    passed = F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), "message_id", "score")))
    total = F.aggregate("_path", F.lit(0.0), lambda so_far, x: so_far + x["score"])
    paths = (
        places.join(steps.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(passed.alias("_path"))
        .select("tree_id", "leaf_id", F.transform("_path", lambda x: x["message_id"]).alias("path"), (total / F.size("_path")).alias("score"))
    )
    circling = leaves.join(in_circle, ["tree_id", "message_id"], "left_semi")
    return paths if circling.isEmpty() else paths.unionByName(_climbed(circling, steps))


def _climbed(leaves: DataFrame, steps: DataFrame) -> DataFrame:
    """Paths that run into a circle, found level by level until an id comes again."""
    spark = steps.sparkSession
    above = steps.select("tree_id", *(F.col(c).alias(f"_{c}") for c in ("message_id", "parent_id", "score")))
    rising = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), F.col("parent_id").alias("next"), F.array("message_id").alias("path"), "score")
    done = None
    while True:
        for _ in range(LEVELS_PER_JOB):
            new = F.col("_message_id").isNotNull() & ~F.array_contains("path", F.col("next"))
            rising = (
                rising.join(above.withColumn("next", F.col("_message_id")), ["tree_id", "next"], "left")
                .withColumn("_new", F.coalesce(new, F.lit(False)))
                .select(
                    "tree_id",
                    "leaf_id",
                    F.when(F.col("_new"), F.col("_parent_id")).alias("next"),
                    F.when(F.col("_new"), F.array_prepend("path", F.col("_message_id"))).otherwise(F.col("path")).alias("path"),
                    F.when(F.col("_new"), F.col("score") + F.col("_score")).otherwise(F.col("score")).alias("score"),
                )
            )
        rising = stored(rising, spark, "reply-paths")
        ended = rising.where(F.col("next").isNull())
        done = ended if done is None else done.unionByName(ended)
        rising = rising.where(F.col("next").isNotNull())
        if rising.isEmpty():
            return done.select("tree_id", "leaf_id", "path", (F.col("score") / F.size("path")).alias("score"))


def format_conversations(messages: DataFrame, paths_per_tree: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best paths of each reply tree as text: tree_id, leaf_id, score, formatted and loss_spans.

    messages: tree_id, message_id, parent_id, score, role, text; a null role or text is empty.
    loss_spans are the character ranges that hold the texts of learned_role, end exclusive.
    Equal scores go by the smaller leaf_id. Other columns are ignored.
    """
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = reply_paths(messages).withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= paths_per_tree)
    turns = chosen.select("tree_id", "leaf_id", "score", F.posexplode("path").alias("_turn", "message_id")).join(
        messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]
    )
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), F.replace(escaped(role), F.lit(":"), F.lit("\\c")), F.lit(": "))
    turns = turns.withColumns({"_head": head, "_body": escaped(F.coalesce("text", F.lit("")))})
    turns = turns.withColumn("_piece", F.concat("_head", "_body", F.lit(TURN_END)))
    earlier = Window.partitionBy("tree_id", "leaf_id").orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_piece")).over(earlier), F.lit(0)) + F.length("_head")
    turns = turns.withColumn("_start", start).withColumn("_end", F.col("_start") + F.length("_body"))
    rows = F.sort_array(F.collect_list(F.struct("_turn", "_start", "_end", "_piece", role.alias("_role"))))
    learned = F.filter("_rows", lambda x: x["_role"] == learned_role)
    return (
        turns.groupBy("tree_id", "leaf_id", "score")
        .agg(rows.alias("_rows"))
        .select(
            "tree_id",
            "leaf_id",
            "score",
            F.array_join(F.transform("_rows", lambda x: x["_piece"]), "").alias("formatted"),
            F.transform(learned, lambda x: F.struct(x["_start"].alias("start"), x["_end"].alias("end"))).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    pieces = F.filter(F.split(formatted, TURN_END, -1), lambda x: x != "")

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, ": ")
        role = F.substring(piece, F.lit(len(TURN_START) + 1), colon - len(TURN_START) - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(piece, colon + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were written."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))


def messages_of_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Rows of one turn number follow each other in order of role and text. Conversations without an
    id can't be told apart and are left out by format_conversations.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("bigint")
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").withColumns(
        {"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)}
    )
