"""Format reply trees as chat transcripts for training, with the text to learn from marked.

A tree branches where a message has several replies.  Each path from the first message to
a last reply is one possible conversation.  Paths are found by self-joins whose reach
doubles every time, so a thread of a thousand turns takes ten joins, not a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless: each ``<|`` gets one more bar."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def reply_chain(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Give linear conversations the tree form: each row replies to the one before it.

    Rows are taken by ``turn``, null last; rows of one turn follow each other by role and
    text, and repeated rows all stay.
    """
    order = Window.partitionBy(tree).orderBy(F.col(turn).asc_nulls_last(), "role", "text")
    return turns.select(F.col(tree).alias("tree"), F.row_number().over(order).cast("bigint").alias("message"), "role", "text").withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1)
    )


def _paths(links: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root, with its distance from the leaf."""
    parents = links.where("parent IS NOT NULL").select("key", F.col("parent").alias("message")).distinct()
    leaves = links.join(parents, ["key", "message"], "left_anti").select("key", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("above"))
    jumps = [stored(links.where("parent IS NOT NULL").select("key", "message", F.col("parent").alias("to")), "replies")]
    messages = links.count()
    while not jumps[-1].isEmpty():
        if 1 << (len(jumps) - 1) > messages:
            raise ValueError("replies form a cycle")
        step = jumps[-1]
        onward = step.select("key", F.col("message").alias("to"), F.col("to").alias("further"))
        jumps.append(stored(step.join(onward, ["key", "to"]).select("key", "message", F.col("further").alias("to")), "replies"))
    paths = leaves
    for power in range(len(jumps) - 2, -1, -1):
        reached = paths.join(jumps[power], ["key", "message"]).select("key", "leaf", F.col("to").alias("message"), (F.col("above") + (1 << power)).alias("above"))
        paths = stored(paths.union(reached), "paths")
    return paths


def format_trees(messages: DataFrame, branches: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best ``branches`` paths of each tree (all, if None) as one text each.

    ``messages`` has ``tree``, ``message``, ``parent`` (null for a root), ``role``,
    ``text`` and optionally ``score``.  Paths rank by mean score (null counts as 0), then
    by length, longest first, then by the smallest leaf.  Null roles and texts count as
    empty.  A message whose parent is missing starts a path like a root.  Rows with the
    same tree and message are one message; if they differ, the smallest parent (null
    first), role, text and score count.  Replies must not form a cycle.

    Returns per path ``tree``, ``branch`` (from 1), ``formatted`` and ``loss_spans``, the
    code points of ``formatted`` that hold texts of ``learn_from`` (end exclusive).
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    rows = messages.select(F.struct("tree").alias("key"), "message", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), score.alias("score"))
    once = rows.groupBy("key", "message").agg(F.min(F.struct("parent", "role", "text", "score")).alias("row"))
    nodes = stored(once.select("key", "message", "row.*"), "messages")
    paths = _paths(nodes.select("key", "message", "parent"))
    steps = paths.join(nodes.drop("parent"), ["key", "message"])
    if branches is not None:
        ranked = steps.groupBy("key", "leaf").agg(F.avg("score").alias("mean"), F.count("*").alias("long"))
        best = Window.partitionBy("key").orderBy(F.desc("mean"), F.desc("long"), "leaf")
        chosen = ranked.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select("key", "leaf", "branch")
    else:
        every = Window.partitionBy("key").orderBy("leaf")
        chosen = steps.select("key", "leaf").distinct().withColumn("branch", F.row_number().over(every))
    role = F.regexp_replace(escape(F.col("role")), "\n", "<|nl|>")
    turns = steps.join(chosen, ["key", "leaf"]).select("key", "branch", F.struct((-F.col("above")).alias("at"), role.alias("role"), escape(F.col("text")).alias("text"), (F.col("role") == learn_from).alias("learn")).alias("turn"))
    talks = turns.groupBy("key", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n")))

    def place(state: Column, turn: Column) -> Column:
        start = state["end"] + len(TURN_START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(TURN_END) + 1).alias("end"), F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))
    return talks.select(F.col("key.tree").alias("tree"), "branch", F.array_join(written, "").alias("formatted"), F.aggregate("turns", start, place, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with its ``role`` and ``text`` as they were."""
    written = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(TURN_START) + 1, F.length(piece))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(F.regexp_replace(role, r"<\|nl\|>", "\n")).alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(written, turn)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
