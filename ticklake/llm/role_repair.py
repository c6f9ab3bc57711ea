"""Repair conversations whose turns break the order of roles, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Damaged ones have turns that are missing, blank, repeated, cut off or
under a wrong role.  A parser for that order reads the turns and tries all edits at once:

* keep the turn (K, no cost);
* give it the role of user or assistant (R, 2);
* delete it (D, 3), which is the only way for blank and repeated turns;
* insert an empty user or assistant turn (I, 2).

A cut-off turn that stays costs 1 more.  The parser's stacks form a graph that shares what
lies below; of all ways that lead to equal stacks only the cheapest goes on, ties going to
the alphabetically first edits.  That choice is final: two ways over the same turns at the
same cost are never the beginning of one another, so whatever follows keeps their order.

All turns are sorted across the cluster and parsed in blocks of bounded size.  A block that
begins within a conversation is parsed from every stack that can come before it, and the
blocks are linked afterwards, so one very long conversation is spread over many tasks.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.staging import stored

# Parse table of: Talk = nothing | Turns | s Turns;  Turns = u a | Turns u a.
# States: 0 start, 1 after s, 2 after the first u, 3 and 5 after whole pairs, 4 after a later u.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 4, (5, "u"): 4}
# An assistant turn completes a pair; so many entries then leave the stack.
REDUCE = {(2, "a"): 1, (4, "a"): 2}
PAIRS_AFTER = {0: 3, 1: 5}
ACCEPTED = (0, 3, 5)

INSERT, DELETE, REROLE, CUT_OFF = 2, 3, 2, 1
WRITABLE = {"u": "user", "a": "assistant"}
MAY_STAY = ("none", "truncated")

# A stack is its top state and the stack below.
START = (0, None)


def read(stack: tuple, symbol: str) -> tuple | None:
    """The stack after one more turn, or None where the order forbids it."""
    state = stack[0]
    if (state, symbol) in SHIFT:
        return SHIFT[state, symbol], stack
    if (state, symbol) not in REDUCE:
        return None
    for _ in range(REDUCE[state, symbol]):
        stack = stack[1]
    return PAIRS_AFTER[stack[0]], stack


def _reachable() -> list[tuple]:
    found = [START]
    for stack in found:
        found.extend(after for symbol in "sua" if (after := read(stack, symbol)) and after not in found)
    return found


STACKS = _reachable()
NEXT = {stack: {symbol: after for symbol in "sua" if (after := read(stack, symbol))} for stack in STACKS}


def _offer(tops: dict, stack: tuple, way: tuple[int, str]) -> bool:
    if stack in tops and tops[stack] <= way:
        return False
    tops[stack] = way
    return True


def _with_inserts(tops: dict) -> dict:
    pending = list(tops)
    while pending:
        stack = pending.pop()
        cost, audit = tops[stack]
        for symbol, after in NEXT[stack].items():
            if symbol in WRITABLE and _offer(tops, after, (cost + INSERT, audit + "I")):
                pending.append(after)
    return tops


def parse(turns: list[tuple[str, str]], start: tuple = START) -> dict[tuple, tuple[int, str]]:
    """Cheapest cost and edits to each stack that ``turns`` (role initial, fault) can lead to."""
    tops = _with_inserts({start: (0, "")})
    for initial, fault in turns:
        following: dict = {}
        extra = CUT_OFF if fault == "truncated" else 0
        for stack, (cost, audit) in tops.items():
            _offer(following, stack, (cost + DELETE, audit + "D"))
            if fault in MAY_STAY:
                for symbol, after in NEXT[stack].items():
                    if symbol == initial:
                        _offer(following, after, (cost + extra, audit + "K"))
                    elif symbol in WRITABLE:
                        _offer(following, after, (cost + extra + REROLE, audit + "R"))
        tops = _with_inserts(following)
    return tops


def _parse_block(table: pa.Table) -> pa.Table:
    """Ways through each conversation of a block; those at its edges may go on elsewhere."""
    table = table.sort_by("_place")
    block = table["_block"][0].as_py()
    rows = zip(*(table[name].to_pylist() for name in ("conv_id", "initial", "fault")))
    talks = [(conv, [row[1:] for row in turns]) for conv, turns in groupby(rows, key=lambda row: row[0])]
    found = []
    for i, (conv, turns) in enumerate(talks):
        edge = i in (0, len(talks) - 1)
        for start in STACKS if i == 0 else [START]:
            ends = parse(turns, start)
            if not edge:
                ends = {START: min(way for stack, way in ends.items() if stack[0] in ACCEPTED)}
            found += [(conv, block, edge, STACKS.index(start), STACKS.index(end), *way) for end, way in ends.items()]
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), WAY_TYPES)], names=WAY_NAMES)


WAY_NAMES = ["conv_id", "_block", "edge", "start", "end", "cost", "audit"]
WAY_TYPES = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
WAYS = "conv_id bigint, _block bigint, edge boolean, start bigint, end bigint, cost bigint, audit string"


def _link_blocks(table: pa.Table) -> pa.Table:
    """One way through each block of a conversation, so that together they cost least."""
    rows = sorted(table.select(["_block", "start", "end", "cost", "audit"]).to_pylist(), key=lambda row: row["_block"])
    tops = {0: ((0, ""), None)}
    for block, ways in groupby(rows, key=lambda row: row["_block"]):
        following: dict = {}
        for way in ways:
            if way["start"] in tops:
                (cost, audit), before = tops[way["start"]]
                total = (cost + way["cost"], audit + way["audit"])
                if way["end"] not in following or total < following[way["end"]][0]:
                    following[way["end"]] = total, (before, block, way["start"], way["audit"])
        tops = following
    _, path = min((top for end, top in tops.items() if STACKS[end][0] in ACCEPTED), key=lambda top: top[0])
    chosen = []
    while path:
        path, *step = path
        chosen.append((table["conv_id"][0].as_py(), *step))
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*chosen), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "_block", "start", "audit"])


EDIT_FIELDS = [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64())]
EDIT_FIELDS += [(name, pa.string()) for name in ("fault", "role", "new_role", "text")]
EDITS = "conv_id bigint, position bigint, edit string, cost bigint, turn bigint, fault string, role string, new_role string, text string"


def _apply_edits(rows: pa.Table, chosen: pa.Table) -> pa.Table:
    """The turns of a block with the edit that each one gets, and the inserted turns."""
    rows = rows.sort_by("_place")
    ways = {way["conv_id"]: way for way in chosen.to_pylist()}
    # A turn has two inserted ones beside it at most, so its block's edits fit in four times the places.
    place, found = 4 * rows["_place"][0].as_py(), []
    for conv, turns in groupby(rows.select(["conv_id", "turn", "role", "text", "fault"]).to_pylist(), key=lambda row: row["conv_id"]):
        stack = STACKS[ways[conv]["start"]]
        for edit in ways[conv]["audit"]:
            row = {"turn": None, "role": None, "text": "", "fault": None} if edit == "I" else next(turns)
            cost = {"I": INSERT, "D": DELETE, "R": REROLE, "K": 0}[edit]
            role = None
            if edit != "D":
                cost += CUT_OFF * (row["fault"] == "truncated")
                symbol = row["role"][:1] if edit == "K" else next(s for s in NEXT[stack] if s in WRITABLE)
                role = row["role"] if edit == "K" else WRITABLE[symbol]
                stack = NEXT[stack][symbol]
            found.append((conv, place, edit, cost, row["turn"], row["fault"], row["role"], role, row["text"]))
            place += 1
    return pa.Table.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*found), EDIT_FIELDS)], names=[name for name, _ in EDIT_FIELDS])


def with_faults(turns: DataFrame) -> DataFrame:
    """One row per turn with its first ``fault``: blank, duplicate, truncated or none.

    A turn is a duplicate if its role and text came earlier in the conversation, and
    truncated if its last visible character is none of ``. ! ?``.
    """
    visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    order = F.coalesce("turn", F.lit(-(1 << 63)))
    # Two 64-bit digests stand for role and text.
    said = {"_said": F.xxhash64("role", "text"), "_also": F.xxhash64("text", "role", F.lit(1))}
    counted = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("_copies")).withColumns(said)
    first = counted.groupBy("conv_id", *said).agg(F.min(order).alias("_first"))
    copied = counted.join(first, ["conv_id", *said]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    fault = (
        F.when(visible == "", "blank")
        .when((F.col("_copy") > 1) | (order > F.col("_first")), "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("none")
    )
    return copied.select("conv_id", "turn", "role", "text", "_copy", fault.alias("fault"))


def repair_roles(conversations: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Every turn of ``conversations`` (conv_id, turn, role, text) with its edit, and inserted turns.

    Turns are taken by number, null first; turns of equal number by role, then text.  Only
    the first letter of a role counts.  A null role or text counts as one space, and turns
    without a ``conv_id`` are left out.  Other columns are not kept.  One task parses
    ``block_turns`` turns at a time.

    Returns ``conv_id, position, edit, cost, turn, fault, role, new_role, text``; ordered by
    ``position``, the rows that are not deleted are the repaired conversation.
    """
    space = F.lit(" ")
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    ordered = with_faults(turns).orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "_copy")
    placed = stored(ordered.withColumn("_place", F.monotonically_increasing_id()).withColumn("_block", F.expr(f"_place DIV {block_turns}")), "turns")
    slim = placed.select("_block", "_place", "conv_id", F.left("role", F.lit(1)).alias("initial"), "fault")
    ways = stored(slim.groupBy("_block").applyInArrow(_parse_block, WAYS), "ways")
    linked = ways.where("edge").groupBy("conv_id").applyInArrow(_link_blocks, "conv_id bigint, _block bigint, start bigint, audit string")
    chosen = ways.where("NOT edge").select("conv_id", "_block", "start", "audit").unionByName(linked)
    return placed.groupBy("_block").cogroup(chosen.groupBy("_block")).applyInArrow(_apply_edits, EDITS)


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: what was wrong, what the repair cost, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbouring turns whose roles cannot follow one another, ``audit`` lists the edits.
    """
    row = F.struct("position", "edit", "turn", "role", "new_role", "text")
    talks = edits.groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(row)).alias("rows"),
    )
    given = F.filter("rows", lambda r: r["edit"] != "I")
    talks = talks.withColumns({"turns": F.array_compact(F.transform(given, lambda r: r["turn"])), "initials": F.transform(given, lambda r: F.left(r["role"], F.lit(1)))})
    neighbours = F.greatest(F.size("initials") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("initials", F.lit(1), neighbours), F.slice("initials", F.lit(2), neighbours), lambda a, b: F.concat(a, b))
    said = F.transform(F.filter("rows", lambda r: r["edit"] != "D"), lambda r: F.concat(r["new_role"], F.lit(":"), r["text"]))
    missing = F.array_max("turns") - F.array_min("turns") + 1 - F.size(F.array_distinct("turns"))
    return talks.select(
        "conv_id",
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "cost",
        F.array_join(F.transform("rows", lambda r: r["edit"]), "").alias("audit"),
        F.sha2(F.array_join(said, "\n"), 256).alias("repaired_sha256"),
    )
