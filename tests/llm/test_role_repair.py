"""Conversation repair against a search over all edits, on turns made up and damaged for the test."""

import hashlib
import heapq
import random

import pytest

from ticklake.llm.role_repair import repair_report, repair_roles

TURNS = "conv_id bigint, turn bigint, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """The least cost, the first audit and the repaired turns, by best-first search."""
    queue, best = [(0, "", 0, "", ())], None
    while queue:
        cost, audit, done, last, kept = heapq.heappop(queue)
        if best and cost > best[0]:
            return best
        if done == len(rows) and last in ("", "a"):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last]:
                heapq.heappush(queue, (cost + 2, audit + "I", done, role[0], (*kept, f"{role}:")))
        if done < len(rows):
            _, role, text, fault = rows[done]
            heapq.heappush(queue, (cost + 3, audit + "D", done + 1, last, kept))
            if fault in ("none", "truncated"):
                extra = fault == "truncated"
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", done + 1, role[:1], (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new[0] in FOLLOWS[last]:
                        heapq.heappush(queue, (cost + extra + 2, audit + "R", done + 1, new[0], (*kept, f"{new}:{text}")))
    return best


def expected(conv, turns):
    rows, seen = [], set()
    cleaned = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    for turn, role, text in sorted(cleaned, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])):
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "none" if last in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((turn, role, text, fault))
    numbers = {row[0] for row in rows if row[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [row[3] for row in rows]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = cheapest(rows)
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return (conv, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_repairs_cost_least_whatever_the_blocks(spark, block_turns):
    rng = random.Random(8)
    talks = {0: [(None, None, None)], 1: [(0, "system", "Rules.")], 2: [(0, "user", "Hi.")] * 4, 3: [(5, "", "x"), (None, "tool", "y!")]}
    for conv in range(4, 70):
        roles = rng.choices(["system", "user", "assistant", None, "tool"], [1, 6, 6, 1, 1], k=rng.randint(1, 9))
        talks[conv] = [(rng.choice([i, i, i, 3, None]), role, rng.choice(["", " \n", "Yes.", "No", f"Text {i}!", None])) for i, role in enumerate(roles)]
    rows = [(conv, *turn) for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*((*row, 1) for row in rows), (None, 0, "user", "x", 1)], f"{TURNS}, edit int")
    found = repair_report(repair_roles(turns, block_turns=block_turns)).collect()
    assert sorted(tuple(row) for row in found) == [expected(conv, turns) for conv, turns in talks.items()]


def test_a_long_conversation_is_repaired_in_parts(spark):
    texts = [(7, i, ("user", "assistant")[i % 2], f"Said {i}.") for i in range(3000) if i != 1500]
    edits = repair_roles(spark.createDataFrame(texts, TURNS), block_turns=100).orderBy("position").collect()
    assert [(i, row["edit"]) for i, row in enumerate(edits) if row["edit"] != "K"] == [(1500, "I")]
    assert [row["text"] for row in edits if row["edit"] == "K"] == [text for *_, text in texts]


def test_no_turns_give_no_edits(spark):
    assert repair_report(repair_roles(spark.createDataFrame([], TURNS))).count() == 0
