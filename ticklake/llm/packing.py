"""Pack tokenised documents into training sequences of a fixed length with little padding.

The packing problem depends on the documents only through how many pieces there are of
each length.  That histogram, never longer than a sequence, is solved on its own as a
linear program over *configurations*, the sets of lengths that fit one sequence:

* multiplicative weights price the lengths, dearer the less of them is covered so far;
* a knapsack dynamic program finds the configuration worth most at these prices;
* the configuration's share is rounded down to whole sequences, and what rounding
  leaves over is placed by best fit, longest pieces first.

The pieces then find their places by their rank among pieces of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import stored


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity``, the piece to take first for the most worth, or -1."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        values = worth[room - lengths[: fits[room]]] + prices[: fits[room]]
        choice[room] = values.argmax()
        worth[room] = values[choice[room]]
    return choice


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rate: float = 4.0, rounds: int = 24) -> list[tuple[list[int], int]]:
    """Configurations (their lengths, longest first) and how many sequences use each.

    Every piece of the histogram is placed exactly once.  ``lengths`` are distinct and
    ascending.  Worth is first of all tokens, so configurations fill their sequence
    where that is possible; the weights, with learning rate ``rate``, decide between
    equally full ones.  One knapsack table gives the dearest configuration around each
    length, and each round spends half of what they could cover, rounded down.
    """
    left = counts.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []
    for _ in range(rounds):
        open_, before = np.flatnonzero(left), len(plan)
        if not len(open_):
            break
        weights = np.exp(rate * (left[open_] / counts[open_] - 1.0))
        choice = _knapsack(lengths[open_] * (1.0 + weights / capacity), lengths[open_], capacity)
        for at in open_[::-1]:
            taken, room = {int(at): 1}, capacity - int(lengths[at])
            while choice[room] >= 0:
                item = int(open_[choice[room]])
                taken[item] = taken.get(item, 0) + 1
                room -= int(lengths[item])
            times = min(int(left[item]) // n for item, n in taken.items())
            times = times if len(taken) == 1 else times // 2
            if times and room <= capacity // 256:
                for item, n in taken.items():
                    left[item] -= n * times
                plan.append((sorted((int(lengths[item]) for item, n in taken.items() for _ in range(n)), reverse=True), times))
        if len(plan) == before:
            break
    return plan + _best_fit(lengths, left, capacity)


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best fit, longest pieces first, with equal sequences handled together."""
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for at in np.flatnonzero(left)[::-1]:
        length, pieces = int(lengths[at]), int(left[at])
        while pieces:
            fitting = int(rooms[length:].argmax()) + length
            if rooms[fitting]:
                held, times = by_room[fitting].pop()
                if not by_room[fitting]:
                    rooms[fitting] = False
            else:
                fitting, held, times = capacity, [], -(-pieces // (capacity // length))
            each = min(fitting // length, -(-pieces // times))
            used = min(times, pieces // each)
            if used < times:
                by_room.setdefault(fitting, []).append((held, times - used))
                rooms[fitting] = bool(held) or rooms[fitting]
                if not held:
                    by_room[fitting].pop()
            room = fitting - each * length
            by_room.setdefault(room, []).append((held + [length] * each, used))
            rooms[room] = True
            pieces -= each * used
    return [group for groups in by_room.values() for group in groups]


@lru_cache(maxsize=1)
def _encoder(path: str):
    """The byte-level BPE whose ranks ``path`` lists, with its end-of-text string as one id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=1)
def _patient_encoder(path: str):
    """The same vocabulary from its ``.json`` file: slower, but for runs of white space of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, path: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return _encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The fast encoder's pattern matching gives up on about a million spaces in a row.
        return np.array(_patient_encoder(path).encode(text, add_special_tokens=False).ids)


def token_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    ranks_file: str | None = None,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Every piece but a document's first is ``capacity`` ids long.  A null text counts as
    empty and still has its end id.  ``ranks_file`` is a tiktoken rank file that every
    executor can read, by default the 50k byte-level one in ``$TOKENIZER_DIR``; the same
    vocabulary as ``.json`` lies beside it.

    Returns ``doc_id, piece, start, length, ids_crc32`` (over little-endian unsigned
    32-bit ids) and, unless ``with_ids`` is false, ``ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            rows, pieces, starts, lengths, sums, kept = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", path), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
                    if with_ids:
                        kept.append(ids[start:end])
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Per length and configuration: first rank served, copies, first sequence and offset."""
    served: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            copies, rank = lengths.count(length), served.get(length, 0)
            rows.append(((length << 44) + rank, rank, copies, sequence, offset))
            served[length] = rank + copies * times
            offset += copies * length
        sequence += times
    return tuple(np.array(x, dtype=np.int64) for x in zip(*sorted(rows)))


def _numbered(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``_task``, the task a piece comes from, and ``_own``, its rank among the task's pieces of equal length."""
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy().astype(np.int64)
            counts, order = np.bincount(length, minlength=capacity + 1), np.argsort(length, kind="stable")
            own = np.empty(len(length), dtype=np.int64)
            own[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own + seen[length])], [*names, "_own"])
            seen += counts

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(number, f"{fields}, _own bigint").withColumn("_task", F.spark_partition_id())


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences hold whole pieces without gaps; their number is close to the total length
    over ``capacity`` or to what pieces that cannot share a sequence need.  The pieces
    themselves, with their ids, are never shuffled: only counts per task and length are.
    """
    names, fields = pieces.columns, ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    numbered = stored(_numbered(pieces, capacity), "pieces")
    shares = numbered.groupBy("_task", "length").agg(F.count("*").alias("n"))
    histogram = sorted((r["length"], r["n"]) for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect())
    if not histogram:
        return numbered.select(*names, F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("bigint").alias("offset"))
    lengths, counts = (np.array(x, dtype=np.int64) for x in zip(*histogram))
    places = _places(configurations(lengths, counts, capacity))

    # Ranks among equal lengths: within a task, then after all earlier tasks.  One row per task.
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("_task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    starts = starts.groupBy("_task").agg(F.sort_array(F.collect_list(F.struct("length", "_before"))).alias("_starts"))
    starts = starts.select("_task", F.col("_starts.length").alias("_lengths"), F.col("_starts._before").alias("_befores"))
    base = F.element_at("_befores", F.array_position("_lengths", F.col("length")).cast("int"))
    ranked = numbered.join(F.broadcast(starts), "_task").withColumn("_rank", base + F.col("_own"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, copies, sequence, offset = places
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            times, copy = np.divmod(rank - first[at], copies[at])
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence[at] + times), pa.array(offset[at] + copy * length)], [*names, "sequence_id", "offset"])

    return ranked.select(*names, "_rank").mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
