"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction; it takes every vector that points close enough to it.  Two
vectors with a high cosine pass some filter together, unrelated ones hardly ever.  With
random filters one would have to try them all, so the directions are products: a vector is
rotated and cut into blocks, each block has its own list of short codewords, and every
combination of codewords is one direction.  The combinations that a vector exceeds are
then decoded from the few codewords that score well.

There are ``FILTERS_PER_VECTOR`` filters for each vector, so a filter's share of unrelated
vectors does not grow with the table.  How close is close enough follows from the geometry
alone: made-up pairs at exactly the wanted cosine must meet with the wanted recall.
Vectors travel only to filters where they meet another one, and every pair is confirmed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.graph import components
from ticklake.llm.staging import stored

FILTERS_PER_VECTOR = 128
CODES = 8
MOST_CODEWORDS = 4096
TRIAL_PAIRS = 1000
# Vectors of one filter that are compared with one another at a time.
PART_ROWS = 1000
# Rows that one call of the comparison takes, about.
GROUP_ROWS = 20_000
# Vectors decoded at a time.
SLICE_ROWS = 256


@dataclass
class ProductCode:
    """Filter directions made of one codeword for each block of a rotated vector."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    codewords: list[np.ndarray]

    @classmethod
    def draw(cls, rng: np.random.Generator, width: int, blocks: int, size: int) -> ProductCode:
        cuts = np.array_split(np.arange(width), blocks)
        words = [rng.standard_normal((size, len(cut))) for cut in cuts]
        words = [(w / np.linalg.norm(w, axis=1, keepdims=True) / math.sqrt(blocks)).astype(np.float32) for w in words]
        words = [np.unique(w, axis=0) for w in words]
        return cls(np.linalg.qr(rng.standard_normal((width, width)))[0].astype(np.float32), cuts, words)

    def passed(self, vectors: np.ndarray, level: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a row and a filter with an inner product of ``level`` or more."""
        turned = vectors.astype(np.float32) @ self.rotation
        scores = [turned[:, cut] @ words.T for cut, words in zip(self.blocks, self.codewords)]
        best = [s.max(axis=1) for s in scores]
        rows, keys, sums = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors), dtype=np.float32)
        for i, own in enumerate(scores):
            # Codewords that can still reach the level, each row's best first.
            row, word = np.nonzero(own >= (level - sum(best[:i] + best[i + 1 :], np.zeros(len(own), np.float32)))[:, None])
            order = np.lexsort((-own[row, word], row))
            row, word = row[order], word[order]
            begin, end = np.searchsorted(row, rows), np.searchsorted(row, rows, "right")
            rest = sum(best[i + 1 :], np.zeros(len(own), np.float32))
            open_, found = np.arange(len(rows)), []
            for step in range(int((end - begin).max(initial=0))):
                open_ = open_[begin[open_] + step < end[open_]]
                at = begin[open_] + step
                total = sums[open_] + own[row[at], word[at]]
                reach = total + rest[rows[open_]] >= level
                open_, at, total = open_[reach], at[reach], total[reach]
                found.append((rows[open_], keys[open_] * own.shape[1] + word[at], total))
            if not found:
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            rows, keys, sums = (np.concatenate(x) for x in zip(*found))
        return rows, keys


@dataclass
class CapFilters:
    codes: list[ProductCode]
    level: float

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of unit ``vectors`` and the filters that they pass, by row."""
        found = []
        for number, code in enumerate(self.codes):
            row, key = code.passed(vectors, self.level)
            found.append((row, key * len(self.codes) + number))
        row, key = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((key, row))
        return row[order], key[order]


def draw_filters(width: int, vectors: int, cosine: float, recall: float) -> CapFilters:
    """Filters for so many vectors, at the highest level where pairs at ``cosine`` still meet."""
    rng = np.random.default_rng(29)
    each = max(FILTERS_PER_VECTOR * max(vectors, 100) / CODES, 16)
    blocks = min(2, width)
    while each ** (1 / blocks) > MOST_CODEWORDS and blocks < width:
        blocks += 1
    codes = [ProductCode.draw(rng, width, blocks, math.ceil(each ** (1 / blocks))) for _ in range(CODES)]
    one, other = rng.standard_normal((2, TRIAL_PAIRS, width))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if width > 1:
        other -= (other * one).sum(axis=1, keepdims=True) * one
        other = cosine * one + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    else:
        other = one

    def meet(level: float) -> bool:
        filters = CapFilters(codes, level)
        (row, key), (match, same) = filters.passed(one), filters.passed(other)
        span = int(max(key.max(initial=0), same.max(initial=0))) + 1
        return len(np.unique(np.intersect1d(row * span + key, match * span + same) // span)) >= recall * TRIAL_PAIRS

    # Low levels pass very many filters, so the search comes from above.
    low, high = 0.95, 1.0
    while low > 0 and not meet(low):
        low, high = low - 0.05, low
    for _ in range(3):
        middle = (low + high) / 2
        low, high = (middle, high) if meet(middle) else (low, middle)
    return CapFilters(codes, low)


def _linked(near: np.ndarray, rows: np.ndarray, bounds: np.ndarray, filters: np.ndarray, own: int) -> np.ndarray:
    """Pairs of ``near`` that meet in no filter before ``own``, so that each pair counts once."""
    held = np.concatenate([filters[bounds[r] : bounds[r + 1]] for r in rows])
    at = np.repeat(np.arange(len(rows)), bounds[rows + 1] - bounds[rows])
    at, held = at[held < own], held[held < own]
    _, column, times = np.unique(held, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    names, column = np.unique(column[shared], return_inverse=True)
    passes = np.zeros((len(rows), len(names)), dtype=np.float32)
    passes[at[shared], column] = 1
    return near & (passes @ passes.T == 0)


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of each vector within the filters of a group, and the least id it is linked with."""
        table = table.combine_chunks().sort_by([(name, "ascending") for name in ("filter", "low", "high")])
        filters, low, high, part, ids, copies = (table[name].to_numpy() for name in ("filter", "low", "high", "part", "id", "copies"))
        lists = table["filters"].combine_chunks()
        bounds, passed = lists.offsets.to_numpy(), lists.values.to_numpy()
        vectors = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        changes = np.flatnonzero((np.diff(filters) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        found = []
        for begin, end in zip([0, *changes], [*changes, len(ids)]):
            near = vectors[begin:end] @ vectors[begin:end].T >= cosine
            np.fill_diagonal(near, False)
            if low[begin] != high[begin]:
                near &= part[begin:end, None] != part[None, begin:end]
            rows = np.flatnonzero(near.any(axis=1))
            if not len(rows):
                continue
            near, rows = near[np.ix_(rows, rows)], rows + begin
            links = _linked(near, rows, bounds, passed, filters[begin]) @ copies[rows]
            least = ids[rows]
            while True:
                lower = np.minimum(least, np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == least).all():
                    break
                least = lower
            found.append((ids[rows], links, least))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "least"), (pa.array(c, pa.int64()) for c in columns))))

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of ``cosine`` or more, and the groups they form.

    Returns a row per input row: its id, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest id that links lead to, its own included).  No pair below
    ``cosine`` is linked; a pair at exactly that cosine is found with chance ``recall``,
    closer ones almost surely and equal ones always.

    Vectors that are null, all zero, shorter than the longest, or hold null or non-finite
    components link with nothing, nor do rows without an id.  Equal vectors are compared
    once and counted as often as they occur.  No pair leaves the task that finds it.  In a
    group of alike vectors every pair is still compared, in parts that many tasks share.
    """
    parts = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.col(id_column).isNotNull() & finite, F.transform(parts, lambda x: x + 0.0)).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = rows.where((F.size("vector") == width) & (width > 0))
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    filters = draw_filters(max(width, 1), classes.count(), cosine, recall)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                some = batch.slice(first, SLICE_ROWS)
                # Scaled by the largest component first, so that no square overflows.
                units = some["vector"].flatten().to_numpy().reshape(len(some), -1)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                row, key = filters.passed(units)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(some) + 1)), pa.int32()), pa.array(key))
                unit = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * units.shape[1], pa.int32()), pa.array(units.ravel()))
                yield pa.RecordBatch.from_arrays([some["id"], some["copies"], unit, lists], names=["id", "copies", "unit", "filters"])

    decoded = stored(classes.select("id", "copies", "vector").mapInArrow(decode, "id bigint, copies bigint, unit array<double>, filters array<bigint>"), "filters")
    passing = decoded.select("id", F.explode("filters").alias("filter"))
    shared = passing.groupBy("filter").agg(F.count("*").alias("held")).where("held > 1")
    meeting = stored(passing.join(shared, "filter"), "meetings")
    # A filter with many vectors is dealt in parts; each two parts are compared in a place of their own.
    count = F.ceil(F.col("held") / PART_ROWS).cast("int")
    spread = meeting.withColumn("part", F.pmod(F.xxhash64("id"), count).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    spread = spread.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    groups = meeting.agg(F.sum(F.ceil(F.col("held") / PART_ROWS))).first()[0] or 0
    spread = spread.withColumn("group", F.pmod(F.xxhash64("filter", "low", "high"), F.lit(int(groups) // GROUP_ROWS + 1)))
    found = spread.drop("held", "other").join(decoded, "id").groupBy("group").applyInArrow(_compare(cosine), "id bigint, links bigint, least bigint")
    found = stored(found, "links")
    linked = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = classes.join(totals, "id", "left").join(linked.withColumnRenamed("node", "id"), "id", "left")
    result = result.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(result, "vector", "left").select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
