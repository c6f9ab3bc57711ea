"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.  A query
walks the tree best branch first, through a priority queue, and visits as many leaves as
calibration queries needed to find the wanted share of their true neighbours.  Queries and
leaves meet in a join: neighbouring leaves share a cell, a query travels once to each cell
it visits, and large cells and their queries are split into blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import stored

FIT_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_ROWS = 150
# Vectors, and queries, that are compared with each other at a time.
BLOCK_ROWS = 5_000
# Queries that are sent on their way at a time.
ROUTED_ROWS = 250


@dataclass
class Tree:
    """Inner nodes hold centres of their branches; a branch is a node or, if negative, a leaf."""

    centres: list[np.ndarray]
    branches: list[list[int]]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under: the nearest centre at every level."""
        found, pending = np.zeros(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            centres = self.centres[node]
            nearest = (2 * vectors[rows] @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            for i, branch in enumerate(self.branches[node]):
                own = rows[nearest == i]
                if branch < 0:
                    found[own] = ~branch
                elif len(own):
                    pending.append((branch, own))
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which the best open branch leads to them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            for nearness, branch in zip(self.centres[node] @ query, self.branches[node]):
                heapq.heappush(queue, (-float(nearness), branch))


def fit_tree(sample: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Split the sample by k-means until parts have at most ``leaf_rows`` vectors."""
    tree, rng = Tree([], [], 0), np.random.default_rng(11)

    def grow(rows: np.ndarray) -> int:
        distinct = np.unique(rows, axis=0) if len(rows) <= leaf_rows * BRANCHES else rows
        if tree.centres and (len(rows) <= leaf_rows or len(distinct) < 2):
            tree.leaves += 1
            return ~(tree.leaves - 1)
        node = len(tree.centres)
        centres = rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)] if len(rows) else np.zeros((1, 1))
        for _ in range(10 if len(rows) else 0):
            nearest = (2 * rows @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            centres = np.stack([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = (2 * rows @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1) if len(rows) else np.zeros(0)
        tree.centres.append(centres)
        tree.branches.append([])
        if len(centres) == 1:
            tree.leaves += 1
            tree.branches[node] = [~(tree.leaves - 1)]
        else:
            tree.branches[node] = [grow(rows[nearest == i]) for i in range(len(centres))]
        return node

    grow(sample)
    return tree


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query in the leaves it visits, ties to the smaller id."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "vec_id": [], "score": []})
    rows = rows.sort_values("vec_id")
    ids, right, leaves, found = rows["vec_id"].to_numpy(), _matrix(rows["vector"]), rows["leaf"].to_numpy(), []
    for begin in range(0, len(queries), 500):
        some = queries.iloc[begin : begin + 500]
        left = _matrix(some["vector"])
        near = left @ right.T
        if "leaves" in some:
            visited = np.zeros((len(some), leaves.max() + 1), dtype=bool)
            for own, stops in zip(visited, some["leaves"]):
                own[stops[stops <= leaves.max()]] = True
            near[~visited[:, leaves]] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * k]
        # A matrix product may round equal pairs differently; summed one by one, ties are exact.
        scores = np.stack([(right[own] * vector).sum(axis=1) for vector, own in zip(left, order)])
        scores[np.take_along_axis(near, order, 1) == -np.inf] = -np.inf
        best = np.lexsort((order, -scores), axis=1)[:, :k]
        order, scores = np.take_along_axis(order, best, 1), np.take_along_axis(scores, best, 1)
        found.append(pd.DataFrame({"query": np.repeat(some["query"].to_numpy(), order.shape[1]), "vec_id": ids[order].ravel(), "score": scores.ravel()}))
    return pd.concat(found).query("score > -inf")


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.97, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row that meets ``is_query``, the ``k`` other rows with the largest inner product.

    Scores are inner products of the original vectors in double precision.  Vectors that
    are null, all zero or hold null or non-finite components take no part, nor do those
    with fewer components than the longest.  Equal vectors are searched once: of a group
    of copies only the ``k + 1`` smallest ids can be among anyone's nearest, and exactly
    those are filed.  Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows
    only if there are fewer candidates.
    """
    parts = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(parts, lambda x: x != 0)
    usable = vectors.where(F.col(id_column).isNotNull() & finite).select(F.col(id_column).alias("vec_id"), F.transform(parts, lambda x: x + 0.0).alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    size = usable.agg(F.max(F.size("vector"))).first()[0]
    usable = stored(usable.where(F.size("vector") == (size or 0)), "vectors")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    filed = usable.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    sample = filed.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).toPandas()
    tree = fit_tree(_matrix(sample["vector"]))
    width = max(1, size or 1)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["vec_id", "vector"]].assign(leaf=tree.leaf_of(_matrix(rows["vector"]).reshape(len(rows), -1 if len(rows) else width)))

    filed = stored(filed.mapInPandas(file, "vec_id bigint, vector array<double>, leaf bigint"), "leaves")
    held = {row["leaf"]: row["n"] for row in filed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}

    # Calibration: where do the true neighbours of some queries lie in their visiting order?
    asked = usable.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query"))
    asked = stored(asked, "queries")
    trial = asked.orderBy(F.xxhash64("query")).limit(CALIBRATION_QUERIES).toPandas()

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield _best(trial, rows, k + 1).merge(rows[["vec_id", "leaf"]], on="vec_id")

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    truth = filed.mapInPandas(compare_all, "query bigint, vec_id bigint, score double, leaf bigint").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).toPandas()
    needed = [0]
    for query, vector in zip(trial["query"], trial["vector"]):
        order = {leaf: place for place, leaf in enumerate(tree.visit(np.asarray(vector, dtype=np.float64)))}
        needed.extend(order[leaf] for leaf in truth.loc[truth["query"] == query, "leaf"])
    visits = int(np.quantile(needed, recall, method="higher")) + 1

    # Leaves are numbered along the tree, so those of one cell are close to each other.
    rows_in = np.array([held.get(leaf, 0) for leaf in range(tree.leaves)])
    cells = (np.cumsum(rows_in) - rows_in) // BLOCK_ROWS

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), ROUTED_ROWS):
                stops = []
                for query, vector in batch.iloc[begin : begin + ROUTED_ROWS][["query", "vector"]].itertuples(index=False):
                    chosen, reached = [], 0
                    for leaf in tree.visit(np.asarray(vector, dtype=np.float64)):
                        if len(chosen) >= visits and reached > k:
                            break
                        chosen.append(leaf)
                        reached += rows_in[leaf]
                    chosen = np.array(chosen)
                    stops.extend((query, vector, cell, chosen[cells[chosen] == cell]) for cell in np.unique(cells[chosen]))
                yield pd.DataFrame(stops, columns=["query", "vector", "cell", "leaves"])

    stops = stored(asked.mapInPandas(route, "query bigint, vector array<double>, cell bigint, leaves array<bigint>"), "stops")
    spread = filed.withColumn("cell", F.get(F.lit(cells.tolist()), F.col("leaf").cast("int")).cast("bigint"))
    sizes = spread.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sizes = stored(stops.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).join(sizes, "cell"), "sizes")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    one_of = lambda column, name: F.pmod(F.xxhash64(column), F.col(name))
    stops = stops.join(sizes, "cell").withColumn("part", one_of("query", "parts")).withColumn("block", every("blocks")).drop("parts", "blocks")
    spread = spread.join(sizes, "cell").withColumn("block", one_of("vec_id", "blocks")).withColumn("part", every("parts")).drop("parts", "blocks")

    def compare(_, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _best(queries, rows, k + 1)

    key, schema = ["cell", "block", "part"], "query bigint, vec_id bigint, score double"
    found = stops.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(compare, schema)
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).select("query", "vec_id", "score")

    # Each original query takes the results of its vector, without itself.
    asking = usable.where("asks").join(asked, "vector").select(F.col("vec_id").alias("query_id"), "query")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asking.join(best, "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
