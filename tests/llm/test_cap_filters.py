"""Near-duplicate embeddings against all pairs, on made-up vectors."""

import numpy as np
import pytest

from ticklake.llm import cap_filters
from ticklake.llm.cap_filters import near_duplicate_vectors


def expected(rows):
    """Links and groups from all pairs of usable vectors."""
    width = max((len(v) for _, v in rows if v), default=0)
    usable = [(i, np.array(v) / max(map(abs, v))) for i, v in rows if v and len(v) == width and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, b in usable if i != j and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95} for i, a in usable}
    found = {}
    for i, _ in rows:
        reached, pending = {i}, [i]
        while pending:
            more = links.get(pending.pop(), set()) - reached
            reached |= more
            pending += more
        found[i] = (len(links.get(i, ())), min(reached))
    return found


@pytest.mark.parametrize("part_rows", [1000, 5])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(cap_filters, "PART_ROWS", part_rows)
    rng, vectors = np.random.default_rng(4), []
    for size in (1, 2, 3, 12, 40):
        for centre in rng.standard_normal((3, 24)):
            vectors += [(centre + rng.normal(0, 0.12, 24)).tolist() for _ in range(size)]
    vectors += [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 23]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[0]], [-0.0] + vectors[1][1:], [1e200 * x for x in vectors[0]]]
    rows = [(3 * i + 1, v) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, n_links int"), recall=0.999)
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found.collect()} == expected(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.0])], [(1, [2.0]), (2, [-1.0]), (3, [1.0])]])
def test_tiny_tables(spark, rows):
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found.collect()} == expected(rows)
