"""Describing texts holds little beside the batch itself."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ticklake.llm.quality import ROWS, SIZE, describe


def test_describing_a_batch_holds_a_few_times_a_group_of_texts():
    vectors = np.ones((ROWS, SIZE), dtype=np.float32)
    texts = pa.array(["five words of usual length " * 120] * 1000)
    describe(texts[:100], vectors)
    tracemalloc.start()
    try:
        describe(texts, vectors)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 40e6
