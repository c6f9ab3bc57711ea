"""Queries over stored layers: the dashboard, a captured feed taken to gold, crossing averages."""

import os
import uuid

from tests.helpers import ts
from ticklake.operators.moving import crossings
from ticklake.plans import layers
from ticklake.sources import tables as tb


def test_crossings_alternate_across_days_gaps_and_ties(spark):
    # Fast minus slow, two candles a day; None stands for a frame with an infinite close.
    gaps = [0, 1, 1, 0, 1, -1, None, 0, -2, None, 3, 3, 0, -1]
    rows = [("S", ts(1 + i // 2, i % 2).replace(tzinfo=None), 1.0, 5.0 + (g or 0), 5.0, int(g is None)) for i, g in enumerate(gaps)]
    rows[6] = (*rows[6][:3], 9.0, 5.0, 1)
    df = spark.createDataFrame(rows, "symbol string, minute timestamp, close double, ma_7 double, ma_25 double, unsound bigint")
    found = [(row["minute"], row["signal"]) for row in crossings(df).orderBy("minute").collect()]
    assert found == [(rows[5][1], "sell"), (rows[10][1], "buy"), (rows[13][1], "sell")]
