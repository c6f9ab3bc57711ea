"""Price bands: exact medians, and every table after bronze reprocessed with them."""

import os
import random
import statistics
import uuid

from tests.test_streaming import DAY1, land, tick
from ticklake.operators.bands import median_prices
from ticklake.plans import layers
from ticklake.sources import tables as tb


def test_medians_equal_plain_medians_with_repeats_and_odd_prices(spark):
    draw = random.Random(5)
    prices = {
        "HOT": [round(draw.lognormvariate(3, 2), 2) for _ in range(4001)],
        "EVEN": [1.0, 2.0, 4.0, 8.0],
        "SAME": [7.5] * 6,
        "ONE": [3.0],
        "": [1e308, 1.5e308],
    }
    rows = [(symbol, price) for symbol, found in prices.items() for price in found]
    rows += [("HOT", float("inf")), ("EVEN", float("nan")), ("EVEN", None), ("NONE", float("inf"))]
    draw.shuffle(rows)
    found = median_prices(spark.createDataFrame(rows, "symbol string, price double").repartition(7))
    assert dict(map(tuple, found.collect())) == {symbol: statistics.median(found) if symbol else 1.25e308 for symbol, found in prices.items()}
    assert median_prices(spark.createDataFrame([], "symbol string, price double")).count() == 0


def test_reprocessing_applies_bands_now_and_in_later_refreshes(spark, scratch):
    db, landing, state = f"b_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    os.makedirs(landing)
    # Made-up ticks around a median of 110; both ends of the band are in it.
    prices = ["110", "110", "110", "11", "1100", "10.99", "1100.01", "1e400", "0"]
    land(landing, "a.json", [tick(i, "AAA", price, "1", DAY1 + i) for i, price in enumerate(prices)])
    layers.refresh(spark, landing, state, db)
    bronze = sorted(map(tuple, spark.table(f"{db}.bronze_ticks").collect()))
    counts = {row["rule"]: row["failed"] for row in layers.reprocess_with_price_bands(spark, state, db).quality(spark).collect()}
    assert counts == {"valid_price": 1, "valid_quantity": 0, "has_symbol": 0, "price_in_band": 4}
    daily = lambda: [tuple(row) for row in spark.table(f"{db}.gold_daily_summary").select("symbol", "day_low", "day_high", "day_trade_count").orderBy("symbol").collect()]
    assert daily() == [("AAA", 11.0, 1100.0, 5)]
    assert sorted(map(tuple, spark.table(f"{db}.bronze_ticks").collect())) == bronze
    land(landing, "b.json", [tick(20, "AAA", "5000", "1", DAY1 + 20), tick(21, "AAA", "120", "1", DAY1 + 21), tick(22, "NEW", "5000", "1", DAY1 + 22)])
    layers.refresh(spark, landing, state, db)
    assert daily() == [("AAA", 11.0, 1100.0, 6), ("NEW", 5000.0, 5000.0, 1)]
    layers.refresh(spark, landing, state, db, full=True)
    assert daily()[0][3] == 10
