"""Coin turnover: rates carried over days, odd symbols, and candles that cannot be priced."""

from tests.helpers import ts
from ticklake.operators.turnover import turnover_by_coin


def test_rates_carry_over_days_and_odd_candles_stay_unpriced(spark):
    rows = [
        ("AKVR", ts(1), 1.0, 10.0, 1),  # before any rate
        ("KVRUSDZ", ts(1, 1), 2.0, 6.0, 2),
        ("KVREURZ", ts(1, 2), 4.0, 8.0, 3),
        ("KVRUSDZ", ts(1, 3), float("inf"), float("inf"), 1),  # no rate, no turnover
        ("AKVR", ts(5), 1.0, 10.0, 4),
        ("AEURZ", ts(5), 1.0, 10.0, 5),
        ("AUSDZ", ts(5), 1.0, 10.0, 6),
        ("ausdz", ts(5), 1.0, 10.0, 7),
        ("KVR", ts(5), 1.0, 10.0, 8),
        ("", ts(5), 1.0, 10.0, 9),
        ("A\nUSDZ", ts(5), 1.0, 10.0, 10),
    ]
    candles = spark.createDataFrame(rows, "symbol string, minute timestamp, close double, notional double, trade_count bigint")
    found = {(row["coin"], row["day"].day): tuple(row)[2:] for row in turnover_by_coin(candles).collect()}
    assert found == {
        ("A", 1): (0.0, 0, 1),
        ("KVR", 1): (10.0, 5, 1),
        ("A", 5): (35.0, 15, 0),
        ("ausdz", 5): (0.0, 0, 7),
        ("KVR", 5): (0.0, 0, 8),
        ("", 5): (0.0, 0, 9),
        ("A\n", 5): (10.0, 10, 0),
    }
    assert turnover_by_coin(candles.limit(0)).count() == 0
