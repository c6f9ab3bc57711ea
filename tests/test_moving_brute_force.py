"""The day-partitioned moving averages against a direct computation in Python."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.helpers import ts
from ticklake.operators.moving import moving_averages


def brute_force(candles, periods=(7, 25)):
    out = {}
    by_symbol = {}
    for sym, minute, close in sorted(candles, key=lambda c: (c[0], c[1])):
        by_symbol.setdefault(sym, []).append((minute, close))
    for sym, series in by_symbol.items():
        for i, (minute, _) in enumerate(series):
            mas = []
            for p in periods:
                frame = [Decimal(repr(c)) for _, c in series[max(0, i - p + 1): i + 1]]
                mas.append(float((sum(frame) / len(frame)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
            out[(sym, minute)] = tuple(mas)
    return out


def test_matches_brute_force_over_gaps_midnights_and_a_hot_symbol(spark):
    rng = random.Random(7)
    candles = []
    for sym, per_day in (("HOT", 300), ("MID", 20), ("RARE", 1)):
        for day in range(1, 12):
            if sym == "RARE" and day % 3:
                continue
            minutes = rng.sample(range(1440), min(per_day, 1440))
            for m in minutes:
                price = round(rng.uniform(0.5, 2.0), rng.choice([2, 3, 4]))
                candles.append((sym, ts(day, m // 60, m % 60).replace(tzinfo=None), price))
    rows = [(s, m, c, c + 0.5, c - 0.25, c, 1.0, c, 1) for s, m, c in candles]
    df = spark.createDataFrame(
        rows, "symbol string, minute timestamp, open double, high double, low double, close double, volume double, notional double, trade_count bigint"
    )
    got = {(r["symbol"], r["minute"]): (r["ma_7"], r["ma_25"]) for r in moving_averages(df).collect()}
    want = brute_force(candles)
    assert len(got) == len(candles)
    assert got == want


def test_since_returns_the_same_rows_for_later_days(spark):
    rng = random.Random(3)
    candles = []
    for day in range(1, 9):
        for m in rng.sample(range(1440), 5 if day % 2 else 40):
            candles.append(("S", ts(day, m // 60, m % 60).replace(tzinfo=None), round(rng.uniform(1, 2), 3)))
    rows = [(s, m, c, c, c, c, 1.0, c, 1) for s, m, c in candles]
    df = spark.createDataFrame(
        rows, "symbol string, minute timestamp, open double, high double, low double, close double, volume double, notional double, trade_count bigint"
    )
    since = ts(5).date()
    every = {(r["minute"]): tuple(r) for r in moving_averages(df).collect() if r["minute"].date() >= since}
    later = {(r["minute"]): tuple(r) for r in moving_averages(df, since=since).collect()}
    assert later == every
    with_day = df.withColumn("day", F.to_date("minute"))
    assert {(r["minute"]): tuple(r) for r in moving_averages(with_day, since=since, day_col="day").collect()} == every


def test_since_reaches_back_over_several_sparse_days(spark):
    rng = random.Random(5)
    for per_day in (3, 10):
        candles = []
        for day in range(1, 10):
            for m in rng.sample(range(1440), per_day):
                candles.append(("S", ts(day, m // 60, m % 60).replace(tzinfo=None), round(rng.uniform(1, 2), 4)))
        rows = [(s, m, c, c, c, c, 1.0, c, 1) for s, m, c in candles]
        df = spark.createDataFrame(
            rows, "symbol string, minute timestamp, open double, high double, low double, close double, volume double, notional double, trade_count bigint"
        ).withColumn("day", F.to_date("minute"))
        since = ts(6).date()
        want = {k: v for k, v in brute_force(candles).items() if k[1].date() >= since}
        got = {(r["symbol"], r["minute"]): (r["ma_7"], r["ma_25"]) for r in moving_averages(df, since=since, day_col="day").collect()}
        assert got == want


def test_closes_too_large_for_decimals_are_averaged(spark):
    closes = [2e17, 4e17, 6e17, 1.5]
    rows = [("S", ts(1, 23, 58 + i).replace(tzinfo=None) if i < 2 else ts(2, 0, i).replace(tzinfo=None), c, c, c, c, 1.0, c, 1) for i, c in enumerate(closes)]
    df = spark.createDataFrame(
        rows, "symbol string, minute timestamp, open double, high double, low double, close double, volume double, notional double, trade_count bigint"
    )
    got = [r["ma_7"] for r in moving_averages(df).orderBy("minute").collect()]
    assert got == [2e17, 3e17, 4e17, (12e17 + 1.5) / 4]
