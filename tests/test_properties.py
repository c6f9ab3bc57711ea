"""Laws of the candle and daily layers over generated trades, bursts and exact repeats included."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.operators.candles import candles, daily_summary
from ticklake.operators.quality import silver_trades

SCHEMA = "trade_id bigint, symbol string, price double, quantity double, trade_ts timestamp, is_buyer_maker boolean"
START = dt.datetime(2024, 1, 1, 23, 50)

trade = st.tuples(
    st.integers(min_value=1, max_value=40),                     # trade id: small range, so ids repeat
    st.sampled_from(["AAA", "BBB", "aaa", ""]),
    st.decimals(min_value="0.01", max_value="500", places=2).map(float),
    st.decimals(min_value="0.001", max_value="5", places=3).map(float),
    st.integers(min_value=0, max_value=40 * 60 * 1000).map(lambda ms: ms - ms % 250),  # bursts share a millisecond
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=120))
def test_candle_and_daily_laws(spark, rows):
    df = spark.createDataFrame(
        [(i, s, p, q, START + dt.timedelta(milliseconds=ms), False) for i, s, p, q, ms in rows], SCHEMA
    )
    silver = silver_trades(df)
    c = candles(silver)
    got = c.collect()
    for r in got:
        assert r["low"] <= r["open"] <= r["high"] and r["low"] <= r["close"] <= r["high"]
    assert sum(r["trade_count"] for r in got) == len(rows)
    assert abs(sum(r["volume"] for r in got) - sum(q for _, _, _, q, _ in rows)) < 1e-6

    spread = candles(silver.repartition(7, "price")).collect()
    assert sorted(map(tuple, spread)) == sorted(map(tuple, got)) or _same_within_float(spread, got)

    days = daily_summary(c).collect()
    assert sum(r["day_trade_count"] for r in days) == len(rows)
    for r in days:
        assert r["day_low"] - 1e-9 <= r["vwap"] <= r["day_high"] + 1e-9
        assert r["day_low"] <= r["day_open"] <= r["day_high"]


def _same_within_float(a, b):
    key = lambda r: (r["symbol"], r["minute"])
    a, b = sorted(a, key=key), sorted(b, key=key)
    for x, y in zip(a, b):
        if (x["symbol"], x["minute"], x["open"], x["high"], x["low"], x["close"], x["trade_count"]) != (
            y["symbol"], y["minute"], y["open"], y["high"], y["low"], y["close"], y["trade_count"]
        ):
            return False
        if abs(x["volume"] - y["volume"]) > 1e-9 or abs(x["notional"] - y["notional"]) > 1e-6:
            return False
    return len(a) == len(b)


def test_minute_buckets_are_half_open(spark):
    edge = START.replace(minute=51)
    rows = [(1, "AAA", 1.0, 1.0, edge - dt.timedelta(milliseconds=1), False), (2, "AAA", 2.0, 1.0, edge, False)]
    got = sorted((r["minute"], r["open"]) for r in candles(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(START.replace(minute=50), 1.0), (edge, 2.0)]
    assert candles(spark.createDataFrame(rows, SCHEMA)).where(F.col("trade_count") != 1).count() == 0
