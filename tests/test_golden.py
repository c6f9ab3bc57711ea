"""Hand-computed cases: window edges, same-millisecond ties, gaps, bad rows, a late tick."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts
from ticklake.operators.candles import candles, daily_summary
from ticklake.operators.moving import moving_averages
from ticklake.operators.quality import duplicate_trades, quality_metrics, silver_trades

SCHEMA = "trade_id bigint, symbol string, price double, quantity double, trade_ts timestamp, is_buyer_maker boolean"

# (id, symbol, price, quantity, time), in landing order.
GOLDEN = [
    (1, "AAA", 100.0, 1.0, ts(1, 0, 0, 0)),
    (2, "AAA", 104.0, 2.0, ts(1, 0, 0, 20)),
    (3, "AAA", 98.0, 1.0, ts(1, 0, 0, 40)),
    (4, "AAA", 102.0, 1.0, ts(1, 0, 0, 59, 999)),
    (6, "AAA", 105.0, 3.0, ts(1, 0, 1, 0)),
    (5, "AAA", 103.0, 1.0, ts(1, 0, 1, 0)),
    (7, "AAA", 110.0, 1.0, ts(1, 0, 5, 30)),
    (8, "AAA", 120.0, 2.0, ts(2, 0, 0, 0)),
    (9, "BBB", 10.0, 5.0, ts(1, 23, 59, 59, 999)),
    (10, "AAA", 0.0, 1.0, ts(1, 0, 0, 1)),
    (11, "AAA", 101.0, -1.0, ts(1, 0, 0, 2)),
    (12, None, 101.0, 1.0, ts(1, 0, 0, 3)),
    (13, "AAA", None, 0.0, ts(1, 0, 0, 4)),
    (14, "AAA", 999.0, 1.0, None),
]


def trades_df(spark, rows):
    return spark.createDataFrame([(i, s, p, q, t, False) for i, s, p, q, t in rows], SCHEMA)


@pytest.fixture()
def golden(spark):
    return trades_df(spark, GOLDEN)


def test_rule_failures_are_counted_per_rule(golden):
    got = {r["rule"]: (r["passed"], r["failed"]) for r in quality_metrics(golden).collect()}
    assert got == {"valid_price": (12, 2), "valid_quantity": (12, 2), "has_symbol": (13, 1)}
    assert silver_trades(golden).count() == 10


def test_candles(golden):
    got = {
        (r["symbol"], r["minute"]): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["notional"], r["trade_count"])
        for r in candles(silver_trades(golden)).collect()
    }
    assert got == {
        ("AAA", ts(1, 0, 0).replace(tzinfo=None)): (100.0, 104.0, 98.0, 102.0, 5.0, 508.0, 4),
        ("AAA", ts(1, 0, 1).replace(tzinfo=None)): (103.0, 105.0, 103.0, 105.0, 4.0, 418.0, 2),
        ("AAA", ts(1, 0, 5).replace(tzinfo=None)): (110.0, 110.0, 110.0, 110.0, 1.0, 110.0, 1),
        ("AAA", ts(2, 0, 0).replace(tzinfo=None)): (120.0, 120.0, 120.0, 120.0, 2.0, 240.0, 1),
        ("BBB", ts(1, 23, 59).replace(tzinfo=None)): (10.0, 10.0, 10.0, 10.0, 5.0, 50.0, 1),
    }


def test_moving_averages_and_range(golden):
    rows = moving_averages(candles(silver_trades(golden))).orderBy("symbol", "minute").collect()
    assert [(r["symbol"], r["ma_7"], r["ma_25"], r["range"]) for r in rows] == [
        ("AAA", 102.0, 102.0, 6.0),
        ("AAA", 103.5, 103.5, 2.0),
        ("AAA", 105.67, 105.67, 0.0),
        ("AAA", 109.25, 109.25, 0.0),
        ("BBB", 10.0, 10.0, 0.0),
    ]


def test_daily_summary(golden):
    rows = daily_summary(candles(silver_trades(golden))).orderBy("symbol", "day").collect()
    got = [
        (r["symbol"], r["day"].day, r["day_open"], r["day_high"], r["day_low"], r["day_close"], r["day_volume"],
         round(r["vwap"], 6), None if r["minute_close_volatility"] is None else round(r["minute_close_volatility"], 6),
         r["day_trade_count"], r["day_return_pct"])
        for r in rows
    ]
    assert got == [
        ("AAA", 1, 100.0, 110.0, 98.0, 110.0, 10.0, 103.6, 4.041452, 7, 10.0),
        ("AAA", 2, 120.0, 120.0, 120.0, 120.0, 2.0, 120.0, None, 1, 0.0),
        ("BBB", 1, 10.0, 10.0, 10.0, 10.0, 5.0, 10.0, None, 1, 0.0),
    ]


def test_late_tick_revises_candle_day_and_later_averages(spark):
    late = GOLDEN + [(15, "AAA", 90.0, 1.0, ts(1, 0, 1, 30))]
    c = candles(silver_trades(trades_df(spark, late)))
    minute1 = c.where((F.col("symbol") == "AAA") & (F.col("minute") == ts(1, 0, 1).replace(tzinfo=None))).first()
    assert (minute1["open"], minute1["high"], minute1["low"], minute1["close"], minute1["volume"], minute1["trade_count"]) == (
        103.0, 105.0, 90.0, 90.0, 5.0, 3
    )
    day1 = daily_summary(c).where((F.col("symbol") == "AAA") & (F.dayofmonth("day") == 1)).first()
    assert (day1["day_low"], day1["day_volume"], round(day1["vwap"], 6), round(day1["minute_close_volatility"], 6), day1["day_trade_count"]) == (
        90.0, 11.0, 102.363636, 10.066446, 8
    )
    mas = [r["ma_7"] for r in moving_averages(c).where(F.col("symbol") == "AAA").orderBy("minute").collect()]
    assert mas == [102.0, 96.0, 100.67, 105.5]


def test_frame_edges_count_candles_not_minutes(spark):
    # 30 candles closing at 1..30, at most four a day over eight days, so frames span midnights and gaps.
    rows = [(i, "AAA", float(i), 1.0, ts(1 + i // 4, (i % 4) * 5, 7)) for i in range(1, 31)]
    got = [(r["close"], r["ma_7"], r["ma_25"]) for r in moving_averages(candles(trades_df(spark, rows))).orderBy("minute").collect()]
    assert [g[0] for g in got] == [float(i) for i in range(1, 31)]
    want = {1: (1.0, 1.0), 2: (1.5, 1.5), 7: (4.0, 4.0), 8: (5.0, 4.5), 25: (22.0, 13.0), 26: (23.0, 14.0), 30: (27.0, 18.0)}
    for pos, pair in want.items():
        assert got[pos - 1][1:] == pair


def test_frame_edges_single_day(spark):
    rows = [(i, "AAA", float(i), 1.0, ts(3, 0, i)) for i in range(1, 31)]
    got = [(r["ma_7"], r["ma_25"]) for r in moving_averages(candles(trades_df(spark, rows))).orderBy("minute").collect()]
    want = {1: (1.0, 1.0), 2: (1.5, 1.5), 7: (4.0, 4.0), 8: (5.0, 4.5), 25: (22.0, 13.0), 26: (23.0, 14.0), 30: (27.0, 18.0)}
    for pos, pair in want.items():
        assert got[pos - 1] == pair


def test_hour_candles_roll_up_minute_candles(golden):
    s = silver_trades(golden)
    hour = candles(s, "1 hour").where(F.col("symbol") == "AAA").orderBy("minute").collect()
    assert [(r["open"], r["close"], r["trade_count"], r["volume"]) for r in hour] == [(100.0, 110.0, 7, 10.0), (120.0, 120.0, 1, 2.0)]


def test_duplicate_trades_count_replayed_copies(spark):
    replayed = GOLDEN + [GOLDEN[0], GOLDEN[0], GOLDEN[8], (None, "AAA", 1.0, 1.0, ts(1))]
    got = {r["symbol"]: (r["duplicated_trades"], r["extra_rows"]) for r in duplicate_trades(silver_trades(trades_df(spark, replayed))).collect()}
    assert got == {"AAA": (1, 2), "BBB": (1, 1)}


def test_results_do_not_depend_on_the_session_time_zone(spark, golden):
    def run():
        c = candles(silver_trades(golden))
        return (
            sorted(map(tuple, daily_summary(c).collect())),
            sorted(map(tuple, moving_averages(c).collect())),
            sorted(map(tuple, candles(silver_trades(golden), "1 hour").collect())),
        )

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert elsewhere == in_utc
