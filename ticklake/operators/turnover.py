"""Turnover per coin over all its trading pairs, converted to one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import utc_day

# A symbol is a coin followed by one of these currencies.
PAIR = r"(?s)^(.+)(USDZ|EURZ|KVR)\z"
# The pairs whose closes convert a KVR amount to USDZ and to EURZ.
RATE_SYMBOLS = {"in_usdz": "KVRUSDZ", "in_eurz": "KVREURZ"}


def _finite(name: str):
    return ~F.isnan(name) & (F.abs(name) < float("inf"))


def latest_rates(candles: DataFrame) -> DataFrame:
    """``minute, in_usdz, in_eurz`` for each minute that has a candle: the latest finite closes up to then.

    Rates are carried forward within each UTC day, and from day to day by their last
    values, so no task holds more than a day's minutes or one row per day.
    """
    of_pair = lambda symbol: F.max(F.when((F.col("symbol") == symbol) & _finite("close"), F.col("close")))
    found = candles.groupBy("minute").agg(*(of_pair(symbol).alias(name) for name, symbol in RATE_SYMBOLS.items()))
    in_day = Window.partitionBy("day").orderBy("minute")
    carried = found.withColumn("day", utc_day(F.col("minute"))).withColumns({name: F.last(name, ignorenulls=True).over(in_day) for name in RATE_SYMBOLS})
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = carried.groupBy("day").agg(*(F.max_by(name, "minute").alias(name) for name in RATE_SYMBOLS))
    before = closing.select("day", *(F.last(name, ignorenulls=True).over(earlier).alias(f"{name}_before") for name in RATE_SYMBOLS))
    return carried.join(before, "day").select("minute", *(F.coalesce(name, f"{name}_before").alias(name) for name in RATE_SYMBOLS))


def turnover_by_coin(candles: DataFrame) -> DataFrame:
    """``coin, day, turnover, priced_trades, unpriced_trades`` from minute candles, in USDZ.

    A candle without a known currency, without a rate so far or with a notional that is
    NaN or infinite adds nothing; its trades count as unpriced.  A symbol that names no
    known currency is a coin of its own.
    """
    quote = F.regexp_extract("symbol", PAIR, 2)
    rate = F.when(quote == "USDZ", F.lit(1.0)).when(quote == "KVR", F.col("in_usdz")).when(quote == "EURZ", F.col("in_usdz") / F.col("in_eurz"))
    value = F.when(_finite("notional"), F.col("notional") * rate)
    priced = candles.join(latest_rates(candles), "minute").select(
        F.when(quote == "", F.col("symbol")).otherwise(F.regexp_extract("symbol", PAIR, 1)).alias("coin"),
        utc_day(F.col("minute")).alias("day"),
        value.alias("value"),
        "trade_count",
    )
    trades = lambda which: F.coalesce(F.sum(F.when(which, F.col("trade_count"))), F.lit(0))
    return priced.groupBy("coin", "day").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("turnover"),
        trades(F.col("value").isNotNull()).alias("priced_trades"),
        trades(F.col("value").isNull()).alias("unpriced_trades"),
    )
