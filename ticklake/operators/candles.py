"""OHLCV candles per symbol and time bucket, and the daily summary built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import utc_day

CANDLE_COLUMNS = ["symbol", "minute", "open", "high", "low", "close", "volume", "notional", "trade_count"]

DAILY_COLUMNS = [
    "symbol",
    "day",
    "day_open",
    "day_high",
    "day_low",
    "day_close",
    "day_volume",
    "vwap",
    "minute_close_volatility",
    "day_trade_count",
    "day_return_pct",
]


def candles(trades: DataFrame, width: str = "1 minute") -> DataFrame:
    """Candles per symbol and tumbling bucket ``[start, start + width)``, labelled ``minute``.

    ``trades`` needs ``symbol``, ``trade_id``, ``price``, ``quantity`` and
    ``trade_ts``; ``notional`` is used when present and computed otherwise.
    Open and close are the prices of the first and last trade ordered by
    ``(trade_ts, trade_id)``, a NULL id first, so same-millisecond fills have a
    fixed order.  Price is the last ordering key: among trades equal in time and
    id the lowest price opens and the highest closes, so a candle never depends
    on how rows were partitioned.  High and low follow Spark's ordering, where NaN is above every
    number.  Untimed trades have no bucket and are left out; a bucket without
    trades has no row.  Symbols are exact text.

    One hash shuffle on ``(symbol, bucket)`` after map-side partial aggregation:
    a hot symbol spreads over its many buckets and is pre-aggregated before the
    shuffle.
    """
    notional = F.col("notional") if "notional" in trades.columns else F.col("price") * F.col("quantity")
    order_key = F.struct("trade_ts", "trade_id", "price")
    bucketed = trades.where(F.col("trade_ts").isNotNull()).select(
        "symbol",
        F.window("trade_ts", width).start.alias("minute"),
        "price",
        "quantity",
        notional.alias("_notional"),
        order_key.alias("_order"),
    )
    return bucketed.groupBy("symbol", "minute").agg(
        F.min_by("price", "_order").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum("_notional").alias("notional"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def daily_summary(candles_df: DataFrame) -> DataFrame:
    """Per symbol and UTC day of ``minute``: OHLC, volume, VWAP, volatility, count, return.

    * ``day_open``/``day_close``: open of the earliest and close of the latest candle.
    * ``vwap``: summed notional over summed volume, a ratio of sums, unrounded.
    * ``minute_close_volatility``: sample standard deviation of the candle
      closes; NULL for a day with one candle.
    * ``day_return_pct``: ``(day_close - day_open) / day_open * 100`` rounded
      half away from zero to 4 places; it compares the day with its own open.

    Reads candles, not trades, so it aggregates at most one row per symbol and minute.
    """
    daily = (
        candles_df.withColumn("day", utc_day(F.col("minute")))
        .groupBy("symbol", "day")
        .agg(
            F.min_by("open", "minute").alias("day_open"),
            F.max("high").alias("day_high"),
            F.min("low").alias("day_low"),
            F.max_by("close", "minute").alias("day_close"),
            F.sum("volume").alias("day_volume"),
            F.try_divide(F.sum("notional"), F.sum("volume")).alias("vwap"),
            F.stddev_samp("close").alias("minute_close_volatility"),
            F.sum("trade_count").alias("day_trade_count"),
        )
    )
    ret = F.try_divide(F.col("day_close") - F.col("day_open"), F.col("day_open")) * F.lit(100.0)
    return daily.withColumn("day_return_pct", F.round(ret, 4)).select(*DAILY_COLUMNS)


def daily_ohlcv(daily: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and trade count of each symbol-day."""
    return daily.select(
        "symbol", "day", "day_open", "day_high", "day_low", "day_close", "day_volume", "day_trade_count"
    )


def daily_vwap(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "day", "vwap")


def daily_volatility(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "day", "minute_close_volatility")


def daily_return(daily: DataFrame) -> DataFrame:
    return daily.select("symbol", "day", "day_return_pct")


def candle_range(candles_df: DataFrame) -> DataFrame:
    """High minus low of every candle, unrounded; a row-wise value with no frame."""
    return candles_df.select("symbol", "minute", (F.col("high") - F.col("low")).alias("range"))
