"""Trailing moving averages of candle closes, counted in candles, not minutes.

The frame for a candle is itself and up to ``n - 1`` earlier candles of the same
symbol, across gaps and midnights; early candles average what exists.

A plain ``Window.partitionBy("symbol")`` would put each symbol's whole history
in one task, so the work could use no more tasks than there are symbols and the
hottest symbol would be the slowest task.  Here the window is partitioned by
``(symbol, day)`` instead:

1. Candles are shuffled once by ``(symbol, day)`` and sorted by minute.  A
   candle whose position in its day is beyond the longest lookback has its whole
   frame inside that day, and its averages are final.
2. Only the first ``lookback`` candles of each day (the *heads*) have frames
   reaching into earlier days.  They are recomputed together with a *halo*: the
   last ``lookback`` candles before the day.  The halo is found by numbering
   candles per symbol from per-day counts (a running sum over one row per
   symbol-day) and an equi-join on ``(symbol, number)``; it copies at most
   ``lookback`` candles per symbol-day, whatever the data volume.

Heads and day tails are top-k selections per symbol-day, which Spark limits on
the map side (``WindowGroupLimit``) before their shuffles, and the day counts
are a pre-aggregated count, so only step 1 moves every candle.  The input is
read once per branch: pass stored or checkpointed candles.

Means are exact: each close is taken at its shortest decimal text (the price as
quoted, e.g. 61273.74), the closes are summed and divided as decimals, and the
mean is rounded half away from zero, so a half-cent tie always rounds up, with
no binary floating-point error in between.  A frame that holds a close
of magnitude 1e17 or more, which has no such decimal value, is averaged in doubles.
A NaN or infinite close drops out of its frames.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import utc_day

MA_COLUMNS = ["symbol", "minute", "close", "ma_7", "ma_25", "volume", "range"]

EXACT_CLOSE = "decimal(38,18)"
# Closes of at least this size have no exact decimal value here, so a frame sum of
# up to a few hundred of them cannot overflow the decimal's 20 integer digits.
EXACT_LIMIT = 1e17


def _averages(frame_window, periods: Sequence[int], places: int) -> list:
    cols = []
    for p in periods:
        w = frame_window.rowsBetween(1 - p, Window.currentRow)
        exact = F.round(F.avg("_close_exact").over(w), places).cast("double")
        huge = F.count("_close_huge").over(w)
        total = F.coalesce(F.sum("_close_exact").over(w).cast("double"), F.lit(0.0)) + F.sum("_close_huge").over(w)
        # Each candle of the frame but those with a finite close.
        unsound = F.count(F.lit(1)).over(w) - huge - F.count("_close_exact").over(w)
        cols.append(F.when(huge > 0, total / (huge + F.count("_close_exact").over(w))).otherwise(exact).alias(f"ma_{p}"))
    return [*cols, unsound.alias("unsound")]


def moving_averages(
    candles_df: DataFrame,
    periods: Sequence[int] = (7, 25),
    places: int = 2,
    since: datetime.date | None = None,
    days: Collection[datetime.date] | None = None,
    day_col: str | None = None,
    with_unsound: bool = False,
) -> DataFrame:
    """``symbol, minute, close, ma_<p> for each period, volume, range`` for every candle.

    ``with_unsound`` adds ``unsound``: how many closes in the longest frame are NaN or infinite.

    With ``since``, only candles on UTC days from ``since`` on are returned and
    windowed; earlier candles are read only to count and to fill the halo, so a
    refresh after late trades re-windows just the days that can change.  ``days``
    returns only candles on these days instead.  Of the other days, only those that
    hold one of the last ``lookback`` candles before a returned day (per symbol)
    are ranked for the halo.

    ``day_col`` names a column that already holds the UTC day of ``minute``, such
    as the partition column of a stored candle table; filters on it then prune
    whole partitions.
    """
    periods = tuple(periods)
    lookback = max(periods) - 1
    base = candles_df.select(
        "symbol",
        "minute",
        "close",
        "volume",
        (F.col("high") - F.col("low")).alias("range"),
        (F.col(day_col) if day_col else utc_day(F.col("minute"))).alias("_day"),
        F.when(F.abs(F.col("close")) < F.lit(EXACT_LIMIT), F.col("close").try_cast(EXACT_CLOSE)).alias("_close_exact"),
        F.when((F.abs(F.col("close")) >= F.lit(EXACT_LIMIT)) & (F.abs(F.col("close")) < float("inf")), F.col("close")).alias("_close_huge"),
    )
    wanted_day = F.col("_day").isin(sorted(days)) if days is not None else F.col("_day") >= F.lit(since)
    everything = since is None and days is None
    focus = base if everything else base.where(wanted_day)
    in_day = Window.partitionBy("symbol", "_day").orderBy("minute")
    ranked = focus.select("*", F.row_number().over(in_day).alias("_pos"), *_averages(in_day, periods, places))
    ma_names = [f"ma_{p}" for p in periods]
    out_cols = ["symbol", "minute", "close", *ma_names, "volume", "range", *(["unsound"] if with_unsound else [])]

    # Candles whose frames lie inside their own day: the one full shuffle of candles.
    settled = ranked.where(F.col("_pos") > lookback).select(*out_cols)

    # One row per symbol-day: its candle count and the number of candles on earlier days.
    # A grouped count, pre-aggregated before its shuffle.
    counts = base.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = counts.select("symbol", "_day", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))

    # Days whose candles can fall in a halo: those with fewer than `lookback` candles
    # between them and the symbol's next returned day.  Found on the one-row-per-day
    # table; the candles are then semi-joined to it instead of ranking every day.
    if everything:
        tail_source = base
    else:
        later = Window.partitionBy("symbol").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
        upcoming = F.first(F.when(wanted_day, F.col("_before")), ignorenulls=True).over(later)
        reach = per_day.select("symbol", "_day", (upcoming - F.col("_before") - F.col("_n")).alias("_between"))
        tail_source = base.join(reach.where(F.col("_between") < lookback), ["symbol", "_day"], "left_semi")

    # The last `lookback` candles of each day, numbered per symbol.  A top-k per
    # day, which Spark limits on the map side before shuffling.
    from_end = Window.partitionBy("symbol", "_day").orderBy(F.desc("minute"))
    tails = (
        tail_source.select("symbol", "_day", "_close_exact", "_close_huge", F.row_number().over(from_end).alias("_back_pos"))
        .where(F.col("_back_pos") <= lookback)
        .join(per_day, ["symbol", "_day"])
        .select("symbol", (F.col("_before") + F.col("_n") - F.col("_back_pos") + 1).alias("_seq"), "_close_exact", "_close_huge")
    )
    # For each day, the numbers of the `lookback` candles just before it.
    focus_days = per_day if everything else per_day.where(wanted_day)
    slots = focus_days.where(F.col("_before") > 0).select(
        "symbol",
        "_day",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(lookback), F.col("_before")))).alias("_back"),
        "_before",
    ).select("symbol", "_day", "_back", (F.col("_before") - F.col("_back") + 1).alias("_seq"))
    halo = slots.join(tails, ["symbol", "_seq"]).select(
        "symbol",
        "_day",
        (F.lit(1) - F.col("_back")).alias("_order"),
        F.lit(None).cast("timestamp").alias("minute"),
        F.lit(None).cast("double").alias("close"),
        F.lit(None).cast("double").alias("volume"),
        F.lit(None).cast("double").alias("range"),
        "_close_exact",
        "_close_huge",
        F.lit(False).alias("_head"),
    )
    heads = (
        focus.select("*", F.row_number().over(in_day).alias("_pos"))
        .where(F.col("_pos") <= lookback)
        .select(
            "symbol",
            "_day",
            F.col("_pos").alias("_order"),
            "minute",
            "close",
            "volume",
            "range",
            "_close_exact",
            "_close_huge",
            F.lit(True).alias("_head"),
        )
    )
    with_halo = Window.partitionBy("symbol", "_day").orderBy("_order")
    fixed = (
        heads.unionByName(halo)
        .select("*", *_averages(with_halo, periods, places))
        .where(F.col("_head"))
        .select(*out_cols)
    )
    return settled.unionByName(fixed)


def crossings(averages: DataFrame, fast: str = "ma_7", slow: str = "ma_25") -> DataFrame:
    """Candles at which the fast average crosses the slow one: ``symbol, minute, signal, close`` and both.

    ``signal`` is ``buy`` when the fast average is above and was below at the symbol's
    latest earlier candle where they differed, ``sell`` the other way round.  Candles with
    equal averages or an ``unsound`` frame (see :func:`moving_averages`) count for neither
    side.  The last side of each symbol-day is carried on over one row per day, so a
    symbol's history is never in one task.
    """
    side = F.when((F.col("unsound") == 0) & (F.col(fast) != F.col(slow)), F.col(fast) > F.col(slow))
    sides = averages.select("symbol", "minute", "close", fast, slow, side.alias("_above"), utc_day(F.col("minute")).alias("_day")).where("_above IS NOT NULL")
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = sides.groupBy("symbol", "_day").agg(F.max_by("_above", "minute").alias("_last"))
    carried = last.select("symbol", "_day", F.last("_last").over(earlier).alias("_carried"))
    before = F.coalesce(F.lag("_above").over(Window.partitionBy("symbol", "_day").orderBy("minute")), F.col("_carried"))
    crossed = sides.join(carried, ["symbol", "_day"]).withColumn("_before", before).where("_above != _before")
    return crossed.select("symbol", "minute", F.when(F.col("_above"), "buy").otherwise("sell").alias("signal"), "close", fast, slow)


def days_reached(stored: DataFrame, touched: Collection[datetime.date], periods: Sequence[int] = (7, 25)) -> set[datetime.date]:
    """UTC days whose averages can change when candles on the ``touched`` days do.

    These are the touched days and, per symbol, the following days up to the longest
    period's candles.  ``stored`` is a candle table with its ``day`` column; only symbols
    and days are read, and the days are few.
    """
    counts = stored.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Candles counted up to the end of the latest touched day before this one.
    last = F.last(F.when(F.col("day").isin(sorted(touched)), F.col("_before") + F.col("_n")), ignorenulls=True).over(earlier)
    following = before.withColumn("_last", last).where(F.col("_before") - F.col("_last") < max(periods) - 1)
    return set(touched) | {row["day"] for row in following.select("day").distinct().collect()}
