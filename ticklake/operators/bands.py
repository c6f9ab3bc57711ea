"""Price sanity bands: how far a symbol's prices may lie from their median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_prices(trades: DataFrame) -> DataFrame:
    """``symbol, median_price`` over the finite prices, exactly; the mean of the middle two for an even count.

    Repeated rows each count.  Prices are counted per value, then range-partitioned by
    symbol and price, so a hot symbol spreads over many partitions.  Counts per partition
    tell which one holds a symbol's middle, and only that one is looked at value by value.
    """
    infinity = F.lit(float("inf"))
    finite = trades.where((F.col("price") < infinity) & (F.col("price") > -infinity))
    counts = finite.groupBy("symbol", "price").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange("symbol", "price").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)

    whole = Window.partitionBy("symbol")
    parts = ranged.groupBy("symbol", "part").agg(F.sum("n").alias("in_part"))
    parts = parts.withColumn("upto", F.sum("in_part").over(whole.orderBy("part"))).withColumn("total", F.sum("in_part").over(whole))
    # Places of the middle values, from 1; the same one twice for an odd count.
    first, second = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = parts.select("symbol", "part", (F.col("upto") - F.col("in_part")).alias("before"), "upto", first.alias("first"), second.alias("second"))
    middle = middle.where("before < second AND upto >= first").drop("upto")

    inside = ranged.join(middle, ["symbol", "part"])
    last = F.col("before") + F.sum("n").over(Window.partitionBy("symbol", "part").orderBy("price"))
    held = inside.withColumn("last", last).where("last - n < second AND last >= first")
    # Halves are added, so that the sum of two very large prices stays finite.
    return held.groupBy("symbol").agg((F.min("price") / 2 + F.max("price") / 2).alias("median_price"))


def price_bands(trades: DataFrame, below: float = 10.0, above: float = 10.0) -> DataFrame:
    """``symbol, band_low, band_high``: from the median price divided by ``below`` to ``above`` times it."""
    return median_prices(trades).select("symbol", (F.col("median_price") / below).alias("band_low"), (F.col("median_price") * above).alias("band_high"))
