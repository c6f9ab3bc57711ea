"""Silver trades: traded value and the named quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.rules import QUALITY_RULES, passes, passes_all

SILVER_COLUMNS = ["symbol", "trade_id", "price", "quantity", "trade_ts", "is_buyer_maker", "notional"]


def with_notional(trades: DataFrame) -> DataFrame:
    """Add ``notional``, the traded value ``price * quantity``, unrounded."""
    return trades.withColumn("notional", F.col("price") * F.col("quantity"))


def drop_invalid(trades: DataFrame, rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """Keep the rows that pass every rule; a rule that is NULL fails.

    No rule looks at the trade time, so untimed rows stay, and nothing
    deduplicates: repeated rows each stay.
    """
    return trades.where(passes_all(rules))


def quality_metrics(trades: DataFrame, rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed``; each rule counted on its own.

    A single aggregation pass computes every count (partial aggregation on the
    map side, one row per task to the final stage), then the row is unpivoted.
    """
    names = list(rules)
    counts = trades.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(passes(rules[name])).alias(f"_passed_{i}") for i, name in enumerate(names)],
    )
    stacked = ", ".join(f"'{name}', _passed_{i}" for i, name in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, passed)", "_rows").select(
        "rule", "passed", (F.col("_rows") - F.col("passed")).alias("failed")
    )


def silver_trades(typed: DataFrame, rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """Typed trades to silver: add notional, drop rows failing a rule, fix the columns."""
    return drop_invalid(with_notional(typed), rules).select(*SILVER_COLUMNS)


def duplicate_trades(trades: DataFrame) -> DataFrame:
    """Per symbol, trades landed more than once: ``duplicated_trades`` and ``extra_rows``.

    A trade is identified by ``(symbol, trade_id, trade_ts)``; replayed files and
    rows written twice repeat it.  Nothing downstream deduplicates, so
    ``extra_rows`` is how many rows the candles count beyond the first copies.
    Trades without an id are left out.  Grouping by trade first spreads a hot
    symbol over its many trade ids.
    """
    copies = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy("symbol", "trade_id", "trade_ts")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    return copies.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("duplicated_trades"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("extra_rows"),
    )


def without_copies(trades: DataFrame) -> DataFrame:
    """Each trade once, however often it landed.

    Rows equal in ``(symbol, trade_id, trade_ts)`` are copies of one trade.  If they
    differ, the one ingested first counts, then the smallest ``source_file``, price and
    quantity.  Trades without an id are never copies.  Copies are pre-aggregated before
    the shuffle, which spreads a hot symbol over its many trade ids.
    """
    key, rest = ["symbol", "trade_id", "trade_ts"], ["ingest_ts", "source_file", "price", "quantity"]
    first = trades.where(F.col("trade_id").isNotNull()).groupBy(*key).agg(F.min(F.struct(*rest)).alias("_first"))
    unnamed = trades.where(F.col("trade_id").isNull())
    return first.select(*key, "_first.*").unionByName(unnamed.select(*key, *rest))


def rejected(typed: DataFrame, keep: Sequence[str], rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """Columns ``keep`` and ``failed_rules`` of the rows that fail at least one rule.

    The names come in the order of ``rules``; a rule that is NULL fails.
    """
    failed = F.array_compact(F.array(*(F.when(~passes(predicate), F.lit(name)) for name, predicate in rules.items())))
    return typed.withColumn("failed_rules", failed).where(~passes_all(rules)).select(*keep, "failed_rules")
