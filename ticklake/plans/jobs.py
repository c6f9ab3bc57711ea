"""Batch jobs over a folder of Parquet tables (``<tables_dir>/<name>.parquet``).

Each job takes the Spark session and the folder, reads the tables it needs and
returns a DataFrame.  Jobs that the layer model stores as tables write them
(replacing earlier rows) and return the stored table.  Jobs that write files
take an output folder, by default a new folder under the cluster's shared
checkpoint folder.

Tables used:

* ``trades``: typed trade ticks as landed, before any quality rule.
* ``tick_lines``: raw lines of the landed JSON files (``file_path``, ``line_no``,
  ``landed_at``, ``value``).
* ``feed_messages``: raw messages of the exchange's combined stream.
* ``watchlist``: symbols users asked to follow, as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import candles as cd
from ticklake.operators import serving as sv
from ticklake.operators import feed as fd
from ticklake.operators import ticks as tk
from ticklake.operators.moving import MA_COLUMNS, crossings, moving_averages as _moving_averages
from ticklake.operators.quality import drop_invalid, duplicate_trades as _duplicate_trades, quality_metrics as _quality_metrics, rejected, silver_trades, without_copies
from ticklake.operators.turnover import turnover_by_coin as _turnover_by_coin
from ticklake.session import scratch_path
from ticklake.sources import jsonl, tables as tb
from ticklake.sources.landing import non_blank

# Default symbols of the chart and verification queries: the feed's most traded pairs.
LINE_CHART_SYMBOL = "KVRUSDZ"
CANDLE_CHART_SYMBOL = "ZEPQUSDZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_trades(read_table(spark, tables_dir, "trades"))


def _minute_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.candles(_silver(spark, tables_dir), "1 minute")


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.daily_summary(_minute_candles(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-blank landed lines, as ``value``."""
    lines = read_table(spark, tables_dir, "tick_lines")
    return lines.where(non_blank(F.col("value"))).select("value")


# --- silver trades and quality ---------------------------------------------


def trade_notional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trades: rows passing every quality rule, with ``notional = price * quantity``."""
    return _silver(spark, tables_dir)


def drop_invalid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades passing every quality rule, all eight columns unchanged."""
    return drop_invalid(read_table(spark, tables_dir, "trades"))


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed row counts per quality rule, each rule on its own."""
    return _quality_metrics(read_table(spark, tables_dir, "trades"))


def duplicate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, silver trades landed more than once and the extra rows they add."""
    return _duplicate_trades(_silver(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs") -> DataFrame:
    """Landed lines that fail a quality rule, with their origin, raw text and the rules they fail.

    Stored as ``rejected_records``, for inspection and repair.
    """
    origin = ["file_path", "line_no", "value"]
    lines = read_table(spark, tables_dir, "tick_lines").where(non_blank(F.col("value"))).select(*origin)
    rows = rejected(tk.parse_trades(lines, keep=origin), origin)
    tb.overwrite_table(rows, database, "rejected_records", "Landed records that fail a quality rule, with the rules they fail.", "bronze")
    return tb.scan_table(spark, database, "rejected_records")


# --- candles and daily summary ---------------------------------------------


def minute_candles(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs") -> DataFrame:
    """One-minute OHLCV candles of the silver trades, stored as ``silver_ohlc_1m``."""
    tb.store_layer(_minute_candles(spark, tables_dir), database, "silver_ohlc_1m")
    return tb.scan_table(spark, database, "silver_ohlc_1m").select(*cd.CANDLE_COLUMNS)


def deduplicated_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles that count each trade once, also when its file landed again."""
    trades = drop_invalid(read_table(spark, tables_dir, "trades")).where(F.col("trade_ts").isNotNull())
    return cd.candles(without_copies(trades), "1 minute")


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same candles at a one-hour width; ``minute`` holds the hour's start."""
    return cd.candles(_silver(spark, tables_dir), "1 hour")


def daily_summary(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs") -> DataFrame:
    """Per symbol and UTC day, from the minute candles; stored as ``gold_daily_summary``."""
    tb.store_layer(_daily(spark, tables_dir), database, "gold_daily_summary")
    return tb.scan_table(spark, database, "gold_daily_summary").select(*cd.DAILY_COLUMNS)


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary computed from the trades, without storing it."""
    return _daily(spark, tables_dir)


def daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume and trade count per symbol, from the minute candles."""
    return cd.daily_ohlcv(_daily(spark, tables_dir))


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and UTC day: summed notional over summed volume."""
    return cd.daily_vwap(_daily(spark, tables_dir))


def daily_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each symbol-day's minute closes (NULL for one candle)."""
    return cd.daily_volatility(_daily(spark, tables_dir))


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-to-close change of each symbol-day in percent, to 4 places."""
    return cd.daily_return(_daily(spark, tables_dir))


def candle_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High minus low of every one-minute candle, unrounded."""
    return cd.candle_range(_minute_candles(spark, tables_dir))


def _checkpointed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute candles written to the cluster's checkpoint folder, for jobs that read them several times.

    The averages read their candles once per branch; a reliable checkpoint
    computes the candles once and cuts the lineage back to the trades.
    """
    return _minute_candles(spark, tables_dir).checkpoint(eager=True)


def moving_averages(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs") -> DataFrame:
    """7- and 25-candle moving averages of the minute closes, stored as ``gold_moving_avgs``."""
    tb.store_layer(_moving_averages(_checkpointed_candles(spark, tables_dir)), database, "gold_moving_avgs")
    return tb.scan_table(spark, database, "gold_moving_avgs").select(*MA_COLUMNS)


def crossover_signals(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs") -> DataFrame:
    """Buy and sell flags where the 7-candle average crosses the 25-candle one, stored as ``gold_signals``."""
    averages = _moving_averages(_checkpointed_candles(spark, tables_dir), with_unsound=True).checkpoint(eager=True)
    tb.overwrite_table(crossings(averages), database, "gold_signals", "Candles at which the 7- and 25-candle averages cross.", "gold")
    return tb.scan_table(spark, database, "gold_signals")


def turnover_by_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily turnover per coin over all its trading pairs, in one currency."""
    return _turnover_by_coin(_checkpointed_candles(spark, tables_dir))


# --- dashboard and verification queries --------------------------------------


def latest_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's most recent daily row: day, close, return, volume and VWAP."""
    return sv.latest_per_symbol(_daily(spark, tables_dir))


def ma_series(spark: SparkSession, tables_dir: str, symbol: str = LINE_CHART_SYMBOL) -> DataFrame:
    """One symbol's closes and averages.  A symbol's averages need only its own
    candles, so those are built once (the symbol filter reaches the trades scan)
    and checkpointed before the averages read them in several branches."""
    own = _minute_candles(spark, tables_dir).where(F.col("symbol") == F.lit(symbol)).checkpoint(eager=True)
    return sv.ma_series(_moving_averages(own), symbol)


def candle_series(spark: SparkSession, tables_dir: str, symbol: str = CANDLE_CHART_SYMBOL) -> DataFrame:
    """One symbol's one-minute candles in minute order, for a candlestick chart."""
    return sv.candle_series(_minute_candles(spark, tables_dir), symbol)


def volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time traded volume per symbol to 2 places, largest first."""
    return sv.volume_by_symbol(_daily(spark, tables_dir))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol-day by minute-close volatility to 4 places, highest first, one-candle days last."""
    return sv.volatility_ranking(_daily(spark, tables_dir))


def first_candles(spark: SparkSession, tables_dir: str, symbol: str = LINE_CHART_SYMBOL, count: int = 20) -> DataFrame:
    """One symbol's earliest ``count`` one-minute candles with every candle column."""
    return sv.first_candles(_minute_candles(spark, tables_dir), symbol, count)


def scan_table(spark: SparkSession, tables_dir: str, database: str = "ticklake_jobs", table: str = "trades") -> DataFrame:
    """Store ``trades`` as a named table, then read the whole table back by its name."""
    tb.overwrite_table(read_table(spark, tables_dir, "trades"), database, table, "Trade ticks as landed.", "bronze")
    return tb.scan_table(spark, database, table)


# --- tick records -------------------------------------------------------------


def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-blank landed lines typed into trades, either record shape."""
    return tk.parse_trades(_lines(spark, tables_dir))


def normalize_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-blank landed lines as the long-name records a replay lands."""
    return tk.normalize_ticks(_lines(spark, tables_dir))


def count_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records per symbol before any quality rule, sorted by symbol, NULL first."""
    return tk.count_by_symbol(_lines(spark, tables_dir))


def order_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trades in event-time order: trade time, symbol, trade id, NULL first."""
    return tk.order_ticks(read_table(spark, tables_dir, "trades"))


def encode_wire_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade as one compact wire-format JSON tick."""
    return tk.encode_wire_ticks(read_table(spark, tables_dir, "trades"))


def export_sample_ticks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every trade as a wire tick, in event-time order, to one JSON-lines output.

    Returns the output read back as ``line_no, line``.
    """
    out_dir = out_dir or scratch_path(spark, "sample-ticks")
    trades = read_table(spark, tables_dir, "trades")
    ordered = tk.order_ticks(tk.with_wire_line(trades))
    jsonl.write_ordered_lines(ordered.select("line"), out_dir, "line")
    return jsonl.read_numbered_lines(spark, out_dir, "line")


def write_jsonl_batches(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_records: int = 50
) -> DataFrame:
    """Write every trade as a JSON line into new files of at most ``max_records`` lines.

    Returns one row: ``rows_written``, ``files`` and ``max_file_rows``.
    """
    out_dir = out_dir or scratch_path(spark, "jsonl-batches")
    jsonl.write_jsonl_batches(read_table(spark, tables_dir, "trades"), out_dir, max_records)
    return jsonl.file_line_counts(spark, out_dir)


def replay_to_landing(
    spark: SparkSession, tables_dir: str, landing: str | None = None, max_records: int = 50
) -> DataFrame:
    """Replay the captured lines into a landing folder as small files of normalized records.

    Lines are taken in capture order (``landed_at``, ``file_path``, ``line_no``),
    blank ones skipped, normalized with an ``ingest_time`` and written at most
    ``max_records`` to a file.  Returns the records read back, without ``ingest_time``.
    """
    landing = landing or scratch_path(spark, "replay-landing")
    lines = read_table(spark, tables_dir, "tick_lines").where(non_blank(F.col("value")))
    ordered = lines.orderBy("landed_at", "file_path", "line_no")
    jsonl.write_jsonl_batches(tk.normalize_ticks(ordered), landing, max_records)
    schema = "symbol string, trade_id bigint, price double, quantity double, trade_time bigint, is_buyer_maker boolean, ingest_time string"
    return spark.read.schema(schema).json(landing).drop("ingest_time")


# --- feed messages -------------------------------------------------------------


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed message's payload: its data member when present and not null, else the message."""
    messages = read_table(spark, tables_dir, "feed_messages").select("msg_id", "received_at", "msg")
    return fd.unwrap_envelope(messages, "msg")


def filter_trade_events(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Trade events of the symbols on one watch list, any letter case."""
    messages = read_table(spark, tables_dir, "feed_messages").select("msg_id", "received_at", "msg")
    symbols = fd.watched_symbols(read_table(spark, tables_dir, "watchlist"), list_name)
    return fd.trade_events(messages, symbols, "msg")
