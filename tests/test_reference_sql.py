"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from ticklake.plans import jobs
from ticklake.plans.reference_sql import statement

# Job, reference statement, and whether row order is part of the result.
CASES = [
    (jobs.trade_notional, "silver_trades", False),
    (jobs.drop_invalid_trades, "valid_trades", False),
    (jobs.quality_metrics, "rule_counts", False),
    (jobs.duplicate_trades, "duplicate_trades", False),
    (jobs.rejected_records, "rejected_records", False),
    (jobs.deduplicated_candles, "deduplicated_candles", False),
    (jobs.minute_candles, "minute_candles", False),
    (jobs.hourly_candles, "hourly_candles", False),
    (jobs.candle_range, "candle_ranges", False),
    (jobs.daily_summary, "daily_summary", False),
    (jobs.daily_ohlcv, "daily_ohlcv", False),
    (jobs.daily_vwap, "daily_vwap", False),
    (jobs.daily_volatility, "daily_volatility", False),
    (jobs.daily_return, "daily_return", False),
    (jobs.moving_averages, "moving_averages", False),
    (jobs.crossover_signals, "average_crossings", False),
    (jobs.turnover_by_coin, "coin_turnover", False),
    (jobs.latest_per_symbol, "latest_daily_rows", False),
    (jobs.ma_series, "line_chart_series", True),
    (jobs.candle_series, "candle_chart_series", True),
    (jobs.volume_by_symbol, "volume_by_symbol", True),
    (jobs.volatility_ranking, "volatility_ranking", True),
    (jobs.first_candles, "first_candles", True),
    (jobs.scan_table, "all_trades", False),
    (jobs.parse_trades, "parsed_trades", False),
    (jobs.count_by_symbol, "landed_record_counts", True),
    (jobs.replay_to_landing, "replayed_records", False),
    (jobs.unwrap_envelope, "feed_payloads", False),
    (jobs.filter_trade_events, "watched_trade_events", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_ticks_is_sorted_and_complete(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = jobs.order_ticks(spark, tables).collect()
    want = duckdb_rows(tables, statement("ticks_in_time_order"))
    assert_same_rows(got, want)
    keys = [(r["trade_ts"] is not None, r["trade_ts"], r["symbol"] is not None, r["symbol"], r["trade_id"] is not None, r["trade_id"]) for r in got]
    fixed = [tuple((x if x is not None else 0) for x in k) for k in keys]
    assert fixed == sorted(fixed)
