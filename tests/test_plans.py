"""Physical plans: work stays in the JVM, filters and columns reach the scan, no single-key windows."""

import contextlib
import io
import re

from ticklake.operators.candles import candles
from ticklake.operators.moving import moving_averages
from ticklake.operators.quality import silver_trades
from ticklake.plans import jobs


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


def test_candles_shuffle_once_on_symbol_and_bucket_without_python(spark, data_dir):
    df = jobs.hourly_candles(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert "Python" not in text and "ArrowEval" not in text
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 1 and "symbol" in exchanges[0] and "minute" in exchanges[0]
    assert "Partial" in text or "partial_" in text


def test_scan_reads_only_needed_columns_and_pushes_symbol_filter(spark, data_dir):
    df = jobs.candle_series(spark, f"{data_dir}/sf0.001", "KVRUSDZ")
    text = formatted(df)
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ingest_ts" not in scan and "source_file" not in scan
    assert "symbol" in scan
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(symbol,KVRUSDZ)" in pushed


def test_moving_average_windows_are_per_symbol_day(spark, data_dir):
    trades = spark.read.parquet(f"{data_dir}/sf0.001/trades.parquet")
    df = moving_averages(candles(silver_trades(trades)))
    text = plan(df)
    assert "Python" not in text
    averages = re.findall(r"avg\(_close_exact#\d+\) windowspecdefinition\(([^,]*), ([^,]*),", text)
    assert averages
    for first, second in averages:
        assert first.startswith("symbol#") and second.startswith("_day#")


def test_incremental_reads_prune_day_partitions(spark, data_dir, scratch):
    import datetime
    import uuid

    from ticklake.sources import tables as tb

    db = f"p_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, f"{scratch}/wh")
    trades = spark.read.parquet(f"{data_dir}/sf0.001/trades.parquet")
    tb.store_layer(candles(silver_trades(trades)), db, "silver_ohlc_1m")
    stored = spark.table(f"{db}.silver_ohlc_1m")
    since = datetime.date(2026, 3, 15)
    text = formatted(moving_averages(stored, since=since, day_col="day"))
    pruned = [line for line in text.splitlines() if "PartitionFilters" in line and "day" in line and "2026-03-15" in line]
    assert pruned, "the windowed branch should read only days from `since`"


def test_feed_messages_are_parsed_once(spark, data_dir):
    df = jobs.filter_trade_events(spark, f"{data_dir}/sf0.001")
    text = plan(df)
    assert text.count("parseJson(") == 1


def test_silver_records_are_parsed_once_and_so_are_their_counts(spark, data_dir):
    from ticklake.streaming.ingest import intake_counts, silver_records, typed_trades

    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet").selectExpr("value AS payload")
    for df in (silver_records(typed_trades(lines, "payload")), intake_counts(typed_trades(lines, "payload"))):
        assert plan(df).count("parseJson(") == 1


def test_each_member_of_a_record_is_looked_up_once(spark, data_dir):
    from ticklake.functions.tickfields import FIELD_KEYS
    from ticklake.operators.ticks import parse_trades

    lines = spark.read.parquet(f"{data_dir}/sf0.001/tick_lines.parquet")
    text = plan(parse_trades(lines))
    for key in (key for keys in FIELD_KEYS.values() for key in keys):
        assert text.count(f", $.{key}, ") == 1, key


def test_each_member_of_a_record_is_typed_in_one_lambda_function(spark):
    from ticklake.functions.tickfields import FIELD_KEYS
    from ticklake.operators.ticks import parse_trades

    lines = spark.createDataFrame([('{"s": "AAA", "t": 1, "p": "2.5"}',)], "value string")
    text = plan(parse_trades(lines))
    # One more for the record itself and one for the range of the trade time.
    assert text.count("transform(") == 2 + sum(len(keys) for keys in FIELD_KEYS.values())
