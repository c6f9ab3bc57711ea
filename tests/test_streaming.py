"""Streams over a landing folder the test writes: each file once, resumable, equal to batch."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ticklake.plans import layers
from ticklake.sources import tables as tb
from ticklake.sources.landing import landing_stream, scan_jsonl, with_lineage
from ticklake.streaming.ingest import drain_to_table
from ticklake.streaming.standalone import infer_landing_fields, inferred_fields_path, latest_fields, standalone_ingest


def tick(t, s, p, q, when_ms, m=False):
    return f'{{"e":"trade","E":{when_ms},"s":"{s}","t":{t},"p":"{p}","q":"{q}","T":{when_ms},"m":{str(m).lower()},"M":true}}'


DAY1 = 1704067200000  # 2024-01-01T00:00:00Z

# Made-up landed files; the second holds a late tick for the first minute and junk.
FILE_A = [tick(1, "AAA", "100.00", "1.0", DAY1), "", tick(2, "AAA", "104.00", "2.0", DAY1 + 20_000), "   ",
          tick(3, "BBB", "10.00", "5.0", DAY1 + 86_399_999)]
FILE_B = [tick(4, "AAA", "98.00", "1.0", DAY1 + 40_000), '{"e":"trade","s":"AAA"', "not json",
          '{"symbol":"AAA","trade_id":5,"price":110.0,"quantity":1.0,"trade_time":' + str(DAY1 + 330_000) + ',"is_buyer_maker":true}']
FILE_C = [tick(6, "AAA", "0.00", "1.0", DAY1 + 1000), tick(7, "AAA", "120.00", "2.0", DAY1 + 86_400_000)]


def land(folder, name, lines):
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join(lines) + "\n")


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


def test_small_files_are_looked_up_in_a_few_tasks(spark, scratch, landing):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    for i in range(60):
        land(landing, f"{i}.json", FILE_A)
    query = drain_to_table(landing_stream(spark, landing).select("value"), tb.qualified(db, "lines"), os.path.join(scratch, "ckpt"))
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(stage).numTasks for stage in stages]
    assert len(tasks) > 1 and max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.table(tb.qualified(db, "lines")).count() == 180


def test_small_files_are_read_by_a_few_tasks(spark, scratch, landing):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    for i in range(400):
        land(landing, f"{i}.json", FILE_A)
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    drain_to_table(landing_stream(spark, landing).select("value"), tb.qualified(db, "lines"), os.path.join(scratch, "ckpt"))
    lines = spark.table(tb.qualified(db, "lines"))
    assert len(lines.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    assert lines.count() == 1200
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_stream_takes_each_file_once_and_idles(spark, scratch, landing):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    table = tb.qualified(db, "lines")
    ckpt = os.path.join(scratch, "ckpt")
    stream = with_lineage(landing_stream(spark, landing)).select("value", "_ingest_file", "_ingest_ts")
    land(landing, "a.json", FILE_A)
    drain_to_table(stream, table, ckpt)
    assert spark.table(table).count() == 3
    land(landing, "b.json", FILE_B)
    drain_to_table(stream, table, ckpt)
    drain_to_table(stream, table, ckpt)
    spark.catalog.refreshTable(table)
    per_file = dict(spark.table(table).groupBy(F.element_at(F.split("_ingest_file", "/"), -1)).count().collect())
    assert per_file == {"a.json": 3, "b.json": 4}
    assert spark.table(table).where(F.col("_ingest_ts").isNull()).count() == 0
    assert sorted(r[0] for r in spark.table(table).select("value").collect()) == sorted(
        r[0] for r in scan_jsonl(spark, landing).collect()
    )


def test_split_refresh_equals_one_refresh_and_restates_late_ticks(spark, scratch):
    split_landing, whole_landing = os.path.join(scratch, "split"), os.path.join(scratch, "whole")
    os.makedirs(split_landing)
    os.makedirs(whole_landing)
    split_db, whole_db = f"s_{uuid.uuid4().hex[:8]}", f"w_{uuid.uuid4().hex[:8]}"
    for db in (split_db, whole_db):
        tb.ensure_database(spark, db, os.path.join(scratch, db))

    land(split_landing, "a.json", FILE_A)
    layers.refresh(spark, split_landing, os.path.join(scratch, "split_state"), split_db, max_files_per_trigger=1)
    first = {r["minute"]: r["low"] for r in spark.table(f"{split_db}.silver_ohlc_1m").where("symbol = 'AAA'").collect()}
    land(split_landing, "b.json", FILE_B)
    land(split_landing, "c.json", FILE_C)
    result = layers.refresh(spark, split_landing, os.path.join(scratch, "split_state"), split_db, max_files_per_trigger=1)
    idle = layers.refresh(spark, split_landing, os.path.join(scratch, "split_state"), split_db)

    for name, lines in (("a.json", FILE_A), ("b.json", FILE_B), ("c.json", FILE_C)):
        land(whole_landing, name, lines)
    layers.refresh(spark, whole_landing, os.path.join(scratch, "whole_state"), whole_db)

    for table in layers.tb.LAYER_TABLES:
        cols = [c for c in spark.table(f"{whole_db}.{table}").columns if not c.startswith("_ingest")]
        split_rows = sorted(map(tuple, spark.table(f"{split_db}.{table}").select(*cols).collect()), key=str)
        whole_rows = sorted(map(tuple, spark.table(f"{whole_db}.{table}").select(*cols).collect()), key=str)
        assert split_rows == whole_rows, table

    later = {r["minute"]: r["low"] for r in spark.table(f"{split_db}.silver_ohlc_1m").where("symbol = 'AAA'").collect()}
    assert min(first.values()) == 100.0 and min(later.values()) == 98.0
    assert idle.days == set() and {(r["passed"], r["failed"]) for r in idle.quality(spark).collect()} == {(0, 0)}
    assert result.days == {datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)}
    log = spark.table(f"{split_db}.silver_quality_log").where(F.col("run_id") == result.run_id)
    assert log.select("batch_id").distinct().count() == 2 and log.agg(F.sum("records")).first()[0] == 6
    quality = {r["rule"]: (r["passed"], r["failed"]) for r in result.quality(spark).collect()}
    assert quality == {"valid_price": (3, 3), "valid_quantity": (4, 2), "has_symbol": (4, 2)}


def test_full_refresh_rebuilds_without_doubling(spark, scratch, landing):
    db = f"f_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    land(landing, "b.json", FILE_B)
    layers.refresh(spark, landing, state, db)
    before = sorted(map(tuple, spark.table(f"{db}.gold_daily_summary").collect()))
    layers.refresh(spark, landing, state, db, full=True)
    layers.refresh(spark, landing, state, db, full=True)
    assert sorted(map(tuple, spark.table(f"{db}.gold_daily_summary").collect())) == before
    assert spark.table(f"{db}.bronze_ticks").count() == 7
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {db}.gold_moving_avgs").collect()}
    assert props["quality"] == "gold"


def test_rebuild_silver_reads_only_bronze(spark, scratch, landing):
    db = f"r_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    land(landing, "b.json", FILE_B)
    layers.ingest(spark, landing, state, db)
    silver = sorted(map(tuple, spark.table(f"{db}.silver_trades").collect()))
    bronze = spark.table(f"{db}.bronze_ticks").count()
    os.remove(os.path.join(landing, "a.json"))
    layers.rebuild_silver(spark, state, db)
    assert sorted(map(tuple, spark.table(f"{db}.silver_trades").collect())) == silver
    assert spark.table(f"{db}.bronze_ticks").count() == bronze


def test_standalone_ingest_keeps_fields_beside_checkpoint(spark, scratch, landing):
    land(landing, "a.json", FILE_A)
    land(landing, "b.json", FILE_B)
    ckpt = os.path.join(scratch, "ckpt")
    counts = standalone_ingest(spark, landing, ckpt, f"sa_{uuid.uuid4().hex[:8]}", database_location=os.path.join(scratch, "wh"))
    assert [tuple(r) for r in counts.collect()] == [(None, 2), ("AAA", 4), ("BBB", 1)]
    fields = dict(latest_fields(spark, ckpt).collect())
    assert fields["t"] == "integer" and fields["p"] == "string" and fields["price"] == "number"
    assert spark.read.parquet(inferred_fields_path(ckpt)).count() > 0


def test_field_inference_folds_new_files_into_kept_state(spark, scratch, landing):
    ckpt = os.path.join(scratch, "ckpt")
    land(landing, "a.json", FILE_A)
    first = dict(infer_landing_fields(spark, landing, ckpt).collect())
    assert first["t"] == "integer" and "price" not in first
    land(landing, "c.json", ['{"t":"7","price":1}'])
    second = dict(infer_landing_fields(spark, landing, ckpt).collect())
    assert second["t"] == "mixed" and second["price"] == "integer"
    assert dict(infer_landing_fields(spark, landing, ckpt).collect()) == second


def test_days_of_a_run_whose_rebuild_failed_are_rebuilt_next_time(spark, scratch, landing, monkeypatch):
    db = f"x_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    layers.refresh(spark, landing, state, db)
    land(landing, "b.json", FILE_B)

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(layers, "rebuild_batch_layers", broken)
    with pytest.raises(RuntimeError):
        layers.refresh(spark, landing, state, db)
    monkeypatch.undo()
    layers.refresh(spark, landing, state, db)

    whole_db, whole_landing = f"y_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "whole")
    os.makedirs(whole_landing)
    tb.ensure_database(spark, whole_db, os.path.join(scratch, "wh2"))
    land(whole_landing, "a.json", FILE_A)
    land(whole_landing, "b.json", FILE_B)
    layers.refresh(spark, whole_landing, os.path.join(scratch, "state2"), whole_db)
    for table in ("silver_ohlc_1m", "gold_daily_summary", "gold_moving_avgs"):
        got = sorted(map(tuple, spark.table(f"{db}.{table}").collect()))
        want = sorted(map(tuple, spark.table(f"{whole_db}.{table}").collect()))
        assert got == want, table


def test_refresh_that_failed_right_after_silver_and_a_rebuild_with_stricter_rules(spark, scratch, landing, monkeypatch):
    db = f"v_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    layers.refresh(spark, landing, state, db)
    land(landing, "b.json", FILE_B)
    drain = layers.drain_silver

    def drained_then_broken(*args, **kwargs):
        drain(*args, **kwargs)
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(layers, "drain_silver", drained_then_broken)
    with pytest.raises(RuntimeError):
        layers.refresh(spark, landing, state, db)
    monkeypatch.undo()

    def counted():
        timed = spark.table(f"{db}.silver_trades").where("trade_ts IS NOT NULL").count()
        columns = {"silver_ohlc_1m": "trade_count", "gold_daily_summary": "day_trade_count"}
        sums = [spark.table(f"{db}.{t}").agg({c: "sum"}).first()[0] for t, c in columns.items()]
        return timed, *sums

    layers.refresh(spark, landing, state, db)
    timed, in_candles, in_days = counted()
    assert timed == in_candles == in_days
    dearest = spark.table(f"{db}.silver_trades").agg({"price": "max"}).first()[0]
    layers.rebuild_silver(spark, state, db, {"only_dearest": f"price >= {dearest}"})
    layers.refresh(spark, landing, state, db)
    fewer, in_candles, in_days = counted()
    assert 0 < fewer < timed and fewer == in_candles == in_days


def test_rule_counts_survive_failures_before_and_after_silver(spark, scratch, landing, monkeypatch):
    db = f"q_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    drain, log = layers.drain_silver, layers.log_intake

    def after(step):
        def broken(*args, **kwargs):
            step(*args, **kwargs)
            raise RuntimeError("made-up failure for the test")

        return broken

    monkeypatch.setattr(layers, "drain_silver", after(drain))
    with pytest.raises(RuntimeError):
        layers.refresh(spark, landing, state, db)
    monkeypatch.undo()
    land(landing, "b.json", FILE_B)
    monkeypatch.setattr(layers, "log_intake", after(log))
    with pytest.raises(RuntimeError):
        layers.refresh(spark, landing, state, db)
    monkeypatch.undo()
    # A batch whose end was not recorded is counted again: its last attempt stands.
    table = spark.table(f"{db}.silver_quality_log")
    again = table.withColumns({"attempt": F.col("attempt") + 1}).collect()
    spark.createDataFrame(again, table.schema).write.insertInto(f"{db}.silver_quality_log")
    land(landing, "blank.json", ["", "  "])
    layers.refresh(spark, landing, state, db)
    found = layers.rule_counts_history(spark, db).orderBy("run", "rule").drop("started_at", "run_id").collect()
    want = [(3, 0), (3, 0), (3, 0)], [(2, 2), (2, 2), (2, 2)], [(0, 0), (0, 0), (0, 0)]
    assert [tuple(r) for r in found] == [(run, rule, *n) for run, counts in enumerate(want, 1) for rule, n in zip(("has_symbol", "valid_price", "valid_quantity"), counts)]
    assert spark.table(f"{db}.gold_daily_summary").agg({"day_trade_count": "sum"}).first()[0] == 5


def test_repair_finds_candles_that_lag_behind_silver_once(spark, scratch, landing):
    db = f"l_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    layers.refresh(spark, landing, state, db)
    land(landing, "b.json", FILE_B)
    land(landing, "c.json", FILE_C)
    layers.ingest(spark, landing, state, db)
    day = datetime.date(2024, 1, 1)
    found = sorted(map(tuple, layers.repair_layers(spark, db).collect()))
    assert found == [("AAA", day, 4, 2), ("AAA", day + datetime.timedelta(1), 1, 0)]
    assert layers.repair_layers(spark, db).count() == 0
    repaired = {t: sorted(map(tuple, spark.table(f"{db}.{t}").collect()), key=str) for t in layers.BATCH_TABLES}
    layers.rebuild_batch_layers(spark, db)
    assert repaired == {t: sorted(map(tuple, spark.table(f"{db}.{t}").collect()), key=str) for t in layers.BATCH_TABLES}


def test_refresh_that_failed_before_silver_resumes_exactly_once(spark, scratch, landing, monkeypatch):
    db = f"z_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    state = os.path.join(scratch, "state")
    land(landing, "a.json", FILE_A)
    layers.refresh(spark, landing, state, db)
    land(landing, "b.json", FILE_B)
    land(landing, "c.json", FILE_C)

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(layers, "drain_silver", broken)
    with pytest.raises(RuntimeError):
        layers.refresh(spark, landing, state, db)
    monkeypatch.undo()
    assert spark.table(f"{db}.bronze_ticks").count() == 3 + 4 + 2
    layers.refresh(spark, landing, state, db)
    layers.refresh(spark, landing, state, db)

    whole_db, whole_landing = f"w_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "whole")
    os.makedirs(whole_landing)
    tb.ensure_database(spark, whole_db, os.path.join(scratch, "wh2"))
    for name, lines in (("a.json", FILE_A), ("b.json", FILE_B), ("c.json", FILE_C)):
        land(whole_landing, name, lines)
    layers.refresh(spark, whole_landing, os.path.join(scratch, "state2"), whole_db)
    for table in ("silver_trades", "silver_ohlc_1m", "gold_daily_summary", "gold_moving_avgs"):
        got = sorted(map(tuple, spark.table(f"{db}.{table}").collect()))
        want = sorted(map(tuple, spark.table(f"{whole_db}.{table}").collect()))
        assert got == want, table


def test_command_line_refresh(spark, scratch, landing, capsys):
    from ticklake.__main__ import main

    land(landing, "a.json", FILE_A)
    db = f"c_{uuid.uuid4().hex[:8]}"
    tb.ensure_database(spark, db, os.path.join(scratch, "wh"))
    assert main(["refresh", "--landing", landing, "--state", os.path.join(scratch, "state"), "--database", db]) == 0
    assert "valid_price" in capsys.readouterr().out
    assert spark.table(f"{db}.gold_daily_summary").count() == 2


def test_rules_give_the_same_rows_on_a_stream(spark, scratch, data_dir):
    from ticklake.operators.quality import drop_invalid

    trades = spark.read.parquet(f"{data_dir}/odd/trades.parquet")
    folder = os.path.join(scratch, "trades")
    trades.write.parquet(folder)
    name = f"valid_{uuid.uuid4().hex[:8]}"
    query = (
        drop_invalid(spark.readStream.schema(trades.schema).parquet(folder))
        .writeStream.format("memory")
        .queryName(name)
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    streamed = sorted(map(str, spark.table(name).collect()))
    assert streamed == sorted(map(str, drop_invalid(trades).collect()))
    assert len(streamed) < trades.count()
