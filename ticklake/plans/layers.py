"""Bring the five layer tables up to date from the landing folder.

A refresh runs, in this order:

1. ``bronze_ticks`` (stream, append): the non-blank lines of files not taken
   before, raw text plus file and time lineage.
2. ``silver_trades`` (stream, append): bronze's new rows parsed, given their
   notional and filtered by the quality rules.  Before that, ``silver_quality_log``
   takes the rule counts of the same rows per micro-batch and trade day, and
   ``silver_quality_runs`` the start of the run, so a failure loses no counts.
3. ``silver_ohlc_1m``, ``gold_daily_summary``, ``gold_moving_avgs`` (batch):
   recomputed from silver, then from the stored candles, for the UTC days the
   run's new silver rows fall on; the averages also for the days that hold one of
   the next candles of a touched symbol.  A late trade of any age thus revises its
   candle, its day and the averages it takes part in, and nothing else is rebuilt.
   All tables are partitioned by UTC day (``trade_day`` for silver, ``day`` for the
   others), and only the recomputed days are replaced.  A full refresh, or a run
   whose batch tables do not exist yet, rebuilds everything.  The days come from
   ``silver_quality_log``; ``layer_refresh_log`` marks the runs whose days were
   rebuilt, and the next refresh rebuilds those of all others.

Nothing deduplicates, so a replayed file counts again, and any split of the
landing into runs gives the same tables as one run.

The two streaming tables are external Parquet tables under ``state_dir``; each
has a *generation*, recorded in its ``ticklake.generation`` property, that names
its data folder and its checkpoint folder.  A full refresh starts a new
generation: the tables are re-pointed at new, empty folders with new
checkpoints, so table, sink log and checkpoint are reset together and no earlier
data is read.  Folders of earlier generations are left in place for the
operator to remove.

Only one refresh may run against one database and state folder at a time.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ticklake.functions.rules import PRICE_BAND_RULE, QUALITY_RULES
from ticklake.operators.bands import price_bands
from ticklake.operators.candles import candles, daily_summary
from ticklake.operators.moving import days_reached, moving_averages
from ticklake.operators.quality import drop_invalid
from ticklake.operators.ticks import parse_trades
from ticklake.sources import tables as tb
from ticklake.streaming.ingest import bronze_records, drain_silver, drain_to_table, log_intake

GENERATION = "ticklake.generation"
BUILT_FROM = "ticklake.built_from"
QUALITY_LOG = "silver_quality_log"
QUALITY_RUNS = "silver_quality_runs"
REFRESH_LOG = "layer_refresh_log"
BANDED = "ticklake.price_bands"
PRICE_BANDS = "silver_price_bands"

BRONZE_SCHEMA = StructType(
    [
        StructField("payload", StringType()),
        StructField("_ingest_file", StringType()),
        StructField("_ingest_ts", TimestampType()),
    ]
)
SILVER_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trade_id", LongType()),
        StructField("price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("trade_ts", TimestampType()),
        StructField("is_buyer_maker", BooleanType()),
        StructField("notional", DoubleType()),
        StructField("trade_day", DateType()),
    ]
)
REFRESH_LOG_SCHEMA = StructType([StructField("run_id", StringType()), StructField("logged_at", TimestampType())])
QUALITY_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("generation", StringType()),
        StructField("batch_id", LongType()),
        StructField("attempt", LongType()),
        StructField("day", DateType()),
        StructField("records", LongType()),
        StructField("kept", LongType()),
        StructField("passed", MapType(StringType(), LongType())),
    ]
)
QUALITY_RUNS_SCHEMA = StructType(
    [StructField("run_id", StringType()), StructField("started_at", TimestampType()), StructField("rules", ArrayType(StringType()))]
)


@dataclass
class StreamTable:
    name: str
    location: str
    checkpoint: str


def _stream_table(
    spark: SparkSession, database: str, state_dir: str, name: str, schema: StructType, fresh: bool, table_format: str, properties: Mapping[str, str] = {}
) -> StreamTable:
    """The streaming table ``name``, created or re-pointed at a new generation when needed."""
    generation = None if fresh else tb.table_property(spark, database, name, GENERATION)
    if generation is None:
        generation = uuid.uuid4().hex[:16]
        spark.sql(f"DROP TABLE IF EXISTS {tb.qualified(database, name)}")
        comment, quality = tb.LAYER_TABLES[name]
        partition = tb.LAYER_PARTITIONS.get(name, (None, None))[0]
        tb.create_table(
            spark,
            database,
            name,
            schema,
            comment,
            quality,
            location=f"{state_dir}/{name}/{generation}",
            properties={GENERATION: generation, **properties},
            partition_by=partition,
            table_format=table_format,
        )
    return StreamTable(
        name=tb.qualified(database, name),
        location=f"{state_dir}/{name}/{generation}",
        checkpoint=f"{state_dir}/_checkpoints/{name}/{generation}",
    )


def _register_new_days(spark: SparkSession, table: str) -> None:
    """Make day partitions the stream wrote known to the catalog, then drop cached file listings.

    The streaming file sink writes partition folders without telling a catalog
    that tracks partitions; recovering them lists only the day folders.
    """
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def _intake(spark: SparkSession, database: str) -> DataFrame:
    """The quality log with one attempt of each micro-batch, so that each record counts once."""
    log = spark.table(tb.qualified(database, QUALITY_LOG))
    last = log.groupBy("generation", "batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(last, ["generation", "batch_id", "attempt"], "left_semi")


def rule_counts_history(spark: SparkSession, database: str) -> DataFrame:
    """``run, started_at, rule, passed, failed`` of every run so far, numbered from 1 by their start.

    A run without new records has zeros.  What a run had counted before it broke off
    stays its own; a micro-batch it left unfinished counts for the run that repeats it.
    """
    runs = spark.table(tb.qualified(database, QUALITY_RUNS))
    # One row per run: a short table.
    numbered = runs.withColumn("run", F.row_number().over(Window.orderBy("started_at", "run_id")).cast("bigint"))
    wanted = numbered.select("run", "run_id", "started_at", F.explode("rules").alias("rule"))
    counts = _intake(spark, database).select("run_id", "records", F.explode("passed").alias("rule", "n"))
    counts = counts.groupBy("run_id", "rule").agg(F.sum("n").alias("passed"), F.sum(F.col("records") - F.col("n")).alias("failed"))
    return wanted.join(counts, ["run_id", "rule"], "left").select(
        "run", "started_at", "rule", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("passed", "failed")), "run_id"
    )


@dataclass
class RefreshResult:
    database: str
    run_id: str
    days: set = field(default_factory=set)

    def quality(self, spark: SparkSession) -> DataFrame:
        """Rule counts of this run, summed over its micro-batches."""
        return rule_counts_history(spark, self.database).where(F.col("run_id") == self.run_id).select("rule", "passed", "failed")


def _fill_silver(
    spark: SparkSession, state_dir: str, database: str, bronze: str, fresh: bool, rules: Mapping[str, str], max_files_per_trigger: int | None, table_format: str, banded: bool = False
) -> RefreshResult:
    """Count bronze's new rows against the rules, then stream them into silver.

    With ``banded``, a fresh silver table also holds prices against the stored price
    bands, and so do all later runs into it.
    """
    properties = {BANDED: "true"} if banded else {}
    silver = _stream_table(spark, database, state_dir, "silver_trades", SILVER_SCHEMA, fresh, table_format, properties)
    bands = None
    if tb.table_property(spark, database, "silver_trades", BANDED):
        # One short row per symbol.
        bands, rules = spark.table(tb.qualified(database, PRICE_BANDS)), {**rules, **PRICE_BAND_RULE}
    generation = tb.table_property(spark, database, "silver_trades", GENERATION)
    tb.create_table(spark, database, QUALITY_LOG, QUALITY_LOG_SCHEMA, "Rule counts per silver micro-batch and trade day.", "silver")
    tb.create_table(spark, database, QUALITY_RUNS, QUALITY_RUNS_SCHEMA, "Start and rules of each silver run.", "silver")
    run = uuid.uuid4().hex
    started = (run, datetime.datetime.now(datetime.timezone.utc), list(rules))
    spark.createDataFrame([started], QUALITY_RUNS_SCHEMA).write.insertInto(tb.qualified(database, QUALITY_RUNS))
    labels = {"run_id": run, "generation": generation}
    log_intake(spark, bronze, tb.qualified(database, QUALITY_LOG), f"{state_dir}/_checkpoints/{QUALITY_LOG}/{generation}", labels, rules, max_files_per_trigger, bands)
    drain_silver(spark, bronze, silver.name, silver.checkpoint, rules, max_files_per_trigger, table_format, bands)
    _register_new_days(spark, silver.name)
    return RefreshResult(database=database, run_id=run)


def ingest(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    database: str = "ticklake",
    full: bool = False,
    rules: Mapping[str, str] = QUALITY_RULES,
    max_files_per_trigger: int | None = None,
    table_format: str = "parquet",
) -> RefreshResult:
    """Steps 1 and 2: land new files into bronze, then bronze's new rows into silver."""
    tb.ensure_database(spark, database)
    bronze = _stream_table(spark, database, state_dir, "bronze_ticks", BRONZE_SCHEMA, full, table_format)
    drain_to_table(bronze_records(spark, landing, max_files_per_trigger), bronze.name, bronze.checkpoint, table_format)
    spark.catalog.refreshTable(bronze.name)
    return _fill_silver(spark, state_dir, database, bronze.name, full, rules, max_files_per_trigger, table_format)


BATCH_TABLES = ("silver_ohlc_1m", "gold_daily_summary", "gold_moving_avgs")


def rebuild_batch_layers(
    spark: SparkSession, database: str = "ticklake", width: str = "1 minute", days: set | None = None, table_format: str = "parquet"
) -> None:
    """Step 3: candles from silver, then the daily summary and averages from the stored candles.

    ``days=None`` rebuilds the three tables from all of silver.  Otherwise only
    the given UTC days are recomputed and replaced, and the averages also on days
    that their candles reach into; the list of days is small, one entry per distinct day.
    """
    silver = spark.table(tb.qualified(database, "silver_trades")).drop("trade_day")
    if days is None:
        tb.store_layer(candles(silver, width), database, "silver_ohlc_1m", table_format=table_format)
        stored = spark.table(tb.qualified(database, "silver_ohlc_1m")).drop("day")
        tb.store_layer(daily_summary(stored), database, "gold_daily_summary", table_format=table_format)
        tb.store_layer(moving_averages(stored), database, "gold_moving_avgs", table_format=table_format)
        return
    if not days:
        return
    touched = sorted(days)
    day_col = F.col("trade_day")
    fresh = spark.table(tb.qualified(database, "silver_trades")).where(day_col.isin(touched)).drop("trade_day")
    tb.store_layer(candles(fresh, width), database, "silver_ohlc_1m", only_present_days=True)
    stored_all = spark.table(tb.qualified(database, "silver_ohlc_1m"))
    stored = stored_all.where(F.col("day").isin(touched)).drop("day")
    tb.store_layer(daily_summary(stored), database, "gold_daily_summary", only_present_days=True)
    reached = days_reached(stored_all, touched)
    averages = moving_averages(stored_all, days=reached, day_col="day")
    tb.store_layer(averages, database, "gold_moving_avgs", only_present_days=True)


def _log_table(spark: SparkSession, database: str) -> str:
    tb.create_table(spark, database, REFRESH_LOG, REFRESH_LOG_SCHEMA, "Runs whose trade days were rebuilt in the batch tables.", "silver")
    return tb.qualified(database, REFRESH_LOG)


def _pending(spark: SparkSession, database: str) -> tuple[set, set]:
    """Runs whose trade days were not rebuilt yet, and those days (a small set)."""
    open_ = spark.table(tb.qualified(database, QUALITY_RUNS)).join(spark.table(_log_table(spark, database)), "run_id", "left_anti")
    kept = _intake(spark, database).where("kept > 0 AND day IS NOT NULL").select("run_id", "day")
    rows = open_.join(kept, "run_id", "left").select("run_id", "day").distinct().collect()
    return {r["run_id"] for r in rows}, {r["day"] for r in rows if r["day"] is not None}


def _outdated(spark: SparkSession, database: str) -> bool:
    """Whether a batch table is missing or was built from an earlier generation of silver."""
    if any(not spark.catalog.tableExists(f"{database}.{t}") for t in BATCH_TABLES):
        return True
    return tb.table_property(spark, database, BATCH_TABLES[-1], BUILT_FROM) != tb.table_property(spark, database, "silver_trades", GENERATION)


def bring_in_line(spark: SparkSession, database: str = "ticklake", full: bool = False, days: set | None = None, table_format: str = "parquet") -> set:
    """Rebuild the batch tables for the days of all runs not rebuilt yet, and for ``days``.

    Runs are marked rebuilt only afterwards, so a refresh that fails anywhere leaves
    nothing behind that the next one does not rebuild.  Returns the days rebuilt.
    """
    full = full or _outdated(spark, database)
    runs, pending = _pending(spark, database)
    touched = pending | (days or set())
    rebuild_batch_layers(spark, database, days=None if full else touched, table_format=table_format)
    generation = tb.table_property(spark, database, "silver_trades", GENERATION)
    spark.sql(f"ALTER TABLE {tb.qualified(database, BATCH_TABLES[-1])} SET TBLPROPERTIES ('{BUILT_FROM}' = '{generation}')")
    if runs:
        marks = spark.createDataFrame([(run,) for run in sorted(runs)], "run_id string").withColumn("logged_at", F.current_timestamp())
        marks.coalesce(1).write.insertInto(_log_table(spark, database))
    return touched


def lagging_days(spark: SparkSession, database: str = "ticklake") -> DataFrame:
    """Symbol-days whose candles do not count all of silver's trades, or more than them.

    Returns ``symbol, day, silver_trades, candle_trades``.  Untimed trades belong to no day.
    """
    silver = spark.table(tb.qualified(database, "silver_trades")).where("trade_day IS NOT NULL")
    landed = silver.groupBy("symbol", F.col("trade_day").alias("day")).agg(F.count("*").alias("silver_trades"))
    counted = spark.table(tb.qualified(database, "silver_ohlc_1m")).groupBy("symbol", "day").agg(F.sum("trade_count").alias("candle_trades"))
    both = landed.join(counted, ["symbol", "day"], "full")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("silver_trades", "candle_trades")]
    return both.select("symbol", "day", *counts).where("silver_trades != candle_trades")


def repair_layers(spark: SparkSession, database: str = "ticklake") -> DataFrame:
    """Bring candles, daily summary and averages in line with silver; bronze and silver stay.

    Compares the stored tables themselves, so it also mends what no log tells, such as
    candles lost or changed by hand.  Returns the :func:`lagging_days` found before.
    """
    found = lagging_days(spark, database)
    found = spark.createDataFrame(found.collect(), found.schema)
    bring_in_line(spark, database, days={row["day"] for row in found.select("day").distinct().collect()})
    return found


def refresh(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    database: str = "ticklake",
    full: bool = False,
    rules: Mapping[str, str] = QUALITY_RULES,
    max_files_per_trigger: int | None = None,
    table_format: str = "parquet",
) -> RefreshResult:
    """Bring all five layer tables up to date; ``full=True`` rebuilds them from every landed file.

    Only the days that new trades fall on are rebuilt, with the averages they reach.
    ``table_format`` applies to tables that do not exist yet; streams must be able to
    write it.
    """
    result = ingest(spark, landing, state_dir, database, full, rules, max_files_per_trigger, table_format)
    result.days = bring_in_line(spark, database, full, table_format=table_format)
    return result


def rebuild_silver(
    spark: SparkSession,
    state_dir: str,
    database: str = "ticklake",
    rules: Mapping[str, str] = QUALITY_RULES,
    table_format: str = "parquet",
    banded: bool = False,
) -> RefreshResult:
    """Reprocess bronze's stored records into a fresh silver table; the landing folder is not read.

    Silver starts a new generation (empty table, new checkpoint) and is fed by a
    stream over all of bronze.  Bronze is only read.  ``banded`` adds the rule that
    prices lie in the stored price bands.
    """
    tb.ensure_database(spark, database)
    bronze = tb.qualified(database, "bronze_ticks")
    if not spark.catalog.tableExists(f"{database}.bronze_ticks"):
        raise ValueError(f"{bronze} does not exist; ingest the landing folder first")
    return _fill_silver(spark, state_dir, database, bronze, True, rules, None, table_format, banded)


def reprocess_with_price_bands(
    spark: SparkSession,
    state_dir: str,
    database: str = "ticklake",
    below: float = 10.0,
    above: float = 10.0,
    table_format: str = "parquet",
) -> RefreshResult:
    """Add a price band per symbol to the quality rules and bring every table after bronze in line.

    A band reaches from the symbol's median price divided by ``below`` to ``above`` times
    it, ends included; see :func:`ticklake.operators.bands.price_bands`.  The median is
    taken over all bronze records that pass the other rules.  The bands are stored, and
    later refreshes hold new trades against them until the next full refresh, which
    starts without them, or the next call, which sets them anew.
    """
    records = spark.table(tb.qualified(database, "bronze_ticks"))
    bands = price_bands(drop_invalid(parse_trades(records, "payload")), below, above)
    tb.overwrite_table(bands, database, PRICE_BANDS, "Lowest and highest price per symbol that the quality rules accept.", "silver")
    result = rebuild_silver(spark, state_dir, database, table_format=table_format, banded=True)
    result.days = bring_in_line(spark, database, full=True, table_format=table_format)
    return result
