"""Incremental ingest with Structured Streaming.

Every stream here runs with ``trigger(availableNow=True)``: it takes all input
that is pending when it starts, in micro-batches, commits each one to its table
and its checkpoint, and stops by itself.  The next run resumes from the
checkpoint, so each landed file is taken exactly once over all runs, and a run
that finds nothing new adds nothing.  A run that fails part-way is simply run
again: the file sink's log and the checkpoint roll back the unfinished batch.

No watermark is used and no state is kept: both streams only project and
filter, so a trade of any age is taken whenever its file lands.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.rules import QUALITY_RULES, passes, passes_all
from ticklake.functions.timecols import utc_day
from ticklake.operators.quality import drop_invalid, with_notional, SILVER_COLUMNS
from ticklake.operators.ticks import parse_trades
from ticklake.session import small_files_grouped
from ticklake.sources.landing import landing_stream, with_lineage

def drain_to_table(stream: DataFrame, table: str, checkpoint: str, table_format: str = "parquet") -> StreamingQuery:
    """Append everything pending in ``stream`` to ``table`` and stop once it is taken.

    ``checkpoint`` must be a folder every executor and the driver can reach; it
    records which input was taken, so the next call resumes from there.
    """
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with small_files_grouped(stream.sparkSession):
        query = writer.toTable(table, format=table_format)
        query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream into {table} failed: {error}")
    return query


def bronze_records(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of bronze rows: raw line text plus lineage."""
    lines = with_lineage(landing_stream(spark, landing, max_files_per_trigger))
    return lines.select(F.col("value").alias("payload"), "_ingest_file", "_ingest_ts")


def typed_trades(records: DataFrame, text_col: str = "payload") -> DataFrame:
    """Parse raw records (batch or stream) into typed trades with their notional."""
    return with_notional(parse_trades(records, text_col))


def silver_records(typed: DataFrame, rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """Valid trades in the silver columns, plus ``trade_day``, the UTC day the table is partitioned by."""
    # Filters do not move below an observation, so each record is parsed once, not once per rule.
    observed = typed.observe("silver_records", F.count(F.lit(1)).alias("records"))
    return drop_invalid(observed, rules).select(*SILVER_COLUMNS, utc_day(F.col("trade_ts")).alias("trade_day"))


def intake_counts(typed: DataFrame, rules: Mapping[str, str] = QUALITY_RULES) -> DataFrame:
    """Per trade day (null: untimed): records taken, those kept, and those passing each rule."""
    passed = [x for name in rules for x in (F.lit(name), F.count_if(passes(rules[name])))]
    return typed.groupBy(utc_day(F.col("trade_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(passes_all(rules)).alias("kept"), F.create_map(*passed).alias("passed")
    )


def _bronze_stream(spark: SparkSession, bronze_table: str, max_files_per_trigger: int | None, bands: DataFrame | None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    typed = typed_trades(reader.table(bronze_table), "payload")
    return typed if bands is None else typed.join(bands, "symbol", "left")


def log_intake(
    spark: SparkSession,
    bronze_table: str,
    log_table: str,
    checkpoint: str,
    labels: Mapping[str, str],
    rules: Mapping[str, str] = QUALITY_RULES,
    max_files_per_trigger: int | None = None,
    bands: DataFrame | None = None,
) -> None:
    """Append the :func:`intake_counts` of bronze's new rows to ``log_table``, by micro-batch.

    ``bands`` holds more columns per ``symbol`` for the rules to use.

    The counts are written before the stream records a batch as done.  After a failure
    in between, the same batch is written again under the same ``batch_id`` and a new
    ``attempt``, so a reader that takes one attempt of each batch counts every record once.
    """
    columns = spark.table(log_table).columns

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = intake_counts(batch, rules).withColumns({name: F.lit(value) for name, value in labels.items()})
        counts = counts.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(time.time_ns())})
        counts.select(*columns).coalesce(1).write.insertInto(log_table)

    stream = _bronze_stream(spark, bronze_table, max_files_per_trigger, bands)
    with small_files_grouped(spark):
        query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    # A stream writes in a session of its own, so this one may hold an old list of files.
    spark.catalog.refreshTable(log_table)


def drain_silver(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    checkpoint: str,
    rules: Mapping[str, str] = QUALITY_RULES,
    max_files_per_trigger: int | None = None,
    table_format: str = "parquet",
    bands: DataFrame | None = None,
) -> None:
    """Stream bronze's new rows into silver: each is parsed, given its notional and kept if it passes all rules."""
    silver = silver_records(_bronze_stream(spark, bronze_table, max_files_per_trigger, bands), rules)
    writer = silver.writeStream.outputMode("append").partitionBy("trade_day").option("checkpointLocation", checkpoint)
    with small_files_grouped(spark):
        writer.trigger(availableNow=True).toTable(silver_table, format=table_format).awaitTermination()
