"""Standalone ingest: one stream from the landing folder into a bronze table.

Creates the database, infers the fields of the records it takes and keeps them
beside the stream's checkpoint, appends every non-blank line with its lineage,
stops once the pending files are taken, and returns the per-symbol record
count that checks nothing was lost.

Field inference is a stateful streaming aggregation (one row per key, a bit set
of the JSON kinds seen) over the same landed files, with its own checkpoint; it
reads each file once over all runs, never the whole folder again.  Each
micro-batch appends the complete inference so far, tagged with its batch id,
to a folder beside the checkpoint; the latest batch is the current inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.ticks import count_by_symbol, field_kinds, kind_names
from ticklake.session import small_files_grouped
from ticklake.sources import tables as tb
from ticklake.sources.landing import landing_stream, with_lineage
from ticklake.streaming.ingest import drain_to_table

FIELDS_FOLDER = "_inferred_fields"
INFERENCE_CHECKPOINT = "_inference"


def inferred_fields_path(checkpoint: str) -> str:
    """Where the inferred fields of a stream are kept: beside its checkpoint."""
    return f"{checkpoint.rstrip('/')}{FIELDS_FOLDER}"


def infer_landing_fields(
    spark: SparkSession, landing: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Fold the kinds of newly landed records into the inference kept beside ``checkpoint``.

    Returns the current inference: ``field, json_type`` over every record taken so far.
    """
    where = inferred_fields_path(checkpoint)
    folded = field_kinds(landing_stream(spark, landing, max_files_per_trigger), "value")

    def keep(batch: DataFrame, batch_id: int) -> None:
        kind_names(batch).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("inferred_at"), "field", "json_type"
        ).write.mode("append").parquet(where)

    writer = folded.writeStream.outputMode("complete").foreachBatch(keep)
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}{INFERENCE_CHECKPOINT}")
    with small_files_grouped(spark):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"field inference failed: {query.exception()}")
    return latest_fields(spark, checkpoint)


def latest_fields(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest inference kept beside ``checkpoint``; a batch written twice counts once."""
    stored = spark.read.parquet(inferred_fields_path(checkpoint))
    latest = stored.agg(F.max("batch_id").alias("_latest"))
    return (
        stored.join(latest, stored.batch_id == latest._latest)
        .select("field", "json_type")
        .distinct()
    )


def standalone_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    database: str,
    table: str = "bronze_ticks_standalone",
    database_location: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream pending landed files into ``database.table`` and count its records per symbol."""
    tb.ensure_database(spark, database, database_location)
    infer_landing_fields(spark, landing, checkpoint, max_files_per_trigger)
    name = tb.qualified(database, table)
    lines = with_lineage(landing_stream(spark, landing, max_files_per_trigger))
    drain_to_table(lines, name, checkpoint)
    spark.catalog.refreshTable(name)
    return count_by_symbol(spark.table(name), "value")
