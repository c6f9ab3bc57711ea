"""The landing folder: JSON-lines files that appear over time, each read once.

Files are read as text, one row per line, and parsed later from the raw text.
Reading text rather than letting a JSON reader infer columns keeps keys that
differ only by case (``t`` and ``T``) apart and keeps every record, valid or
not, for reprocessing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def non_blank(text: Column) -> Column:
    """TRUE when the line holds a character other than white space."""
    return text.rlike(r"\S")


def scan_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of every file in ``folder``: one row per non-blank line, ``value`` unchanged."""
    return spark.read.format("text").load(folder).where(non_blank(F.col("value")))


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of newly landed files; each file is taken once, when it appears.

    A file landed again under a new name is a new file.  ``max_files_per_trigger``
    bounds a micro-batch, so a large backlog drains in steps of bounded size.
    Files are never skipped for their age.
    """
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).where(non_blank(F.col("value")))


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add ``_ingest_file``, the path of the line's file, and ``_ingest_ts``, the ingest time.

    The ingest time is the micro-batch's (or the batch query's) current time, so it
    is equal for all lines taken together.
    """
    return lines.select(
        "*",
        F.col("_metadata.file_path").alias("_ingest_file"),
        F.current_timestamp().alias("_ingest_ts"),
    )


def file_name(path: Column) -> Column:
    """Last component of a path or URI."""
    return F.element_at(F.split(path, "/"), -1)
