"""Named tables with a comment and a layer tag, in a database created on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.functions.timecols import utc_day

# Comment and layer tag of each table the refresh maintains.
LAYER_TABLES = {
    "bronze_ticks": ("Raw trade tick records as landed, with the file and time of ingest.", "bronze"),
    "silver_trades": ("Typed trade ticks that pass the quality rules, with their traded value.", "silver"),
    "silver_ohlc_1m": ("One-minute OHLCV candles per symbol, built from silver_trades.", "silver"),
    "gold_daily_summary": ("Per symbol and UTC day: OHLC, volume, VWAP, volatility of minute closes and return.", "gold"),
    "gold_moving_avgs": ("7- and 25-candle moving averages of the minute closes, with volume and range.", "gold"),
}


# Partition column of each layer table, and the timestamp it is the UTC day of
# (None when the table already has the column).  Partitioning by day lets a
# refresh replace only the days that new trades touched.
LAYER_PARTITIONS = {
    "silver_trades": ("trade_day", "trade_ts"),
    "silver_ohlc_1m": ("day", "minute"),
    "gold_daily_summary": ("day", None),
    "gold_moving_avgs": ("day", "minute"),
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    """The table's quoted name; ``database`` may name its catalog too, as ``catalog.schema``."""
    return ".".join(f"`{part}`" for part in (*database.split("."), table))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when absent; ``location`` places its managed tables."""
    location_sql = f" LOCATION {_quote(location)}" if location else ""
    name = ".".join(f"`{part}`" for part in database.split("."))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_sql}")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    comment: str,
    quality: str,
    location: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Create the table if it does not exist, with a comment and ``quality`` property."""
    props = {"quality": quality, **(properties or {})}
    props_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    location_sql = f" LOCATION {_quote(location)}" if location else ""
    partition_sql = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({_ddl(schema)}) USING {table_format}"
        f"{partition_sql}{location_sql} COMMENT {_quote(comment)} TBLPROPERTIES ({props_sql})"
    )


def overwrite_table(
    df: DataFrame,
    database: str,
    table: str,
    comment: str,
    quality: str,
    partition_by: str | None = None,
    only_present_partitions: bool = False,
    table_format: str = "parquet",
) -> None:
    """Store ``df`` as the table's new rows, creating the table on first use.

    ``insertInto(overwrite=True)`` replaces the rows and keeps the table's
    comment and properties (``saveAsTable`` would drop them).  Columns are
    matched by position, so they are put in the table's order first.  With
    ``only_present_partitions`` only the partitions that ``df`` has rows for
    are replaced (dynamic partition overwrite); the others stay.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    create_table(spark, database, table, df.schema, comment, quality, partition_by=partition_by, table_format=table_format)
    order = spark.table(qualified(database, table)).columns
    rows = df.select(*order)
    if partition_by:
        # Adaptive rebalancing by day: few files per day, hot days split, small ones merged.
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write
    if not only_present_partitions:
        writer.insertInto(qualified(database, table), overwrite=True)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        writer.insertInto(qualified(database, table), overwrite=True)
    finally:
        spark.conf.set(key, before)


def with_partition_column(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the layer table's day partition column, derived from its timestamp."""
    column, source = LAYER_PARTITIONS[table]
    if source is None or column in df.columns:
        return df
    return df.withColumn(column, utc_day(df[source]))


def store_layer(df: DataFrame, database: str, table: str, only_present_days: bool = False, table_format: str = "parquet") -> None:
    """Overwrite one of the refresh's batch tables (all of it, or only the days ``df`` holds)."""
    comment, quality = LAYER_TABLES[table]
    column, _ = LAYER_PARTITIONS[table]
    overwrite_table(
        with_partition_column(df, table), database, table, comment, quality, column, only_present_days, table_format
    )


def table_property(spark: SparkSession, database: str, table: str, key: str) -> str | None:
    """One table property, or None when the table or the property is absent."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
    for row in rows:
        if row["key"] == key:
            return row["value"]
    return None


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row of a stored table, read by its name (``SELECT *``)."""
    return spark.table(qualified(database, table))
