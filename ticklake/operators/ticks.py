"""Landed tick records: typing, normalizing, counting, field inference, wire encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions import tickfields as tf
from ticklake.functions.timecols import utc_iso_text
from ticklake.functions.wire import needs_python, wire_tick_json, with_fixed_point_text

TRADE_COLUMNS = ["symbol", "trade_id", "price", "quantity", "trade_ts", "is_buyer_maker"]

NORMALIZED_COLUMNS = ["symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker", "ingest_time"]


def parse_trades(records: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Type landed records of either shape into trades, one row per record.

    Keys ``e``, ``E``, ``M`` and any unknown keys are dropped, as is lineage.
    A record that is not a JSON object gives NULL in every column.  Columns of
    ``records`` named in ``keep`` come first, unchanged.
    """
    return tf.with_record(records, text_col).select(
        *keep,
        tf.symbol().alias("symbol"),
        tf.trade_id().alias("trade_id"),
        tf.price().alias("price"),
        tf.quantity().alias("quantity"),
        tf.trade_ts().alias("trade_ts"),
        tf.is_buyer_maker().alias("is_buyer_maker"),
    )


def normalize_ticks(records: DataFrame, text_col: str = "value") -> DataFrame:
    """The long-name record a replay lands: trade time kept in epoch milliseconds,
    plus ``ingest_time``, the UTC time of the run as ISO-8601 text."""
    return tf.with_record(records, text_col).select(
        tf.symbol().alias("symbol"),
        tf.trade_id().alias("trade_id"),
        tf.price().alias("price"),
        tf.quantity().alias("quantity"),
        tf.trade_time_millis().alias("trade_time"),
        tf.is_buyer_maker().alias("is_buyer_maker"),
        utc_iso_text(F.current_timestamp()).alias("ingest_time"),
    )


def count_by_symbol(records: DataFrame, text_col: str = "value") -> DataFrame:
    """Records per symbol before any quality rule, NULL symbol included, by symbol (NULL first)."""
    counted = (
        tf.with_record(records, text_col)
        .select(tf.symbol().alias("symbol"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.orderBy(F.asc_nulls_first("symbol"))


# Bit per JSON kind, to fold the kinds seen for one key with bit_or.
_KIND_BITS = {"boolean": 1, "integer": 2, "number": 4, "string": 8, "array": 16, "object": 32}


def field_kinds(records: DataFrame, text_col: str = "value") -> DataFrame:
    """``field, _kinds``: the JSON kinds seen under each top-level key, folded into a bit set.

    A plain aggregation, so it also runs as a stateful streaming aggregation
    that keeps one small row per key.
    """
    objects = tf.with_record(records, text_col).select(
        F.try_variant_get(F.col(tf.RECORD), "$", "map<string,variant>").alias("_members"),
        F.from_json(F.col(text_col), "map<string,string>").alias("_texts"),
    )
    members = objects.select(F.explode("_members").alias("field", "_value"), "_texts").select(
        "field", "_value", F.element_at("_texts", F.col("field")).alias("_text")
    )
    kind = F.schema_of_variant("_value")
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    # VARIANT stores 110.0 as DECIMAL(3,0); the member's text tells an integer literal apart.
    written_as_integer = F.coalesce(F.col("_text").rlike(r"^-?[0-9]+$"), F.lit(False))
    bit = (
        F.when(kind == "BOOLEAN", _KIND_BITS["boolean"])
        .when(numeric & written_as_integer, _KIND_BITS["integer"])
        .when(numeric, _KIND_BITS["number"])
        .when(kind == "STRING", _KIND_BITS["string"])
        .when(kind.startswith("ARRAY"), _KIND_BITS["array"])
        .when(kind.startswith("OBJECT"), _KIND_BITS["object"])
        .otherwise(0)
    )
    return members.groupBy("field").agg(F.bit_or(bit).alias("_kinds"))


def kind_names(folded: DataFrame) -> DataFrame:
    """``field, json_type`` from the bit sets of :func:`field_kinds`."""
    kinds = F.col("_kinds")
    json_type = F.when(kinds == 0, "null").when(kinds == (_KIND_BITS["integer"] | _KIND_BITS["number"]), "number")
    for name, b in _KIND_BITS.items():
        json_type = json_type.when(kinds == b, name)
    return folded.select("field", json_type.otherwise("mixed").alias("json_type"))


def landing_fields(records: DataFrame, text_col: str = "value") -> DataFrame:
    """Top-level keys of the records that are JSON objects, with the kind of their values.

    ``json_type`` is ``boolean``, ``integer``, ``number``, ``string``, ``array``
    or ``object`` when every non-null value has that kind (integers mixed with
    other numbers give ``number``), ``mixed`` when kinds differ and ``null``
    when every value is null.  Keys match with case.  The kinds fold into a bit
    set per key, so the aggregation keeps one integer per key and task.
    """
    return kind_names(field_kinds(records, text_col))


# Decimal places of the wire format's price and quantity text.
PRICE_PLACES = 2
QUANTITY_PLACES = 6


def _add_wire_line(trades: DataFrame, python_fallback: bool) -> DataFrame:
    texts = {"price": ("_p_text", PRICE_PLACES), "quantity": ("_q_text", QUANTITY_PLACES)}
    formatted = with_fixed_point_text(trades, texts, python_fallback)
    line = wire_tick_json(
        F.col("symbol"), F.col("trade_id"), F.col("_p_text"), F.col("_q_text"), F.col("trade_ts"), F.col("is_buyer_maker")
    )
    return formatted.withColumn("line", line).drop("_p_text", "_q_text")


def with_wire_line(trades: DataFrame) -> DataFrame:
    """Add ``line``, the trade as one compact wire-format JSON tick.

    Rows are split in two branches: the few whose price or quantity is too large
    for the JVM-side exact rounding go through the Python formatter; all others
    never leave the JVM.
    """
    rare = needs_python(F.col("price"), PRICE_PLACES) | needs_python(F.col("quantity"), QUANTITY_PLACES)
    common = _add_wire_line(trades.where(~rare), python_fallback=False)
    large = _add_wire_line(trades.where(rare), python_fallback=True)
    return common.unionByName(large)


def encode_wire_ticks(trades: DataFrame) -> DataFrame:
    """Each typed trade as one compact wire-format JSON tick in column ``line``."""
    return with_wire_line(trades).select("line")


def order_ticks(trades: DataFrame) -> DataFrame:
    """All ticks in event-time order: trade time, then symbol, then trade id, NULL first.

    A global sort: range-partitioned shuffle, then a sort within each range.
    """
    return trades.orderBy(
        F.asc_nulls_first("trade_ts"), F.asc_nulls_first("symbol"), F.asc_nulls_first("trade_id")
    )
