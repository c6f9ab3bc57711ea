"""Typed trade fields read out of one landed JSON record.

Two record shapes land in the same folder: the exchange's wire tick with short
keys (``s``, ``t``, ``p``, ``q``, ``T``, ``m``) and the replayed, normalized tick
with long names (``symbol``, ``trade_id``, ``price``, ``quantity``,
``trade_time``, ``is_buyer_maker``).  Each field takes the short key first and
falls back to the long one.  Keys match with case: ``t`` is the trade id and
``T`` the trade time.

The record is parsed once into a VARIANT (``try_parse_json``) and every field is
read with a typed ``variant_get`` gated on the member's JSON kind, so that a
boolean never turns into a price and a fraction never into a trade id.  Bad
input gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import millis_to_timestamp

# Short wire key, then the long name a replay writes, for each typed field.
FIELD_KEYS = {
    "symbol": ("s", "symbol"),
    "trade_id": ("t", "trade_id"),
    "price": ("p", "price"),
    "quantity": ("q", "quantity"),
    "trade_time": ("T", "trade_time"),
    "is_buyer_maker": ("m", "is_buyer_maker"),
}

_NUMBER = "^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN) *$"

RECORD = "_record"
"""Name of the column holding the parsed record, as added by :func:`with_record`."""


# Stands behind each record while it is parsed; no feed sends it.
_END = "~ end of record ~"


def parsed_sql(text: str) -> str:
    """SQL for the VARIANT of a text column; NULL when the text is not one valid JSON value.

    The parser stops after the first value and would accept text behind it.  So the record
    is parsed as the first item of an array whose second and last item is known.
    """
    items = f"""try_parse_json(concat('[', {text}, ',"', '{_END}', '"]'))"""
    return f"element_at(transform(array({items}), a -> CASE WHEN try_variant_get(a, '$[1]', 'string') = '{_END}' THEN variant_get(a, '$[0]') END), 1)"


def parsed(text: str) -> Column:
    """Column form of :func:`parsed_sql`."""
    return F.expr(parsed_sql(f"`{text}`"))


def with_record(df: DataFrame, text_col: str) -> DataFrame:
    """Add the parsed record of ``text_col`` as column ``_record``, parsing each line once."""
    return df.withColumn(RECORD, parsed(text_col))


# VARIANT keeps integer literals as TINYINT..BIGINT; a literal such as 110.0 becomes
# DECIMAL(3,0), and integers beyond BIGINT become DECIMAL too, so neither counts.
_IS_INTEGER = "IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_IS_NUMBER = "RLIKE '^(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL)'"
_TEXT = "variant_get(member, '$', 'string')"


def _member(record_sql: str, key: str, *cases: tuple[str, str]) -> str:
    """The member under ``key``, looked up once: each of ``cases`` tests its JSON kind and reads ``member``."""
    # Asking for the kind again in the next case costs less than a lambda function that keeps it.
    read = " ".join(f"WHEN schema_of_variant(member) {test} THEN {typed}" for test, typed in cases)
    return f"element_at(transform(array(variant_get({record_sql}, '$.{key}')), member -> CASE {read} END), 1)"


def _string_member(record_sql: str, key: str) -> str:
    return _member(record_sql, key, ("= 'STRING'", _TEXT))


def _integer_member(record_sql: str, key: str, text_allowed: bool) -> str:
    text = [("= 'STRING'", f"try_cast({_TEXT} AS BIGINT)")] if text_allowed else []
    return _member(record_sql, key, (_IS_INTEGER, "try_variant_get(member, '$', 'bigint')"), *text)


def _double_member(record_sql: str, key: str) -> str:
    # A cast would also take hexadecimal numbers, Java's type suffixes and words for infinity.
    text = f"try_cast(regexp_extract({_TEXT}, '{_NUMBER}', 1) AS DOUBLE)"
    return _member(record_sql, key, ("= 'STRING'", text), (_IS_NUMBER, "try_variant_get(member, '$', 'double')"))


def _boolean_member(record_sql: str, key: str) -> str:
    text = f"CASE {_TEXT} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return _member(record_sql, key, ("= 'BOOLEAN'", "variant_get(member, '$', 'boolean')"), ("= 'STRING'", text))


def _first(record: str, field: str, member_sql) -> Column:
    rec = f"`{record}`"
    return F.expr("coalesce(" + ", ".join(member_sql(rec, key) for key in FIELD_KEYS[field]) + ")")


def symbol(record: str = RECORD) -> Column:
    """JSON text under ``s``, else ``symbol``, unchanged; NULL if neither is a JSON string."""
    return _first(record, "symbol", _string_member)


def trade_id(record: str = RECORD) -> Column:
    """Integer under ``t``, else ``trade_id``, written as a JSON number or as text."""
    return _first(record, "trade_id", lambda r, k: _integer_member(r, k, text_allowed=True))


def price(record: str = RECORD) -> Column:
    """JSON number or numeric text under ``p``, else ``price``; the text NaN gives NaN."""
    return _first(record, "price", _double_member)


def quantity(record: str = RECORD) -> Column:
    """JSON number or numeric text under ``q``, else ``quantity``."""
    return _first(record, "quantity", _double_member)


def trade_time_millis(record: str = RECORD) -> Column:
    """JSON integer under ``T``, else ``trade_time``: epoch milliseconds, unchecked."""
    return _first(record, "trade_time", lambda r, k: _integer_member(r, k, text_allowed=False))


def trade_ts(record: str = RECORD) -> Column:
    """The trade time as a timestamp; NULL outside years 1 to 9999."""
    return F.element_at(F.transform(F.array(trade_time_millis(record)), millis_to_timestamp), 1)


def is_buyer_maker(record: str = RECORD) -> Column:
    """``true``/``false`` under ``m``, else ``is_buyer_maker``, as JSON or as text."""
    return _first(record, "is_buyer_maker", _boolean_member)
