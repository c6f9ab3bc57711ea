"""Typing landed records, normalizing them, counting them and writing wire ticks."""

import decimal
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts
from ticklake.functions.wire import _fixed_text
from ticklake.operators import ticks as tk

# Made-up landed lines, odd ones included.
LINES = [
    '{"e":"trade","E":1704067200000,"s":"AAA","t":1,"p":"100.00","q":"1.000000","T":1704067200000,"m":false,"M":true}',
    '{"e": "trade", "E": 1704067200000, "s": "AAA", "t": "2", "p": "NaN", "q": "0.5", "T": 1704067200001, "m": "true", "M": true}',
    '{"symbol":"BBB","trade_id":3,"price":10.5,"quantity":2,"trade_time":1704067260000,"is_buyer_maker":true,"ingest_time":"2024-01-01T00:00:01.250000+00:00"}',
    '{"s":"CCC","t":1.5,"p":"abc","q":true,"T":"1704067200000","m":1}',
    '{"s":null,"symbol":"DDD","t":null,"trade_id":4,"T":1704067200,"x_note":"' + "x" * 300 + '"}',
    '{"s":5,"p":-1,"T":999999999999999999}',
    '{"e":"trade","s":"EEE","t":7',
    "[1,2]",
    "null",
    "{}",
    "not json",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_parse_trades_types_both_shapes_and_odd_records(lines):
    got = [tuple(r) for r in tk.parse_trades(lines).collect()]
    assert got[0] == ("AAA", 1, 100.0, 1.0, ts(1).replace(tzinfo=None), False)
    sym, tid, price, qty, when, maker = got[1]
    assert (sym, tid, qty, maker) == ("AAA", 2, 0.5, True) and price != price
    assert got[2] == ("BBB", 3, 10.5, 2.0, ts(1, 0, 1).replace(tzinfo=None), True)
    # A fraction is no trade id, text is no time, a number is no flag, a boolean no quantity.
    assert got[3] == ("CCC", None, None, None, None, None)
    # JSON null does not count: the long key is used.  Seconds read as milliseconds land in 1970.
    assert got[4][:2] == ("DDD", 4) and got[4][4].year == 1970
    # A number is no symbol; a time beyond year 9999 is NULL.
    assert got[5] == (None, None, -1.0, None, None, None)
    for row in got[6:]:
        assert row == (None,) * 6


def test_normalize_keeps_epoch_millis_and_adds_utc_ingest_time(lines):
    rows = tk.normalize_ticks(lines).collect()
    assert rows[0]["trade_time"] == 1704067200000
    assert rows[4]["trade_time"] == 1704067200
    assert rows[5]["trade_time"] == 999999999999999999
    assert rows[3]["trade_time"] is None
    assert all(r["ingest_time"].endswith("+00:00") and len(r["ingest_time"]) == 32 for r in rows)


def test_normalized_record_parses_to_the_same_fields(spark, lines):
    normalized = tk.normalize_ticks(lines)
    again = tk.parse_trades(normalized.select(F.to_json(F.struct(*normalized.columns), {"ignoreNullFields": "false"}).alias("value")))
    first = tk.parse_trades(lines)
    assert [tuple(map(str, r)) for r in again.collect()] == [tuple(map(str, r)) for r in first.collect()]


def test_count_by_symbol_keeps_null_group_first(lines):
    rows = [tuple(r) for r in tk.count_by_symbol(lines).collect()]
    assert rows[0] == (None, 6)
    assert rows[1:] == [("AAA", 2), ("BBB", 1), ("CCC", 1), ("DDD", 1)]
    assert sum(c for _, c in rows) == len(LINES)


def test_landing_fields_fold_kinds_per_key(lines):
    got = dict(tk.landing_fields(lines).collect())
    assert got["p"] == "mixed"
    assert got["x_note"] == "string"
    assert got["t"] == "mixed"
    assert got["T"] == "mixed"
    assert got["E"] == "integer"
    assert got["trade_time"] == "integer"
    assert got["price"] == "number"
    assert got["M"] == "boolean"
    assert got["e"] == "string"
    assert got["trade_id"] == "integer"
    assert "E" in got and "e" in got


@pytest.mark.parametrize(
    "value,places,text",
    [
        (1.005, 2, "1.00"),
        (0.125, 2, "0.13"),
        (1.5, 2, "1.50"),
        (-0.001, 2, "0.00"),
        (-1.005, 2, "-1.00"),
        (2.675, 2, "2.67"),
        (61273.745, 2, "61273.75"),
        (0.0000005, 6, "0.000000"),
        (0.0000015, 6, "0.000002"),
        (1e22, 2, "10000000000000000000000.00"),
        (7.445, 2, "7.45"),
    ],
)
def test_fixed_point_text_rounds_the_exact_binary_value(value, places, text):
    exact = decimal.Decimal(value).quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)
    assert _fixed_text(value, decimal.Decimal(1).scaleb(-places)) == text
    assert decimal.Decimal(text) == abs(exact) if exact.is_zero() else decimal.Decimal(text) == exact


def test_encode_wire_ticks_and_parse_round_trip(spark):
    rows = [
        (1, "AAA", 100.5, 1.25, ts(1, 0, 0, 0, 5), False),
        (None, None, None, None, None, None),
        (3, "a\"b", float("nan"), float("inf"), ts(2), True),
    ]
    trades = spark.createDataFrame(rows, "trade_id bigint, symbol string, price double, quantity double, trade_ts timestamp, is_buyer_maker boolean")
    lines = [r["line"] for r in tk.encode_wire_ticks(trades).collect()]
    assert lines[0] == '{"e":"trade","E":1704067200005,"s":"AAA","t":1,"p":"100.50","q":"1.250000","T":1704067200005,"m":false,"M":true}'
    assert lines[1] == '{"e":"trade","E":null,"s":null,"t":null,"p":null,"q":null,"T":null,"m":null,"M":true}'
    assert json.loads(lines[2])["p"] == "NaN" and json.loads(lines[2])["q"] == "Infinity"
    back = tk.parse_trades(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    for orig, parsed in zip(trades.collect(), back):
        assert (parsed["symbol"], parsed["trade_id"], parsed["trade_ts"], parsed["is_buyer_maker"]) == (
            orig["symbol"], orig["trade_id"], orig["trade_ts"], orig["is_buyer_maker"]
        )


def test_order_ticks_sorts_nulls_first(spark):
    rows = [(2, "B", 1.0, 1.0, ts(1), True), (1, "B", 1.0, 1.0, ts(1), True), (5, None, 1.0, 1.0, ts(1), True),
            (9, "A", 1.0, 1.0, None, True), (None, "B", 1.0, 1.0, ts(1), True)]
    trades = spark.createDataFrame(rows, "trade_id bigint, symbol string, price double, quantity double, trade_ts timestamp, is_buyer_maker boolean")
    got = [(r["trade_id"], r["symbol"]) for r in tk.order_ticks(trades).collect()]
    assert got == [(9, "A"), (5, None), (None, "B"), (1, "B"), (2, "B")]


def test_integers_must_be_written_as_integers(spark):
    # A fraction written as 110.0 is neither a trade id nor a trade time.
    lines = spark.createDataFrame([('{"s":"A","t":110.0,"T":1704067200000.0,"p":1,"q":2}',)], "value string")
    row = tk.parse_trades(lines).first()
    assert (row["symbol"], row["trade_id"], row["trade_ts"], row["price"], row["quantity"]) == ("A", None, None, 1.0, 2.0)
    assert dict(tk.landing_fields(lines).collect()) == {"s": "string", "t": "number", "T": "number", "p": "integer", "q": "integer"}


def test_fixed_point_text_in_spark_matches_exact_decimal_rounding(spark):
    import random

    from ticklake.functions.wire import fixed_point_text

    rng = random.Random(11)
    values = [0.0, -0.0, 1.005, -1.005, 0.125, -0.125, 2.675, 7.445, 1e-320, 5e-7, 1.5e-6, 123456789.0000005, 9.9e13, 1e22, -3.3e15]
    for _ in range(3000):
        places = rng.choice([2, 3, 4, 6, 8])
        base = rng.randint(0, 10**7)
        values.append((base + 0.5) / 10 ** (places + 1 - rng.choice([0, 1])))  # exact-looking ties
        values.append(rng.uniform(-1e6, 1e6))
        values.append(rng.lognormvariate(0, 8))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 6):
        got = [r[0] for r in df.select(fixed_point_text(F.col("x"), places)).collect()]
        quantum = decimal.Decimal(1).scaleb(-places)
        want = [_fixed_text(v, quantum) for v in values]
        assert got == want


def test_text_after_the_record_and_program_number_forms_are_rejected(spark):
    lines = ['{"s":"A","t":1} trailing', '{"s":"A","t":1} {"s":"B","t":2}', '{"s":"A","p":"1.5d","q":"0x1p3"}', ' {"s":"A","p":"1.5e1","q":"NaN"} ']
    rows = tk.parse_trades(spark.createDataFrame([(x,) for x in lines], "value string"), "value").select("symbol", "trade_id", "price", "quantity").collect()
    assert [tuple(r) for r in rows[:3]] == [(None,) * 4, (None,) * 4, ("A", None, None, None)]
    assert rows[3]["price"] == 15.0 and rows[3]["quantity"] != rows[3]["quantity"]


def test_what_follows_a_record_or_a_number_is_no_part_of_it(spark):
    # Made-up lines: members and objects behind the record, and price texts that only a cast would take.
    lines = ['{"s":"A","t":1},"x":1', '{"s":"A"}],[{"s":"B"}', '{"s":"A","p":"1.5d\\t"}', '{"s":"A","p":"Infinity"}', '{"s":"A","p":" -.5e1 "}']
    got = tk.parse_trades(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert [(row["symbol"], row["price"]) for row in got] == [(None, None), (None, None), ("A", None), ("A", None), ("A", -5.0)]
