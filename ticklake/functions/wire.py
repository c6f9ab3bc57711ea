"""The exchange's wire tick format, written from typed trades."""

from __future__ import annotations

import decimal
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_CONTEXT = decimal.Context(prec=1200, rounding=decimal.ROUND_HALF_UP)


def _fixed_text(x: float, quantum: decimal.Decimal) -> str | None:
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    d = decimal.Decimal(x).quantize(quantum, context=_CONTEXT)
    if d.is_zero():
        d = abs(d)
    return format(d, "f")


def _fixed_point_udf(places: int):
    quantum = decimal.Decimal(1).scaleb(-places)

    @pandas_udf("string")
    def fixed_point(values: pd.Series) -> pd.Series:
        return pd.Series([_fixed_text(x, quantum) for x in values.tolist()], dtype=object)

    return fixed_point


_FIXED = {}

# Veltkamp splitting constant, 2**27 + 1: splits a double into two 26-bit halves
# whose products are exact.
_SPLIT = 134217729.0

# Below this, |x| * 10**places and its rounding error are both exact doubles.
_EXACT_LIMIT = 2.0**53


def _split(v):
    c = v * _SPLIT
    high = c - (c - v)
    return high, v - high


def _split_constant(value: float) -> tuple[float, float]:
    c = value * _SPLIT
    high = c - (c - value)
    return high, value - high


def _rounded_units(magnitude: Column, places: int) -> tuple[Column, Column]:
    """``round_half_up(|x| * 10**places)`` of the exact value, as a bigint, and whether it is exact.

    Dekker's product gives ``|x| * 10**places == hi + lo`` exactly, with ``hi`` the
    rounded product.  Comparing ``(hi - floor(hi) - 0.5) + lo`` with zero then
    decides the rounding exactly: each step is exact or keeps the sign.
    """
    scale = float(10**places)
    scale_hi, scale_lo = _split_constant(scale)
    exact = magnitude * F.lit(scale) < F.lit(_EXACT_LIMIT)
    # Out-of-range, NaN and infinite inputs are replaced by 0 so no step can overflow.
    magnitude = F.when(exact, magnitude).otherwise(F.lit(0.0))
    hi = magnitude * F.lit(scale)
    m_hi, m_lo = _split(magnitude)
    lo = ((m_hi * F.lit(scale_hi) - hi) + m_hi * F.lit(scale_lo) + m_lo * F.lit(scale_hi)) + m_lo * F.lit(scale_lo)
    whole = F.floor(hi)
    above_half = ((hi - whole) - F.lit(0.5)) + lo
    units = whole + F.when(above_half >= 0, 1).otherwise(0)
    return units, exact


def needs_python(col: Column, places: int) -> Column:
    """TRUE for finite values too large for the JVM-side exact rounding at ``places``."""
    finite = ~F.isnan(col) & (F.abs(col) != float("inf"))
    return F.coalesce(finite & (F.abs(col) * F.lit(float(10**places)) >= F.lit(_EXACT_LIMIT)), F.lit(False))


def _units_text(units: Column, negative: Column, places: int) -> Column:
    """Plain decimal text of ``units / 10**places`` with its sign; a zero has no sign."""
    scale = 10**places
    whole = (units / F.lit(scale)).cast("bigint") if places else units
    text = F.concat(whole.cast("string"), F.lit("."), F.lpad(F.pmod(units, F.lit(scale)).cast("string"), places, "0"))
    return F.when(negative & (units > 0), F.concat(F.lit("-"), text)).otherwise(text)


def with_fixed_point_text(df: DataFrame, columns: dict, python_fallback: bool = True) -> DataFrame:
    """Add, for each ``source -> (target, places)``, the text of :func:`fixed_point_text`.

    The exact rounding runs in one projection and the text is built in the next,
    so each value is rounded once however often the text refers to it.
    """
    rounded = df
    for source, (target, places) in columns.items():
        units, exact = _rounded_units(F.abs(F.col(source)), places)
        rounded = rounded.withColumn(f"_{target}_units", units).withColumn(f"_{target}_exact", exact)
    out = rounded
    for source, (target, places) in columns.items():
        col = F.col(source)
        units, exact = F.col(f"_{target}_units"), F.col(f"_{target}_exact")
        text = (
            F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(col), F.lit("NaN"))
            .when(col == float("inf"), F.lit("Infinity"))
            .when(col == float("-inf"), F.lit("-Infinity"))
            .when(exact, _units_text(units, col < 0, places))
        )
        if python_fallback:
            if places not in _FIXED:
                _FIXED[places] = _fixed_point_udf(places)
            finite = ~F.isnan(col) & (F.abs(col) != float("inf"))
            text = text.otherwise(_FIXED[places](F.when(finite & ~exact, col)))
        out = out.withColumn(target, text)
    return out.drop(*[c for _, (t, _) in columns.items() for c in (f"_{t}_units", f"_{t}_exact")])


def fixed_point_text(col: Column, places: int) -> Column:
    """A double as plain decimal text rounded half away from zero to ``places`` places.

    Rounding applies to the double's exact binary value (1.005 is slightly below
    1.005 and gives 1.00), trailing zeros stay (1.5 gives 1.50), there is no
    exponent and a zero result has no sign.  NULL stays NULL; NaN and infinities
    give ``NaN``, ``Infinity`` and ``-Infinity``.

    Spark's double-to-decimal cast goes through the shortest decimal text, not
    the exact value, so the rounding is done in double arithmetic with an
    error-free product, inside the JVM.  Only magnitudes whose scaled value
    reaches 2**53 (see :func:`needs_python`) go to Python's ``decimal``, in an
    Arrow-batched pandas UDF.  For whole DataFrames prefer
    :func:`with_fixed_point_text`, which rounds each value once.
    """
    if places not in _FIXED:
        _FIXED[places] = _fixed_point_udf(places)
    units, exact = _rounded_units(F.abs(col), places)
    finite = ~F.isnan(col) & (F.abs(col) != float("inf"))
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Infinity"))
        .when(col == float("-inf"), F.lit("-Infinity"))
        .when(exact, _units_text(units, col < 0, places))
        .otherwise(_FIXED[places](F.when(finite & ~exact, col)))
    )


def wire_tick_json(
    symbol: Column,
    trade_id: Column,
    price_text: Column,
    quantity_text: Column,
    trade_ts: Column,
    is_buyer_maker: Column,
) -> Column:
    """One compact wire tick: keys e, E, s, t, p, q, T, m, M in that order.

    E and T are the trade time in epoch milliseconds, p and q the fixed-point
    texts, M is always true, and a NULL input gives JSON null under its key.
    """
    millis = F.unix_millis(trade_ts)
    tick = F.struct(
        F.lit("trade").alias("e"),
        millis.alias("E"),
        symbol.alias("s"),
        trade_id.alias("t"),
        price_text.alias("p"),
        quantity_text.alias("q"),
        millis.alias("T"),
        is_buyer_maker.alias("m"),
        F.lit(True).alias("M"),
    )
    return F.to_json(tick, {"ignoreNullFields": "false"})
