"""Named data-quality rules: a rule is a SQL predicate over the typed trade columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three rules every silver trade must pass, by name.  NaN and +Infinity are
# greater than 0 in Spark, and an empty symbol is not NULL, so both pass.
QUALITY_RULES: dict[str, str] = {
    "valid_price": "price > 0",
    "valid_quantity": "quantity > 0",
    "has_symbol": "symbol IS NOT NULL",
}

# For trades joined with their symbol's price band.  A symbol without a band, new since the
# bands were set, may have any finite price.
PRICE_BAND_RULE: dict[str, str] = {
    "price_in_band": "price < double('Infinity') AND (band_low IS NULL OR price BETWEEN band_low AND band_high)",
}


def passes(predicate: str) -> Column:
    """TRUE when the rule holds; a rule that evaluates to NULL fails."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def passes_all(rules: Mapping[str, str] = QUALITY_RULES) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & passes(predicate)
    return cond
