"""Reference SQL (DuckDB dialect) stating what each batch job returns.

The statements in ``sql/`` read the input tables as views named after them
(``trades``, ``tick_lines``, ``feed_messages``, ``watchlist``) and return the
rows the matching job returns.  Tests run them with DuckDB and compare.
Jobs whose result depends on the clock, on file layout or on float formatting
ties have no statement.

Statement names say what they compute; for example ``minute_candles`` is the
reference for :func:`ticklake.plans.jobs.minute_candles`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

@cache
def statement(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()
