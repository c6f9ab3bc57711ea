"""ticklake: market trade ticks to candles and market summaries on Apache Spark.

Layers, in the order a refresh builds them:

    landing/*.json -> bronze_ticks -> silver_trades -> silver_ohlc_1m -+-> gold_daily_summary
                      (stream)        (stream)         (batch)         +-> gold_moving_avgs

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch reads and streams and runs
inside whole-stage code generation.  I/O sits at the edges, in ``sources`` and
``streaming``; ``plans`` strings the layers together.
"""

__version__ = "0.1.0"
