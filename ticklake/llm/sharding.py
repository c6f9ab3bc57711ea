"""Shuffle a table uniformly into shards of exact size.

A uniform shuffle of all rows sends a random number of rows from each input partition to
each shard.  Those numbers, the *communication matrix*, follow a multivariate
hypergeometric law and can be drawn before any row moves.  Each partition then deals its
rows out at random by its line of the matrix, and each shard orders what it receives at
random.  Shard sizes differ by at most one row, and every arrangement is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import stored

# Rows that one task orders within a shard.
ORDERED_ROWS = 100_000

# Tries of the rejection sampler; each succeeds with a chance of at least 1/5.
TRIES = 400


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _ln_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, Stirling's series beyond."""
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.greatest(n, F.lit(0)).cast("int")).cast("double"))).otherwise(series)


def hypergeometric(marked: Column, total: Column, drawn: Column, *key: Column) -> Column:
    """How many of ``marked`` items are among ``drawn`` ones out of ``total``, at random.

    The number is fixed by ``key``.  Candidates come from an envelope that covers every
    log-concave law, flat around the mode and exponential beyond, and are accepted by
    the exact weights.
    """

    def from_bounds(b: Column) -> Column:
        k, n, d = b["marked"], b["total"], b["drawn"]

        def ln_weight(x: Column) -> Column:
            return -(_ln_factorial(x) + _ln_factorial(k - x) + _ln_factorial(d - x) + _ln_factorial(n - k - d + x))

        scale = _ln_factorial(k) + _ln_factorial(n - k) + _ln_factorial(d) + _ln_factorial(n - d) - _ln_factorial(n)
        mode = F.floor((d + 1.0) * (k + 1.0) / (n + 2.0)).cast("bigint")

        def from_mode(m: Column) -> Column:
            peak = F.exp(F.least(F.lit(0.0), ln_weight(m["mode"]) + scale))

            def from_peak(s: Column) -> Column:
                p, top, flat = s["peak"], s["top"], 1 + s["peak"] / 2

                def attempt(found: Column, number: Column) -> Column:
                    u, v, accept, side = (
                        (F.shiftrightunsigned(F.xxhash64(*key, number, F.lit(i)), 11) + 0.5) / float(1 << 53) for i in range(4)
                    )
                    distance = F.when(u <= flat / (1 + flat), v * flat / p).otherwise((flat - F.log(v)) / p)

                    def judged(y: Column) -> Column:
                        x = s["mode"] + F.when(side < 0.5, -1).otherwise(1) * F.round(y).cast("bigint")
                        possible = (x >= 0) & (x >= d + k - n) & (x <= k) & (x <= d)
                        return F.when(possible, F.when(F.log(accept) + F.least(F.lit(0.0), flat - p * y) <= ln_weight(x) - top, x))

                    return F.when(found.isNotNull(), found).otherwise(_let(distance, judged))

                return F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("bigint"), attempt)

            return _let(F.struct(m["mode"].alias("mode"), ln_weight(m["mode"]).alias("top"), peak.alias("peak")), from_peak)

        return _let(F.struct(mode.alias("mode")), from_mode)

    return _let(F.struct(marked.alias("marked"), total.alias("total"), drawn.alias("drawn")), from_bounds)


def communication_matrix(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Draw how many rows each source sends to each shard.

    ``sources`` has one row per partition: ``source`` and its number of rows ``n``.
    Returns ``source`` and ``sent``, an array with one number per shard.  The sources are
    halved again and again; each halving draws what the first half sends, so the work
    grows with the number of sources and not with its square.
    """
    listed = sources.agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"), F.sum("n").alias("total"))
    base, extra = F.floor(F.col("total") / shards).cast("bigint"), F.col("total") % shards
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: base + F.when(i < extra, 1).otherwise(0))
    nodes = listed.where("total > 0").select("sources", room.alias("room"), F.lit(1).cast("bigint").alias("node"))
    halvings = max(0, (sources.count() - 1).bit_length())
    for _ in range(halvings):
        half = F.ceil(F.size("sources") / 2).cast("int")
        add = lambda total, x: total + x
        zero = F.lit(0).cast("bigint")
        first = F.slice("sources", F.lit(1), half)
        start = F.struct(
            F.aggregate("room", zero, add).alias("total"),
            F.aggregate(F.transform(first, lambda s: s["n"]), zero, add).alias("drawn"),
            F.array().cast("array<bigint>").alias("sent"),
        )

        def send(state: Column, places: Column) -> Column:
            number = hypergeometric(places, state["total"], state["drawn"], F.lit(seed), F.col("node"), F.size(state["sent"]))
            return _let(
                number,
                lambda x: F.struct(
                    (state["total"] - places).alias("total"), (state["drawn"] - x).alias("drawn"), F.concat(state["sent"], F.array(x)).alias("sent")
                ),
            )

        drawn = nodes.withColumn("sent", F.aggregate("room", start, send, lambda state: state["sent"]))
        rest = F.slice("sources", half + 1, F.size("sources"))
        halves = F.array(
            F.struct(first.alias("sources"), F.col("sent").alias("room"), (F.col("node") * 2).alias("node")),
            F.struct(rest.alias("sources"), F.zip_with("room", "sent", lambda a, b: a - b).alias("room"), (F.col("node") * 2 + 1).alias("node")),
        )
        nodes = drawn.select(F.explode(halves).alias("h")).select("h.*").where(F.size("sources") > 0)
    return nodes.select(F.col("sources")[0]["source"].alias("source"), F.col("room").alias("sent"))


def shuffle_into_shards(df: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, a row's place in its shard (from 0, without gaps).

    Shard sizes differ by at most one.  Any rows will do: equal ones are dealt like others,
    and an empty table stays empty.  Columns of ``df`` named like the new ones are replaced.
    The rows and their random numbers are stored first, so a task that runs again deals
    the same way.
    """
    columns = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    rows = df.select(
        F.struct(*columns).alias("row"), F.spark_partition_id().alias("source"), F.rand(seed).alias("deal"), F.rand(seed + 1).alias("place")
    )
    rows = stored(rows, "rows")
    sources = stored(rows.groupBy("source").agg(F.count("*").alias("n")), "sources")
    matrix = stored(communication_matrix(sources, shards, seed), "matrix")

    # Deal each partition's rows, in random order, by its line of the matrix.
    dealt = rows.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("deal"))).join(matrix, "source")
    left = F.aggregate(
        "sent",
        F.struct(F.col("rank").cast("bigint").alias("rank"), F.lit(0).alias("shard")),
        lambda s, n: F.when(s["rank"] > n, F.struct((s["rank"] - n).alias("rank"), (s["shard"] + 1).alias("shard"))).otherwise(
            F.struct(F.lit(0).cast("bigint").alias("rank"), s["shard"].alias("shard"))
        ),
        lambda s: s["shard"],
    )
    total = sources.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    blocks = total // shards // ORDERED_ROWS + 1
    dealt = stored(dealt.select("row", "place", left.alias("shard"), F.floor(F.col("place") * blocks).alias("block")), "dealt")

    # Order each shard at random: blocks of random numbers in turn, rows within a block.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("place"))
    placed = dealt.withColumn("own", own).join(before, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("own") - 1).alias("slot"))
