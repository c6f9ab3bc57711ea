"""Find credentials in texts: certain ones alone, weak ones by the parts that go with them.

A password assignment, a cloud access key or a long hexadecimal string is a finding by
itself.  Other parts of a credential mean little alone: an account identifier, an opaque
mixed-case string, an endpoint.  They are linked along the text: an identifier and a
secret that lie within one scope report each other, and an endpoint is reported where
both are near.  Every text is scanned whole, in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, part it plays in a credential, pattern, least length and the group it applies to.
# Kinds found alone, in their reporting order.
CERTAIN = (
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", "secret", r"[0-9a-f]{24,}", 24, 0),
)
# Kinds that count only beside their complement.
WEAK = (
    ("ident", "identifier", r"""(?i)\b(?:client|account|tenant|user|key)_?id["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{6,}""", 0, 0),
    ("opaque", "secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 0),
    ("endpoint", "endpoint", r"(?i)\b(?:https?|wss|amqps?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3)://[^\s\"'<>]+", 0, 0),
)
KINDS = CERTAIN + WEAK

# Code points between two parts of one credential.
SCOPE = 200

SPAN = "array<struct<start:bigint,order:int,end:bigint,kind:string,part:string>>"


def _spans(text: Column, order: int) -> Column:
    """Where one kind's pattern matches, leftmost first and without overlap."""
    kind, part, pattern, least, group = KINDS[order]
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("long"), F.transform(tested, F.length).alias("tested"))

    def step(state: Column, at: Column) -> Column:
        start = state["end"] + at["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + at["long"]).alias("end"), F.lit(kind).alias("kind"), F.lit(part).alias("part"))
        return F.struct(
            (start + F.coalesce(at["long"], F.lit(0))).alias("end"),
            F.when(at["tested"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, start, step, lambda state: state["spans"])).otherwise(F.array().cast(SPAN))


def _beside(spans: Column, backwards: bool) -> Column:
    """For each span in order, the nearest edge of each part met before it."""
    parts = ("identifier", "secret", "endpoint")

    def step(state: Column, span: Column) -> Column:
        edge = span["start"] if backwards else span["end"]
        nearer = F.least if backwards else F.greatest
        seen = F.struct(*(state["seen"][p].alias(p) for p in parts))
        after = F.struct(*(F.when(span["part"] == p, nearer(edge, F.coalesce(state["seen"][p], edge))).otherwise(state["seen"][p]).alias(p) for p in parts))
        return F.struct(after.alias("seen"), F.concat(state["all"], F.array(seen)).alias("all"))

    nothing = F.struct(*(F.lit(None).cast("bigint").alias(p) for p in parts))
    none = F.array().cast("array<struct<identifier:bigint,secret:bigint,endpoint:bigint>>")
    found = F.aggregate(F.reverse(spans) if backwards else spans, F.struct(nothing.alias("seen"), none.alias("all")), step, lambda state: state["all"])
    return F.reverse(found) if backwards else found


def _linked(spans: Column, scope: int) -> Column:
    """Keep certain spans, and weak ones whose complement lies within ``scope``."""
    joined = F.arrays_zip(spans.alias("span"), _beside(spans, False).alias("before"), _beside(spans, True).alias("after"))

    def near(at: Column, part: str) -> Column:
        before = at["span"]["start"] - at["before"][part] <= scope
        after = at["after"][part] - at["span"]["end"] <= scope
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    def reported(at: Column) -> Column:
        part = at["span"]["part"]
        return (
            (at["span"]["order"] < len(CERTAIN))
            | ((part == "identifier") & near(at, "secret"))
            | ((part == "secret") & near(at, "identifier"))
            | ((part == "endpoint") & near(at, "identifier") & near(at, "secret"))
        )

    return F.transform(F.filter(joined, reported), lambda at: at["span"])


def secret_spans(text: Column, scope: int = SCOPE) -> Column:
    """The findings in a text, by start and then kind; none for a null or empty text.

    Each has ``start`` and ``end`` in code points (end exclusive), ``kind``, the ``part``
    it plays, and ``order``, the position of its kind among all kinds.
    """
    text = F.coalesce(text, F.lit(""))
    spans = F.array_sort(F.concat(*(_spans(text, order) for order in range(len(KINDS)))))
    return _linked(spans, scope)


def find_secrets(docs: DataFrame, text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``secret_spans`` to every row; a column of that name is replaced."""
    # One pass over the text tells rows without any part; only the others are searched kind by kind.
    any_part = "|".join(f"(?:{pattern.removeprefix('(?i)')})" if not pattern.startswith("(?i)") else f"(?i:{pattern.removeprefix('(?i)')})" for _, _, pattern, _, _ in KINDS[:-1])
    spans = F.when(F.col(text_column).rlike(any_part), secret_spans(F.col(text_column), scope)).otherwise(F.array().cast(SPAN))
    return docs.withColumn("secret_spans", spans)


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """Replace every finding in the texts by ``mask``; overlapping findings become one mask.

    All rows and columns stay.  A row's ``n_chars``, if there is one, follows its text.
    """
    text = F.col(text_column)

    def step(state: Column, span: Column) -> Column:
        clear = F.substring(text, (state["end"] + 1).cast("int"), (span["start"] - state["end"]).cast("int"))
        pieces = F.when(span["start"] >= state["end"], F.concat(state["pieces"], F.array(clear, F.lit(mask)))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), pieces.alias("pieces"))

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<string>").alias("pieces"))
    rest = lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(text, (state["end"] + 1).cast("int"), F.length(text)))
    masked = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, step, rest)).otherwise(text)
    found = find_secrets(docs, text_column, scope).withColumn(text_column, masked)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)
