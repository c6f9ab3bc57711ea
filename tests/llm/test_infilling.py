"""Fill-in-the-middle examples against a plain computation on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm.infilling import MultibyteIndex, fill_in_middle, restored_text

PIECES = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def expected(doc_id, text, unit):
    text = text or ""
    pieces = re.findall(PIECES[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return text, "plain", len(pieces), None, None
    low, high = sorted((one % (len(pieces) + 1), two % (len(pieces) + 1)))
    before, middle, after = ("".join(p) for p in (pieces[:low], pieces[low:high], pieces[high:]))
    if order % 100 < 50:
        return f"<S>{after}<P>{before}<M>{middle}", "spm", len(pieces), len(before), len(middle)
    return f"<P>{before}<S>{after}<M>{middle}", "psm", len(pieces), len(before), len(middle)


@pytest.mark.parametrize("unit", ["line", "character"])
def test_examples_equal_plain_cuts_and_restore_the_text(spark, unit):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n", "no line feed", "a<P>b\nc", "<", "<P", "ends\n", "x" * 300_000 + "\né"]
    texts += ["".join(rng.choice("aß漢😀<>PSM \n") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows = [(i // 2, text, "kept", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, unit_count int")
    found = fill_in_middle(docs, unit=unit).withColumn("restored", restored_text(F.col("infill_text"), F.col("infill_form")))
    assert found.columns == ["doc_id", "text", "source", "infill_text", "infill_form", "unit_count", "prefix_chars", "middle_chars", "restored"]
    got = sorted((tuple(row) for row in found.drop("source").collect()), key=str)
    assert got == sorted(((i, text, *expected(i, text, unit), text or "") for i, text, *_ in rows), key=str)


def test_shares_of_plain_and_suffix_first_rows(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {row["infill_form"]: row["count"] for row in fill_in_middle(docs, percent=50, suffix_first_percent=100).groupBy("infill_form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 150 < forms["plain"] < 250


def test_an_empty_table_gives_an_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_index_converts_both_ways():
    text = "aé漢😀b" * 3
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    index, cuts = MultibyteIndex.of(data), np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in cuts])
    assert index.bytes(cuts).tolist() == places.tolist() and index.chars(places).tolist() == cuts.tolist()


@pytest.mark.parametrize("markers", [("<P>", "<S>", ""), ("<P<", "<S>", "<M>"), ("<P", "<P>", "<M>"), ("<P>", "<P>", "<M>")])
def test_markers_that_could_be_misread_are_refused(spark, markers):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string"), markers=markers)
