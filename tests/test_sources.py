"""Landing-folder scans and JSON-lines round trips on files the tests write."""

import math
import os

from pyspark.sql import functions as F
from ticklake.operators.ticks import normalize_ticks
from ticklake.sources.landing import file_name, scan_jsonl, with_lineage

# Made-up landed lines: blank, white space only (spaces, a tab), junk and a long record.
LINES = ['{"s":"AAA","t":1}', "", "   ", "\t", "not json", '  {"s":"BBB","t":2}  ', '{"x_note":"' + "y" * 7000 + '"}']


def test_scan_keeps_every_non_blank_line_unchanged(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "ticks-1.json"), "w") as out:
        out.write("\n".join(LINES) + "\n")
    with open(os.path.join(folder, "ticks-2.json"), "w") as out:
        out.write(LINES[0] + "\n")
    got = sorted(r["value"] for r in scan_jsonl(spark, folder).collect())
    assert got == sorted([LINES[0], LINES[4], LINES[5], LINES[6], LINES[0]])
    lineage = with_lineage(scan_jsonl(spark, folder)).groupBy(file_name(F.col("_ingest_file")).alias("f")).count()
    assert dict(lineage.collect()) == {"ticks-1.json": 4, "ticks-2.json": 1}
