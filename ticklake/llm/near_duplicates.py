"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Documents are compared by their sets of distinct word shingles.  Equal sets form one
*class* first, so thousands of copies cost as much as one.  A class gets one signature:
its shingle keys are dealt into bins by their leading bits and each bin keeps its
smallest key; an empty bin takes the value of the first filled bin in an order fixed per
bin, the same for all documents.  Bands of the signature name buckets.

Large buckets are compared by stars, one member with each of the others, never in all
pairs; the member differs from bucket to bucket, and a document lies in many.  Where a large
bucket still holds several components afterwards, its members are dealt into finer buckets
and compared again.  Members that even then share a large bucket with other components,
such as letters written from one form, are joined exactly: two similar sets have one of
their rarest shingles in common, so each set is looked up by those alone.  Each candidate
is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.graph import components
from ticklake.llm.staging import stored
from ticklake.llm.words import mix, shingles, words

# Buckets with up to this many classes are compared in full, larger ones by stars.
SMALL = 8
# Turns of comparing, each over finer buckets.
TURNS = 3
# Documents compared with one centre in one task.
BLOCK = 500
# Counters that tell which shingles are common; shingles share them by hash, so that their
# number is bounded.  Only the speed depends on them.
COUNTERS = 1 << 21


@lru_cache(maxsize=2)
def _bin_orders(bins: int) -> np.ndarray:
    """For each bin, the rank of every bin in the order in which it borrows, itself first."""
    order = np.random.default_rng(20240229).random((bins, bins))
    np.fill_diagonal(order, -1.0)
    return order.argsort(axis=1).argsort(axis=1)


def _signature(keys: np.ndarray, edges: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest of the sorted ``keys`` in each bin; empty bins borrow."""
    at = np.searchsorted(keys, edges)
    filled = at[:-1] < at[1:]
    filled[-1] |= at[-2] < len(keys)
    if filled.all():
        return keys[at[:-1]]
    have = np.flatnonzero(filled)
    return keys[at[:-1][have[orders[:, have].argmin(axis=1)]]] if len(have) else keys[:0]


def _bin_edges(bins: int) -> np.ndarray:
    return np.array([(i << 64) // bins for i in range(bins)] + [(1 << 64) - 1], dtype=np.uint64)


def _distinct_sets(column, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle keys of each text."""
    for group in words(column):
        keys, bounds = shingles(group.keys, group.bounds, width)
        for text in range(len(bounds) - 1):
            own = np.sort(keys[bounds[text] : bounds[text + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _digest(keys: np.ndarray) -> bytes:
    return hashlib.blake2b(keys.tobytes(), digest_size=16).digest()


def shingle_signatures(docs: DataFrame, id_column: str, text_column: str, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: size of its shingle set, a digest of the set (its class) and its bucket keys.

    A text without words has size 0 and neither class nor buckets.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, orders = _bin_edges(bands * rows), _bin_orders(bands * rows)
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mix(np.arange(1000, 1000 + bands, dtype=np.uint64))
        for batch in batches:
            sizes, classes, buckets = [], [], []
            for keys in _distinct_sets(batch.column(2), width):
                sizes.append(len(keys))
                if len(keys):
                    bins = _signature(keys, edges, orders).reshape(bands, rows)
                    classes.append(_digest(keys))
                    buckets.append(mix((bins * weights).sum(axis=1, dtype=np.uint64) + salts).view(np.int64))
                else:
                    classes.append(None)
                    buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "class", "buckets"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return keyed(docs, id_column, text_column).mapInArrow(
        sign, f"doc_id {kind}, text_key bigint, n_shingles bigint, class binary, buckets array<bigint>"
    )


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id, a key of the text, and the text; id and key together name a row even where ids repeat."""
    text = F.col(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``centre``, ``class``) whose full sets are similar enough.

    Each centre's text travels once to every block of documents compared with it, and a
    task holds one centre's set at a time.
    """
    sizes = pairs.groupBy("centre").agg(F.count("*").alias("n"))
    pairs = pairs.join(sizes, "centre").withColumn("block", F.pmod(F.xxhash64("class"), F.ceil(F.col("n") / BLOCK)))
    wanted = pairs.select("centre", "block", "class", F.lit(1).alias("part")).union(
        pairs.select("centre", "block", F.col("centre").alias("class"), F.lit(0)).distinct()
    )
    wanted = stored(wanted.join(classes.select("class", "doc_id", "text_key"), "class"), "candidates")
    same_row = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    sent = texts.join(wanted, same_row).select("centre", "block", "part", "class", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, held = None, None
        for batch in batches:
            centres, parts, members = (batch.column(i).to_pylist() for i in (0, 2, 3))
            found = []
            for i, keys in enumerate(_distinct_sets(batch.column(4), width)):
                if parts[i] == 0:
                    centre, held = centres[i], keys
                elif centres[i] == centre:
                    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
                    common = int((held[at] == keys).sum())
                    if 100 * common >= percent * (len(held) + len(keys) - common):
                        found.append((centre, members[i]))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (zip(*found) if found else ([], []))], ["a", "b"])

    return (
        sent.repartition("centre", "block")
        .sortWithinPartitions("centre", "block", "part")
        .mapInArrow(compare, "a binary, b binary")
        .distinct()
    )


def _candidates(members: DataFrame, turn: int) -> DataFrame:
    """Pairs to compare among members (``bucket``, ``class``, ``label``) with different labels.

    A small bucket gives all its pairs.  A larger one gives a star: one member, picked
    anew in every bucket, with each of the others.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("bucket", "class", F.lit(turn)), "class", "label")).alias("centre"))
    # Stored, so that joins with it shuffle both sides and Spark can split a very common bucket.
    sizes = stored(sizes.where("n > 1"), "sizes")
    small = members.join(sizes.where(F.col("n") <= SMALL).select("bucket"), "bucket")
    other = small.select("bucket", F.col("class").alias("other"), F.col("label").alias("other_label"))
    pairs = small.join(other, "bucket").where("class < other AND label != other_label").select(F.col("class").alias("x"), F.col("other").alias("y"))
    stars = members.join(sizes.where(F.col("n") > SMALL).select("bucket", "centre"), "bucket").where(F.col("label") != F.col("centre.label"))
    centre = F.col("centre.class")
    # The centre stays in front, so that one text serves all its comparisons.
    both = pairs.select(F.col("x").alias("centre"), F.col("y").alias("class")).union(stars.select(centre, "class"))
    each = both.groupBy(F.least("centre", "class").alias("x"), F.greatest("centre", "class").alias("y"))
    return each.agg(F.min(F.struct("centre", "class")).alias("pair")).select("pair.*")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (``bucket``, ``class``) with the component that each belongs to so far."""
    return members.join(labels, "class", "left").select("class", "bucket", F.coalesce("component", "class").alias("label"))


def _in_large(members: DataFrame) -> DataFrame:
    """Members (``bucket``, ``class``) of the buckets that stars compare."""
    large = members.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > SMALL)
    return members.join(stored(large.select("bucket"), "large"), "bucket").select("bucket", "class")


def _mixed(members: DataFrame) -> DataFrame:
    """Classes, with their labels, in buckets that hold several components."""
    mixed = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return members.join(mixed.select("bucket"), "bucket").select("class", "label").distinct()


def _rare_shingles(open_: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as many as similar sets cannot all differ in.

    Any fixed order of the shingles gives the same pairs in the end; with rare ones first,
    few texts meet that are not similar.
    """

    shift = np.uint64(64 - COUNTERS.bit_length() + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for keys in _distinct_sets(batch.column(0), width):
                np.add.at(held, keys >> shift, 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["counter", "n"])

    totals = open_.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(COUNTERS, dtype=np.uint32)
    counts[totals["counter"].to_numpy()] = np.minimum(totals["n"].to_numpy(), (1 << 32) - 1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, keys in enumerate(_distinct_sets(batch.column(2), width)):
                size = len(keys)
                first = np.lexsort((keys, counts[keys >> shift]))[: size - -(-percent * size // 100) + 1]
                own = pa.array(np.full(len(first), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first].view(np.int64)), batch.column(0).take(own), batch.column(1).take(own), pa.array(np.full(len(first), size)), pa.array(size - 1 - np.arange(len(first)))],
                    ["shingle", "class", "label", "size", "after"],
                )

    return open_.select("class", "label", "text").mapInArrow(rarest, "shingle bigint, class binary, label binary, size bigint, after bigint")


def _rare_pairs(open_: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs of classes with different labels whose rarest shingles allow them to be similar."""
    # Stored, so that Spark knows its size before it decides how to join the texts.
    wanted = stored(open_.join(classes.select("class", "doc_id", "text_key"), "class"), "wanted")
    same_row = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    rare = stored(_rare_shingles(texts.join(wanted, same_row).select("class", "label", "text"), width, percent), "rare")
    # Members of a shingle's largest component are met by the others only, never by each other.
    each = rare.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    shared = stored(each.groupBy("shingle").agg(F.max(F.struct("n", "label"))["label"].alias("most"), F.count("*").alias("labels")).where("labels > 1").drop("labels"), "shared")
    few = rare.join(shared, "shingle").where("label != most")
    other = rare.select("shingle", *(F.col(name).alias(f"other_{name}") for name in ("class", "label", "size", "after")))
    met = few.join(other, "shingle").where(
        (F.col("label") != F.col("other_label"))
        & ((F.col("other_label") == F.col("most")) | (F.col("class") < F.col("other_class")))
        # The first shingle in common has all the others after it in both texts.
        & ((100 + percent) * (F.least("after", "other_after") + 1) >= percent * (F.col("size") + F.col("other_size")))
    )
    pairs = met.groupBy(F.least("class", "other_class").alias("centre"), F.greatest("class", "other_class").alias("class")).agg(
        # Shingles met so far and all that follow the last of them are the most that can be common.
        (F.count("*") + F.min(F.least("after", "other_after"))).alias("most_common"),
        F.first(F.col("size") + F.col("other_size")).alias("sizes"),
    )
    return pairs.where((100 + percent) * F.col("most_common") >= percent * F.col("sizes")).select("centre", "class")


def _links(classes: DataFrame, texts: DataFrame, width: int, percent: int, bands: int) -> DataFrame:
    """The component of each class that is linked with another one."""
    links, labels, first, open_ = None, None, None, classes.select("class", "buckets")
    for turn in range(1, TURNS + 1):
        # Each turn joins one more band to the key, so buckets get finer.
        keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(i, *(F.get("buckets", (i + step) % bands) for step in range(turn))))
        members = open_.select("class", F.explode(keys).alias("bucket"))
        members = stored(members.withColumn("label", F.col("class")) if labels is None else _labelled(members, labels), "buckets")
        first = first or stored(_in_large(members), "first")
        pairs = stored(_candidates(members, turn), "pairs")
        found = stored(_confirmed(pairs, classes, texts, width, percent), "links")
        if turn > 1 and found.isEmpty():
            break
        links = found if links is None else links.union(found)
        labels = stored(components(links).withColumnRenamed("node", "class"), "labels")
        # Similar classes may share no finer bucket, so the first ones tell who is still open.
        rest = stored(_mixed(_labelled(first, labels)), "open")
        if rest.isEmpty():
            return labels
        open_ = classes.select("class", "buckets").join(rest, "class", "left_semi")
    pairs = stored(_rare_pairs(rest, classes, texts, width, percent), "pairs")
    found = stored(_confirmed(pairs, classes, texts, width, percent), "links")
    if found.isEmpty():
        return labels
    links = links.union(found)
    return stored(components(links).withColumnRenamed("node", "class"), "labels")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 24,
    rows: int = 4,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, compared with A-Z as a-z.  A text
    with fewer than ``shingle_words`` words counts as one shingle; a text without words
    (null, empty or blank) is linked with nothing.  Links chain: a group holds all
    documents that any path of links connects.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``first`` (true for one row of
    each group, the one with the smallest id; among rows repeated under one id, all
    equal ones).  Null ids sort last.  Two documents at exactly the threshold share a
    bucket with a chance of 1 - (1 - 0.8^rows)^bands, above 0.99999 by default.
    """
    signed = stored(shingle_signatures(docs, id_column, text_column, shingle_words, bands, rows), "signatures")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    classes = stored(
        signed.where("class IS NOT NULL").groupBy("class").agg(F.min(by_id).alias("least"), F.first("buckets").alias("buckets")).select("class", "least", "least.doc_id", "least.text_key", "buckets"),
        "classes",
    )
    labels = _links(classes, keyed(docs, id_column, text_column), shingle_words, percent, bands)
    grouped = classes.select("class", "least").join(labels, "class", "left").withColumn("component", F.coalesce("component", "class"))
    heads = grouped.groupBy("component").agg(F.min("least").alias("head"))
    groups = grouped.join(heads, "component").select("class", F.col("head").alias("least"))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    return signed.join(groups, "class", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce("least", own)["doc_id"].alias("component_id"),
        (F.coalesce("least", own) == own).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest id stays.  A row repeated under one id stays once.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, **settings)
    kept = groups.where("first").select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    rows = docs.withColumn("_text_key", F.xxhash64(text_column))
    same_row = rows[id_column].eqNullSafe(kept["_kept_id"]) & (rows["_text_key"] == kept["_kept_key"])
    return rows.join(kept, same_row, "left_semi").dropDuplicates([id_column, "_text_key"]).select(*docs.columns)
