"""The corpus operators over whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.cap_filters import near_duplicate_vectors
from ticklake.llm.decontamination import benchmark_leaks
from ticklake.llm.infilling import fill_in_middle, restored_text
from ticklake.llm.near_duplicates import near_duplicate_groups
from ticklake.llm.neighbours import nearest_neighbours
from ticklake.llm.packing import pack, token_pieces
from ticklake.llm.quality import fit_quality_model, with_quality_score
from ticklake.llm.secrets import CERTAIN, find_secrets
from ticklake.llm.sharding import shuffle_into_shards


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, shingle_words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id AND doc_id IS NOT NULL").alias("kept"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 16 shards of equal row counts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    shards = shuffle_into_shards(digests, shards=16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(token_pieces(docs, capacity=2048, with_ids=False), capacity=2048)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where they are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("secret_spans", lambda s: s["order"] < len(CERTAIN))
    of_kind = lambda kind: F.filter("secret_spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind, *_ in CERTAIN]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids, by hash, is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality_model(docs, labels, trainable=~held_out)
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), is_query="vec_id % 20 = 0", k=20)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by cosines of 0.95 or more."""
    groups = near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.95)
    return groups.withColumn("kept", F.expr("vec_id <=> component_id AND vec_id IS NOT NULL"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text it restores."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    examples = fill_in_middle(docs.select("doc_id", "text"))
    return examples.select(
        "doc_id",
        F.col("unit_count").alias("n"),
        F.col("infill_form").alias("form"),
        "prefix_chars",
        "middle_chars",
        F.sha2("infill_text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("infill_text"), F.col("infill_form")), 256).alias("restored_sha256"),
    )
