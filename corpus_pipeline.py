"""Prepare a document corpus for training: score, deduplicate, decontaminate, mask and pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one
before it kept.  ``run`` applies them to ``documents``; between stages the documents are
stored, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.decontamination import drop_leaking
from ticklake.llm.near_duplicates import drop_near_duplicates
from ticklake.llm.packing import pack, token_pieces
from ticklake.llm.quality import fit_quality_model, with_quality_score
from ticklake.llm.secrets import mask_secrets
from ticklake.llm.staging import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.5 or more."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_quality_score(docs, model, score_column="_score").where(F.col("_score") >= 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences' pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
