"""The corpus pipeline: from raw documents to token ids of clean, distinct ones.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes the result of every stage to the shared work folder as Parquet and
reads it back for the next, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatewise.llm import contamination, near_duplicates, pieces, quality, secrets
from rebatewise.llm.tables import read, stored


def reject_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secrets.redacted(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return pieces.encoded(docs)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
