"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``; any store Spark can read will do."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents: doc_id, text, lang, source, n_chars."""
    return read_corpus_table(spark, root, "documents")
