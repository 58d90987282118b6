"""From raw documents to packed training sequences, in stages.

Every stage is a function of (spark, docs, tables_root). It reads the documents
that the stage before kept and returns those it keeps, with the same columns; the
last returns the packed pieces. ``tables_root`` holds the labels that the toxicity
model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.exact_duplicates import mark_duplicates
from fxloom.llm.near_duplicates import near_duplicate_groups
from fxloom.llm.packing import pack, token_pieces
from fxloom.llm.secrets import redact
from fxloom.llm.tables import read_corpus_table, read_documents
from fxloom.llm.toxicity_model import drop_toxic
from fxloom.session import cut_lineage


def toxicity(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, read_corpus_table(spark, tables_root, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each text."""
    # Other columns travel as one, since marking replaces those that have its own columns' names.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    kept = mark_duplicates(packed).where("kept")
    return kept.select(*[F.col("others").getField(c).alias(c) if c in others else c for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each near-duplicate group (five-word shingles, similarity 0.8)."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Replace secrets in texts by their kind."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("toxicity", toxicity),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over the documents, each one's result written to the shared folder and read by the next."""
    docs = read_documents(spark, tables_root)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_root), name)
    return docs
