"""Exact duplicates of whole texts, shuffling only rows that may have a copy.

The first pass sets two cells of a Bloom filter per text and keeps the cells that
several texts share. The second pass looks every text up: one with an unshared
cell is the only one of its kind and passes straight through. Only the rest is
grouped, by SHA-256. The filter's size is bounded whatever the number of rows; a
fuller filter sends more rows to the grouping and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.session import cut_lineage

# Each kept word of 64 cells takes some 50 bytes of a broadcast table: 100 MB at most.
MAX_CELLS = 1 << 27


def normalised(text: Column) -> Column:
    """The text with every run of space and 0x09-0x0D as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _cells(cells: int) -> list[Column]:
    """A text's two cells, from the halves of its 64-bit hash."""
    return [F.col("hash").bitwiseAND(F.lit(cells - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(cells - 1))]


def _shared_cells(hashes: DataFrame, cells: int) -> DataFrame:
    """The filter as rows of 64 cells: (word, bits), a bit set where several texts fall."""
    counts = hashes.select(F.explode(F.array(*_cells(cells))).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    bit = F.expr("shiftleft(1L, cast(cell % 64 as int))")
    return (counts.where("n > 1").select(F.shiftright("cell", 6).alias("word"), bit.alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are equal when identical after each run of white space (space,
    0x09-0x0D) becomes one space; null counts as empty. Of equal texts the row
    with the least id stays; null ids lose, and of rows that repeat the least id
    one stays. Columns of ``docs`` that have the new columns' names are replaced.
    """
    cells = min(MAX_CELLS, 1 << max(10, (16 * docs.count()).bit_length()))
    wrapped = docs.select(F.struct("*").alias("row"), normalised(F.col(text_col)).alias("norm"), F.col(id_col).alias("id"))
    hashed = wrapped.withColumn("hash", F.xxhash64("norm"))
    shared = _shared_cells(hashed, cells)
    looked_up = hashed
    hits = []
    for k, cell in enumerate(_cells(cells)):
        words = F.broadcast(shared.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}")))
        looked_up = looked_up.withColumn(f"cell{k}", cell).join(words, F.shiftright(f"cell{k}", 6) == F.col(f"word{k}"), "left")
        hits.append(F.coalesce(F.expr(f"shiftright(bits{k}, cast(cell{k} % 64 as int)) & 1"), F.lit(0)) == 1)
    looked_up = looked_up.withColumn("repeated", hits[0] & hits[1]).withColumn("sha", F.sha2("norm", 256))

    alone = looked_up.where("not repeated").select(
        "row", "sha", F.col("id").alias("keep"), F.lit(1).cast("long").alias("n"), F.lit(True).alias("stays"))
    repeated = cut_lineage(looked_up.where("repeated").select("row", "sha", "id"), "repeated").withColumn(
        "order", F.struct(F.isnull("id").alias("unknown"), "id", F.monotonically_increasing_id().alias("place")))
    groups = repeated.groupBy("sha").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    grouped = repeated.join(groups, "sha").select(
        "row", "sha", F.col("first.id").alias("keep"), "n", (F.col("order.place") == F.col("first.place")).alias("stays"))

    added = {"text_sha256": "sha", "keep_id": "keep", "group_size": "n", "kept": "stays"}
    return alone.union(grouped).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in added],
        *[F.col(c).alias(name) for name, c in added.items()])


def exact_duplicates_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """For every document of the corpus, the document that stands for its text."""
    docs = read_documents(spark, tables_root).select("doc_id", "text")
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
