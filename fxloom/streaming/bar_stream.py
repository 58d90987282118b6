"""Streaming ingestion of vendor bars: the first-arrived complete bar per series and time.

Bars arrive as files in delivery (``bar_id``) order, and late revisions may
come days after the bar they revise. The stream keeps, per (pair,
timeframe, t), the complete bar with the lowest ``bar_id``:

* each micro-batch is reduced alone (``min_by`` on ``bar_id``), so the stream
  keeps no state and no delivery is ever too late;
* a ``foreachBatch`` sink writes each batch's bars to its own folder,
  overwriting it on replay, so a restart from the checkpoint neither loses
  nor duplicates anything;
* readers take the lowest ``bar_id`` per key over all written updates, so
  the table does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxloom import SERIES
from fxloom.functions.columns import epoch_ms_to_timestamp, nan_to_null
from fxloom.operators.bars import VALUES
from fxloom.sources.tables import SCHEMAS

OUT = (*SERIES, "timestamp", *VALUES, "bar_id")


def complete_first_bars(stream: DataFrame) -> DataFrame:
    """Lowest-``bar_id`` bar with all four prices, per (pair, timeframe, t)."""
    typed = stream.select("bar_id", *SERIES, "t", *[nan_to_null(c).alias(c) for c in VALUES])
    complete = typed.dropna(subset=["open", "high", "low", "close"])
    return complete.groupBy(*SERIES, "t").agg(
        *[F.min_by(c, "bar_id").alias(c) for c in VALUES], F.min("bar_id").alias("bar_id"))


def read_bar_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of bar rows under ``path`` (Parquet), with the declared bars schema."""
    reader = spark.readStream.schema(SCHEMAS["bars"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_bar_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the stream into ``table``; ``available_now`` processes what is there and stops."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        complete_first_bars(updates).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bar_table(spark: SparkSession, table: str) -> DataFrame:
    """Current table: the lowest-``bar_id`` version of every key over all batches written."""
    updates = spark.read.parquet(table)
    best = updates.groupBy(*SERIES, "t").agg(
        *[F.min_by(c, "bar_id").alias(c) for c in VALUES], F.min("bar_id").alias("bar_id"))
    return best.select(*SERIES, epoch_ms_to_timestamp("t").alias("timestamp"), *VALUES, "bar_id")
