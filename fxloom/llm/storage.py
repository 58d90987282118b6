"""Disk space of finished steps."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that no live DataFrame needs.

    Spark deletes them once the JVM has collected the plans that made them, which
    an idle heap can put off for half an hour. Call it after writing a step's
    result, when nothing refers to the step's DataFrames any more.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
