"""Import of per-series bar files: a tree ``{pair}/{timeframe}/{name}.parquet`` becomes one table.

The files hold bars only, so the series comes from each file's path, as text. Spark
would read a column that a file lacks as null, which a missing volume may be as
well. Each column is therefore read with a default that no bar can hold, and a row
that shows it stops the import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom import SERIES
from fxloom.operators.bars import VALUES
from fxloom.sources.sinks import write_parquet_checked

PATH_PATTERN = r"/([^/]+)/([^/]+)/[^/]+\.parquet(?:/[^/]+)?$"
# Stands for a column that the file lacks: the lowest double, and the first day of the calendar.
_ABSENT = {"timestamp": "TIMESTAMP_NTZ '0001-01-01 00:00:00'", **dict.fromkeys(VALUES, "-1.7976931348623157E308D")}


def series_key(path: Column) -> Column:
    """(pair, timeframe) of a bar file's path, unescaped; null if the path names no series."""
    # A plus sign is itself in a path, but a blank in the encoding that url_decode reads.
    parts = [F.url_decode(F.replace(F.regexp_extract(path, PATH_PATTERN, i), F.lit("+"), F.lit("%2B"))) for i in (1, 2)]
    return F.when(path.rlike(PATH_PATTERN), F.struct(*[p.alias(name) for p, name in zip(parts, SERIES)]))


def read_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """All bars under ``folder`` with their series. Reading a file that lacks a column, or lies elsewhere in the tree, fails."""
    schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "timestamp" else T.DoubleType(), True, {"EXISTS_DEFAULT": absent})
                           for c, absent in _ABSENT.items()])
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder).select("*", F.col("_metadata.file_path").alias("_path"))
    key = F.coalesce(series_key(F.col("_path")), F.raise_error(F.concat(F.lit("no pair and timeframe in the path "), "_path")))
    checked = [F.when(F.col(c) == F.expr(absent), F.raise_error(F.concat("_path", F.lit(f" lacks the column {c}")))).otherwise(F.col(c)).alias(c)
               for c, absent in _ABSENT.items()]
    return rows.withColumn("_key", key).select("_key.*", *checked)


def import_series_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write all bars under ``folder`` to one table at ``target`` and return it; on a faulty file nothing is returned."""
    bars = read_series_files(spark, folder)
    write_parquet_checked(bars, target)
    return spark.read.schema(bars.schema).parquet(target)
