"""Writers: trade logs as CSV, versioned Parquet, append-only records, with read-back checks."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom.session import store_root


def dataset_dir(spark: SparkSession, kind: str, source: str) -> str:
    """Folder for job outputs of ``kind`` derived from the tables in ``source``.

    Outputs of different inputs never share a folder, and a rerun on the same
    input reuses it, so overwriting makes reruns idempotent.
    """
    whole = source if re.match(r"\w+:", source) else os.path.abspath(source)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return os.path.join(store_root(spark), kind, tag)


def new_version(now: datetime | None = None) -> str:
    """A yyyyMMddHHmmss UTC version stamp."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d%H%M%S")


def run_dir(spark: SparkSession, kind: str, source: str) -> str:
    """A folder of its own for one run of a job whose outputs are read back.

    Runs are versioned under ``dataset_dir``: a later run never overwrites
    files an earlier run's DataFrames still read. A random part in the name
    keeps runs apart that start at the same time.
    """
    return os.path.join(dataset_dir(spark, kind, source), "runs", f"{new_version()}-{uuid.uuid4().hex[:12]}")


TRADE_CSV_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("side", T.StringType()),
    T.StructField("pnl", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
])


def write_trade_csv(trades: DataFrame, path: str, group: tuple[str, ...] = ("run_id",),
                    order: tuple[str, ...] = ("timestamp", "trade_id")) -> None:
    """One CSV folder per ``group`` value, with a header and no index column.

    A global sort range-partitions the log, so a long log is written by
    several tasks whose part files, in name order, continue the time order.
    """
    cols = [c for c in trades.columns if c not in group]
    (trades.select(*cols, *group).orderBy(*group, *order)
     .write.mode("overwrite").option("header", True).partitionBy(*group).csv(path))


def read_trade_csv(spark: SparkSession, path: str, schema: T.StructType = TRADE_CSV_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def write_parquet_checked(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                          mode: str = "overwrite") -> int:
    """Write Parquet and confirm the row count by reading the written files back.

    The count written is observed during the write itself (no second pass
    over the input). With ``partition_by``, overwriting replaces only the
    partitions present in ``df``, whatever the session's settings; they are found
    again by their values, so ``df`` should be cheap to read twice. Returns the
    number of rows written.
    """
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    written = int(obs.get["rows"])
    if written and mode != "append":
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
        if partition_by and mode == "overwrite":
            stored = stored.join(df.select(*partition_by).distinct(), list(partition_by), "left_semi")
        back = stored.count()
        if back != written:
            raise OSError(f"wrote {written} rows to {path} but read back {back}")
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_json_records(records: DataFrame, path: str) -> None:
    """Parameter or metric records as JSON lines, one folder per call, replaced on rerun.

    NULL fields are written as ``null`` so a reader sees every key, and an
    infinite double as the bare ``Infinity`` that ``read_json_records`` accepts.
    """
    records.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str,
                      multi_line: bool = False) -> DataFrame:
    """Records read with a declared schema; ``multi_line`` for indented one-record files."""
    return (spark.read.schema(schema).option("multiLine", multi_line)
            .option("allowNonNumericNumbers", True).json(path))
