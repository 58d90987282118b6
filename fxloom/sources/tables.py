"""Declared schemas of the project's tables and a pruning-friendly reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "bars": T.StructType([
        T.StructField("bar_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("win_start", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("t", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "ingest_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("min_rows", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "fetch_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("win_start", T.DateType()),
        T.StructField("win_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "instruments": T.StructType([
        T.StructField("pair", T.StringType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
        T.StructField("spread_pips", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("listed_on", T.DateType()),
    ]),
    "series_params": T.StructType([
        T.StructField("param_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "model_trials": T.StructType([
        T.StructField("trial_id", T.LongType()),
        T.StructField("win", T.IntegerType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("dr", T.DoubleType()),
        T.StructField("filt", T.IntegerType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("heads", T.IntegerType()),
    ]),
    "logic_trials": T.StructType([
        T.StructField("trial_id", T.LongType()),
        T.StructField("take_profit", T.DoubleType()),
        T.StructField("stop_loss", T.DoubleType()),
        T.StructField("buy_threshold", T.DoubleType()),
        T.StructField("sell_threshold", T.DoubleType()),
    ]),
    "model_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("artifact", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("slot", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("metrics", T.StringType()),
    ]),
    "trade_history": T.StructType([
        T.StructField("trade_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("pair", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("side", T.StringType()),
        T.StructField("pnl", T.DoubleType()),
    ]),
}


def check_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str) -> None:
    """Fail before any job runs when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; has {df.columns}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` (a file or a folder of files).

    The schema is checked against the declared one before any row is read;
    projections and filters applied later reach the Parquet scan.
    """
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    expected = SCHEMAS.get(name)
    if expected is not None:
        check_columns(df, expected.fieldNames(), name)
        cols = []
        for field in expected.fields:
            have = df.schema[field.name].dataType
            c = df[field.name]
            if have != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        df = df.select(*cols)
    return df
