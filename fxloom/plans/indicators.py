"""Indicator jobs over clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom import SERIES
from fxloom.operators import indicators as I
from fxloom.operators.bars import VALUES
from fxloom.operators.features import add_forward_move
from fxloom.plans.series import clean_series
from fxloom.plans.sql_fragments import (
    POSITIONED_BARS, all_indicators, kept_indicators, recursive_indicators, window_indicators)
from fxloom.sources.sinks import run_dir, write_parquet_checked

KEY = (*SERIES, "timestamp")


def _positioned(spark: SparkSession, root: str) -> DataFrame:
    return I.positioned(clean_series(spark, root).select(*KEY, *VALUES))


def sma_job(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving average of close over 50 bars."""
    return I.add_indicators(_positioned(spark, root), which=frozenset({"sma"})).select(*KEY, "sma_50")


def ema_job(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Exponential moving average of close, seeded with the mean of the first ``n`` closes."""
    return I.add_indicators(_positioned(spark, root), which=frozenset(), ema=(n,)).select(*KEY, f"ema_{n}")


def rsi_job(spark: SparkSession, root: str) -> DataFrame:
    """Relative strength index over 14 bars."""
    return I.add_indicators(_positioned(spark, root), which=frozenset({"rsi"})).select(*KEY, "rsi_14")


def macd_job(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram (12, 26, 9)."""
    return I.add_indicators(_positioned(spark, root), which=frozenset({"macd"})).select(
        *KEY, "macd_12_26", "macd_signal_12_26", "macd_hist_12_26")


def stochastic_job(spark: SparkSession, root: str) -> DataFrame:
    """Stochastic %K and %D over 14 bars with 3-bar smoothing."""
    return I.add_indicators(_positioned(spark, root), which=frozenset({"stoch"})).select(
        *KEY, "stoch_k_14", "stoch_d_14")


def true_range_job(spark: SparkSession, root: str) -> DataFrame:
    """True range of each bar against the previous close."""
    return I.add_indicators(_positioned(spark, root), which=frozenset(), with_true_range=True).select(
        *KEY, "true_range")


def atr_job(spark: SparkSession, root: str) -> DataFrame:
    """Average true range over 14 bars."""
    return I.add_indicators(_positioned(spark, root), which=frozenset({"atr"})).select(*KEY, "atr_14")


def indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """build_indicators rows with their kept-row ``position`` (internal columns included)."""
    return I.build_indicators(clean_series(spark, root).select(*KEY, *VALUES))


def build_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """All eight indicators on every series; a run folder reports the warm-up rows dropped per series."""
    clean = clean_series(spark, root).select(*KEY, *VALUES)
    rows = I.build_indicators(clean)
    write_parquet_checked(I.warmup_report(clean, rows), f"{run_dir(spark, 'indicators', root)}/warmup")
    return rows.select(*KEY, *VALUES, *I.DEFAULT_PARAMS.names())


def warmup_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per series: clean rows, rows kept after indicators, dropped warm-up rows."""
    clean = clean_series(spark, root).select(*KEY, *VALUES)
    return I.warmup_report(clean, I.build_indicators(clean))


def forward_move_job(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """Move in pips from each clean bar to the close ``horizon`` bars later."""
    return add_forward_move(_positioned(spark, root), horizon).select(*KEY, "move_pips")


# Reference SQL (DuckDB) for the jobs above.
_REC = "WITH RECURSIVE " + POSITIONED_BARS + "," + recursive_indicators() + """
SELECT p.pair, p.timeframe, p.timestamp, {cols} FROM pos p JOIN recout r USING (pair, timeframe, i)"""
_WIN = "WITH " + POSITIONED_BARS + "," + window_indicators() + """
SELECT pair, timeframe, timestamp, {cols} FROM win3"""

SMA_SQL = _WIN.format(cols="sma_50")
STOCHASTIC_SQL = _WIN.format(cols="stoch_k_14, stoch_d_14")
EMA_SQL = _REC.format(cols="r.ema_12")
RSI_SQL = _REC.format(cols="r.rsi_14")
ATR_SQL = _REC.format(cols="r.atr_14")
TRUE_RANGE_SQL = _REC.format(cols="r.true_range")
MACD_SQL = _REC.format(cols="r.macd_12_26, r.macd_signal_12_26, r.macd_hist_12_26")

INDICATOR_COLUMNS_SQL = ("pair, timeframe, timestamp, open, high, low, close, volume, sma_50, rsi_14, "
                         "macd_12_26, macd_signal_12_26, macd_hist_12_26, stoch_k_14, stoch_d_14, atr_14")

BUILD_INDICATORS_SQL = ("WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators()
                        + f"\nSELECT {INDICATOR_COLUMNS_SQL} FROM kept")

FORWARD_MOVE_SQL = "WITH " + POSITIONED_BARS + """
SELECT pair, timeframe, timestamp,
       (lead(close, 20) OVER (PARTITION BY pair, timeframe ORDER BY i) - close)
       / CASE WHEN pair LIKE '%JPY' THEN 0.01 ELSE 0.0001 END AS move_pips
FROM pos"""

WARMUP_REPORT_SQL = ("WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators() + """,
c AS (SELECT pair, timeframe, count(*) AS clean_rows FROM clean GROUP BY ALL),
k AS (SELECT pair, timeframe, count(*) AS kept_rows FROM kept GROUP BY ALL)
SELECT pair, timeframe, clean_rows, coalesce(kept_rows, 0) AS kept_rows,
       clean_rows - coalesce(kept_rows, 0) AS dropped_rows
FROM c LEFT JOIN k USING (pair, timeframe)""")
