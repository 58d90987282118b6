"""Jobs over cleaned price series: cleaning, gating, splitting, resampling, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom import SERIES
from fxloom.functions.columns import pip_size
from fxloom.operators import bars as B
from fxloom.operators.positions import chronological_split, with_positions
from fxloom.plans.sql_fragments import CLEAN_BARS, POSITIONED_BARS, TYPED_BARS
from fxloom.sources.tables import read_table

BAR_OUT = (*SERIES, "timestamp", *B.VALUES)


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars")


def clean_series(spark: SparkSession, root: str) -> DataFrame:
    """Complete, first-arrived bars of every series (see ``operators.bars.clean_bars``)."""
    return B.clean_bars(raw_bars(spark, root))


def clean_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars: one row per (pair, timeframe, timestamp)."""
    return clean_series(spark, root).select(*BAR_OUT, "bar_id")


def dedup_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived raw bar per (pair, timeframe, timestamp), NULLs kept."""
    return B.dedup_bars(raw_bars(spark, root)).select(*BAR_OUT, "bar_id")


def dedup_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars with repeated OHLCV values in a series collapsed to the earliest."""
    first = B.dedup_bars(raw_bars(spark, root)).select(*BAR_OUT, "bar_id")
    return B.dedup_values(first).select(*BAR_OUT, "bar_id")


def drop_null_ohlc_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars with all four prices present; volume may be NULL."""
    return B.drop_null_ohlc(B.typed_bars(raw_bars(spark, root))).select("bar_id", *BAR_OUT)


def forward_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars with each value carried forward over gaps."""
    first = B.dedup_bars(raw_bars(spark, root)).select(*BAR_OUT)
    return B.forward_fill(first).select(*BAR_OUT)


def series_gate_job(spark: SparkSession, root: str, min_rows: int = 1440) -> DataFrame:
    """Pass or fail every series present in bars by its clean row count."""
    raw = raw_bars(spark, root)
    return B.series_gate(B.clean_bars(raw), raw, min_rows).select(*SERIES, "row_count", "passed")


def resample_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars from sub-hour series."""
    return B.resample(clean_series(spark, root)).select(
        *SERIES, "bucket_start", *B.VALUES, "bar_count")


def holdout_split_job(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Clean bars labelled 'train' or 'holdout' (the final ``months`` calendar months)."""
    return B.holdout_split(clean_series(spark, root).select(*BAR_OUT), months).select(*BAR_OUT, "split")


def keep_recent_years_job(spark: SparkSession, root: str, years: int = 5) -> DataFrame:
    """Clean bars within ``years`` calendar years of their series' last bar."""
    return B.keep_recent_years(clean_series(spark, root).select(*BAR_OUT), years).select(*BAR_OUT)


def bar_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of every clean bar in its series."""
    return with_positions(clean_series(spark, root).select(*SERIES, "timestamp")).select(
        *SERIES, "timestamp", "position")


def chronological_split_job(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """The last fifth of every clean series marked 'validation'."""
    pos = with_positions(clean_series(spark, root).select(*SERIES, "timestamp"))
    return chronological_split(pos, fraction).select(*SERIES, "timestamp", "split")


def pip_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    """Pip size of every instrument."""
    return read_table(spark, root, "instruments").select("pair", pip_size("pair").alias("tick"))



# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.

CLEAN_BARS_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, timeframe, timestamp, open, high, low, close, volume, bar_id FROM clean"""

DEDUP_BARS_SQL = "WITH " + TYPED_BARS + """
SELECT pair, timeframe, timestamp, open, high, low, close, volume, bar_id
FROM (SELECT *, row_number() OVER (PARTITION BY pair, timeframe, t ORDER BY bar_id) AS rn FROM typed)
WHERE rn = 1"""

DEDUP_VALUES_SQL = "WITH " + TYPED_BARS + """,
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair, timeframe, t ORDER BY bar_id) AS rn FROM typed)
  WHERE rn = 1)
SELECT pair, timeframe, min(timestamp) AS timestamp, open, high, low, close, volume,
       arg_min(bar_id, timestamp) AS bar_id
FROM first GROUP BY pair, timeframe, open, high, low, close, volume"""

DROP_NULL_OHLC_SQL = "WITH " + TYPED_BARS + """
SELECT bar_id, pair, timeframe, timestamp, open, high, low, close, volume FROM typed
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

FORWARD_FILL_SQL = "WITH " + TYPED_BARS + """,
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pair, timeframe, t ORDER BY bar_id) AS rn FROM typed)
  WHERE rn = 1)
SELECT pair, timeframe, timestamp,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM first
WINDOW w AS (PARTITION BY pair, timeframe ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SERIES_GATE_SQL = "WITH " + CLEAN_BARS + """,
counts AS (SELECT pair, timeframe, count(*) AS n FROM clean GROUP BY ALL)
SELECT s.pair, s.timeframe, coalesce(c.n, 0)::BIGINT AS row_count,
       coalesce(c.n, 0) >= 1440 AND coalesce(c.n, 0) > 0 AS passed
FROM (SELECT DISTINCT pair, timeframe FROM bars) s LEFT JOIN counts c USING (pair, timeframe)"""

RESAMPLE_BARS_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, timeframe, date_trunc('hour', timestamp) AS bucket_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM clean WHERE timeframe IN ('1minute', '5minute', '15minute', '30minute')
GROUP BY ALL"""

HOLDOUT_SPLIT_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, timeframe, timestamp, open, high, low, close, volume,
       CASE WHEN timestamp < max(timestamp) OVER (PARTITION BY pair, timeframe) - INTERVAL 3 MONTH
            THEN 'train' ELSE 'holdout' END AS split
FROM clean"""

KEEP_RECENT_YEARS_SQL = "WITH " + CLEAN_BARS + """
SELECT pair, timeframe, timestamp, open, high, low, close, volume
FROM (SELECT *, max(timestamp) OVER (PARTITION BY pair, timeframe) AS last FROM clean)
WHERE timestamp >= last - INTERVAL 5 YEAR"""

BAR_POSITIONS_SQL = "WITH " + POSITIONED_BARS + """
SELECT pair, timeframe, timestamp, i AS position FROM pos"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + POSITIONED_BARS + """
SELECT pair, timeframe, timestamp, CASE WHEN i >= n - ceil(n * 0.2) THEN 'validation' ELSE 'train' END AS split
FROM pos"""

PIP_SIZES_SQL = """
SELECT pair, CASE WHEN pair LIKE '%JPY' THEN 0.01 ELSE 0.0001 END::DOUBLE AS tick FROM instruments"""
