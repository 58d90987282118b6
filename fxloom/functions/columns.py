"""Scalar column helpers: missing values, time, instruments and timeframes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor timeframe is digits followed by letters, e.g. "15minute" or "1day".
# Java's "$" also matches before a trailing line break, so the end is "\z".
TIMEFRAME_PATTERN = r"^(\d+)([a-zA-Z]+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so later comparisons and aggregates skip it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col_of(c).cast("long"), epoch)


def pip_size(pair: str | Column = "pair") -> Column:
    """One pip: 0.01 for pairs quoted in yen, else 0.0001 (case-sensitive suffix)."""
    return F.when(col_of(pair).endswith("JPY"), F.lit(0.01)).otherwise(F.lit(0.0001))


def timeframe_valid(tf: str | Column = "timeframe") -> Column:
    """True when the whole timeframe string is a multiplier and a unit."""
    return F.coalesce(col_of(tf).rlike(TIMEFRAME_PATTERN), F.lit(False))


def timeframe_multiplier(tf: str | Column = "timeframe") -> Column:
    return F.regexp_extract(col_of(tf), TIMEFRAME_PATTERN, 1).cast("int")


def timeframe_unit(tf: str | Column = "timeframe") -> Column:
    return F.regexp_extract(col_of(tf), TIMEFRAME_PATTERN, 2)
