"""Cleaning raw vendor bars into one ordered series per (pair, timeframe).

All of these are partial aggregations or per-row filters: they shuffle on a
key that includes the bar time, so a hot series spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import epoch_ms_to_timestamp, nan_to_null
from fxloom.sources.tables import check_columns

PRICES = ("open", "high", "low", "close")
VALUES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = (*SERIES, "timestamp", *VALUES)


def typed_bars(raw: DataFrame) -> DataFrame:
    """Vendor rows as bars: timestamp from epoch ms (UTC), NaN as NULL.

    Keeps ``bar_id`` (arrival order) and the epoch ``t``.
    """
    check_columns(raw, ("bar_id", *SERIES, "t", *VALUES), "bars")
    return raw.select(
        "bar_id", *SERIES, "t",
        epoch_ms_to_timestamp("t").alias("timestamp"),
        *[nan_to_null(c).alias(c) for c in VALUES],
    )


def drop_null_ohlc(bars: DataFrame) -> DataFrame:
    """Drop bars missing any of open, high, low or close; a missing volume survives."""
    return bars.dropna(subset=list(PRICES))


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop bars missing any price or the volume."""
    return bars.dropna(subset=list(VALUES))


def first_arrival(bars: DataFrame, keys: tuple[str, ...] = (*SERIES, "t"),
                  order: str = "bar_id", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Keep the earliest-arrived row per key, whatever its NULLs.

    Each carried column is picked with ``min_by`` on the arrival order, which
    keeps a fixed-width buffer: Spark plans a hash aggregate with a map-side
    partial step, so repeated deliveries collapse before the shuffle.
    """
    carry = tuple(c for c in (carry or bars.columns) if c not in keys and c != order)
    return bars.groupBy(*keys).agg(
        *[F.min_by(c, order).alias(c) for c in carry],
        F.min(order).alias(order),
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """Complete bars, first arrival per (pair, timeframe, t).

    Incomplete rows go first, so a later complete delivery replaces an
    incomplete earlier one. Columns: pair, timeframe, timestamp, OHLCV, bar_id, t.
    """
    bars = drop_incomplete(typed_bars(raw))
    return first_arrival(bars, carry=("timestamp", *VALUES)).select(
        *SERIES, "timestamp", *VALUES, "bar_id", "t")


def dedup_bars(raw: DataFrame) -> DataFrame:
    """First-arrived raw bar per (pair, timeframe, t), incomplete or not."""
    bars = typed_bars(raw)
    return first_arrival(bars, carry=("timestamp", *VALUES)).select(
        *SERIES, "timestamp", *VALUES, "bar_id", "t")


def dedup_values(bars: DataFrame) -> DataFrame:
    """Keep the earliest bar among bars of a series with equal OHLCV, ignoring time.

    Grouping treats NULL as equal to NULL, as the value comparison requires.
    """
    extra = [c for c in bars.columns if c not in (*SERIES, *VALUES, "timestamp")]
    return bars.groupBy(*SERIES, *VALUES).agg(
        F.min("timestamp").alias("timestamp"),
        *[F.min_by(c, "timestamp").alias(c) for c in extra],
    ).select(*SERIES, "timestamp", *VALUES, *extra)


def forward_fill(bars: DataFrame, columns: tuple[str, ...] = VALUES,
                 bucket: str = "day") -> DataFrame:
    """Carry the last present value of each column forward along each series.

    Split by time bucket, the fill is two small steps instead of one window
    over a whole series: a running ``last`` inside each (series, bucket), and
    the last present value of every earlier bucket from a per-bucket summary.
    Leading gaps stay NULL; nothing is filled backward.
    """
    b = F.date_trunc(bucket, "timestamp")
    with_b = bars.withColumn("_bucket", b)
    summary = with_b.groupBy(*SERIES, "_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(f"_last_{c}") for c in columns])
    earlier = Window.partitionBy(*SERIES).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(*SERIES, "_bucket", *[
        F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns])
    inside = Window.partitionBy(*SERIES, "_bucket").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    filled = with_b.join(carries, [*SERIES, "_bucket"], "left")
    return filled.select(*[
        F.coalesce(F.last(c, ignorenulls=True).over(inside), F.col(f"_carry_{c}")).alias(c)
        if c in columns else F.col(c) for c in bars.columns])


def series_row_counts(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Rows per series, with 0 for series in ``series`` that have none."""
    counts = clean.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("row_count"))
    return (series.select(*SERIES).distinct().join(counts, list(SERIES), "left")
            .select(*SERIES, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def series_gate(clean: DataFrame, series: DataFrame, min_rows: int | None = None) -> DataFrame:
    """Pass a series when it has at least ``min_rows`` clean bars, and at least one."""
    threshold = 100_000 if min_rows is None else min_rows
    counts = series_row_counts(clean, series)
    return counts.withColumn("passed", (F.col("row_count") >= threshold) & (F.col("row_count") > 0))


SUB_HOUR = ("1minute", "5minute", "15minute", "30minute")


def resample(bars: DataFrame, unit: str = "hour", timeframes: tuple[str, ...] = SUB_HOUR) -> DataFrame:
    """OHLCV bars per calendar bucket: first open, max high, min low, last close, summed volume.

    A partial aggregation on (series, bucket); no row for an empty bucket.
    """
    src = bars.filter(F.col("timeframe").isin(*timeframes)) if timeframes else bars
    return (src.withColumn("bucket_start", F.date_trunc(unit, "timestamp").cast("timestamp_ntz"))
            .groupBy(*SERIES, "bucket_start")
            .agg(F.min_by("open", "timestamp").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "timestamp").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bar_count")))


def series_last_time(bars: DataFrame) -> DataFrame:
    """Latest timestamp per series: one small row per series."""
    return bars.groupBy(*SERIES).agg(F.max("timestamp").alias("_last"))


def holdout_split(bars: DataFrame, months: int = 3) -> DataFrame:
    """Label the final ``months`` calendar months of each series 'holdout', the rest 'train'.

    The cut keeps the time of day and clamps the day to the month's length.
    """
    if months <= 0:
        return bars.withColumn("split", F.lit("train"))
    cut = F.col("_last") - F.make_ym_interval(F.lit(0), F.lit(months))
    return (bars.join(series_last_time(bars), list(SERIES))
            .withColumn("split", F.when(F.col("timestamp") < cut, "train").otherwise("holdout"))
            .drop("_last"))


def keep_recent_years(bars: DataFrame, years: int = 5) -> DataFrame:
    """Keep each series' bars within ``years`` calendar years of its last bar."""
    cut = F.col("_last") - F.make_ym_interval(F.lit(years), F.lit(0))
    return (bars.join(series_last_time(bars), list(SERIES))
            .filter(F.col("timestamp") >= cut).drop("_last"))
