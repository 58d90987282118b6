"""Technical indicators per series, in row order.

Sliding-window indicators (SMA, stochastic, true range) are native window
functions over (series, block) partitions with a halo of earlier rows;
recursive ones (EMA, MACD, RSI, ATR) come from the blocked scan in
``smoothing``. Every value depends only on its own row and earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.operators.bars import VALUES
from fxloom.operators.positions import (
    BLOCK, DEFAULT_BLOCK_ROWS, HALO, SERIES_ROWS, block_window, with_blocks, with_positions)
from fxloom.operators.smoothing import Smoothing, smooth
from fxloom.session import materialize

# Smallest positive double step at 1.0: a zero high-low range is replaced by it.
MACHINE_EPSILON = 2.220446049250313e-16


@dataclass(frozen=True)
class IndicatorParams:
    """Indicator lengths; the defaults are the project's standard set."""

    sma_len: int = 50
    rsi_len: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    stoch_len: int = 14
    stoch_smooth: int = 3
    atr_len: int = 14

    def names(self) -> list[str]:
        f, s = self.macd_fast, self.macd_slow
        return [f"sma_{self.sma_len}", f"rsi_{self.rsi_len}", f"macd_{f}_{s}", f"macd_signal_{f}_{s}",
                f"macd_hist_{f}_{s}", f"stoch_k_{self.stoch_len}", f"stoch_d_{self.stoch_len}",
                f"atr_{self.atr_len}"]


DEFAULT_PARAMS = IndicatorParams()
ALL = frozenset({"sma", "rsi", "macd", "stoch", "atr"})


def _full(c: Column, w: Window, n: int, value: Column) -> Column:
    """``value`` when the window holds ``n`` present values of ``c``, else NULL."""
    return F.when(F.count(c).over(w) == n, value)


def sma(close: str, n: int, w: Window) -> Column:
    frame = w.rowsBetween(1 - n, 0)
    return _full(F.col(close), frame, n, F.avg(close).over(frame))


def previous_close(w: Window) -> Column:
    return F.lag("close", 1).over(w)


def true_range(prev_close: Column) -> Column:
    """Largest of high - low and the gaps to the previous close; NULL on a series' first bar."""
    h, l = F.col("high"), F.col("low")
    return F.when(prev_close.isNotNull(),
                  F.greatest(h - l, F.abs(h - prev_close), F.abs(l - prev_close)))


def add_stochastic(df: DataFrame, k: int, d: int, w: Window) -> DataFrame:
    """%K = SMA(d) of 100 (close - LL) / (HH - LL) over ``k`` bars; %D = SMA(d) of %K."""
    frame = w.rowsBetween(1 - k, 0)
    lo, hi = F.min("low").over(frame), F.max("high").over(frame)
    rng = hi - lo
    raw = F.when(F.count("close").over(frame) == k,
                 F.lit(100.0) * (F.col("close") - lo)
                 / F.when(rng == 0, F.lit(MACHINE_EPSILON)).otherwise(rng))
    smooth_frame = w.rowsBetween(1 - d, 0)
    return (df.withColumn("_stoch_raw", raw)
            .withColumn(f"stoch_k_{k}", _full(F.col("_stoch_raw"), smooth_frame, d,
                                              F.avg("_stoch_raw").over(smooth_frame)))
            .withColumn(f"stoch_d_{k}", _full(F.col(f"stoch_k_{k}"), smooth_frame, d,
                                              F.avg(f"stoch_k_{k}").over(smooth_frame)))
            .drop("_stoch_raw"))


def lookback(params: IndicatorParams, which: frozenset[str]) -> int:
    """Rows before a bar that its window indicators read."""
    need = [1]
    if "sma" in which:
        need.append(params.sma_len - 1)
    if "stoch" in which:
        need.append(params.stoch_len - 1 + 2 * (params.stoch_smooth - 1))
    return max(need)


def positioned(clean: DataFrame) -> DataFrame:
    """Clean bars with their 0-based ``position`` and the series length."""
    return with_positions(clean, order="timestamp")


def add_indicators(bars: DataFrame, params: IndicatorParams = DEFAULT_PARAMS,
                   which: frozenset[str] = ALL, ema: tuple[int, ...] = (),
                   with_true_range: bool = False, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Indicator columns on every bar of positioned series (see ``positioned``).

    Returns the input columns plus ``_block`` and the requested indicators;
    short series give NULL columns, never an error.
    """
    blocked = with_blocks(bars, block_rows=block_rows, behind=lookback(params, which))
    w = block_window()
    prev = previous_close(w)
    df = blocked.withColumn("dclose", F.col("close") - prev).withColumn("true_range", true_range(prev))
    if "sma" in which:
        df = df.withColumn(f"sma_{params.sma_len}", sma("close", params.sma_len, w))
    if "stoch" in which:
        df = add_stochastic(df, params.stoch_len, params.stoch_smooth, w)
    df = df.filter(~F.col(HALO)).drop(HALO)
    spec = Smoothing(
        ema=ema,
        macd=(params.macd_fast, params.macd_slow, params.macd_signal) if "macd" in which else None,
        rsi=params.rsi_len if "rsi" in which else None,
        atr=params.atr_len if "atr" in which else None,
    )
    if spec.states:
        df = smooth(df, spec, block_rows=block_rows)
    keep_tr = ["true_range"] if with_true_range else []
    return df.drop(*[c for c in ("dclose", "true_range") if c not in keep_tr])


def build_indicators(clean: DataFrame, params: IndicatorParams = DEFAULT_PARAMS,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All eight indicators, with every row holding a NULL dropped, renumbered.

    Columns: the bar columns, the indicators, ``position`` (0-based among
    the kept rows of the series) and the kept-series length. The dropped rows
    are the warm-up of each series, plus any row where RSI is undefined
    because the series has not moved yet.
    """
    full = add_indicators(positioned(clean), params, ALL, block_rows=block_rows)
    names = params.names()
    kept = full.dropna(subset=[*VALUES, *names]).withColumnRenamed("position", "_raw_position")
    # renumbering reads the kept rows twice (block counts and ranks)
    kept = materialize(kept.drop(SERIES_ROWS))
    return with_positions(kept, order="_raw_position", bucket=F.col(BLOCK), keep_input=False).drop(
        "_raw_position", BLOCK)


def warmup_report(clean: DataFrame, kept: DataFrame) -> DataFrame:
    """Per series: clean bars, bars kept after indicators, and dropped warm-up bars."""
    total = clean.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("clean_rows"))
    left = kept.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("kept_rows"))
    return (total.join(left, list(SERIES), "left")
            .select(*SERIES, "clean_rows", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"))
            .withColumn("dropped_rows", F.col("clean_rows") - F.col("kept_rows")))
