"""Training data where every series has its own indicator lengths, look-back and horizon.

One plan serves all series, whatever lengths they have. Sliding means, highs and
lows run over blocks of a series in a pandas kernel, which reads the lengths from the
rows; the recursive indicators do the same (see ``smoothing``). Columns have common
names, such as ``sma``, and ``feature_names`` tells a series' own, such as ``sma_34``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom import SERIES
from fxloom.functions.columns import pip_size
from fxloom.functions.trading import targets_in_atr
from fxloom.operators.bars import VALUES
from fxloom.operators.indicators import MACHINE_EPSILON, positioned
from fxloom.operators.positions import BLOCK, DEFAULT_BLOCK_ROWS, HALO, SERIES_ROWS, block_window, with_blocks, with_positions
from fxloom.operators.registry import merge_params
from fxloom.operators.smoothing import Smoothing, smooth
from fxloom.session import bounded_broadcast, cut_lineage, ship_package

LENGTHS = ("sma_len", "rsi_len", "macd_fast", "macd_slow", "stoch_len", "win")
SIGNAL, SMOOTH, ATR = 9, 3, 14
INDICATORS = ("sma", "rsi", "macd", "macd_signal", "macd_hist", "stoch_k", "stoch_d")
FEATURES = (*VALUES, *INDICATORS)


def series_lengths(records: DataFrame) -> DataFrame:
    """The six lengths of each series whose merged parameter record has them all as positive whole numbers."""
    merged = merge_params(records).filter(F.col("param").isin(*LENGTHS))
    whole = (F.col("value") >= 1) & (F.col("value") == F.floor("value")) & (F.col("value") < 2 ** 31)
    wide = merged.filter(whole).groupBy(*SERIES).agg(*[F.max(F.when(F.col("param") == c, F.col("value"))).cast("int").alias(c) for c in LENGTHS])
    return wide.dropna()


def feature_names() -> Column:
    """The inputs of a series under its own lengths, in the order of FEATURES."""
    macd = F.concat_ws("_", "macd_fast", "macd_slow")
    own = {"sma": F.col("sma_len"), "rsi": F.col("rsi_len"), "macd": macd, "macd_signal": macd, "macd_hist": macd,
           "stoch_k": F.col("stoch_len"), "stoch_d": F.col("stoch_len")}
    return F.array(*[F.lit(v) for v in VALUES], *[F.concat_ws("_", F.lit(name), own[name].cast("string")) for name in INDICATORS])


def _sliding(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sliding indicators of one block, from its own rows and the halo before them."""
    pdf = pdf.sort_values("position", kind="stable").reset_index(drop=True)
    sma, stoch = int(pdf["sma_len"].iloc[0]), int(pdf["stoch_len"].iloc[0])
    before = pdf["close"].shift(1)
    pdf["dclose"] = pdf["close"] - before
    reach = pd.concat([pdf["high"] - pdf["low"], (pdf["high"] - before).abs(), (pdf["low"] - before).abs()], axis=1)
    pdf["true_range"] = reach.max(axis=1).where(before.notna())
    pdf["sma"] = pdf["close"].rolling(sma).mean()
    low, high = pdf["low"].rolling(stoch).min(), pdf["high"].rolling(stoch).max()
    raw = 100.0 * (pdf["close"] - low) / (high - low).where(high != low, MACHINE_EPSILON)
    pdf["stoch_k"] = raw.where(low.notna()).rolling(SMOOTH).mean()
    pdf["stoch_d"] = pdf["stoch_k"].rolling(SMOOTH).mean()
    return pdf[~pdf[HALO]].drop(columns=HALO)


def of_known_series(clean: DataFrame, lengths: DataFrame) -> DataFrame:
    """Bars of series with lengths. A semi-join drops the others before repeats are sorted out, which shuffles all bars."""
    return clean.join(bounded_broadcast(lengths.select(*SERIES)), list(SERIES), "left_semi")


def tuned_indicators(clean: DataFrame, lengths: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All indicators under each series' own lengths, rows with a null dropped and renumbered.

    Series without lengths, or shorter than any of them, have no rows. ``block_rows``
    grows when a length needs it, which only a series longer than that can.
    """
    ship_package(clean.sparkSession)
    lengths = cut_lineage(lengths, "series-lengths")
    known = of_known_series(clean, lengths).select(*SERIES, "timestamp", *VALUES)
    bars = positioned(known.join(bounded_broadcast(lengths), list(SERIES)))
    bars = cut_lineage(bars.filter(F.greatest(*LENGTHS) < F.col(SERIES_ROWS)), "positioned-bars")
    longest = bars.agg(F.max(F.greatest(*LENGTHS))).first()[0] or 1
    behind = longest + 2 * SMOOTH
    block_rows = max(block_rows, 2 * (longest + SIGNAL) + 1)
    blocked = with_blocks(bars, block_rows=block_rows, behind=behind)
    extra = ("dclose", "true_range", "sma", "stoch_k", "stoch_d")
    schema = T.StructType([f for f in blocked.schema.fields if f.name != HALO] + [T.StructField(c, T.DoubleType()) for c in extra])
    slid = blocked.groupBy(*SERIES, BLOCK).applyInPandas(_sliding, schema)
    spec = Smoothing(macd=(12, 26, SIGNAL), rsi=14, atr=ATR, own=("macd_fast", "macd_slow", "rsi_len"))
    names = dict(zip(spec.outputs(), ("macd", "macd_signal", "macd_hist", "rsi", "atr")))
    full = smooth(slid, spec, block_rows).withColumnsRenamed(names).drop("dclose", "true_range")
    full = full.select(*[F.nanvl(c, F.lit(None)).alias(c) if c in ("sma", "stoch_k", "stoch_d") else c for c in full.columns])
    kept = cut_lineage(full.dropna(subset=[*FEATURES, "atr"]).withColumnRenamed("position", "_place").drop(SERIES_ROWS), "tuned-indicators")
    return with_positions(kept, order="_place", bucket=F.col(BLOCK), keep_input=False).drop("_place", BLOCK)


def labelled_by_own_horizon(rows: DataFrame) -> DataFrame:
    """Rows with a close ``win`` rows later: the move in pips and the targets in ATR units."""
    later = rows.select(*SERIES, (F.col("position") - F.col("win")).alias("position"), F.col("close").alias("_ahead"))
    moved = rows.join(later, [*SERIES, "position"]).withColumn("move_pips", (F.col("_ahead") - F.col("close")) / pip_size("pair")).drop("_ahead")
    y_up, y_dn = targets_in_atr("move_pips", "atr", pip_size("pair"))
    return moved.withColumn("y_up", y_up).withColumn("y_dn", y_dn)


def own_sequences(rows: DataFrame, vector: str, counted: DataFrame | None = None, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``seq``: the vectors of the ``win`` rows before each row, oldest first.

    Look-backs are read in classes of doubling length, each with one window that is at
    most twice as long as needed. Each class reads ``rows`` anew. ``counted``, if given, has the same
    ``win`` values and is cheaper to look them up in.
    """
    scale = F.ceil(F.log2("win")).cast("int")
    parts = None
    for (k,) in sorted((rows if counted is None else counted).select(scale).distinct().collect()):
        most = 2 ** k
        blocked = with_blocks(rows.filter(scale == k), block_rows=max(block_rows, most), behind=most)
        seen = F.collect_list(vector).over(block_window().rowsBetween(-most, -1))
        part = blocked.withColumn("seq", seen).filter(~F.col(HALO) & (F.size("seq") >= F.col("win"))).drop(HALO, BLOCK)
        part = part.withColumn("seq", F.slice("seq", -F.col("win"), F.col("win")))
        parts = part if parts is None else parts.unionByName(part)
    return rows.withColumn("seq", F.array(vector)).limit(0) if parts is None else parts

