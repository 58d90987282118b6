"""Trades with real exits: closed at the first price level touched, one position at a time.

Two steps keep a long series out of one task. Each signal's exit depends only on the
rows after it, up to the horizon. Which signals open a position depends on earlier
ones, but only through how long the last position reaches into the next block. So each
block tells where it would leave off for every such start, a fold over those short
answers gives the true starts, and each block then picks its entries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.operators.positions import BLOCK, DEFAULT_BLOCK_ROWS, HALO, SERIES_ROWS, with_blocks
from fxloom.session import cut_lineage, ship_package

EXIT_SCHEMA = ("pair string, timeframe string, _block long, position long, timestamp timestamp_ntz, side string, "
               "exit_position long, exit_timestamp timestamp_ntz, exit_reason string, gain double")


def level_exits(pdf: pd.DataFrame, target: float, stop: float, horizon: int) -> pd.DataFrame:
    """The exit of every signal of a sorted block; ``exit_reason`` is None where the rows end before it."""
    own = np.flatnonzero(pdf["side"].notna() & ~pdf[HALO].astype(bool))
    high, low, close = (pdf[c].to_numpy() for c in ("high", "low", "close"))
    out = pdf.loc[own, [*SERIES, BLOCK, "position", "timestamp", "side"]].reset_index(drop=True)
    buy, entry, atr = (out["side"] == "buy").to_numpy(), close[own], pdf["atr_14"].to_numpy()[own]
    upper = entry + np.where(buy, target, stop) * atr
    lower = entry - np.where(buy, stop, target) * atr
    rows, price = np.full(len(own), -1), np.full(len(own), np.nan)
    reason = np.full(len(own), None, dtype=object)
    for step in range(1, horizon + 1):
        later = np.minimum(own + step, len(pdf) - 1)
        still = (rows < 0) & (own + step < len(pdf))
        over, under = high[later] >= upper, low[later] <= lower
        hit = still & (over | under)
        stopped = np.where(buy, under, over)
        price[hit] = np.where(buy == stopped, lower, upper)[hit]
        reason[hit] = np.where(stopped, "stop", "target")[hit]
        rows[hit] = later[hit]
        if step == horizon:
            late = still & ~hit
            price[late], reason[late], rows[late] = close[later][late], "time", later[late]
    closed = rows >= 0
    times = pdf["timestamp"].iloc[np.maximum(rows, 0)].reset_index(drop=True).where(pd.Series(closed))
    gain = np.where(buy, price - entry, entry - price)
    return out.assign(exit_position=out["position"] + np.where(closed, rows - own, horizon), exit_timestamp=times,
                      exit_reason=reason, gain=gain)


def leaves(position: np.ndarray, exits: np.ndarray, start: int, end: int, reach: int) -> list[int]:
    """Rows of the next block still taken up, if the first 0, 1, ... ``reach`` rows of this one are."""
    follow = np.searchsorted(position, exits)
    last = exits.copy()
    for i in range(len(position) - 1, -1, -1):
        if follow[i] < len(position):
            last[i] = last[follow[i]]
    first = np.searchsorted(position, start + np.arange(reach + 1))
    return [max(0, int(last[i]) - end) if i < len(position) else 0 for i in first]


def entries(position: np.ndarray, exits: np.ndarray, free: int) -> list[int]:
    """Indexes of the signals that open a position, the first at row ``free`` or later."""
    taken, i = [], int(np.searchsorted(position, free))
    while i < len(position):
        taken.append(i)
        i = int(np.searchsorted(position, exits[i]))
    return taken


def single_positions(rows: DataFrame, target: float, stop: float, horizon: int = 20, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Closed positions of each series from rows with a ``side`` ('buy', 'sell' or NULL), prices and ATR.

    A signal opens a position at its close unless one is open; the row that closes
    one may open the next. It closes at ``target`` or ``stop`` ATRs from the entry,
    the stop if one row touches both, or at the close ``horizon`` rows later. A position
    that is still open at the end of its series has no row.
    """
    ship_package(rows.sparkSession)

    def find(pdf: pd.DataFrame) -> pd.DataFrame:
        return level_exits(pdf.sort_values("position").reset_index(drop=True), target, stop, horizon)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, block = pdf.sort_values("position"), int(pdf[BLOCK].iloc[0])
        left = leaves(pdf["position"].to_numpy(), pdf["exit_position"].to_numpy(), block * block_rows, (block + 1) * block_rows, horizon)
        return pdf[[*SERIES, BLOCK]].head(1).assign(leaves=[left])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, starts, busy, before = pdf.sort_values(BLOCK), [], 0, None
        for block, left in zip(pdf[BLOCK], pdf["leaves"]):
            busy = busy if before == block - 1 else 0    # a block without signals leaves nothing open
            starts.append(busy)
            busy, before = int(left[busy]), block
        return pdf[[*SERIES, BLOCK]].assign(busy=starts)

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position").reset_index(drop=True)
        free = int(pdf[BLOCK].iloc[0]) * block_rows + int(pdf["busy"].iloc[0])
        return pdf.iloc[entries(pdf["position"].to_numpy(), pdf["exit_position"].to_numpy(), free)].drop(columns="busy")

    slim = rows.select(*SERIES, "timestamp", "position", SERIES_ROWS, "high", "low", "close", "atr_14", "side")
    blocked = with_blocks(slim, block_rows=block_rows, ahead=horizon)
    signals = cut_lineage(blocked.groupBy(*SERIES, BLOCK).applyInPandas(find, EXIT_SCHEMA), "signal-exits")
    summaries = signals.groupBy(*SERIES, BLOCK).applyInPandas(summarise, "pair string, timeframe string, _block long, leaves array<int>")
    starts = summaries.groupBy(*SERIES).applyInPandas(fold, "pair string, timeframe string, _block long, busy int")
    chosen = signals.join(starts, [*SERIES, BLOCK]).groupBy(*SERIES, BLOCK).applyInPandas(pick, EXIT_SCHEMA)
    return chosen.filter(F.col("exit_reason").isNotNull()).drop(BLOCK)
