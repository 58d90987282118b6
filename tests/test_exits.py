"""Positions closed at price levels equal a bar-by-bar trader, also across block edges."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxloom.operators.exits import single_positions
from fxloom.operators.indicators import positioned
from tests.frames import bars_frame, random_walk

TARGET, STOP, HORIZON, ATR = 1.7, 1.313, 20, 0.0012


def trader(bars) -> list[tuple]:
    """Entry, exit and reason of every position that one trader opens and closes, row after row."""
    done, entry = [], None
    for i, row in enumerate(bars.itertuples()):
        if entry is not None:
            e = bars.iloc[entry]
            up, down = (TARGET, STOP) if e.side == "buy" else (STOP, TARGET)
            over, under = row.high >= e.close + up * ATR, row.low <= e.close - down * ATR
            stopped = under if e.side == "buy" else over
            reason = "stop" if stopped else "target" if over or under else "time" if i == entry + HORIZON else None
            if reason:
                done.append((e.pair, entry, i, e.side, reason))
                entry = None
        if entry is None and row.side:
            entry = i
    return done


@pytest.mark.parametrize("signals", [0.9, 0.05])
def test_equals_a_trader_going_bar_by_bar(spark, signals):
    series = {("EURUSD", "1hour"): random_walk(600, 5), ("GBPUSD", "1hour"): random_walk(15, 6), ("AUDUSD", "1hour"): random_walk(400, 7, step=0.00005)}
    draw = F.pmod(F.xxhash64("pair", "timestamp"), F.lit(1000)) / 1000
    side = F.when(draw < signals / 2, "buy").when(draw < signals, "sell")
    rows = positioned(bars_frame(spark, series)).withColumn("atr_14", F.lit(ATR)).withColumn("side", side).cache()
    want = []
    for pair, _ in series:
        own = rows.filter(F.col("pair") == pair).orderBy("position").toPandas()
        want += trader(own.assign(side=own["side"].where(own["side"].notna(), None)))
    for block_rows in (20, 37, 100_000):
        got = single_positions(rows, TARGET, STOP, HORIZON, block_rows)
        found = [(r.pair, r.position, r.exit_position, r.side, r.exit_reason) for r in got.collect()]
        assert sorted(found) == sorted(want)
    assert {w[4] for w in want} == {"stop", "target", "time"} or signals < 0.5
    assert np.isfinite([r.gain for r in got.collect()]).all()
