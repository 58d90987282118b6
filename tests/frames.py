"""Small bar frames built inside tests."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])


def random_walk(n: int, seed: int, start: float = 1.1, step: float = 0.0005) -> dict[str, np.ndarray]:
    """OHLCV arrays of a seeded random walk, with a few flat bars."""
    rng = np.random.default_rng(seed)
    close = start + np.cumsum(rng.normal(0, step, n))
    open_ = np.concatenate([[start], close[:-1]])
    spread = np.abs(rng.normal(0, step, n))
    spread[::17] = 0.0
    high = np.maximum(open_, close) + spread
    low = np.minimum(open_, close) - spread
    volume = rng.integers(1, 500, n).astype(float)
    return {"open": open_, "high": high, "low": low, "close": close, "volume": volume}


def bars_frame(spark, series: dict[tuple[str, str], dict[str, np.ndarray]],
               start: datetime.datetime = datetime.datetime(2024, 1, 1),
               step: datetime.timedelta = datetime.timedelta(minutes=15)):
    """A clean-bars DataFrame of the given series, bars ``step`` apart."""
    rows = []
    for (pair, tf), cols in series.items():
        for i in range(len(cols["close"])):
            rows.append((pair, tf, start + i * step, *[float(cols[c][i]) for c in
                                                        ("open", "high", "low", "close", "volume")]))
    return spark.createDataFrame(rows, BAR_SCHEMA)
