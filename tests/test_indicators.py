"""Indicator values, warm-up, and the blocked scan against sequential references."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxloom.operators.indicators import ALL, IndicatorParams, add_indicators, build_indicators, positioned
from tests.frames import bars_frame, random_walk

LINEAR_PARAMS = IndicatorParams(sma_len=20)


def linear_series(n: int = 100) -> dict[str, np.ndarray]:
    return {"open": np.linspace(100, 150, n), "high": np.linspace(102, 155, n), "low": np.linspace(98, 148, n),
            "close": np.linspace(101, 149, n), "volume": np.ones(n)}


@pytest.fixture(scope="module")
def linear(spark):
    return bars_frame(spark, {("EURUSD", "1day"): linear_series()}, start=datetime.datetime(2023, 1, 1),
                      step=datetime.timedelta(days=1))


def test_linear_series_values_and_warmup(linear):
    pdf = build_indicators(linear, LINEAR_PARAMS).toPandas().sort_values("timestamp").reset_index(drop=True)
    assert len(pdf) == 67
    assert pdf["position"].tolist() == list(range(67))
    assert pdf["timestamp"].iloc[0] == pd.Timestamp("2023-01-01") + pd.Timedelta(days=33)
    expected_first = {"sma_20": 112.393939, "rsi_14": 100.0, "macd_12_26": 3.393939,
                      "macd_signal_12_26": 3.393939, "stoch_k_14": 77.321153, "stoch_d_14": 77.701072,
                      "atr_14": 4.700964}
    expected_last = {"sma_20": 144.393939, "rsi_14": 100.0, "macd_12_26": 3.393939,
                     "macd_signal_12_26": 3.393939, "stoch_k_14": 56.045186, "stoch_d_14": 56.320945,
                     "atr_14": 6.608015}
    for col, value in expected_first.items():
        assert pdf[col].iloc[0] == pytest.approx(value, abs=1e-6), col
    for col, value in expected_last.items():
        assert pdf[col].iloc[-1] == pytest.approx(value, abs=1e-6), col


def test_first_defined_positions(linear):
    pdf = add_indicators(positioned(linear), LINEAR_PARAMS, ALL).toPandas().sort_values("position")
    first = {c: int(pdf.loc[pdf[c].notna(), "position"].min()) for c in LINEAR_PARAMS.names()}
    assert first == {"sma_20": 19, "rsi_14": 14, "macd_12_26": 25, "macd_signal_12_26": 33,
                     "macd_hist_12_26": 33, "stoch_k_14": 15, "stoch_d_14": 17, "atr_14": 14}


def _seeded_ema(x: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) < n:
        return out
    a = 2.0 / (n + 1)
    out[n - 1] = x[:n].mean()
    for i in range(n, len(x)):
        out[i] = a * x[i] + (1 - a) * out[i - 1]
    return out


def _wilder(x: np.ndarray, n: int) -> np.ndarray:
    """Weight-normalised Wilder smoothing of x[1:], defined from the n-th observation."""
    b = 1.0 - 1.0 / n
    out = np.full(len(x), np.nan)
    num = den = 0.0
    for i in range(1, len(x)):
        num = x[i] + b * num
        den = 1.0 + b * den
        if i >= n:
            out[i] = num / den
    return out


def test_recursive_indicators_match_sequential_loops(spark):
    walk = random_walk(700, seed=3)
    df = bars_frame(spark, {("GBPUSD", "15minute"): walk})
    pdf = add_indicators(positioned(df), ema=(10,), block_rows=150).toPandas().sort_values("position")
    close, high, low = walk["close"], walk["high"], walk["low"]
    np.testing.assert_allclose(pdf["ema_10"].to_numpy(dtype=float), _seeded_ema(close, 10), rtol=1e-12)
    fast, slow = _seeded_ema(close, 12), _seeded_ema(close, 26)
    line = fast - slow
    signal = np.full(len(line), np.nan)
    signal[25:] = _seeded_ema(line[25:], 9)
    np.testing.assert_allclose(pdf["macd_12_26"].to_numpy(dtype=float), line, rtol=1e-10, atol=1e-15)
    np.testing.assert_allclose(pdf["macd_signal_12_26"].to_numpy(dtype=float), signal, rtol=1e-10, atol=1e-15)
    diff = np.concatenate([[np.nan], np.diff(close)])
    gain, loss = _wilder(np.clip(diff, 0, None), 14), _wilder(np.clip(-diff, 0, None), 14)
    np.testing.assert_allclose(pdf["rsi_14"].to_numpy(dtype=float), 100 * gain / (gain + loss), rtol=1e-10)
    prev = np.concatenate([[np.nan], close[:-1]])
    tr = np.nanmax(np.vstack([high - low, np.abs(high - prev), np.abs(low - prev)]), axis=0)
    tr[0] = np.nan
    np.testing.assert_allclose(pdf["atr_14"].to_numpy(dtype=float), _wilder(tr, 14), rtol=1e-10)
    sma = pd.Series(close).rolling(50).mean().to_numpy()
    np.testing.assert_allclose(pdf["sma_50"].to_numpy(dtype=float), sma, rtol=1e-12)


@settings(max_examples=4, deadline=None)
@given(block_rows=st.integers(min_value=71, max_value=400), seed=st.integers(0, 1000))
def test_blocked_scan_equals_one_block(spark, block_rows, seed):
    series = {("EURUSD", "15minute"): random_walk(450, seed), ("USDJPY", "15minute"): random_walk(130, seed + 1, 150, 0.05)}
    df = positioned(bars_frame(spark, series))
    names = IndicatorParams().names()
    one = add_indicators(df).toPandas().sort_values(["pair", "position"]).reset_index(drop=True)
    blocked = add_indicators(df, block_rows=block_rows).toPandas().sort_values(["pair", "position"]).reset_index(
        drop=True)
    for c in names:
        np.testing.assert_allclose(blocked[c].to_numpy(dtype=float), one[c].to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-12, err_msg=c)


def test_later_bars_never_change_earlier_values(spark):
    walk = random_walk(300, seed=11)
    changed = {k: v.copy() for k, v in walk.items()}
    changed["close"][250:] += 0.01
    changed["high"][250:] += 0.01
    a = build_indicators(bars_frame(spark, {("EURUSD", "1hour"): walk})).toPandas().sort_values("position")
    b = build_indicators(bars_frame(spark, {("EURUSD", "1hour"): changed})).toPandas().sort_values("position")
    cut = pd.Timestamp("2024-01-01") + pd.Timedelta(minutes=15 * 250)
    for c in IndicatorParams().names():
        np.testing.assert_array_equal(a.loc[a["timestamp"] < cut, c].to_numpy(),
                                      b.loc[b["timestamp"] < cut, c].to_numpy())


def test_adding_a_series_leaves_another_unchanged(spark):
    base = {("EURUSD", "15minute"): random_walk(200, seed=5)}
    more = {**base, ("AUDUSD", "15minute"): random_walk(220, seed=6, start=0.7)}
    a = build_indicators(bars_frame(spark, base)).toPandas().sort_values("position").reset_index(drop=True)
    b = build_indicators(bars_frame(spark, more)).toPandas()
    b = b[b["pair"] == "EURUSD"].sort_values("position").reset_index(drop=True)
    pd.testing.assert_frame_equal(a[b.columns], b)


def test_series_shorter_than_the_sma_gives_no_rows(spark):
    df = bars_frame(spark, {("EURUSD", "1day"): random_walk(30, seed=1)})
    assert build_indicators(df).count() == 0
    raw = add_indicators(positioned(df)).toPandas()
    assert raw["sma_50"].isna().all()


def test_constant_prices_leave_rsi_undefined(spark):
    flat = {"open": np.full(80, 1.2), "high": np.full(80, 1.2), "low": np.full(80, 1.2),
            "close": np.full(80, 1.2), "volume": np.ones(80)}
    pdf = add_indicators(positioned(bars_frame(spark, {("EURUSD", "1day"): flat}))).toPandas()
    assert pdf["rsi_14"].isna().all()
    assert pdf["stoch_k_14"].dropna().between(0, 100).all()


def test_a_long_series_is_smoothed_in_many_blocks(spark):
    """What a Python worker holds at once doesn't grow with the length of a series."""
    df = positioned(bars_frame(spark, {("EURUSD", "1minute"): random_walk(60_000, seed=5)}))
    rows = [r["count"] for r in add_indicators(df, which=frozenset({"atr"})).groupBy("_block").count().collect()]
    assert sum(rows) == 60_000 and max(rows) <= 25_000
