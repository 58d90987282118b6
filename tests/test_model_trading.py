"""Trained models as one saved bundle: scoring from the folder alone, without looking ahead."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fxloom.operators import indicators as I
from fxloom.operators.bundle import ModelBundle, TradingParams, fit_bundle, training_samples
from fxloom.plans.model_trading import backtest, current_signals
from tests.frames import bars_frame, random_walk

FOUR_HOURS = datetime.timedelta(hours=4)
PARAMS = TradingParams(buy_threshold=0.3, sell_threshold=0.3)


@pytest.fixture(scope="module")
def bars(spark):
    """Nine months of two series, and one too short to train on."""
    series = {("EURUSD", "4hour"): random_walk(1600, 1), ("USDJPY", "4hour"): random_walk(1500, 2, 150, 0.05), ("AUDUSD", "4hour"): random_walk(70, 3)}
    return bars_frame(spark, series, step=FOUR_HOURS).cache()


@pytest.fixture(scope="module")
def traded(spark, bars, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("backtest"))
    return path, backtest(bars, path, PARAMS, trees=3).orderBy("pair", "timestamp").toPandas()


def test_backtest_covers_the_holdout_with_sides_and_profits(spark, bars, traded):
    path, rows = traded
    assert set(rows["pair"]) == {"EURUSD", "USDJPY"}
    assert [r.pair for r in spark.read.parquet(f"{path}/untrained").collect()] == ["AUDUSD"]
    for pair, tick in (("EURUSD", 0.0001), ("USDJPY", 0.01)):
        own = rows[rows["pair"] == pair].reset_index(drop=True)
        b = bars.filter(F.col("pair") == pair).orderBy("timestamp").toPandas()
        held = b[b["timestamp"] >= b["timestamp"].max() - pd.DateOffset(months=3)].reset_index(drop=True)
        # 49 warm-up rows of the average over 50 bars, 20 of look-back, 20 of horizon
        assert list(own["timestamp"]) == list(held["timestamp"][69:-20])
        move = (held["close"].to_numpy()[89:] - held["close"].to_numpy()[69:-20]) / tick
        assert np.allclose(own["move_pips"], move)
        sell, buy = (own["dn_pred"] > 0.3) & (own["filter_prob"] > 0.5), (own["up_pred"] > 0.3) & (own["filter_prob"] > 0.5)
        side = np.where(sell, "sell", np.where(buy, "buy", None))
        assert [s or None for s in own["side"]] == list(side)
        up, dn = np.maximum(move, 0), np.maximum(-move, 0)
        pnl = np.where(sell, np.where(dn < 1.313, 1.313 - dn, 0), up - 1.7 * 1.313)
        fired = own["side"].notna().to_numpy()
        assert np.allclose(own["pnl"][fired], pnl[fired]) and own["pnl"][~fired].isna().all()
    metrics = {r.pair: r.num_trades for r in spark.read.parquet(f"{path}/metrics").collect()}
    assert metrics == {p: int(rows[rows["pair"] == p]["side"].notna().sum()) for p in ("EURUSD", "USDJPY")}


def test_saved_folder_alone_scores_and_never_looks_ahead(spark, bars, traded):
    """Later prices are changed: forecasts up to that bar stay as they are."""
    path, rows = traded
    own = rows[rows["pair"] == "EURUSD"].reset_index(drop=True)
    cut = own["timestamp"][100]
    last = bars.filter(F.col("pair") == "EURUSD").agg(F.max("timestamp")).first()[0]
    held = bars.filter((F.col("pair") == "EURUSD") & (F.col("timestamp") >= F.lit(last) - F.expr("INTERVAL 3 MONTHS")))
    later = F.col("timestamp") >= F.lit(cut)
    changed = held.select("pair", "timeframe", "timestamp", *[F.when(later, F.col(c) * 2).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close", "volume")])
    again = ModelBundle.load(spark, f"{path}/model").score(I.build_indicators(changed)).orderBy("timestamp").toPandas()
    for name in ("up_pred", "dn_pred", "filter_prob"):
        assert list(again[name][:101]) == list(own[name][:101])


def test_signal_of_the_newest_bar_equals_scoring_the_whole_series(spark, bars, traded):
    bundle = ModelBundle.load(spark, f"{traded[0]}/model")
    rows = I.build_indicators(bars)
    got = {r.pair: r for r in current_signals(bundle, rows).collect()}
    assert set(got) == {"EURUSD", "USDJPY"}
    for r in bundle.score(rows).groupBy("pair").agg(F.max_by(F.struct("timestamp", "close", "up_pred", "dn_pred", "filter_prob"), "timestamp").alias("last")).collect():
        assert tuple(got[r.pair])[2:7] == tuple(r["last"])
        passes = r["last"].filter_prob > 0.5
        assert got[r.pair].signal == ("sell" if r["last"].dn_pred > 0.3 and passes else "buy" if r["last"].up_pred > 0.3 and passes else "none")


def test_nothing_to_train_on_gives_no_rows(spark, bars, tmp_path):
    short = bars.filter(F.col("pair") == "AUDUSD")
    assert backtest(short, str(tmp_path / "short")).count() == 0
    assert fit_bundle(I.build_indicators(short.limit(0)), str(tmp_path / "empty")).count() == 0


def test_sequences_are_not_stored(spark, bars):
    """They are many times as large as the rows that they are made from."""
    samples, _ = training_samples(I.build_indicators(bars), PARAMS)
    assert "seq" in samples.columns and samples.inputFiles()
    assert all("seq" not in spark.read.parquet(f).columns for f in samples.inputFiles())
