"""Payoffs, threshold scores, equity curves and the seven risk metrics."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from fxloom.operators import trading as TR

START = datetime.datetime(2024, 1, 1)


def trades_frame(spark, runs: dict[int, list[float]]):
    rows, tid = [], 0
    for run, pnls in runs.items():
        for i, p in enumerate(pnls):
            tid += 1
            rows.append((tid, run, START + datetime.timedelta(hours=7 * i), p))
    return spark.createDataFrame(rows, "trade_id bigint, run_id bigint, bar_time timestamp_ntz, pnl double")


CASES = {
    1: ([2, -1, 3, -2, 0], (3.4236, 12.6996, 5, 0.4, 1.6667, 0.5, 0.4)),
    2: ([-1, -2, 4], (2.0161, 10.583, 3, 0.3333, 1.3333, 0.0, 0.3333)),
    3: ([1, 2, 3], (38.8844, 31749015732.7751, 3, 1.0, math.inf, 0.0, 2.0)),
    4: ([2, -1], (5.2915, 0.0, 2, 0.5, 2.0, 0.5, 0.5)),
}


def test_metric_cases(spark):
    trades = trades_frame(spark, {k: [float(x) for x in v[0]] for k, v in CASES.items()})
    runs = spark.createDataFrame([(k,) for k in (*CASES, 5)], "run_id bigint")
    got = {r.run_id: r for r in TR.trade_metrics(TR.equity_curve(trades), runs).collect()}
    for run, (_, want) in CASES.items():
        r = got[run]
        have = (r.sharpe_ratio, r.sortino_ratio, r.num_trades, r.win_rate, r.profit_factor, r.max_drawdown,
                r.avg_return_per_trade)
        assert have == pytest.approx(want, rel=1e-9, abs=1e-9), run
    empty = got[5]
    assert (empty.sharpe_ratio, empty.num_trades, empty.profit_factor, empty.max_drawdown) == (0.0, 0, 0.0, 0.0)


def test_equity_curve_matches_running_sums(spark):
    rng = np.random.default_rng(7)
    pnl = rng.normal(0.1, 2.0, 200)
    curve = TR.equity_curve(trades_frame(spark, {9: pnl.tolist()})).orderBy("bar_time").toPandas()
    equity = np.cumsum(pnl)
    peak = np.maximum.accumulate(equity)
    np.testing.assert_allclose(curve["equity"], equity, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(curve["peak"], peak, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(curve["drawdown"], (peak - equity) / (peak + 1e-9), rtol=1e-9)


def test_both_signals_take_the_sell_payoff(spark):
    rows = spark.createDataFrame([
        (1, True, True, -0.5), (2, True, False, 30.0), (3, False, True, -3.0), (4, False, False, 1.0)],
        "id int, gated_buy boolean, gated_sell boolean, move_pips double")
    out = {r.id: (r.side, r.pnl) for r in TR.trade_log(rows, 1.7, 1.313).collect()}
    assert out[1] == ("sell", pytest.approx(1.313 - 0.5))
    assert out[2] == ("buy", pytest.approx(30.0 - 1.7 * 1.313))
    assert out[3] == ("sell", 0.0)
    assert 4 not in out


def test_tuning_payoffs_fire_only_where_thresholds_pass(spark):
    rows = spark.createDataFrame([
        ("EURUSD", "1hour", 1, 0.9, 0.8, 0.0, 0.5), ("EURUSD", "1hour", 2, 0.9, 0.1, 3.0, 0.0),
        ("EURUSD", "1hour", 3, 0.1, 0.9, 0.0, 2.5), ("EURUSD", "1hour", 4, 0.1, 0.1, 0.0, 0.0),
        ("EURUSD", "1hour", 5, float("nan"), float("nan"), 1.0, 1.0)],
        "pair string, timeframe string, id int, up_pred double, dn_pred double, y_up double, y_dn double")
    trials = spark.createDataFrame([(7, 1.0, 2.0, 0.5, 0.5)],
                                   "trial_id bigint, take_profit double, stop_loss double, "
                                   "buy_threshold double, sell_threshold double")
    out = {r.id: (r.side, r.profit) for r in TR.tuning_payoffs(rows, trials).collect()}
    assert out == {1: ("sell", 1.5), 2: ("buy", 2.0), 3: ("sell", 0.0)}


def test_tuning_score_needs_ten_trades(spark):
    pay = [("EURUSD", "1hour", 1, float(i % 3)) for i in range(9)]
    pay += [("EURUSD", "1hour", 2, float(i)) for i in range(10)]
    payoffs = spark.createDataFrame(pay, "pair string, timeframe string, trial_id bigint, profit double")
    samples = spark.createDataFrame([("EURUSD", "1hour", 50)], "pair string, timeframe string, samples bigint")
    trials = spark.createDataFrame([(1,), (2,), (3,)], "trial_id bigint")
    got = {r.trial_id: (r.trades, r.score) for r in TR.tuning_scores(payoffs, samples, trials).collect()}
    x = np.arange(10.0)
    assert got[1] == (9, -1.0)
    assert got[2] == (10, pytest.approx(x.mean() / x.std()))
    assert got[3] == (0, -1.0)


def test_best_trial_breaks_ties_by_lowest_id(spark):
    df = spark.createDataFrame([("EURUSD", "1hour", 3, 1.0), ("EURUSD", "1hour", 2, 1.0),
                                ("EURUSD", "1hour", 1, 0.5)],
                               "pair string, timeframe string, trial_id bigint, score double")
    assert [r.trial_id for r in TR.best_by(df, "score").collect()] == [2]
