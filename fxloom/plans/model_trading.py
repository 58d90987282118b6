"""Trading with trained models: the holdout backtest and the current signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.trading import backtest_pnl
from fxloom.operators import bars as B
from fxloom.operators import features as X
from fxloom.operators import indicators as I
from fxloom.operators import trading as TR
from fxloom.operators.bundle import ModelBundle, TradingParams, fit_bundle
from fxloom.operators.positions import newest_rows
from fxloom.plans.series import clean_series
from fxloom.plans.trading import backtest_metrics
from fxloom.session import cut_lineage
from fxloom.sources.sinks import run_dir, write_parquet_checked, write_trade_csv

KEY = (*SERIES, "timestamp")
BACKTEST_SCHEMA = ("pair string, timeframe string, timestamp timestamp_ntz, up_pred double, dn_pred double, filter_prob double, "
                   "move_pips double, side string, pnl double")
SIGNAL_SCHEMA = ("pair string, timeframe string, timestamp timestamp_ntz, close double, up_pred double, dn_pred double, "
                 "filter_prob double, signal string")


def traded_rows(bundle: ModelBundle, bars: DataFrame) -> DataFrame:
    """Forecast, move and, where a signal passes the filter, side and profit of each bar with a horizon close."""
    p = bundle.params
    rows = X.add_forward_move(I.build_indicators(bars), p.horizon)
    scored = TR.with_signals(bundle.score(rows).filter(F.col("move_pips").isNotNull()), p.buy_threshold, p.sell_threshold)
    buy, sell = F.col("gated_buy"), F.col("gated_sell")
    return scored.select(*KEY, "up_pred", "dn_pred", "filter_prob", "move_pips", F.when(sell, "sell").when(buy, "buy").alias("side"),
                         backtest_pnl(buy, sell, F.col("move_pips"), F.lit(p.take_profit), F.lit(p.stop_loss)).alias("pnl"))


def backtest(bars: DataFrame, path: str, params: TradingParams = TradingParams(), months: int = 3, trees: int = 100) -> DataFrame:
    """Train on all but the last ``months`` months of each series and trade those.

    ``path`` receives the ``model`` bundle, the scored ``rows``, the ``trades`` as one
    CSV folder per series, a ``metrics`` record per trained series, and the
    ``untrained`` series, which were too short. Returns the scored rows.
    """
    spark = bars.sparkSession
    split = cut_lineage(B.holdout_split(bars.select(*KEY, *B.VALUES), months), "split-bars")
    known = fit_bundle(I.build_indicators(split.filter(F.col("split") == "train").drop("split")), f"{path}/model", params, trees)
    write_parquet_checked(split.select(*SERIES).distinct().join(known, list(SERIES), "left_anti"), f"{path}/untrained")
    if known.isEmpty():
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    bundle = ModelBundle.load(spark, f"{path}/model")
    write_parquet_checked(traded_rows(bundle, split.filter(F.col("split") == "holdout").drop("split")), f"{path}/rows")
    rows = spark.read.schema(BACKTEST_SCHEMA).parquet(f"{path}/rows")
    trades = rows.filter(F.col("side").isNotNull()).select(*KEY, "side", "pnl")
    write_trade_csv(trades, f"{path}/trades", group=SERIES, order=("timestamp",))
    write_parquet_checked(backtest_metrics(trades, known), f"{path}/metrics")
    return rows


def model_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Holdout backtest of every series with models trained on its earlier bars."""
    return backtest(clean_series(spark, root), run_dir(spark, "model_backtest", root))


def current_signals(bundle: ModelBundle, indicators: DataFrame) -> DataFrame:
    """The signal at the last row of every series that the bundle knows.

    Only the rows that the last forecast reads are kept of each series, so
    scoring takes the same work however long the series are.
    """
    newest = newest_rows(indicators, bundle.params.window + 1)
    signals = TR.with_signals(bundle.score(newest), bundle.params.buy_threshold, bundle.params.sell_threshold)
    signal = F.when(F.col("gated_sell"), "sell").when(F.col("gated_buy"), "buy").otherwise("none")
    return signals.select(*KEY, "close", "up_pred", "dn_pred", "filter_prob", signal.alias("signal"))


def latest_signals_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on all bars, save the models, and score every series' newest bar with them."""
    indicators = cut_lineage(I.build_indicators(clean_series(spark, root).select(*KEY, *B.VALUES)), "indicator-rows")
    path = run_dir(spark, "current_models", root)
    if fit_bundle(indicators, path).isEmpty():
        return spark.createDataFrame([], SIGNAL_SCHEMA)
    return current_signals(ModelBundle.load(spark, path), indicators)
