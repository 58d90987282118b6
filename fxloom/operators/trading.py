"""Signals, trade logs, the threshold search and the project's risk metrics.

Payoffs and metrics follow the project's own definitions exactly (see
``fxloom.functions.trading``): population standard deviations, a per-trade
Sharpe scaled by sqrt(252), a drawdown peak that starts at the first trade.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import nan_to_null, pip_size
from fxloom.functions.trading import backtest_pnl, baseline_predictions, tuning_pnl

ANNUAL = 252.0
TINY = 1e-9


def with_baseline_predictions(rows: DataFrame, sma: str = "sma_50") -> DataFrame:
    """Add ``up_pred``, ``dn_pred`` and ``filter_prob`` from the mean-reversion baseline."""
    up, dn, prob = baseline_predictions(sma, "close", pip_size("pair"))
    return rows.withColumn("up_pred", up).withColumn("dn_pred", dn).withColumn("filter_prob", prob)


def with_signals(rows: DataFrame, buy_threshold: float | Column, sell_threshold: float | Column,
                 gate: float = 0.5) -> DataFrame:
    """Raw and filter-gated buy and sell flags; NaN predictions never fire."""
    bt = buy_threshold if isinstance(buy_threshold, Column) else F.lit(buy_threshold)
    st = sell_threshold if isinstance(sell_threshold, Column) else F.lit(sell_threshold)
    up, dn, prob = nan_to_null("up_pred"), nan_to_null("dn_pred"), nan_to_null("filter_prob")
    passes = F.coalesce(prob > F.lit(gate), F.lit(False))
    is_buy = F.coalesce(up > bt, F.lit(False))
    is_sell = F.coalesce(dn > st, F.lit(False))
    return (rows.withColumn("is_buy", is_buy).withColumn("is_sell", is_sell)
            .withColumn("gated_buy", is_buy & passes).withColumn("gated_sell", is_sell & passes))


def trade_log(rows: DataFrame, take_profit: float | Column, stop_loss: float | Column,
              buy: str = "gated_buy", sell: str = "gated_sell") -> DataFrame:
    """One trade per row where a signal fires: side and pip payoff (sell wins ties)."""
    tp = take_profit if isinstance(take_profit, Column) else F.lit(take_profit)
    sl = stop_loss if isinstance(stop_loss, Column) else F.lit(stop_loss)
    fired = rows.filter(F.col(buy) | F.col(sell))
    return (fired.withColumn("side", F.when(F.col(sell), "sell").otherwise("buy"))
            .withColumn("pnl", backtest_pnl(F.col(buy), F.col(sell), F.col("move_pips"), tp, sl)))


def trial_grid(trials: DataFrame, max_trials: int = 100_000,
               cols: tuple[str, ...] = ("trial_id", "take_profit", "stop_loss", "buy_threshold",
                                        "sell_threshold")) -> list[dict]:
    """The rows of a threshold trial table by id, checked to be a small parameter grid."""
    rows = trials.select(*cols).limit(max_trials + 1).collect()
    if len(rows) > max_trials:
        raise ValueError(f"more than {max_trials} threshold trials")
    return [r.asDict() for r in sorted(rows, key=lambda r: r["trial_id"])]


def _trial_array(grid: list[dict]) -> Column:
    """The trial grid as a literal array of structs, for a map-side ``explode``."""
    return F.array(*[F.struct(F.lit(int(t["trial_id"])).cast("long").alias("trial_id"),
                              *[F.lit(float(t[c])).cast("double").alias(c)
                                for c in ("take_profit", "stop_loss", "buy_threshold", "sell_threshold")])
                     for t in grid])


def tuning_payoffs(rows: DataFrame, trials: DataFrame, max_trials: int = 100_000) -> DataFrame:
    """Per (row, trial) where the trial's thresholds fire: side and profit in ATR units.

    The trial table is a parameter grid, checked to be small and carried as a
    literal array: every row is expanded over the trials and filtered in the
    same map-side stage, so no join or shuffle is involved and only firing
    pairs leave the stage.
    """
    up, dn = nan_to_null("up_pred"), nan_to_null("dn_pred")
    expanded = rows.withColumn("_trial", F.explode(_trial_array(trial_grid(trials, max_trials))))
    expanded = expanded.select("*", *[F.col(f"_trial.{c}").alias(c) for c in (
        "trial_id", "take_profit", "stop_loss", "buy_threshold", "sell_threshold")]).drop("_trial")
    is_buy = up > F.col("buy_threshold")
    is_sell = dn > F.col("sell_threshold")
    fired = expanded.filter(is_buy | is_sell)
    return (fired.withColumn("side", F.when(is_sell, "sell").otherwise("buy"))
            .withColumn("profit", tuning_pnl(is_buy, is_sell, F.col("y_up"), F.col("y_dn"),
                                             F.col("take_profit"), F.col("stop_loss"))))


def tuning_scores(payoffs: DataFrame, samples: DataFrame, trials: DataFrame, min_count: int = 10,
                  max_trials: int = 100_000) -> DataFrame:
    """Score of every (series, trial): mean(profit) / population std(profit), else -1.

    -1 when the series has fewer than ``min_count`` samples, the trial fewer
    than ``min_count`` trades, or the deviation is 0. ``samples`` holds one row
    per series with its sample count; every trial gets a row for every series,
    by expanding each series row over the checked-small list of trial ids.
    """
    stats = payoffs.groupBy(*SERIES, "trial_id").agg(
        F.count(F.lit(1)).alias("trades"), F.avg("profit").alias("_mean"),
        F.stddev_pop("profit").alias("_std"))
    ids = F.array(*[F.lit(int(t["trial_id"])).cast("long") for t in trial_grid(trials, max_trials, ("trial_id",))])
    grid = samples.withColumn("trial_id", F.explode(ids))
    scored = grid.join(stats, [*SERIES, "trial_id"], "left")
    trades = F.coalesce("trades", F.lit(0)).cast("long")
    bad = (F.col("samples") < min_count) | (trades < min_count) | F.coalesce(F.col("_std") == 0, F.lit(True))
    return scored.select(*SERIES, "trial_id", F.col("samples").cast("long").alias("samples"),
                         trades.alias("trades"),
                         F.when(bad, F.lit(-1.0)).otherwise(F.col("_mean") / F.col("_std")).alias("score"))


def best_by(df: DataFrame, score: str, keys: tuple[str, ...] = SERIES, tie: str = "trial_id",
            higher: bool = True) -> DataFrame:
    """Row with the best ``score`` per key; ties go to the lowest ``tie`` (a partial aggregate)."""
    s = F.col(score) if higher else -F.col(score)
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(s.alias("_s"), (-F.col(tie)).alias("_t"),
                                                *[F.col(c) for c in others])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def _round4(c: Column) -> Column:
    """Round half to even at 4 decimals, as binary rint(x * 1e4) / 1e4."""
    return F.rint(c * F.lit(1e4)) / F.lit(1e4)


def equity_curve(trades: DataFrame, keys: tuple[str, ...] = ("run_id",),
                 order: tuple[str, ...] = ("bar_time", "trade_id"), bucket: str = "day") -> DataFrame:
    """Running equity, peak and drawdown along each run's trades, in two levels.

    Inside each (run, calendar bucket) a window gives the running sum and
    running maximum; the small per-bucket summary gives each bucket's entry
    equity and the peak reached before it. No task holds a whole run.
    drawdown = (peak - equity) / (peak + 1e-9); the peak starts at the first trade.
    """
    t = trades.withColumn("_bucket", F.date_trunc(bucket, F.col(order[0])))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_cum", F.sum("pnl").over(inside)).withColumn("_cummax", F.max("_cum").over(inside))
    summary = t.groupBy(*keys, "_bucket").agg(F.sum("pnl").alias("_total"), F.max("_cum").alias("_top"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_entry", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
    summary = summary.withColumn("_prior_peak", F.max(F.col("_entry") + F.col("_top")).over(before))
    joined = t.join(summary.select(*keys, "_bucket", "_entry", "_prior_peak"), [*keys, "_bucket"])
    equity = F.col("_entry") + F.col("_cum")
    local_peak = F.col("_entry") + F.col("_cummax")
    peak = F.when(F.col("_prior_peak").isNull(), local_peak).otherwise(F.greatest("_prior_peak", local_peak))
    return (joined.withColumn("equity", equity).withColumn("peak", peak)
            .withColumn("drawdown", (F.col("peak") - F.col("equity")) / (F.col("peak") + F.lit(TINY)))
            .drop("_bucket", "_cum", "_cummax", "_entry", "_prior_peak"))


def trade_metrics(curve: DataFrame, runs: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The seven metrics per run, from its equity curve; runs without trades give zeros.

    One partial aggregation per run: Sharpe and Sortino (sqrt(252) * mean over
    population deviations; Sortino's deviation is that of the losses, 1e-9 with
    none, and the ratio 0 when it is 0), trade count, win rate, profit factor
    (Infinity with no losses), maximum drawdown and mean, rounded to 4 places.
    """
    r = F.col("pnl")
    agg = curve.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean"), F.stddev_pop(r).alias("std"),
        F.stddev_pop(F.when(r < 0, r)).alias("dstd"), F.count(F.when(r < 0, r)).alias("losses"),
        F.count(F.when(r > 0, r)).alias("wins"),
        F.coalesce(F.sum(F.when(r > 0, r)), F.lit(0.0)).alias("gain"),
        F.coalesce(F.sum(F.when(r < 0, r)), F.lit(0.0)).alias("loss"),
        F.max("drawdown").alias("mdd"))
    root = F.lit(math.sqrt(ANNUAL))
    d = F.when(F.col("losses") == 0, F.lit(TINY)).otherwise(F.col("dstd"))
    sharpe = F.when(F.col("std") > 0, root * F.col("mean") / F.col("std")).otherwise(F.lit(0.0))
    sortino = F.when(d == 0, F.lit(0.0)).otherwise(root * F.col("mean") / d)
    pf = F.when(F.col("loss") == 0, F.lit(float("inf"))).otherwise(F.col("gain") / F.abs(F.col("loss")))
    metrics = agg.select(*keys, "n", _round4(sharpe).alias("sharpe_ratio"), _round4(sortino).alias("sortino_ratio"),
                         _round4(F.col("wins") / F.col("n")).alias("win_rate"), _round4(pf).alias("profit_factor"),
                         _round4(F.col("mdd")).alias("max_drawdown"), _round4(F.col("mean")).alias("avg_return_per_trade"))
    out = runs.select(*keys).join(metrics, list(keys), "left")
    zero = F.lit(0.0)
    return out.select(
        *keys, F.coalesce("sharpe_ratio", zero).alias("sharpe_ratio"),
        F.coalesce("sortino_ratio", zero).alias("sortino_ratio"),
        F.coalesce("n", F.lit(0)).cast("long").alias("num_trades"),
        F.coalesce("win_rate", zero).alias("win_rate"), F.coalesce("profit_factor", zero).alias("profit_factor"),
        F.coalesce("max_drawdown", zero).alias("max_drawdown"),
        F.coalesce("avg_return_per_trade", zero).alias("avg_return_per_trade"))


METRIC_NAMES = ("sharpe_ratio", "sortino_ratio", "num_trades", "win_rate", "profit_factor",
                "max_drawdown", "avg_return_per_trade")


def metrics_long(records: DataFrame, numbers: str, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """One (name, number_value, format='RAW') row per numeric metric, '_' written as '-'."""
    return (records.select(*keys, F.explode(numbers).alias("name", "number_value"))
            .select(*keys, F.translate("name", "_", "-").alias("name"), "number_value",
                    F.lit("RAW").alias("format")))
