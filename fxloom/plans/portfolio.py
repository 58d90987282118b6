"""The day-by-day result of trading every series together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import nan_to_null
from fxloom.operators.registry import latest_per
from fxloom.sources.tables import read_table


def portfolio_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades, profit before and after spread, equity and drawdown per calendar date.

    Each series counts with its newest backtest run only, even when that run
    has no trades. Trades without a profit are left out; an unknown spread
    costs nothing. The drawdown peak starts at the first date's equity.
    """
    runs = read_table(spark, root, "model_runs").filter("artifact = 'trades'")
    newest = latest_per(runs, list(SERIES), ("created_at", "run_id")).select("run_id")
    trades = (read_table(spark, root, "trade_history")
              .select("run_id", "pair", F.to_date("bar_time").alias("date"), nan_to_null("pnl").alias("pnl"))
              .dropna(subset=["date", "pnl"]).join(newest, "run_id", "left_semi"))
    # The spread is the same for all trades of a pair, so it is charged on the daily counts.
    per_pair = trades.groupBy("date", "pair").agg(F.count(F.lit(1)).alias("n"), F.sum("pnl").alias("pips"))
    spreads = read_table(spark, root, "instruments").groupBy("pair").agg(F.max(nan_to_null("spread_pips")).alias("spread"))
    cost = F.col("n") * F.coalesce("spread", F.lit(0.0))
    days = per_pair.join(spreads, "pair", "left").groupBy("date").agg(
        F.sum("n").alias("trades"), F.sum("pips").alias("gross_pips"), F.sum(F.col("pips") - cost).alias("net_pips"))
    # One row per calendar date is left, however many trades there were.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumn("equity", F.sum("net_pips").over(so_far)).withColumn("_peak", F.max("equity").over(so_far))
    return running.withColumn("drawdown", (F.col("_peak") - F.col("equity")) / (F.col("_peak") + F.lit(1e-9))).drop("_peak")


# Reference SQL (DuckDB) for the job above.
PORTFOLIO_REPORT_SQL = """
WITH newest AS (
  SELECT run_id FROM (SELECT run_id, row_number() OVER (PARTITION BY pair, timeframe
                                                        ORDER BY created_at DESC, run_id DESC) AS rk
                      FROM model_runs WHERE artifact = 'trades')
  WHERE rk = 1),
spreads AS (SELECT pair, max(spread_pips) FILTER (WHERE NOT isnan(spread_pips)) AS spread FROM instruments GROUP BY pair),
days AS (
  SELECT t.bar_time::DATE AS date, count(*) AS trades, sum(t.pnl) AS gross_pips,
         sum(t.pnl - coalesce(s.spread, 0)) AS net_pips
  FROM trade_history t LEFT JOIN spreads s USING (pair)
  WHERE t.run_id IN (SELECT run_id FROM newest) AND t.bar_time IS NOT NULL
    AND t.pnl IS NOT NULL AND NOT isnan(t.pnl)
  GROUP BY ALL),
running AS (SELECT *, sum(net_pips) OVER (ORDER BY date) AS equity FROM days),
peaks AS (SELECT *, max(equity) OVER (ORDER BY date) AS peak FROM running)
SELECT date, trades, gross_pips, net_pips, equity, (peak - equity) / (peak + 1e-9) AS drawdown FROM peaks"""
