"""Stricter backtests: positions with real exits, and parameters that are chosen on the past alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import nan_to_null, pip_size
from fxloom.operators import features as X
from fxloom.operators import trading as TR
from fxloom.operators.exits import single_positions
from fxloom.operators.walk_forward import walk_forward, with_known_quarter
from fxloom.plans.datasets import BUY_THRESHOLD, FORECASTS_SQL, HORIZON, SELL_THRESHOLD, STOP_LOSS, TAKE_PROFIT, WINDOW
from fxloom.plans.indicators import indicator_rows
from fxloom.plans.sql_fragments import POSITIONED_BARS, all_indicators, kept_indicators, labelled
from fxloom.session import bounded_broadcast, cut_lineage
from fxloom.sources.tables import read_table


def barrier_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Every closed position of the baseline signals: entry, exit, its reason, and the profit after spread."""
    signals = TR.with_signals(TR.with_baseline_predictions(indicator_rows(spark, root)), BUY_THRESHOLD, SELL_THRESHOLD)
    rows = signals.withColumn("side", F.when(F.col("gated_sell"), "sell").when(F.col("gated_buy"), "buy"))
    spreads = read_table(spark, root, "instruments").groupBy("pair").agg(F.max(nan_to_null("spread_pips")).alias("spread"))
    closed = single_positions(rows, TAKE_PROFIT, STOP_LOSS, HORIZON).join(bounded_broadcast(spreads), "pair", "left")
    pips = F.round(F.col("gain") / pip_size("pair") - F.coalesce("spread", F.lit(0.0)), 4)
    return closed.select(*SERIES, "timestamp", "side", "exit_timestamp", "exit_reason", pips.alias("pnl_pips"))


def walk_forward_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Per series and quarter the threshold trial that was best before it, and what it earned in it."""
    rows = X.labelled_rows(with_known_quarter(indicator_rows(spark, root), HORIZON), HORIZON).filter(F.col("position") >= WINDOW)
    rows = TR.with_baseline_predictions(rows).select(
        *SERIES, "quarter_start", "known", "up_pred", "dn_pred", "y_up", "y_dn")
    return walk_forward(cut_lineage(rows, "forecast-rows"), read_table(spark, root, "logic_trials"))


# Reference SQL (DuckDB) for the jobs above.
BARRIER_BACKTEST_SQL = FORECASTS_SQL + """,
sig AS (
  SELECT *, CASE WHEN dn_pred > 0.71371 AND filter_prob > 0.5 THEN 'sell' WHEN up_pred > 0.61371 AND filter_prob > 0.5 THEN 'buy' END AS side
  FROM p),
lev AS (
  SELECT *, close + CASE side WHEN 'buy' THEN 1.7::DOUBLE ELSE 1.313::DOUBLE END * atr_14 AS upper,
         close - CASE side WHEN 'buy' THEN 1.313::DOUBLE ELSE 1.7::DOUBLE END * atr_14 AS lower
  FROM sig WHERE side IS NOT NULL),
ends AS (
  SELECT l.pair, l.timeframe, l.j, min(k.j) AS e
  FROM lev l JOIN kept k ON k.pair = l.pair AND k.timeframe = l.timeframe AND k.j BETWEEN l.j + 1 AND l.j + 20
  WHERE k.high >= l.upper OR k.low <= l.lower OR k.j = l.j + 20
  GROUP BY ALL),
pos_all AS (SELECT l.*, coalesce(e.e, l.j + 20) AS e, e.e IS NOT NULL AS closed FROM lev l LEFT JOIN ends e USING (pair, timeframe, j)),
chain AS (
  SELECT pair, timeframe, min(j) AS j FROM pos_all GROUP BY ALL
  UNION ALL
  SELECT c.pair, c.timeframe, (SELECT min(n.j) FROM pos_all n WHERE n.pair = c.pair AND n.timeframe = c.timeframe AND n.j >= a.e)
  FROM chain c JOIN pos_all a ON a.pair = c.pair AND a.timeframe = c.timeframe AND a.j = c.j),
spreads AS (SELECT pair, max(CASE WHEN isnan(spread_pips) THEN NULL ELSE spread_pips END) AS spread FROM instruments GROUP BY ALL),
done AS (
  SELECT a.*, k.timestamp AS exit_timestamp, k.high >= a.upper AS up_hit, k.low <= a.lower AS dn_hit, k.close AS last_close
  FROM chain c JOIN pos_all a USING (pair, timeframe, j)
  JOIN kept k ON k.pair = a.pair AND k.timeframe = a.timeframe AND k.j = a.e WHERE a.closed),
priced AS (
  SELECT *, CASE WHEN CASE side WHEN 'buy' THEN dn_hit ELSE up_hit END THEN 'stop' WHEN up_hit OR dn_hit THEN 'target' ELSE 'time' END AS exit_reason
  FROM done)
SELECT pair, timeframe, timestamp, side, exit_timestamp, exit_reason,
       round(CASE side WHEN 'buy' THEN 1 ELSE -1 END
             * (CASE exit_reason WHEN 'time' THEN last_close
                     WHEN 'stop' THEN CASE side WHEN 'buy' THEN lower ELSE upper END
                     ELSE CASE side WHEN 'buy' THEN upper ELSE lower END END - close) / tick - coalesce(spread, 0), 4) AS pnl_pips
FROM priced LEFT JOIN spreads USING (pair)"""

WALK_FORWARD_SEARCH_SQL = "WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators() + "," + labelled() + """,
later AS (SELECT pair, timeframe, j, lead(timestamp, 20) OVER (PARTITION BY pair, timeframe ORDER BY j) AS known FROM kept),
scored AS (
  SELECT l.*, a.known, date_trunc('quarter', l.timestamp)::DATE AS q,
         greatest((sma_50 - close) / tick / 37.0, 0) AS up_pred, greatest(-((sma_50 - close) / tick / 37.0), 0) AS dn_pred
  FROM lab l JOIN later a USING (pair, timeframe, j) WHERE l.j >= 20),
quarters AS (
  SELECT o.pair, o.timeframe, o.q FROM (SELECT DISTINCT pair, timeframe, q FROM scored) o
  JOIN scored r ON r.pair = o.pair AND r.timeframe = o.timeframe AND r.known < o.q GROUP BY ALL HAVING count(*) >= 10),
pay AS (
  SELECT v.pair, v.timeframe, v.q, v.known, t.trial_id,
         CASE WHEN v.dn_pred > t.sell_threshold THEN greatest(t.stop_loss - v.y_dn, 0) ELSE v.y_up - t.take_profit END AS profit
  FROM scored v JOIN logic_trials t ON v.up_pred > t.buy_threshold OR v.dn_pred > t.sell_threshold),
scores AS (
  SELECT k.pair, k.timeframe, k.q, t.trial_id,
         CASE WHEN count(p.profit) < 10 OR min(p.profit) = max(p.profit) THEN -1.0 ELSE avg(p.profit) / stddev_pop(p.profit) END AS score
  FROM quarters k CROSS JOIN logic_trials t
  LEFT JOIN pay p ON p.pair = k.pair AND p.timeframe = k.timeframe AND p.trial_id = t.trial_id AND p.known < k.q
  GROUP BY ALL),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY pair, timeframe, q ORDER BY score DESC, trial_id) = 1)
SELECT b.pair, b.timeframe, b.q AS quarter_start, b.trial_id, b.score, count(p.profit) AS trades, coalesce(sum(p.profit), 0) AS profit
FROM best b LEFT JOIN pay p USING (pair, timeframe, q, trial_id) GROUP BY ALL"""
