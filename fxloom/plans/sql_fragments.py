"""Shared DuckDB SQL building blocks for the reference queries that test the jobs.

Each fragment is a list of common table expressions over the project's
tables (registered as views under their own names); every reference query
starts with ``WITH RECURSIVE`` and one of these.
"""

TYPED_BARS = """
typed AS (
  SELECT bar_id, request_id, pair, timeframe, t, epoch_ms(t) AS timestamp,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM bars)"""

CLEAN_BARS = TYPED_BARS + """,
clean AS (
  SELECT pair, timeframe, timestamp, open, high, low, close, volume, bar_id, t
  FROM (SELECT *, row_number() OVER (PARTITION BY pair, timeframe, t ORDER BY bar_id) AS rn
        FROM typed
        WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
          AND close IS NOT NULL AND volume IS NOT NULL)
  WHERE rn = 1)"""

POSITIONED_BARS = CLEAN_BARS + """,
pos AS (
  SELECT *, row_number() OVER (PARTITION BY pair, timeframe ORDER BY timestamp) - 1 AS i,
         count(*) OVER (PARTITION BY pair, timeframe) AS n
  FROM clean)"""


def _ema_step(n: int, prev: str) -> str:
    """New seeded EMA(n) of close at row c.i, from the previous row's state."""
    a = f"(2.0::DOUBLE / {n + 1})"
    return (f"CASE WHEN c.i < {n - 1} THEN NULL WHEN c.i = {n - 1} THEN (r.csum + c.close) / {n} "
            f"ELSE {a} * c.close + (1 - {a}) * r.{prev} END")


def recursive_indicators(source: str = "pos") -> str:
    """Every recursive indicator in one sequential pass per series over ``source`` (needs i, OHLC).

    State per row: running close sum for the EMA seeds, EMA(12), EMA(26), the
    running sum of the MACD line for the signal seed, the signal, Wilder sums
    of gains, losses and true ranges, and their common weight.
    """
    line = f"(({_ema_step(12, 'ef')}) - ({_ema_step(26, 'es')}))"
    a9 = "(2.0::DOUBLE / 10)"
    b14 = "(1 - 1.0::DOUBLE / 14)"
    tr = "greatest(c.high - c.low, abs(c.high - r.close), abs(c.low - r.close))"
    return f"""
rec AS (
  SELECT pair, timeframe, i, close, close AS csum,
         CAST(NULL AS DOUBLE) AS e12, CAST(NULL AS DOUBLE) AS ef, CAST(NULL AS DOUBLE) AS es,
         CAST(0.0 AS DOUBLE) AS lsum, CAST(NULL AS DOUBLE) AS sig,
         CAST(0.0 AS DOUBLE) AS ng, CAST(0.0 AS DOUBLE) AS nl, CAST(0.0 AS DOUBLE) AS d,
         CAST(0.0 AS DOUBLE) AS an, CAST(NULL AS DOUBLE) AS tr
  FROM {source} WHERE i = 0
  UNION ALL
  SELECT c.pair, c.timeframe, c.i, c.close, r.csum + c.close,
         {_ema_step(12, 'e12')},
         {_ema_step(12, 'ef')},
         {_ema_step(26, 'es')},
         CASE WHEN c.i < 25 THEN 0.0 ELSE r.lsum + {line} END,
         CASE WHEN c.i < 33 THEN NULL WHEN c.i = 33 THEN (r.lsum + {line}) / 9
              ELSE {a9} * {line} + (1 - {a9}) * r.sig END,
         greatest(c.close - r.close, 0) + {b14} * r.ng,
         greatest(r.close - c.close, 0) + {b14} * r.nl,
         1 + {b14} * r.d,
         {tr} + {b14} * r.an,
         {tr}
  FROM rec r JOIN {source} c ON c.pair = r.pair AND c.timeframe = r.timeframe AND c.i = r.i + 1),
recout AS (
  SELECT pair, timeframe, i, e12 AS ema_12, ef - es AS macd_12_26, sig AS macd_signal_12_26,
         ef - es - sig AS macd_hist_12_26, tr AS true_range,
         CASE WHEN i >= 14 AND ng / d + nl / d <> 0 THEN 100 * (ng / d) / ((ng / d) + (nl / d)) END AS rsi_14,
         CASE WHEN i >= 14 THEN an / d END AS atr_14
  FROM rec)"""


def window_indicators(source: str = "pos") -> str:
    """SMA(50) and the stochastic (14, 3, 3) over ``source`` rows in position order."""
    return f"""
win1 AS (
  SELECT *,
    CASE WHEN i >= 49 THEN avg(close) OVER (PARTITION BY pair, timeframe ORDER BY i
         ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
    CASE WHEN i >= 13 THEN
      100 * (close - min(low) OVER w14) /
      CASE WHEN max(high) OVER w14 - min(low) OVER w14 = 0 THEN 2.220446049250313e-16
           ELSE max(high) OVER w14 - min(low) OVER w14 END END AS _raw
  FROM {source}
  WINDOW w14 AS (PARTITION BY pair, timeframe ORDER BY i ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
win2 AS (
  SELECT *, CASE WHEN i >= 15 THEN avg(_raw) OVER (PARTITION BY pair, timeframe ORDER BY i
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_k_14
  FROM win1),
win3 AS (
  SELECT *, CASE WHEN i >= 17 THEN avg(stoch_k_14) OVER (PARTITION BY pair, timeframe ORDER BY i
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS stoch_d_14
  FROM win2)"""


def all_indicators(source: str = "pos", name: str = "ind") -> str:
    """Bars of ``source`` with all indicators (NULLs kept), as CTE ``name``."""
    return (recursive_indicators(source) + "," + window_indicators(source) + f""",
{name} AS (
  SELECT w.pair, w.timeframe, w.timestamp, w.i, w.open, w.high, w.low, w.close, w.volume,
         w.sma_50, r.rsi_14, r.macd_12_26, r.macd_signal_12_26, r.macd_hist_12_26,
         w.stoch_k_14, w.stoch_d_14, r.atr_14, r.ema_12, r.true_range
  FROM win3 w JOIN recout r USING (pair, timeframe, i))""")


def kept_indicators(source: str = "ind", name: str = "kept") -> str:
    """Rows of ``source`` with no NULL indicator, renumbered as j, with kept count m."""
    return f"""
{name} AS (
  SELECT *, row_number() OVER (PARTITION BY pair, timeframe ORDER BY i) - 1 AS j,
         count(*) OVER (PARTITION BY pair, timeframe) AS m
  FROM {source}
  WHERE sma_50 IS NOT NULL AND rsi_14 IS NOT NULL AND macd_12_26 IS NOT NULL
    AND macd_signal_12_26 IS NOT NULL AND macd_hist_12_26 IS NOT NULL AND stoch_k_14 IS NOT NULL
    AND stoch_d_14 IS NOT NULL AND atr_14 IS NOT NULL)"""


def labelled(source: str = "kept", name: str = "lab") -> str:
    """Rows of ``source`` with a close 20 rows later: move in pips and ATR-unit targets."""
    return f"""
{name}0 AS (
  SELECT *, CASE WHEN pair LIKE '%JPY' THEN 0.01 ELSE 0.0001 END AS tick,
         lead(close, 20) OVER (PARTITION BY pair, timeframe ORDER BY j) AS _ahead
  FROM {source}),
{name} AS (
  SELECT *, (_ahead - close) / tick AS move_pips,
         greatest((_ahead - close) / tick, 0) / (atr_14 / tick) AS y_up,
         greatest(-((_ahead - close) / tick), 0) / (atr_14 / tick) AS y_dn
  FROM {name}0 WHERE _ahead IS NOT NULL)"""


def validation(source: str = "lab", name: str = "val") -> str:
    """Samples (j >= 20) of ``source``, the last ceil(0.2 n) of each series, with baseline predictions."""
    return f"""
{name}0 AS (
  SELECT *, row_number() OVER (PARTITION BY pair, timeframe ORDER BY j) - 1 AS k,
         count(*) OVER (PARTITION BY pair, timeframe) AS ns
  FROM {source} WHERE j >= 20),
{name} AS (
  SELECT *, greatest(((sma_50 - close) / tick) / 37.0, 0) AS up_pred,
         greatest(-(((sma_50 - close) / tick) / 37.0), 0) AS dn_pred,
         abs(((sma_50 - close) / tick) / 37.0) / (abs(((sma_50 - close) / tick) / 37.0) + 0.81373) AS filter_prob
  FROM {name}0 WHERE k >= ns - ceil(ns * 0.2))"""
