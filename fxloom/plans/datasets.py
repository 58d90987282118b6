"""Training-data, signal and threshold-search jobs built on indicator rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.operators import features as X
from fxloom.operators import trading as TR
from fxloom.operators import tuned as U
from fxloom.operators.positions import SERIES_ROWS
from fxloom.operators.registry import merge_params
from fxloom.plans.indicators import indicator_rows
from fxloom.plans.series import clean_series
from fxloom.plans.sql_fragments import (
    POSITIONED_BARS, all_indicators, kept_indicators, labelled as labelled_sql, validation)
from fxloom.session import bounded_broadcast, cut_lineage, materialize
from fxloom.sources.sinks import run_dir, write_json_records, write_parquet_checked
from fxloom.sources.tables import read_table

KEY = (*SERIES, "timestamp")
HORIZON = 20
WINDOW = 20
# Filter-label and backtest payoff constants of the project's standard run.
TAKE_PROFIT = 1.7
STOP_LOSS = 1.313
BUY_THRESHOLD = 0.61371
SELL_THRESHOLD = 0.71371


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows with a horizon close: targets added, the last ``HORIZON`` rows gone."""
    return X.labelled_rows(indicator_rows(spark, root), HORIZON)


def samples(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Labelled rows with at least ``window`` labelled rows before them, split chronologically."""
    return X.chronological_tail(rows.filter(F.col("position") >= window))


def atr_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Horizon move and up/down targets in ATR units per indicator row."""
    return labelled(spark, root).select(*KEY, "move_pips", "y_up", "y_dn")


def filter_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade-filter labels: whether the horizon move beats take-profit times stop-loss."""
    return X.with_filter_label(labelled(spark, root), TAKE_PROFIT, STOP_LOSS).select(*KEY, "move_pips", "label")


def sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the 20 previous unscaled feature rows of each indicator row."""
    rows = indicator_rows(spark, root)
    vec = rows.withColumn("_x", F.array(*[F.col(f).cast("double") for f in X.FEATURES]))
    return X.add_sequences(vec, "_x", WINDOW).select(*KEY, "seq")


def scaler_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and interquartile range per series and feature over labelled rows."""
    return X.scaler_fit(labelled(spark, root)).select(*SERIES, "feature", "center", "scale")


def scaler_fit_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and interquartile range per series and feature."""
    return X.scaler_fit_approx(labelled(spark, root)).select(*SERIES, "feature", "center", "scale")


def training_set(rows: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scaled look-back sequences with targets and a chronological split.

    The split is marked before the sequences are made, which are many times larger
    than the rows. ``rows`` is read twice and should be a written table.
    """
    marked = X.chronological_tail(rows, counted=bounded_broadcast(X.sample_range(rows, WINDOW)))
    return X.add_sequences(X.scale_features(marked, scaler, X.FEATURES, "_x"), "_x", WINDOW)


def sample_counts(bars: DataFrame, rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Training samples per series of ``bars``; 0 for a series too short for one."""
    none = bars.select(*SERIES, F.lit(0).cast("long").alias("samples")).distinct()
    counts = rows.filter(F.col("position") >= window).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("samples"))
    return none.unionByName(counts).groupBy(*SERIES).agg(F.sum("samples").alias("samples"))


def build_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Scaled, labelled sequences per series with a validation tail.

    A run folder keeps the ``scaler`` statistics, which later data must be scaled
    by, and the ``sample_counts`` of all series, also those without samples.
    """
    # read by the scaler's passes and by the sequences: a written table
    rows = cut_lineage(labelled(spark, root), "labelled-rows")
    path = run_dir(spark, "training_set", root)
    write_parquet_checked(X.scaler_fit(rows), f"{path}/scaler")
    write_parquet_checked(sample_counts(read_table(spark, root, "bars"), rows), f"{path}/sample_counts")
    return training_set(rows, spark.read.parquet(f"{path}/scaler")).select(*KEY, "seq", "y_up", "y_dn", "split")


def tuned_training_set(clean: DataFrame, lengths: DataFrame, path: str) -> DataFrame:
    """Scaled, labelled sequences under each series' own lengths, look-back and horizon.

    ``path`` receives the ``scaler`` statistics and the ``sample_counts`` of all
    series, 0 for those that have no lengths or are too short for them.
    """
    spark = clean.sparkSession
    rows = cut_lineage(U.labelled_by_own_horizon(U.tuned_indicators(clean, lengths)), "tuned-rows")
    write_parquet_checked(X.scaler_fit(rows, U.FEATURES), f"{path}/scaler")
    none = clean.select(*SERIES, F.lit(0).cast("long").alias("samples")).distinct()
    counts = rows.groupBy(*SERIES).agg(F.count_if(F.col("position") >= F.col("win")).alias("samples"))
    write_parquet_checked(none.unionByName(counts).groupBy(*SERIES).agg(F.max("samples").alias("samples")), f"{path}/sample_counts")
    scaler = spark.read.schema("pair string, timeframe string, feature string, center double, scale double").parquet(f"{path}/scaler")
    marked = X.chronological_tail(rows, counted=bounded_broadcast(X.sample_range(rows, "win")))
    scaled = X.scale_features(marked, scaler, U.FEATURES, "_x").select(
        *KEY, "position", SERIES_ROWS, *U.LENGTHS, "_x", "y_up", "y_dn", "split")
    return U.own_sequences(scaled, "_x", rows).withColumn("features", U.feature_names())


def tuned_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of every series that has a complete parameter record, by its own lengths."""
    lengths = U.series_lengths(read_table(spark, root, "series_params"))
    return tuned_training_set(clean_series(spark, root), lengths, run_dir(spark, "tuned_training_set", root)).select(
        *KEY, "features", "seq", "y_up", "y_dn", "split")


def forecast_error_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation MAE of the baseline forecaster against the training targets."""
    val = samples(labelled(spark, root)).filter(F.col("split") == "validation")
    pred = TR.with_baseline_predictions(val)
    err = (F.abs(F.col("up_pred") - F.col("y_up")) + F.abs(F.col("dn_pred") - F.col("y_dn"))) / F.lit(2.0)
    return pred.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("samples"), F.avg(err).alias("mae"))


def signal_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline predictions and raw and gated buy/sell flags per indicator row."""
    pred = TR.with_baseline_predictions(indicator_rows(spark, root))
    return TR.with_signals(pred, BUY_THRESHOLD, SELL_THRESHOLD).select(
        *KEY, "up_pred", "dn_pred", "filter_prob", "is_buy", "is_sell", "gated_buy", "gated_sell")


def validation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validation samples with baseline predictions: the rows the threshold search scores."""
    val = samples(labelled(spark, root)).filter(F.col("split") == "validation")
    return TR.with_baseline_predictions(val)


def tuning_payoffs_job(spark: SparkSession, root: str) -> DataFrame:
    """Profit in ATR units of every firing (validation row, threshold trial)."""
    trials = read_table(spark, root, "logic_trials")
    return TR.tuning_payoffs(validation_rows(spark, root), trials).select(
        *KEY, "trial_id", "side", "profit")


def _scores(spark: SparkSession, root: str) -> DataFrame:
    trials = read_table(spark, root, "logic_trials")
    # read twice (validation samples, series list): a written table keeps
    # the plans of both short and survives a lost executor
    rows = cut_lineage(indicator_rows(spark, root), "indicator-rows")
    val = samples(X.labelled_rows(rows, HORIZON)).filter(F.col("split") == "validation")
    val = TR.with_baseline_predictions(val)
    series = rows.select(*SERIES).distinct()
    counts = val.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("samples"))
    per_series = series.join(counts, list(SERIES), "left").select(
        *SERIES, F.coalesce("samples", F.lit(0)).alias("samples"))
    return TR.tuning_scores(TR.tuning_payoffs(val, trials), per_series, trials)


def tuning_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score of every threshold trial on every series."""
    return _scores(spark, root).select(*SERIES, "trial_id", "samples", "trades", "score")


def merged_record(best: DataFrame, records: DataFrame) -> DataFrame:
    """One record per series of ``best``: its parameters of earlier stages, then the chosen thresholds and their score."""
    chosen = {"take_profit": "take_profit", "stop_loss": "stop_loss", "buy_threshold": "buy_threshold",
              "sell_threshold": "sell_threshold", "sharpe_ratio": "score"}
    earlier = (merge_params(records, ("indicators", "architecture")).filter(~F.col("param").isin(*chosen))
               .groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("param", "value"))).alias("_earlier")))
    own = F.create_map(*[x for name, c in chosen.items() for x in (F.lit(name), F.col(c).cast("double"))])
    none = F.create_map().cast("map<string,double>")
    return best.join(earlier, list(SERIES), "left").select(
        *SERIES, F.map_concat(F.coalesce("_earlier", none), own).alias("params"))


def search_trading_params_job(spark: SparkSession, root: str) -> DataFrame:
    """Best threshold trial per series, with its parameters; the merged parameter records go to a run folder."""
    trials = read_table(spark, root, "logic_trials")
    best = TR.best_by(_scores(spark, root).select(*SERIES, "trial_id", "score"), "score")
    best = cut_lineage(best.join(bounded_broadcast(trials), "trial_id").select(
        *SERIES, "trial_id", "score", "take_profit", "stop_loss", "buy_threshold", "sell_threshold"), "best-thresholds")
    write_json_records(merged_record(best, read_table(spark, root, "series_params")),
                       f"{run_dir(spark, 'trading_params', root)}/params")
    return best


# Reference SQL (DuckDB) for the jobs above.
_FEATURES_SQL = ", ".join(X.FEATURES)
_LAB = ("WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators() + ","
        + labelled_sql())
_VAL = _LAB + "," + validation()

ATR_TARGETS_SQL = _LAB + """
SELECT pair, timeframe, timestamp, move_pips, y_up, y_dn FROM lab"""

FILTER_LABELS_SQL = _LAB + """
SELECT pair, timeframe, timestamp, move_pips,
       CASE WHEN move_pips > 1.7::DOUBLE * 1.313::DOUBLE THEN 1 ELSE 0 END::INTEGER AS label FROM lab"""

SEQUENCES_SQL = ("WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators() + f"""
SELECT pair, timeframe, timestamp, seq FROM (
  SELECT pair, timeframe, timestamp, j,
         list([{_FEATURES_SQL}]) OVER (PARTITION BY pair, timeframe ORDER BY j
              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS seq
  FROM kept)
WHERE j >= 20""")

_SCALER = f""",
long AS (UNPIVOT (SELECT pair, timeframe, j, {_FEATURES_SQL} FROM lab)
         ON {_FEATURES_SQL} INTO NAME feature VALUE value),
quart AS (SELECT pair, timeframe, feature, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
          FROM long GROUP BY ALL),
scaler AS (SELECT pair, timeframe, feature, q[2] AS center,
                  CASE WHEN q[3] - q[1] = 0 THEN 1.0 ELSE q[3] - q[1] END AS scale FROM quart)"""

SCALER_FIT_SQL = _LAB + _SCALER + """
SELECT pair, timeframe, feature, center, scale FROM scaler"""

_SCALED_VECTOR = ", ".join(
    f"(l.{f} - max(s.center) FILTER (WHERE s.feature = '{f}')) / max(s.scale) FILTER (WHERE s.feature = '{f}')"
    for f in X.FEATURES)

BUILD_TRAINING_SET_SQL = _LAB + _SCALER + f""",
scaled AS (
  SELECT l.pair, l.timeframe, l.timestamp, l.j, l.y_up, l.y_dn, [{_SCALED_VECTOR}] AS x
  FROM lab l JOIN scaler s USING (pair, timeframe)
  GROUP BY l.pair, l.timeframe, l.timestamp, l.j, l.y_up, l.y_dn, {", ".join("l." + f for f in X.FEATURES)}),
seqs AS (
  SELECT pair, timeframe, timestamp, j, y_up, y_dn,
         list(x) OVER (PARTITION BY pair, timeframe ORDER BY j ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS seq
  FROM scaled),
samples AS (
  SELECT *, row_number() OVER (PARTITION BY pair, timeframe ORDER BY j) - 1 AS k,
         count(*) OVER (PARTITION BY pair, timeframe) AS ns
  FROM seqs WHERE j >= 20)
SELECT pair, timeframe, timestamp, seq, y_up, y_dn,
       CASE WHEN k >= ns - ceil(ns * 0.2) THEN 'validation' ELSE 'train' END AS split
FROM samples"""

FORECAST_ERROR_SQL = _VAL + """
SELECT pair, timeframe, count(*) AS samples,
       avg((abs(up_pred - y_up) + abs(dn_pred - y_dn)) / 2) AS mae
FROM val GROUP BY ALL"""

FORECASTS_SQL = "WITH RECURSIVE " + POSITIONED_BARS + "," + all_indicators() + "," + kept_indicators() + """,
pred AS (
  SELECT *, CASE WHEN pair LIKE '%JPY' THEN 0.01 ELSE 0.0001 END AS tick FROM kept),
z AS (SELECT *, ((sma_50 - close) / tick) / 37.0 AS z FROM pred),
p AS (SELECT *, greatest(z, 0) AS up_pred, greatest(-z, 0) AS dn_pred, abs(z) / (abs(z) + 0.81373) AS filter_prob
      FROM z)"""

SIGNAL_FLAGS_SQL = FORECASTS_SQL + """
SELECT pair, timeframe, timestamp, up_pred, dn_pred, filter_prob,
       up_pred > 0.61371 AS is_buy, dn_pred > 0.71371 AS is_sell,
       up_pred > 0.61371 AND filter_prob > 0.5 AS gated_buy, dn_pred > 0.71371 AND filter_prob > 0.5 AS gated_sell
FROM p"""

_PAYOFFS = """,
pay AS (
  SELECT v.pair, v.timeframe, v.timestamp, t.trial_id,
         CASE WHEN v.dn_pred > t.sell_threshold THEN 'sell' ELSE 'buy' END AS side,
         CASE WHEN v.dn_pred > t.sell_threshold
              THEN CASE WHEN v.y_dn < t.stop_loss THEN t.stop_loss - v.y_dn ELSE 0.0 END
              ELSE v.y_up - t.take_profit END AS profit
  FROM val v JOIN logic_trials t ON v.up_pred > t.buy_threshold OR v.dn_pred > t.sell_threshold)"""

TUNING_PAYOFFS_SQL = _VAL + _PAYOFFS + """
SELECT pair, timeframe, timestamp, trial_id, side, profit FROM pay"""

_SCORES = """,
series AS (SELECT DISTINCT pair, timeframe FROM kept),
samples AS (SELECT pair, timeframe, count(*) AS n FROM val GROUP BY ALL),
stats AS (SELECT pair, timeframe, trial_id, count(*) AS trades, avg(profit) AS m, stddev_pop(profit) AS sd
          FROM pay GROUP BY ALL),
scores AS (
  SELECT s.pair, s.timeframe, t.trial_id, coalesce(c.n, 0)::BIGINT AS samples,
         coalesce(st.trades, 0)::BIGINT AS trades,
         CASE WHEN coalesce(c.n, 0) < 10 OR coalesce(st.trades, 0) < 10 OR coalesce(st.sd, 0) = 0 THEN -1.0
              ELSE st.m / st.sd END AS score
  FROM series s CROSS JOIN logic_trials t
  LEFT JOIN samples c ON c.pair = s.pair AND c.timeframe = s.timeframe
  LEFT JOIN stats st ON st.pair = s.pair AND st.timeframe = s.timeframe AND st.trial_id = t.trial_id)"""

TUNING_SCORES_SQL = _VAL + _PAYOFFS + _SCORES + """
SELECT pair, timeframe, trial_id, samples, trades, score FROM scores"""

SEARCH_TRADING_PARAMS_SQL = _VAL + _PAYOFFS + _SCORES + """
SELECT b.pair, b.timeframe, b.trial_id, b.score, t.take_profit, t.stop_loss, t.buy_threshold, t.sell_threshold
FROM (SELECT *, row_number() OVER (PARTITION BY pair, timeframe ORDER BY score DESC, trial_id) AS rn FROM scores) b
JOIN logic_trials t USING (trial_id) WHERE rn = 1"""
