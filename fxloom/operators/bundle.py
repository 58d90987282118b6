"""A trained model with all that scoring needs: scaling, forecaster, trade filter and parameters.

The parts are fitted together, saved in one folder and loaded together. Scoring
new bars takes nothing else, so a model can't meet data scaled in another way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.operators import features as X
from fxloom.operators import models as M
from fxloom.session import bounded_broadcast, cut_lineage
from fxloom.sources.sinks import read_json_records, write_json_records, write_parquet_checked


@dataclass(frozen=True)
class TradingParams:
    """Look-back and horizon in rows, and the constants of labels, signals and payoffs."""

    window: int = 20
    horizon: int = 20
    take_profit: float = 1.7
    stop_loss: float = 1.313
    buy_threshold: float = 0.61371
    sell_threshold: float = 0.71371


PARAMS_SCHEMA = "window int, horizon int, take_profit double, stop_loss double, buy_threshold double, sell_threshold double"


@dataclass
class ModelBundle:
    scaler: DataFrame
    forecaster: M.Forecaster
    trade_filter: GBTClassificationModel
    params: TradingParams

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        """A bundle that ``fit_bundle`` saved; a folder of a fit that was cut short has no parameters and fails here."""
        params = read_json_records(spark, f"{path}/params", PARAMS_SCHEMA).first()
        return ModelBundle(spark.read.parquet(f"{path}/scaler"), M.Forecaster.load(f"{path}/forecaster"),
                           GBTClassificationModel.load(f"{path}/filter"), TradingParams(**params.asDict()))

    def score(self, indicators: DataFrame) -> DataFrame:
        """Indicator rows of known series with ``up_pred``, ``dn_pred`` and ``filter_prob``.

        A row is forecast from the ``window`` rows before it, so the first ones of a
        series are left out, as are series that the bundle was not trained on.
        """
        scaled = X.scale_features(indicators, self.scaler, X.FEATURES, "_x")
        sequences = X.add_sequences(scaled, "_x", self.params.window)
        return M.score_filter(self.trade_filter, self.forecaster.transform(sequences)).drop("_x", "seq", "filter_class")


def training_samples(indicators: DataFrame, params: TradingParams) -> tuple[DataFrame, DataFrame]:
    """Scaled samples of every series with targets, filter label and split, and the scaling of series with 'train' samples.

    The rows are written to cut the lineage. Their sequences are ``window`` times as large,
    so each reader makes them anew.
    """
    rows = cut_lineage(X.labelled_rows(indicators, params.horizon), "labelled-rows")
    scaler = cut_lineage(X.scaler_fit(rows), "scaler")
    marked = X.chronological_tail(rows, counted=bounded_broadcast(X.sample_range(rows, params.window)))
    sequences = X.add_sequences(X.scale_features(marked, scaler, X.FEATURES, "_x"), "_x", params.window)
    samples = X.with_filter_label(sequences, params.take_profit, params.stop_loss)
    trained = marked.filter((F.col("position") >= params.window) & (F.col("split") == "train")).select(*SERIES).distinct()
    return (samples.select(*SERIES, "timestamp", "seq", "y_up", "y_dn", "label", "split"),
            scaler.join(trained, list(SERIES), "left_semi"))


def fit_bundle(indicators: DataFrame, path: str, params: TradingParams = TradingParams(), trees: int = 100) -> DataFrame:
    """Fit on indicator rows and save to ``path``; returns the series that the bundle knows.

    The forecaster learns the horizon moves, the filter whether a forecast pays
    off, both on the 'train' samples of all series. Without any, nothing is saved
    and no series is returned. The parameters are written last.
    """
    samples, scaler = training_samples(indicators, params)
    write_parquet_checked(scaler, f"{path}/scaler")
    known = indicators.sparkSession.read.schema(scaler.schema).parquet(f"{path}/scaler").select(*SERIES).distinct()
    if known.isEmpty():
        return known
    forecaster = M.fit_forecaster(samples, max_iter=trees)
    forecaster.save(f"{path}/forecaster")
    scored = cut_lineage(forecaster.transform(samples.filter(F.col("split") == "train")).select("up_pred", "dn_pred", "label"), "forecasts")
    M.fit_filter(scored, max_iter=trees).write().save(f"{path}/filter")
    values = indicators.sparkSession.createDataFrame([tuple(vars(params).values())], PARAMS_SCHEMA)
    write_json_records(values, f"{path}/params")
    return known
