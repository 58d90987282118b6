"""Column expressions: JVM-side building blocks shared by the operators."""

from fxloom.functions.columns import (
    TIMEFRAME_PATTERN,
    epoch_ms_to_timestamp,
    nan_to_null,
    pip_size,
    timeframe_multiplier,
    timeframe_unit,
    timeframe_valid,
)
from fxloom.functions.trading import (
    backtest_pnl,
    baseline_predictions,
    filter_label,
    targets_in_atr,
    tuning_pnl,
)

__all__ = [
    "TIMEFRAME_PATTERN",
    "backtest_pnl",
    "baseline_predictions",
    "epoch_ms_to_timestamp",
    "filter_label",
    "nan_to_null",
    "pip_size",
    "targets_in_atr",
    "timeframe_multiplier",
    "timeframe_unit",
    "timeframe_valid",
    "tuning_pnl",
]
