"""Per-row trading formulas: targets, labels, baseline forecasts and payoffs.

The payoffs are the project's own scoring rules, kept as they are: take-profit
and stop-loss act as score constants, not exit levels, and a sell never loses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxloom.functions.columns import col_of


def _lit(v: float | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _pos(c: Column) -> Column:
    """max(c, 0) that stays NULL for a NULL input (greatest() would give 0)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(c, F.lit(0.0)))


def targets_in_atr(move_pips: str | Column, atr: str | Column, tick: str | Column) -> tuple[Column, Column]:
    """Upward and downward horizon moves in ATR units: (y_up, y_dn)."""
    move = col_of(move_pips)
    atr_pips = F.try_divide(col_of(atr), col_of(tick))
    return F.try_divide(_pos(move), atr_pips), F.try_divide(_pos(-move), atr_pips)


def filter_label(move_pips: str | Column, take_profit: float | Column, stop_loss: float | Column) -> Column:
    """1 when the horizon move beats take-profit times stop-loss, else 0."""
    return F.when(col_of(move_pips) > _lit(take_profit) * _lit(stop_loss), F.lit(1)).otherwise(F.lit(0))


def baseline_predictions(sma: str | Column, close: str | Column, tick: str | Column,
                         scale: float = 37.0, filter_half: float = 0.81373) -> tuple[Column, Column, Column]:
    """A mean-reversion baseline forecaster and trade filter.

    z is the distance of close below its moving average in units of
    ``scale`` pips. The forecaster predicts an upward move of max(z, 0) and a
    downward move of max(-z, 0); the filter's probability is |z| / (|z| + filter_half).
    It gives signals and metrics a deterministic model to run on.
    """
    z = F.try_divide(F.try_divide(col_of(sma) - col_of(close), col_of(tick)), F.lit(scale))
    up = _pos(z)
    dn = _pos(-z)
    prob = F.try_divide(F.abs(z), F.abs(z) + F.lit(filter_half))
    return up, dn, prob


def tuning_pnl(is_buy: Column, is_sell: Column, y_up: Column, y_dn: Column,
               take_profit: Column, stop_loss: Column) -> Column:
    """Threshold-search profit in ATR units; a sell wins when both signals fire."""
    return (F.when(is_sell, F.when(y_dn < stop_loss, stop_loss - y_dn).otherwise(F.lit(0.0)))
            .when(is_buy, y_up - take_profit))


def backtest_pnl(is_buy: Column, is_sell: Column, move_pips: Column,
                 take_profit: Column, stop_loss: Column) -> Column:
    """Backtest profit in pips; a sell wins when both signals fire."""
    up, dn = _pos(move_pips), _pos(-move_pips)
    return (F.when(is_sell, F.when(dn < stop_loss, stop_loss - dn).otherwise(F.lit(0.0)))
            .when(is_buy, up - take_profit * stop_loss))
