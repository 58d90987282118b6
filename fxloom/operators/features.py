"""Training data from indicator rows: horizon moves, targets, labels, scaling, sequences.

All look-ahead and look-back steps run on (series, block) partitions with a
halo, so the work for one series is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.functions.columns import pip_size
from fxloom.functions.trading import filter_label, targets_in_atr
from fxloom.operators.positions import (
    DEFAULT_BLOCK_ROWS, HALO, block_window, with_blocks)
from fxloom.session import bounded_broadcast, cut_lineage, materialize

# Model inputs, in order: the bar values and every indicator except ATR,
# which only scales the targets.
FEATURES = ("open", "high", "low", "close", "volume", "sma_50", "rsi_14", "macd_12_26",
            "macd_signal_12_26", "macd_hist_12_26", "stoch_k_14", "stoch_d_14")


def feature_columns(df: DataFrame, exclude_pattern: str = "atr_",
                    skip: tuple[str, ...] = ("position", "bar_id", "t")) -> list[str]:
    """Numeric columns in frame order, minus the timestamp, keys and names containing ``atr_``.

    Fix this list before adding labels or helper columns so they cannot leak in.
    """
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [name for name, kind in df.dtypes
            if kind in numeric and exclude_pattern not in name and name not in skip
            and not name.startswith("_")]


def add_forward_move(df: DataFrame, horizon: int = 20, position: str = "position",
                     block_rows: int = DEFAULT_BLOCK_ROWS, name: str = "move_pips") -> DataFrame:
    """(close ``horizon`` rows later - close) / pip size; NULL for the last ``horizon`` rows."""
    blocked = with_blocks(df, position=position, block_rows=block_rows, ahead=horizon)
    ahead = F.lead("close", horizon).over(block_window(position))
    return (blocked.withColumn(name, (ahead - F.col("close")) / pip_size("pair"))
            .filter(~F.col(HALO)).drop(HALO, "_block"))


def labelled_rows(indicators: DataFrame, horizon: int = 20,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Indicator rows that have a horizon close, with ``move_pips``, ``y_up`` and ``y_dn``.

    The targets are the horizon move in ATR units, split into its upward and
    downward parts; the extremes on the way are not used.
    """
    moved = add_forward_move(indicators, horizon, block_rows=block_rows)
    y_up, y_dn = targets_in_atr("move_pips", "atr_14", pip_size("pair"))
    return moved.filter(F.col("move_pips").isNotNull()).withColumn("y_up", y_up).withColumn("y_dn", y_dn)


def with_filter_label(labelled: DataFrame, take_profit: float = 1.7, stop_loss: float = 1.313) -> DataFrame:
    """Trade-filter class: 1 when the move beats take-profit times stop-loss."""
    return labelled.withColumn("label", filter_label("move_pips", take_profit, stop_loss))


def to_long(df: DataFrame, features: tuple[str, ...] | list[str], keys: tuple[str, ...] = SERIES) -> DataFrame:
    """One row per (series, feature, value)."""
    return df.unpivot(list(keys), list(features), "feature", "value")


def quantile_brackets(data: DataFrame, probs: tuple[float, ...], keys: tuple[str, ...], value: str,
                      accuracy: int) -> DataFrame:
    """Per ``keys`` the row count ``_n`` and, for each quantile, values ``_lo`` and ``_hi`` around it, from a sketch."""
    margin = 3.0 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for side in (-margin, margin) for p in sorted(probs)]
    sketch = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, edges, accuracy).alias("_e"))
    return sketch.select(*keys, "_n", F.slice("_e", 1, len(probs)).alias("_lo"),
                         F.slice("_e", len(probs) + 1, len(probs)).alias("_hi"))


def bracket_counts(data: DataFrame, brackets: DataFrame, keys: tuple[str, ...], value: str, size: int) -> DataFrame:
    """Rows per distinct value inside the ``size`` brackets, and per gap below each of them.

    ``_slot`` is the number of brackets that end below the value. A gap is one
    row without a value, which sorts before its slot's values; rows above the
    last bracket are left out.
    """
    v = F.col(value)
    slot = sum((v > F.col("_hi")[i]).cast("int") for i in range(size))
    inside = F.lit(False)
    for i in range(size):
        inside = inside | ((v >= F.col("_lo")[i]) & (v <= F.col("_hi")[i]))
    placed = data.join(brackets, list(keys)).withColumn("_slot", slot).filter(F.col("_slot") < size)
    return placed.groupBy(*keys, "_n", "_slot", F.when(inside, v).alias(value)).agg(F.count(F.lit(1)).alias("_m"))


def exact_quantiles(long: DataFrame, probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                    keys: tuple[str, ...] = (*SERIES, "feature"), value: str = "value",
                    accuracy: int = 20_000, cut: bool = True) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``keys``, as array column ``q``.

    For quantile p of n values the result is v[k] + (p*(n-1) - k) * (v[k+1] - v[k])
    with k = floor(p*(n-1)), the order statistics v sorted ascending (as NumPy
    and Spark's ``percentile`` define it). No group is held in one task:

    1. One partial aggregation gives n and a Greenwald-Khanna sketch, whose
       values at p -/+ 3/``accuracy`` bracket the order statistics of each quantile.
    2. Rows between the brackets are only counted. Rows inside them are reduced to
       (value, multiplicity), about 6n/``accuracy`` distinct values per quantile,
       and a running sum of multiplicities gives each value's rank range.
    3. A group whose brackets miss a needed rank (the sketch's bound not
       holding) is redone over its whole range, so the result stays exact.

    Every step reads the values, so with ``cut`` they are first written once
    to the shared checkpoint folder; pass False when ``long`` already reads
    such a written table.
    """
    data = long.select(*keys, value).filter(F.col(value).isNotNull())
    if cut:
        data = cut_lineage(data, "quantile-values")
    bounds = materialize(quantile_brackets(data, probs, keys, value, accuracy))

    def ranks(brackets: DataFrame) -> DataFrame:
        counts = bracket_counts(data, brackets, keys, value, len(probs))
        upto = Window.partitionBy(*keys).orderBy("_slot", F.col(value).asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, 0)
        ranked = counts.withColumn("_end", F.sum("_m").over(upto)).withColumn("_start", F.col("_end") - F.col("_m"))
        picks = []
        for i, p in enumerate(probs):
            pos = F.lit(p) * (F.col("_n") - 1)
            k = F.floor(pos)
            k1 = F.least(k + 1, F.col("_n") - 1)
            picks += [
                F.max(F.when((F.col("_start") <= k) & (k < F.col("_end")), F.col(value))).alias(f"_v{i}"),
                F.max(F.when((F.col("_start") <= k1) & (k1 < F.col("_end")), F.col(value))).alias(f"_w{i}"),
                F.first(pos - k).alias(f"_f{i}")]
        return ranked.groupBy(*keys).agg(*picks)

    found = materialize(ranks(bounds))
    complete = F.lit(True)
    for i in range(len(probs)):
        complete = complete & F.col(f"_v{i}").isNotNull() & F.col(f"_w{i}").isNotNull()
    good = found.filter(complete)
    missed = bounds.join(found.filter(~complete).select(*keys), list(keys), "left_semi")
    q = F.array(*[F.col(f"_v{i}") + F.col(f"_f{i}") * (F.col(f"_w{i}") - F.col(f"_v{i}")) for i in range(len(probs))])
    if missed.isEmpty():
        return good.select(*keys, q.alias("q"))
    # NaN sorts above every number, so these brackets hold all values.
    everything = {"_lo": float("-inf"), "_hi": float("nan")}
    redone = ranks(missed.withColumns({name: F.array_repeat(F.lit(edge), len(probs)) for name, edge in everything.items()}))
    return good.unionByName(redone).select(*keys, q.alias("q"))


def scaler_fit(rows: DataFrame, features: tuple[str, ...] | list[str] = FEATURES) -> DataFrame:
    """Exact robust-scaling statistics per series and feature.

    center = median and scale = 75th minus 25th percentile, both linearly
    interpolated between order statistics; a zero scale becomes 1. The
    quantiles come from ``exact_quantiles``, which never holds a whole group
    in one task; ``scaler_fit_approx`` gives sketch values in one pass.
    """
    return _scaler_from_quartiles(exact_quantiles(to_long(rows, features)))


def scaler_fit_approx(rows: DataFrame, features: tuple[str, ...] | list[str] = FEATURES,
                      accuracy: int = 10_000) -> DataFrame:
    """Robust-scaling statistics from Greenwald-Khanna sketches.

    Each quantile is an actual value whose rank is within n / ``accuracy`` of
    the exact rank; the sketch is partial-aggregated, so memory per group is
    bounded however long the series is.
    """
    long = to_long(rows, features)
    q = long.groupBy(*SERIES, "feature").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return _scaler_from_quartiles(q)


def _scaler_from_quartiles(q: DataFrame) -> DataFrame:
    iqr = q["q"][2] - q["q"][0]
    return q.select(*SERIES, "feature", q["q"][1].alias("center"),
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def scale_features(rows: DataFrame, scaler: DataFrame,
                   features: tuple[str, ...] | list[str] = FEATURES, name: str = "x") -> DataFrame:
    """Add ``name``: the array of (value - center) / scale in feature order.

    The scaler is pivoted to one row per series, a table that grows with the
    number of series only, and joined on the series key. It is read once more for
    its size, so it should be a written or kept table.
    """
    wide = scaler.groupBy(*SERIES).agg(*[
        F.first(F.when(F.col("feature") == f, F.struct("center", "scale")), ignorenulls=True).alias(f"_s{i}")
        for i, f in enumerate(features)])
    joined = rows.join(bounded_broadcast(wide), list(SERIES))
    vec = F.array(*[(F.col(f) - F.col(f"_s{i}.center")) / F.col(f"_s{i}.scale") for i, f in enumerate(features)])
    return joined.withColumn(name, vec).drop(*[f"_s{i}" for i in range(len(features))])


def add_sequences(df: DataFrame, vector: str, window: int = 20, position: str = "position",
                  block_rows: int = DEFAULT_BLOCK_ROWS, name: str = "seq") -> DataFrame:
    """``name``: the vectors of the ``window`` previous rows, oldest first; row itself excluded.

    Rows with fewer than ``window`` predecessors are dropped. Whole vectors
    are collected, so a sequence is never shortened by a missing value.
    """
    blocked = with_blocks(df, position=position, block_rows=block_rows, behind=window)
    frame = block_window(position).rowsBetween(-window, -1)
    return (blocked.withColumn(name, F.collect_list(vector).over(frame))
            .filter(~F.col(HALO) & (F.size(name) == window)).drop(HALO, "_block"))


def sample_range(df: DataFrame, behind: int | str = 0) -> DataFrame:
    """Per series the number of rows with ``behind`` rows (a number or a column) before them, and the first one's position."""
    least = F.col(behind) if isinstance(behind, str) else F.lit(behind)
    return df.filter(F.col("position") >= least).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"), F.min("position").alias("_p0"))


def chronological_tail(df: DataFrame, fraction: float = 0.2, order: str = "timestamp",
                       label: str = "split", counted: DataFrame | None = None) -> DataFrame:
    """Mark the last ceil(fraction * n) rows of each series 'validation', by ``order``.

    Uses a per-series count (a small aggregate) and the rank of the row in
    the series, taken from ``position`` when present. ``counted``, from ``sample_range``,
    lets rows be marked before look-backs are added to them, which drops the first ones.
    """
    joined = df.join(sample_range(df) if counted is None else counted, list(SERIES))
    rank = F.col("position") - F.col("_p0")
    first_val = F.col("_n") - F.ceil(F.col("_n") * F.lit(fraction))
    return (joined.withColumn(label, F.when(rank >= first_val, "validation").otherwise("train"))
            .drop("_n", "_p0"))
