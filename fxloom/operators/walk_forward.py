"""Threshold search quarter by quarter: parameters chosen on the past alone, then judged on the quarter.

Profits are first summed up per quarter in which they happened and quarter in which
they became known. Every choice then follows from running sums over those quarters, so
the bars are read once, however many quarters there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom import SERIES
from fxloom.operators.positions import HALO, block_window, with_blocks
from fxloom.operators.trading import best_by, trial_grid, tuning_payoffs
from fxloom.session import cut_lineage

QUARTER = (*SERIES, "quarter_start")
LEAST = 10


def quarter(time: str | Column) -> Column:
    return F.trunc(F.to_date(time), "quarter")


def with_known_quarter(rows: DataFrame, horizon: int) -> DataFrame:
    """Add the row's ``quarter_start``, and in ``known`` the quarter of the bar ``horizon`` rows later, which settles it."""
    blocked = with_blocks(rows, ahead=horizon)
    later = F.lead("timestamp", horizon).over(block_window())
    return (blocked.withColumn("known", quarter(later)).withColumn("quarter_start", quarter("timestamp"))
            .filter(~F.col(HALO)).drop(HALO, "_block"))


def before(keys: tuple[str, ...]) -> Window:
    """All earlier quarters of ``keys``, where each quarter is one row."""
    return Window.partitionBy(*keys).orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)


def judged_quarters(rows: DataFrame, least: int = LEAST) -> DataFrame:
    """Quarters with rows of their own and at least ``least`` rows that were settled before they began."""
    counts = cut_lineage(rows.groupBy(*QUARTER, "known").agg(F.count(F.lit(1)).alias("n")), "rows-by-quarter")
    own = counts.select(*QUARTER, F.col("n").alias("own"), F.lit(0).alias("settled"))
    settled = counts.select(*SERIES, F.col("known").alias("quarter_start"), F.lit(0).alias("own"), F.col("n").alias("settled"))
    both = own.unionByName(settled).groupBy(*QUARTER).agg(F.sum("own").alias("own"), F.sum("settled").alias("settled"))
    return both.withColumn("past", F.sum("settled").over(before(SERIES))).filter((F.col("own") > 0) & (F.col("past") >= least)).select(*QUARTER)


def walk_forward(rows: DataFrame, trials: DataFrame, least: int = LEAST) -> DataFrame:
    """The best trial of every judged quarter by its past profits, with its trades and profit in the quarter.

    ``rows`` have forecasts, targets and the columns of ``with_known_quarter``. A trial's
    score is the mean of its past profits over their deviation; -1 with fewer than
    ``least`` of them, or if all are equal. Ties go to the lowest trial_id.
    """
    profit = F.col("profit")
    sums = tuning_payoffs(rows, trials).groupBy(*QUARTER, "known", "trial_id").agg(
        F.count(profit).alias("n"), F.sum(profit).alias("total"), F.avg(profit).alias("mean"), F.var_pop(profit).alias("var"),
        F.min(profit).alias("low"), F.max(profit).alias("high"))
    sums = cut_lineage(sums, "profits-by-quarter")
    squares = F.col("n") * (F.col("var") + F.col("mean") * F.col("mean"))
    past = sums.select(*SERIES, F.col("known").alias("quarter_start"), "trial_id", "n", "total", squares.alias("squares"), "low", "high",
                       F.lit(False).alias("asked"))
    ids = F.array(*[F.lit(int(t["trial_id"])).cast("long") for t in trial_grid(trials, cols=("trial_id",))])
    asked = judged_quarters(rows, least).withColumn("trial_id", F.explode(ids)).withColumn("asked", F.lit(True))
    steps = past.unionByName(asked, allowMissingColumns=True).groupBy(*QUARTER, "trial_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "squares")], F.min("low").alias("low"), F.max("high").alias("high"),
        F.max("asked").alias("asked"))
    so_far = before((*SERIES, "trial_id"))
    steps = steps.withColumns({**{c: F.sum(c).over(so_far) for c in ("n", "total", "squares")},
                               "low": F.min("low").over(so_far), "high": F.max("high").over(so_far)}).filter("asked")
    mean = F.col("total") / F.col("n")
    deviation = F.sqrt(F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0)))
    usable = (F.col("n") >= least) & (F.col("low") < F.col("high")) & (deviation > 0)
    best = best_by(steps.select(*QUARTER, "trial_id", F.when(usable, mean / deviation).otherwise(-1.0).alias("score")), "score", keys=QUARTER)
    traded = sums.groupBy(*QUARTER, "trial_id").agg(F.sum("n").alias("trades"), F.sum("total").alias("profit"))
    return best.join(traded, [*QUARTER, "trial_id"], "left").select(
        *QUARTER, "trial_id", "score", F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("profit", F.lit(0.0)).alias("profit"))
