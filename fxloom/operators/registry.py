"""Parameter records, artifact versions and the champion registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom import SERIES

STAGES = ("indicators", "architecture", "trading")
VERSION_PATTERN = r"^[0-9]{14}\z"


def latest_per(df: DataFrame, keys: list[str] | tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (a partial aggregate, no sort)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                                                *[F.col(c) for c in others])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def version_retention(runs: DataFrame, keys: tuple[str, ...] = ("artifact", *SERIES)) -> DataFrame:
    """Per artifact and series, 'keep' the greatest 14-digit version and 'expire' the rest.

    Versions of any other form are neither kept nor expired: they give no rows.
    """
    stamped = runs.filter(F.col("version").rlike(VERSION_PATTERN))
    top = stamped.groupBy(*keys).agg(F.max("version").alias("_top"))
    return (stamped.join(top, list(keys))
            .withColumn("action", F.when(F.col("version") == F.col("_top"), "keep").otherwise("expire"))
            .drop("_top"))


def champion_retention(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """``version_retention`` that also keeps the versions the champion ``registry`` points to.

    ``champion`` marks every artifact of a series with the version of its registered
    run. Expiring a version never takes a part of a model that is in use.
    """
    in_use = registry.select(*SERIES, "run_id").join(runs.select(*SERIES, "run_id", "version"), [*SERIES, "run_id"]).select(
        *SERIES, F.col("version").alias("_in_use")).distinct()
    champion = F.coalesce(F.col("version") == F.col("_in_use"), F.lit(False))
    return (version_retention(runs).join(in_use, list(SERIES), "left").withColumn("champion", champion)
            .withColumn("action", F.when(champion, "keep").otherwise(F.col("action"))).drop("_in_use"))


def current_champions(runs: DataFrame) -> DataFrame:
    """Newest 'production' metrics run per series."""
    prod = runs.filter((F.col("artifact") == "metrics") & (F.col("slot") == "production"))
    return latest_per(prod.select(*SERIES, "created_at", "run_id"), list(SERIES), ("created_at", "run_id")) \
        .select(*SERIES, "run_id")


def upsert_champions(champions: DataFrame, decisions: DataFrame) -> DataFrame:
    """New registry: promoted series take their challenger, every other series keeps its champion."""
    winners = decisions.filter("promoted").select(
        *SERIES, F.col("challenger_run_id").alias("run_id"), F.lit("promoted").alias("source"))
    kept = champions.join(winners.select(*SERIES), list(SERIES), "left_anti").withColumn("source", F.lit("kept"))
    return kept.select(*SERIES, "run_id", "source").unionByName(winners)
