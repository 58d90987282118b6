"""fxloom: a Spark-native research pipeline for foreign-exchange price bars.

Every operator is a ``DataFrame -> DataFrame`` function keyed by series
``(pair, timeframe)``, so one plan handles any number of instruments at once.
"""

SERIES = ("pair", "timeframe")

__all__ = ["SERIES"]
