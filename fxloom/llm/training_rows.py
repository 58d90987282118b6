"""A bounded sample of labelled documents to fit a classifier on, and the split that holds rows out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from fitting: a third of all ids, by CRC-32. Null ids are held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, per_class: dict[int, int]) -> tuple[list[str], np.ndarray]:
    """Up to ``per_class[label]`` documents of each label that are not held out, in a fixed pseudo-random order.

    Ids are drawn first, from the labels alone; the texts of those few are then
    read in one scan.
    """
    rows = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.col(target).cast("int").alias("label")).dropDuplicates(["doc_id"])
    drawn = None
    for label, most in per_class.items():
        part = rows.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
    found = sorted((r["doc_id"], r["text"], r["label"]) for r in texts.collect())
    order = np.random.default_rng(7).permutation(len(found))
    return [found[i][1] for i in order], np.array([found[i][2] for i in order], dtype=np.float32)


class Adam:
    """Adam steps on named arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in weights.items()}
        self.v = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.t) / (1 - 0.9 ** self.t)
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.weights[k] -= (scale * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)).astype(np.float32)


def passes(rows: int, batch: int, least: int, steps: int = 320) -> int:
    """Passes over the rows that make about ``steps`` batches, at least ``least``; few rows are read more often."""
    return max(least, -(-steps * batch // max(rows, 1)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
