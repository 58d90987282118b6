"""Classifiers on held-out texts, and neighbours against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxloom.llm import nearest, quality_model, toxicity_model
from fxloom.llm.nearest import nearest_neighbours
from tests.llm.texts import documents


def _corpus(spark, spoil, seed):
    """Random prose, every third text spoiled; labels say which. All made up."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("abcdehilmnorstu") for _ in range(rng.randint(2, 8)))

    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randint(5, 90))]
        labels.append((i, int(i % 3 == 0)))
        rows.append((i, spoil(words, rng) if i % 3 == 0 else " ".join(words)))
    return documents(spark, rows + [(None, None), (700, ""), (701, " ")]), labels


@pytest.mark.parametrize("module, column, spoil", [
    (quality_model, "quality", lambda words, rng: " ".join(w + "#$%" for w in words)),
    (toxicity_model, "toxic", lambda words, rng: " ".join(words[:3] + ["vilezug"] + words[3:] + ["quagzot"])),
])
def test_held_out_texts_are_told_apart(spark, module, column, spoil):
    docs, labels = _corpus(spark, spoil, 4)
    known = spark.createDataFrame(labels[:400], f"doc_id long, {column} int")
    score = module.quality_scores if column == "quality" else module.toxicity_scores
    got = {r.doc_id: r.score for r in score(docs, known).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(label) for i, label in labels[400:]]) > 0.95


@pytest.mark.parametrize("module", [quality_model, toxicity_model])
def test_long_texts_score_alike_in_blocks(monkeypatch, module):
    """A text longer than a block, with a word and a run of blanks that are longer still, scores as if read at once."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdehilm") for _ in range(rng.randint(1, 9))) for _ in range(9000)]
    words[700], words[701] = "x" * 30_000, " " * 40_000
    model = module.fit([], np.empty(0, np.float32))   # weights as they start
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    at_once = module.score(model, data, np.array([0, len(data)]))
    monkeypatch.setattr(module, "SLICE", 1 << 13)
    assert module.score(model, data, np.array([0, len(data)])) == pytest.approx(at_once, abs=1e-5)


@pytest.mark.parametrize("cell_rows, query_rows", [(nearest.CELL_ROWS, nearest.QUERY_ROWS), (32, 4)])
def test_neighbours_equal_all_products(spark, monkeypatch, cell_rows, query_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(nearest, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(i, vectors[3][1]) for i in range(400, 440)]
    odd = [(500, None), (501, [0.0] * 8), (502, [math.nan] * 8), (503, [None] * 8), (504, [1.0]), (None, [1.0] * 8), (3, vectors[3][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    matrix = np.array([v for _, v in vectors], dtype=float)
    hits = 0
    for q in range(0, 440, 20):
        score = (matrix * matrix[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(440), -score))[:20].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 440, 20)) and hits >= 0.9 * 22 * 20
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_copies_and_queries_are_searched_in_bounded_groups(spark, monkeypatch):
    """One cell of 3,000 equal vectors, asked by 500 queries: small groups in which each pair meets once."""
    monkeypatch.setattr(nearest, "CELL_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 50)
    rows = spark.range(3000).select(F.lit(0).cast("long").alias("cell"), F.xxhash64("id").alias("draw"), "id")
    members, questions = nearest.in_groups(rows, rows.where("id < 500"))
    sizes = [{tuple(r)[:3]: r["count"] for r in side.groupBy("cell", "slice", "block").count().collect()} for side in (members, questions)]
    assert max(sizes[0].values()) < 300 and max(sizes[1].values()) < 100
    assert sum(n * sizes[1].get(group, 0) for group, n in sizes[0].items()) == 3000 * 500
