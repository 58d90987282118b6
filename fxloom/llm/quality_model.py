"""Text quality by a convolutional network over bytes, in numpy.

Filters of WIDTH bytes run over the whole document in chunks of 256 bytes, each
overlapping the next by half. A filter's largest response in a chunk is kept; the
means and maxima of these over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_corpus_table, read_documents
from fxloom.llm.text_bytes import flat_text, slices
from fxloom.llm.training_rows import Adam, held_out, labelled_texts, passes, sigmoid
from fxloom.llm.word_tokens import WordTokens, ranges
from fxloom.session import ship_package

WIDTH, FILTERS, HALF = 5, 12, 128
SLICE = 1 << 19


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents each followed by WIDTH zero bytes, so that no filter sees two of them."""
    length = np.diff(offsets)
    at = np.concatenate(([0], np.cumsum(length + WIDTH)))
    out = np.zeros(at[-1], dtype=np.uint8)
    out[ranges(at[:-1], length)] = data
    return out, at


def _responses(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Filter responses at every position; ``filters`` has a row of FILTERS weights per place and byte value."""
    n = len(data) - WIDTH + 1
    total = filters[0][data[:n]]
    for k in range(1, WIDTH):
        total += filters[k][data[k:k + n]]
    return total


def _halves(filters: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters' largest responses in every half chunk, and the number of half chunks per document."""
    if len(offsets) == 2 and len(data) > SLICE:
        padded = np.append(data, np.zeros(WIDTH, np.uint8))
        pooled = []
        for lo in range(0, len(data) + 1, SLICE):
            responses = _responses(filters, padded[lo:lo + SLICE + WIDTH - 1])
            pooled.append(np.maximum.reduceat(responses[:len(data) + 1 - lo], np.arange(0, min(SLICE, len(data) + 1 - lo), HALF), axis=0))
        pooled = np.concatenate(pooled)
        return pooled, np.array([len(pooled)])
    padded, at = _padded(data, offsets)
    half = -(-(np.diff(at) - WIDTH + 1) // HALF)
    starts = ranges(np.zeros(len(half), np.int64), half) * HALF + np.repeat(at[:-1], half)
    responses = np.append(_responses(filters, padded), np.full((WIDTH - 1, FILTERS), -1e9, np.float32), axis=0)
    responses[(at[1:, None] - np.arange(1, WIDTH)).ravel()] = -1e9
    return np.maximum.reduceat(responses, starts, axis=0), half


def score(model: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probabilities of label 1 for all documents, from their whole bytes."""
    pooled, half = _halves(model["filters"], data, offsets)
    first = np.concatenate(([0], np.cumsum(half)))
    chunks = pooled.copy()
    inner = np.ones(len(pooled), dtype=bool)
    inner[first[1:] - 1] = False
    inner = np.flatnonzero(inner)
    chunks[inner] = np.maximum(pooled[inner], pooled[inner + 1])
    chunks = np.maximum(chunks + model["bias"], 0)
    mean = np.add.reduceat(chunks, first[:-1], axis=0) / half[:, None]
    top = np.maximum.reduceat(chunks, first[:-1], axis=0)
    return sigmoid(np.hstack([mean, top]) @ model["out"] + model["out_bias"])


def _strongest(filters: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and value of each filter's largest response in each chunk, some chunks at a time."""
    places, values = [], []
    for lo in range(0, len(x), 2048):
        own = x[lo:lo + 2048]
        response = filters[0][own[:, :2 * HALF]]
        for k in range(1, WIDTH):
            response += filters[k][own[:, k:k + 2 * HALF]]
        best = response.argmax(axis=1)
        places.append(best)
        values.append(np.take_along_axis(response, best[:, None], 1)[:, 0])
    return np.concatenate(places), np.concatenate(values)


def fit(texts: list[str], labels: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Learn filters and weights by gradient descent, on all chunks of the given documents."""
    rng = np.random.default_rng(seed)
    model = {"filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), "bias": np.zeros(FILTERS, np.float32),
             "out": rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32), "out_bias": np.zeros(1, np.float32)}
    if not len(labels):
        return model
    coded = [np.frombuffer(t.encode() + bytes(WIDTH), np.uint8) for t in texts]
    adam, size = Adam(model, 0.01), 2 * HALF + WIDTH - 1
    for _ in range(passes(len(coded), 48, 8)):
        order = rng.permutation(len(coded))
        for lo in range(0, len(order), 48):
            batch = order[lo:lo + 48]
            chunks, owner = [], []
            for row, i in enumerate(batch):
                starts = np.arange(0, max(len(coded[i]) - WIDTH - HALF, 1), HALF)
                for s in starts:
                    piece = coded[i][s:s + size]
                    chunks.append(np.pad(piece, (0, size - len(piece))))
                    owner.append(row)
            x, owner = np.stack(chunks), np.array(owner)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            count = np.diff(np.append(first, len(owner)))
            best, pooled = _strongest(model["filters"], x)
            pooled = pooled + model["bias"]
            active = np.maximum(pooled, 0)
            mean = np.add.reduceat(active, first, axis=0) / count[:, None]
            top = np.maximum.reduceat(active, first, axis=0)
            features = np.hstack([mean, top])
            slope = (sigmoid(features @ model["out"] + model["out_bias"]) - labels[batch]) / len(batch)
            back = slope[:, None] * model["out"]
            grad = (back[:, :FILTERS] / count[:, None])[owner] + back[:, FILTERS:][owner] * (active == top[owner])
            grad = (grad * (pooled > 0)).astype(np.float32)
            filters = np.zeros_like(model["filters"])
            for k in range(WIDTH):
                byte = np.take_along_axis(x, best + k, 1)
                np.add.at(filters[k], (byte, np.arange(FILTERS)), grad)
            adam.step({"filters": filters, "bias": grad.sum(0), "out": features.T @ slope + 1e-4 * model["out"], "out_bias": slope.sum(keepdims=True)})
    return model


def scorer(score_slice, model: dict[str, np.ndarray], size: int):
    """Arrow function: (id, text) to (id, score), a bounded slice of documents at a time."""
    def run(batches: Iterator[pa.RecordBatch]):
        WordTokens.of.cache_clear()   # a reused worker may still hold a tokenizer and its words
        for batch in batches:
            data, offsets = flat_text(batch.column(1))
            for lo, hi in slices(offsets, size):
                own = offsets[lo:hi + 1]
                found = score_slice(model, data[own[0]:own[-1]], own - own[0])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(found.astype(np.float64))], ["id", "score"])
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: how likely its text is labelled as good quality.

    Fits on at most ``per_class`` labelled documents of either label, none of them
    held out, then scores every whole text. Null and empty texts get the score of
    an empty text. Ids may be null or repeat. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    model = fit(*labelled_texts(docs, labels, "quality", {0: per_class, 1: per_class}))
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scorer(score, model, SLICE), "id long, score double").withColumnRenamed("id", "doc_id")


def quality_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The quality score of every document of the corpus."""
    scores = quality_scores(read_documents(spark, tables_root), read_corpus_table(spark, tables_root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
