"""Toxicity by a bidirectional gated recurrent network with attention, in numpy.

Each word enters as a vector of its own plus the mean of the vectors of its
three-character strings. The network reads windows of WINDOW words, each
overlapping the next; attention weighs the words of a window, and a document is
as toxic as its worst window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.quality_model import scorer
from fxloom.llm.shingles import SPACE, word_spans
from fxloom.llm.tables import read_corpus_table, read_documents
from fxloom.llm.text_bytes import FOLDED_CODES, SubstringHashes, flat_text, slices
from fxloom.llm.training_rows import Adam, held_out, labelled_texts, passes, sigmoid
from fxloom.llm.word_tokens import WordTokens, ranges
from fxloom.session import ship_package

WORDS, CHARS, DIM, HIDDEN = 1 << 16, 1 << 12, 8, 8
WINDOW, STRIDE = 32, 24
WORD_DOCUMENTS = 8
DECAY = 0.01   # of word and character vectors per step, so that only steady signs of toxicity last
SLICE = 1 << 19
# Words of more bytes than this are read as several; SLICE is a multiple of it.
LONGEST = 1 << 12
THRESHOLD = 0.7
# Labelled documents that a fit uses at most.
TOXIC_ROWS, CLEAN_ROWS = 500, 900


def _inputs(data: np.ndarray, offsets: np.ndarray):
    """Word codes, character codes with the first of each word, and the words' offsets per document."""
    start, end, at = word_spans(data, offsets)
    if len(start) and (end - start).max() > LONGEST:
        parts = -(-(end - start) // LONGEST)
        at = np.concatenate(([0], np.cumsum(parts)))[at]
        start, end = ranges(np.zeros(len(parts), np.int64), parts) * LONGEST + np.repeat(start, parts), np.repeat(end, parts)
        end = np.minimum(start + LONGEST, end)
    hashes = SubstringHashes(data, FOLDED_CODES)
    words = (hashes.of(start, end) % np.uint64(WORDS)).astype(np.int32)
    count = np.maximum(end - start - 2, 1)
    begin = ranges(start, count)
    chars = (hashes.of(begin, np.minimum(begin + 3, np.repeat(end, count))) % np.uint64(CHARS)).astype(np.int32)
    return words, chars, count, at


def _windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and document of overlapping windows that cover every document with words."""
    count = np.diff(at)
    number = np.where(count > 0, 1 + -(-np.maximum(count - WINDOW, 0) // STRIDE), 0)
    doc = np.repeat(np.arange(len(count)), number)
    first = ranges(np.zeros(len(number), np.int64), number) * STRIDE
    return first + at[doc], np.minimum(WINDOW, count[doc] - first), doc


def _read(model, gates, mask, way: int, keep: list | None = None):
    """States of one direction (steps, windows, HIDDEN) from its input gates."""
    h, u = np.zeros((gates.shape[1], HIDDEN), np.float32), model["state"][way]
    out = np.empty((WINDOW, gates.shape[1], HIDDEN), np.float32)
    for t in (range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1)):
        own = h @ u
        zr = 1 / (1 + np.exp(-(gates[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])))
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(gates[t, :, 2 * HIDDEN:] + r * own[:, 2 * HIDDEN:])
        following = np.where(mask[t][:, None], new + z * (h - new), h)
        if keep is not None:
            keep.append((t, h, z, r, new, own[:, 2 * HIDDEN:]))
        h = out[t] = following
    return out


def _forward(model, vectors, first, length, keep=None):
    place = np.minimum(np.arange(WINDOW)[:, None], length - 1) + first
    mask = np.arange(WINDOW)[:, None] < length
    projected = vectors @ model["input"] + model["input_bias"]
    both = projected[place]
    trace = ([], []) if keep is not None else (None, None)
    states = np.concatenate([_read(model, both[:, :, way * 3 * HIDDEN:(way + 1) * 3 * HIDDEN], mask, way, trace[way]) for way in (0, 1)], axis=2)
    weight = np.where(mask, np.exp(np.clip(states @ model["attention"], -20, 20)), 0)
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    if keep is not None:
        keep.update(place=place, mask=mask, trace=trace, states=states, weight=weight, pooled=pooled)
    return pooled @ model["out"] + model["out_bias"]


def _word_vectors(model, words, chars, count):
    if not len(words):
        return np.empty((0, DIM), np.float32)
    starts = np.cumsum(count) - count
    return model["words"][words] + np.add.reduceat(model["chars"][chars], starts, axis=0) / count[:, None].astype(np.float32)


def _score_long(model: dict[str, np.ndarray], data: np.ndarray) -> float:
    """The score of one text of any length: its words are read a block at a time, and windows scored once they are full."""
    worst, waiting, lo = 0.0, np.empty((0, DIM), np.float32), 0
    while lo < len(data):
        hi = min(lo + SLICE, len(data))
        if hi < len(data):
            spaces = np.flatnonzero(SPACE[data[lo:hi]])
            hi = lo + int(spaces[-1]) + 1 if len(spaces) else hi
        words, chars, count, _ = _inputs(data[lo:hi], np.array([0, hi - lo]))
        waiting = np.concatenate([waiting, _word_vectors(model, words, chars, count)])
        if hi == len(data):
            first, length, _ = _windows(np.array([0, len(waiting)]))
        else:   # the last full window waits, as it may be the text's last
            first = np.arange(max((len(waiting) - WINDOW) // STRIDE, 0)) * STRIDE
            length = np.full(len(first), WINDOW)
        if len(first):
            worst = max(worst, float(sigmoid(_forward(model, waiting, first, length)).max()))
            waiting = waiting[first[-1] + STRIDE:]
        lo = hi
    return worst


def score(model: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probabilities of label 1 for all documents, from all their windows; without words it is 0."""
    if len(offsets) == 2 and len(data) > SLICE:
        return np.array([_score_long(model, data)])
    words, chars, count, at = _inputs(data, offsets)
    result = np.zeros(len(offsets) - 1)
    if len(words):
        first, length, doc = _windows(at)
        np.maximum.at(result, doc, sigmoid(_forward(model, _word_vectors(model, words, chars, count), first, length)))
    return result


def _gradients(model, kept, slope, words, chars, count, vectors):
    """Gradients of all weights, from the slope of the loss at each window's output."""
    states, weight, mask, place = kept["states"], kept["weight"], kept["mask"], kept["place"]
    grads = {"out": kept["pooled"].T @ slope, "out_bias": slope.sum(keepdims=True)}
    to_pooled = slope[:, None] * model["out"]
    along = np.einsum("bh,tbh->tb", to_pooled, states)
    to_weight = weight * (along - (weight * along).sum(axis=0))
    grads["attention"] = np.einsum("tb,tbh->h", to_weight, states)
    to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * model["attention"]
    to_gates = np.zeros((WINDOW, len(slope), 6 * HIDDEN), np.float32)
    grads["state"] = np.zeros_like(model["state"])
    for way in (0, 1):
        u, carry = model["state"][way], np.zeros((len(slope), HIDDEN), np.float32)
        for t, h, z, r, new, own in reversed(kept["trace"][way]):
            total = carry + to_states[t, :, way * HIDDEN:(way + 1) * HIDDEN]
            live = np.where(mask[t][:, None], total, 0)
            d_new = live * (1 - z) * (1 - new * new)
            d_z = live * (h - new) * z * (1 - z)
            d_r = d_new * own * r * (1 - r)
            to_gates[t, :, way * 3 * HIDDEN:(way + 1) * 3 * HIDDEN] = np.hstack([d_z, d_r, d_new])
            through = np.hstack([d_z, d_r, d_new * r])
            grads["state"][way] += h.T @ through
            carry = through @ u.T + np.where(mask[t][:, None], live * z, total)
    to_words = np.zeros((len(words), 6 * HIDDEN), np.float32)
    np.add.at(to_words, place.ravel(), to_gates.reshape(-1, 6 * HIDDEN))
    grads["input"], grads["input_bias"] = vectors.T @ to_words, to_words.sum(0)
    to_vectors = to_words @ model["input"].T
    grads["words"], grads["chars"] = np.zeros_like(model["words"]), np.zeros_like(model["chars"])
    np.add.at(grads["words"], words, to_vectors)
    np.add.at(grads["chars"], chars, np.repeat(to_vectors / count[:, None].astype(np.float32), count, axis=0))
    return grads


def fit(texts: list[str], labels: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Learn from whole documents: one is toxic when any of its windows is (a noisy or over windows)."""
    rng = np.random.default_rng(seed)

    def normal(scale, *shape):
        return rng.normal(0, scale, shape).astype(np.float32)

    model = {"words": normal(0.01, WORDS, DIM), "chars": normal(0.02, CHARS, DIM), "input": normal(0.4, DIM, 6 * HIDDEN),
             "input_bias": np.zeros(6 * HIDDEN, np.float32), "state": normal(0.3, 2, HIDDEN, 3 * HIDDEN),
             "attention": normal(0.3, 2 * HIDDEN), "out": normal(0.3, 2 * HIDDEN), "out_bias": np.full(1, -3, np.float32)}
    adam = Adam(model, 0.01)
    coded = [t.encode() for t in texts]
    # Words of fewer documents than this enter by their characters alone, or the
    # network would learn documents by heart.
    known = np.zeros(WORDS, np.int64)
    for text in coded:
        known[np.unique(_inputs(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])] += 1
    known = known >= WORD_DOCUMENTS
    model["words"][~known] = 0
    epochs = passes(len(coded), 32, 7)
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for lo in range(0, len(order), 32):
            batch = order[lo:lo + 32]
            offsets = np.concatenate(([0], np.cumsum([len(coded[i]) for i in batch])))
            words, chars, count, at = _inputs(np.frombuffer(b"".join(coded[i] for i in batch), np.uint8), offsets)
            if not len(words):
                continue
            first, length, doc = _windows(at)
            vectors, kept = _word_vectors(model, words, chars, count), {}
            p = np.clip(sigmoid(_forward(model, vectors, first, length, kept)), 1e-6, 1 - 1e-6)
            clean = np.zeros(len(batch))
            np.add.at(clean, doc, np.log1p(-p))
            any_toxic = np.clip(1 - np.exp(clean), 1e-6, 1)
            # Slope of the cross-entropy at a window's output: p for clean documents,
            # and the window's share of the doubt that remains for toxic ones.
            slope = np.where(labels[batch][doc] > 0, -p * (1 - any_toxic[doc]) / any_toxic[doc], p) / len(batch)
            gradients = _gradients(model, kept, slope.astype(np.float32), words, chars, count, vectors)
            gradients["words"][~known] = 0
            adam.step(gradients)
            for name in ("words", "chars"):
                model[name] *= 1 - DECAY
        adam.rate *= 0.2 ** (1 / epochs)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_ROWS, clean: int = CLEAN_ROWS) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: how likely its text is labelled as toxic.

    Fits on at most ``toxic`` and ``clean`` labelled documents, none of them held
    out, then scores all windows of every whole text. Null, empty and blank texts
    score 0. Ids may be null or repeat. Other columns play no part.
    """
    ship_package(docs.sparkSession)
    model = fit(*labelled_texts(docs, labels, "toxic", {1: toxic, 0: clean}))
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scorer(score, model, SLICE), "id long, score double").withColumnRenamed("id", "doc_id")


def toxicity_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The toxicity score of every document of the corpus."""
    scores = toxicity_scores(read_documents(spark, tables_root), read_corpus_table(spark, tables_root, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose whole text scores THRESHOLD or more; all columns stay as they are."""
    ship_package(docs.sparkSession)
    model = fit(*labelled_texts(docs, labels, "toxic", {1: TOXIC_ROWS, 0: CLEAN_ROWS}))

    def run(batches):
        WordTokens.of.cache_clear()   # a reused worker may still hold a tokenizer and its words
        for batch in batches:
            data, offsets = flat_text(batch.column(batch.schema.get_field_index("text")))
            found = [score(model, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]) for lo, hi in slices(offsets, SLICE)]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) < THRESHOLD))
    return docs.mapInArrow(run, docs.schema)
