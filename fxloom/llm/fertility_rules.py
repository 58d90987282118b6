"""Quality rules from how well a public vocabulary fits a text.

A SentencePiece vocabulary spells ordinary prose of a language in pieces of a
steady length. Noise takes more and shorter pieces, or bytes where no piece fits,
and boilerplate repeats the same few. Three measures show that: characters per
token, the share of byte tokens, and the entropy of the tokens. Each has a band per
language and text size, drawn around the corpus's own quartiles, and a text outside
any band is rejected. Plain rules on length and repetition come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.llm.text_bytes import flat_text, mix, slices
from fxloom.llm.word_tokens import WordTokens, ranges
from fxloom.session import bounded_broadcast, cut_lineage, ship_package

SLICE = 4 << 20
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WIDTH, LEAST_WORDS, REPEAT_PERCENT = 5, 10, 20
# A band reaches this many quartile ranges beyond the quartiles (Tukey's outer fences).
FENCE = 3.0
# Least quartile range of each measure: as a share of its median, and at all.
LEAST_SPREAD = {"chars_per_token": (0.02, 0.0), "token_entropy": (0.02, 0.0), "byte_share": (0.0, 0.02)}
_MEASURES = ("id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_tokens long, n_bytes long, token_entropy double")


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two neighbouring offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[at])


def _owners(at: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(at) - 1), np.diff(at))


def _repeated(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Words in sequences of REPEAT_WIDTH words that a document holds twice or more, per document."""
    n = len(codes) - REPEAT_WIDTH + 1
    owner = _owners(at)
    if n <= 0:
        return np.zeros(len(at) - 1, np.int64)
    keys = owner[:n].astype(np.uint64)
    for k in range(REPEAT_WIDTH):
        keys = mix(keys ^ codes[k:k + n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    inside = np.flatnonzero(owner[:n] == owner[REPEAT_WIDTH - 1:])
    order = inside[np.argsort(keys[inside], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    again = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WIDTH, -1)
    return _sums(np.cumsum(cover[:-1]) > 0, at)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line, per document."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    at = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    owner, count = _owners(at)[worded[codes]], len(at) - 1
    pairs = np.unique(owner * len(worded) + codes[worded[codes]])
    return np.bincount(owner, minlength=count) - np.bincount(pairs // max(len(worded), 1), minlength=count)


def measure(texts: pa.Array, model_path: str) -> list[np.ndarray]:
    """The measures of whole texts, in the order of the table's columns. Each distinct word is encoded once."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct, codes = coded.dictionary, coded.indices.to_numpy()
    at = words.offsets.to_numpy() - words.offsets[0].as_py()
    chars = pc.utf8_length(distinct).to_numpy()
    # Blank ends of a text split off empty strings, which are no words.
    real = (chars > 0)[codes]
    at, codes = np.concatenate(([0], np.cumsum(real)))[at], codes[real]
    model, is_byte = _vocabulary(model_path)
    pieces = model.encode(distinct.to_pylist(), num_threads=1)
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter(chain.from_iterable(pieces), np.int64, size.sum())
    tokens = flat[ranges((np.cumsum(size) - size)[codes], size[codes])]
    token_at = np.concatenate(([0], np.cumsum(size[codes])))[at]
    total = np.diff(token_at)
    keys = np.sort(_owners(token_at) * len(is_byte) + tokens)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    often = np.diff(np.append(first, len(keys)))
    spread = np.bincount(keys[first] // len(is_byte), often * np.log2(often), len(total))
    full = np.maximum(total, 1)
    return [np.diff(at), _sums(chars[codes], at), _sums(pc.count_substring_regex(distinct, SYMBOLS).to_numpy()[codes], at),
            _repeated_lines(texts), _repeated(codes, at), total, _sums(is_byte[tokens], token_at), np.log2(full) - spread / full]


def fertility_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", model: str | None = None) -> DataFrame:
    """Counts of words, symbols, repeated lines and words, and tokens of every whole text.

    A null text is empty, with all counts 0. Ids and languages may be null, and
    rows may repeat; other columns play no part. ``model`` is a SentencePiece file
    with byte tokens, by default the 32k-piece one in the folder TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]):
        WordTokens.of.cache_clear()   # a reused worker may still hold a tokenizer and its words
        path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        for batch in batches:
            _, offsets = flat_text(batch.column(2))
            for lo, hi in slices(offsets, SLICE):
                part = batch.slice(lo, hi - lo)
                found = measure(part.column(2).fill_null(""), path)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *[pa.array(x) for x in found]],
                                                 [c.split()[0] for c in _MEASURES.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, _MEASURES).withColumnRenamed("id", id_col)


def judged(measures: DataFrame, fence: float = FENCE) -> DataFrame:
    """Add ``base_failed``, and ``kept``: whether a text passes the plain rules and lies in all its bands.

    Bands are drawn over all texts of a language (null is one) that pass the plain
    rules, in classes of doubling word counts, since short texts vary more. A text
    alone in its class is kept.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    rows = (measures.withColumn("base_failed", failed).withColumn("group", F.coalesce("lang", F.lit("und")))
            .withColumn("scale", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))
            .withColumn("chars_per_token", F.col("word_chars") / F.greatest("n_tokens", F.lit(1)))
            .withColumn("byte_share", F.col("n_bytes") / F.greatest("n_tokens", F.lit(1))))
    quartiles = rows.where("not base_failed").groupBy("group", "scale").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(f"{m}_q") for m in LEAST_SPREAD])
    # A few classes per language. A join by class would deal a common class to one task.
    quartiles = bounded_broadcast(cut_lineage(quartiles, "bands"))
    inside = F.lit(True)
    for m, (share, least) in LEAST_SPREAD.items():
        low, middle, high = (F.col(f"{m}_q")[i] for i in range(3))
        reach = fence * F.greatest(high - low, share * middle, F.lit(least))
        inside = inside & F.col(m).between(low - reach, high + reach)
    return (rows.join(quartiles, ["group", "scale"], "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("group", "scale", *[f"{m}_q" for m in LEAST_SPREAD]))


def quality_rules_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    measures = cut_lineage(fertility_measures(read_documents(spark, tables_root)), "measures")
    return judged(measures).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                                   "chars_per_token", "byte_share", "token_entropy")
