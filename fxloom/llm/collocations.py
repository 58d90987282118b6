"""Phrases that occur more often than their parts would by chance.

Every word starts a suffix: itself and up to WIDTH - 1 words after it, within one
piece of text. Sorted suffixes put equal phrases side by side, so a phrase's count is
the size of the run of suffixes that begin with it. Suffix pointers are sorted by
multikey quicksort: three-way partitions by one word at a time, where the equal
part goes on to the next word, and any part with too few suffixes is given up.

Before the sort, words and word pairs are counted, and suffixes end where a pair is
too rare to lie in any result. The rest are dealt to tasks by ranges of their
leading words. A phrase on the edge of a range may continue in the next task, so its
partial counts are added up afterwards; no phrase, however common, needs one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.shingles import word_spans
from fxloom.llm.tables import read_documents
from fxloom.llm.text_bytes import FOLDED_CODES, SubstringHashes, flat_text, mix, slices
from fxloom.llm.word_tokens import WordTokens
from fxloom.session import cut_lineage, ship_package

WIDTH, LEAST, TOP = 5, 100, 2000
SLICE = 4 << 20
RANGE_ROWS = 500_000
# Cells of a filter of frequent words or pairs, 16 MB at most. A fuller filter lets
# more suffixes through to the sort and never changes a count.
MAX_CELLS = 1 << 27
_BLANK, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_BLANK[[32, 9]] = True
_MARK[[*b".,;:!?", *range(10, 14)]] = True
_U = np.uint64


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Languages, and the language's place, bytes and offsets of some texts at a time.

    A long text is cut at marks, which no phrase crosses.
    """
    names = batch.column(0).fill_null("und").dictionary_encode()
    lang, names = names.indices.to_numpy(), names.dictionary.to_pylist()
    data, offsets = flat_text(batch.column(1))
    for first, last in slices(offsets, SLICE):
        lo, end = int(offsets[first]), int(offsets[last])
        while last == first + 1 and end - lo > SLICE:
            size, marks = SLICE, np.empty(0, np.int64)
            while not len(marks) and lo + size < end:
                marks = np.flatnonzero(_MARK[data[lo:lo + size]])
                size *= 2
            if not len(marks):
                break
            cut = lo + int(marks[-1]) + 1
            yield names, lang[first:last], data[lo:cut], np.array([0, cut - lo])
            lo = cut
        at = offsets[first:last + 1] - lo
        at[0] = 0
        yield names, lang[first:last], data[lo:end], at


def _words(names: list[str], lang: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Codes of all words, whether each is followed by one of its piece, their spans and languages.

    A code is a 64-bit hash of the language and the word in small letters.
    """
    start, end, at = word_spans(data, offsets, _BLANK | _MARK)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    own = lang[owner]
    seeds = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names] or [0], dtype=_U)
    codes = mix(SubstringHashes(data, FOLDED_CODES).of(start, end) ^ seeds[own])
    piece = np.searchsorted(np.flatnonzero(_MARK[data]), start)
    followed = np.append((piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), False)[:len(codes)]
    return codes, followed, start, end, own


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per word, and per language the count of all words, where the word is null."""
    WordTokens.of.cache_clear()   # a reused worker may still hold a tokenizer and its words
    for batch in batches:
        for names, lang, data, offsets in _texts(batch):
            codes, _, start, end, own = _words(names, lang, data, offsets)
            distinct, first, n = np.unique(codes, return_index=True, return_counts=True)
            words = [data[a:b].tobytes().lower().decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
            totals = np.bincount(own, minlength=len(names))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([distinct.view(np.int64), np.zeros(len(names), np.int64)])),
                pa.array([names[i] for i in own[first]] + names, pa.string()), pa.array(words + [None] * len(names), pa.string()),
                pa.array(np.concatenate([n, totals]))], ["code", "lang", "word", "n"])


def _filter(keys: DataFrame, name: str):
    """Broadcast cells of the given 64-bit keys: (bits, number of cells)."""
    cells = min(MAX_CELLS, 1 << max(15, (16 * keys.count()).bit_length()))
    cell = F.col(name).bitwiseAND(F.lit(cells - 1))
    rows = keys.groupBy(F.shiftright(cell, 15).alias("part")).agg(F.bitmap_construct_agg(cell.bitwiseAND(F.lit(32767))).alias("bits")).collect()
    bits = np.zeros(cells // 8, np.uint8)
    for r in rows:
        bits[r.part * 4096:(r.part + 1) * 4096] = np.frombuffer(r.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = keys & _U(8 * len(bits) - 1)
    return (bits[cell >> _U(3)] >> (cell & _U(7)).astype(np.uint8) & 1).astype(bool)


def _pair_keys(codes: np.ndarray) -> np.ndarray:
    """A key per word for it and the next one; the last word's is without meaning."""
    return mix(codes * _U(3) + np.roll(codes, -1))


def _pair_counts(words) -> callable:
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part in _texts(batch):
                codes, followed, *_ = _words(*part)
                known = _in_filter(words.value, codes)
                keys, n = np.unique(_pair_keys(codes)[followed & known & np.roll(known, -1)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["pair", "n"])
    return run


def _suffixes(pairs) -> callable:
    """Suffixes of two words or more, up to the first rare pair; equal ones of a slice are one row with their number."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part in _texts(batch):
                codes, followed, *_ = _words(*part)
                linked = followed & _in_filter(pairs.value, _pair_keys(codes))
                start = np.flatnonzero(linked)
                columns, going, key = [codes[start]], np.ones(len(start), bool), codes[start]
                for k in range(1, WIDTH):
                    going = going & linked[np.minimum(start + k - 1, len(linked) - 1)]
                    columns.append(np.where(going, codes[np.minimum(start + k, len(codes) - 1)], _U(0)))
                    key = mix(key * _U(3) + columns[-1])
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*[pa.array(c[first].view(np.int64)) for c in columns], pa.array(n)],
                                                 [*[f"w{k}" for k in range(WIDTH)], "n"])
    return run


def frequent_prefixes(columns: list[np.ndarray], n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a row, words, count) of each prefix of two words or more that ``least`` suffixes share.

    Rows are suffixes, word by word, 0 where they have ended, and ``n`` how many each stands for.
    """
    waiting = [(np.arange(len(n)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if n[rows].sum() < least:
            continue
        words = columns[depth][rows]
        pivot = words[len(words) // 2]
        waiting += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        count = int(n[equal].sum())
        if pivot and count >= least:
            if depth:
                yield int(equal[0]), depth + 1, count
            if depth + 1 < len(columns):
                waiting.append((equal, depth + 1))


def _edges(columns: list[np.ndarray], n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The same for prefixes of the first and last suffix that fewer than ``least`` share here: other tasks may have more."""
    seen = set()
    for end in (np.min, np.max):
        last = np.arange(len(n))
        for column in columns:
            last = last[column[last] == end(column[last])]
        same = np.ones(len(n), bool)
        for depth, column in enumerate(columns):
            word = column[last[0]]
            same &= column == word
            count = int(n[same].sum())
            prefix = tuple(int(c[last[0]]) for c in columns[:depth + 1])
            if word and depth and count < least and prefix not in seen:
                seen.add(prefix)
                yield int(last[0]), depth + 1, count


def _range_counts(least: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
        if table:
            *columns, n = [table[c].to_numpy() for c in table.column_names]
            found = [*frequent_prefixes(columns, n, least), *_edges(columns, n, least)]
            yield pa.RecordBatch.from_arrays([pa.array([[int(c[row]) for c in columns[:words]] for row, words, _ in found], pa.list_(pa.int64())),
                                              pa.array([count for *_, count in found], pa.int64())], ["codes", "a"])
    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases and words that occur ``least`` times in a language.

    Returns (codes, a) of phrases of 2 to WIDTH words, and (code, lang, word, n) of
    words, where the row without a word counts all words of its language. Texts are
    read in small letters (A-Z); ``.,;:!?`` and line breaks end a piece. A null text
    is empty, and a null language is ``und``. Repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = texts.mapInArrow(_word_counts, "code long, lang string, word string, n long").groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))
    words = cut_lineage(counts.where((F.col("n") >= least) | F.col("word").isNull()), "words")
    pairs = texts.mapInArrow(_pair_counts(_filter(words.where("word is not null"), "code")), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = cut_lineage(pairs.where(F.col("n") >= least).select("pair"), "pairs")
    columns = [f"w{k}" for k in range(WIDTH)]
    suffixes = cut_lineage(texts.mapInArrow(_suffixes(_filter(pairs, "pair")), ", ".join(f"{c} long" for c in [*columns, "n"])), "suffixes")
    ranges = max(1, -(-suffixes.count() // RANGE_ROWS))
    dealt = suffixes.withColumn("draw", F.monotonically_increasing_id()).repartitionByRange(ranges, *columns, "draw").drop("draw")
    counted = dealt.mapInArrow(_range_counts(least), "codes array<long>, a long").groupBy("codes").agg(F.sum("a").alias("a"))
    return cut_lineage(counted.where(F.col("a") >= least), "phrases"), words


def _top(rows: DataFrame, top: int, order: list[Column]) -> DataFrame:
    """Rows that may be among the first ``top`` of their language, ties included: first within parts of it, then in all."""
    for by in (["lang", F.pmod(F.xxhash64("codes"), F.lit(256))], ["lang"]):
        rows = rows.withColumn("place", F.rank().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("place") <= top)
    return rows.drop("place")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their weakest cut exceeds chance.

    Cutting a phrase that occurs a times into parts that occur l and r times gives
    floor(1000 a n / (l r)), n being all words of the language; the lowest cut is the
    phrase's score. A phrase that only occurs inside one longer frequent phrase is left
    out. Returns lang, rank, phrase, a, l, r, n and score; see ``phrase_counts`` for
    nulls and repeated rows. Languages without such phrases have no rows.
    """
    phrases, words = phrase_counts(docs, text_col, lang_col, least)
    size = F.size("codes")
    within = phrases.where(size > 2).select(F.explode(F.array(F.slice("codes", F.lit(1), size - 1), F.slice("codes", F.lit(2), size - 1))).alias("codes"), "a")
    totals = words.where("word is null").select("lang", F.col("n").alias("n"))
    spelled = words.where("word is not null")
    parts = phrases.union(spelled.select(F.array("code"), "n"))
    cuts = (phrases.join(within.distinct(), ["codes", "a"], "left_anti")
            .join(spelled.select(F.col("code").alias("first"), "lang"), F.col("codes")[0] == F.col("first")).join(totals, "lang")
            .withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("codes", F.lit(1), F.col("k"))).withColumn("right", F.slice("codes", F.col("k") + 1, size - F.col("k")))
            .join(parts.select(F.col("codes").alias("left"), F.col("a").alias("l")), "left")
            .join(parts.select(F.col("codes").alias("right"), F.col("a").alias("r")), "right"))
    # Products of three counts can pass 64 bits.
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (cuts.withColumn("score", score).groupBy("codes", "lang", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("codes", "lang", "a", "n", "cut.score", "cut.l", "cut.r"))
    best = cut_lineage(_top(scored, top, [F.desc("score"), F.desc("a")]), "best")
    texts = (best.select("codes", F.posexplode("codes").alias("pos", "code")).join(spelled.select("code", "word"), "code")
             .groupBy("codes").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (best.join(texts, "codes").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The phrases of each language of the corpus."""
    return collocations(read_documents(spark, tables_root))
