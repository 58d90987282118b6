"""Pack tokenised documents into training sequences with few gaps.

Pieces of one length are interchangeable, so the packing is planned on the number
of pieces per length: at most as many numbers as a sequence has tokens, whatever
the size of the corpus. Pieces above a third of a sequence fit at most twice into
one; each is paired with the longest that still fits, from the longest down.
Shorter pieces then go, longest first, where they leave the least room. The plan
is a list of runs of equal pieces, and every piece finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.llm.text_bytes import flat_text, slices
from fxloom.llm.word_tokens import WordTokens, tokenizer_path
from fxloom.session import cut_lineage, ship_package

SLICE = 4 << 20
_PIECES = "id long, piece int, start long, length int, tokens binary, block int, place long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, count, first sequence, pieces per sequence, offset) for all pieces.

    The piece of rank first + t goes to sequence first_sequence + t // per, at
    offset + (t % per) x length.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    runs, sequences = [], 0
    rooms: dict[int, list[tuple[int, int]]] = {}
    open_rooms: list[int] = []

    def place(length, count, first, per, offset):
        runs.append((length, rank[length], count, first, per, offset))
        rank[length] += count
        left[length] -= count

    def leave(room, first, count):
        if room and count:
            if room not in rooms:
                rooms[room] = []
                insort(open_rooms, room)
            rooms[room].append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    small = sorted((n for n in left if 3 * n <= capacity), reverse=True)
    for length in reversed(large):
        while left[length]:
            fit = bisect_left(large, min(length, capacity - length) + 1) - 1
            while fit >= 0 and not left[large[fit]]:
                fit -= 1
            mate = large[fit] if fit >= 0 else 0
            if mate == length and left[length] > 1:
                n = left[length] // 2
                place(length, 2 * n, sequences, 2, 0)
                leave(capacity - 2 * length, sequences, n)
            elif mate and mate != length:
                n = min(left[length], left[mate])
                place(length, n, sequences, 1, 0)
                place(mate, n, sequences, 1, length)
                leave(capacity - length - mate, sequences, n)
            elif mate == length and any(left[m] for m in large if m < length):
                n, mate = 1, max(m for m in large if m < length and left[m])
                place(length, 1, sequences, 1, 0)
                place(mate, 1, sequences, 1, length)
                leave(capacity - length - mate, sequences, 1)
            else:
                n = left[length]
                place(length, n, sequences, 1, 0)
                leave(capacity - length, sequences, n)
            sequences += n
    for length in small:
        while left[length]:
            tightest = bisect_left(open_rooms, length)
            if tightest == len(open_rooms):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = open_rooms[tightest]
            first, count = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
                del open_rooms[tightest]
            per = room // length
            full = min(count, left[length] // per)
            if full:
                place(length, full * per, first, per, capacity - room)
                leave(room - per * length, first, full)
            elif left[length]:
                rest, full = left[length], 1
                place(length, rest, first, rest, capacity - room)
                leave(room - rest * length, first, 1)
            leave(room, first + full, count - full)
    return runs


def _pieces(capacity: int, end_token: int, tokenizer: str | None):
    def run(batches: Iterator[pa.RecordBatch]):
        words = WordTokens.of(tokenizer_path(tokenizer))
        block, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids = batch.column(0)
            _, offsets = flat_text(batch.column(1))
            for lo, hi in slices(offsets, SLICE):
                tokens, at = words.encode(batch.column(1).slice(lo, hi - lo))
                tokens = np.insert(tokens, at[1:], end_token).astype("<u4")
                at = at + np.arange(len(at))
                total = np.diff(at)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, total[doc] - start)
                order = np.argsort(length, kind="stable")
                own = length[order]
                first = np.searchsorted(own, own)
                place = np.empty(len(own), np.int64)
                place[order] = used[own] + np.arange(len(own)) - first
                used += np.bincount(length, minlength=capacity + 1)
                ends = np.concatenate(([0], np.cumsum(length))) * 4
                yield pa.RecordBatch.from_arrays([
                    ids.slice(lo, hi - lo).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array(length.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)]),
                    pa.array(np.full(len(doc), block, np.int32)), pa.array(place),
                ], ["id", "piece", "start", "length", "tokens", "block", "place"])
    return run


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096,
                 end_token: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Documents as token ids ending in ``end_token``, cut where they exceed ``capacity``.

    Returns per piece: the id, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids), and
    ``block`` and ``place``, which number the pieces of each length within a task.
    A null text is empty and gives one piece, the end token. Null and repeated ids
    are kept as they are. ``tokenizer`` is a tokenizer file, by default the
    49k-word vocabulary in the folder TOKENIZER_DIR. The pieces are written to the
    shared folder once, so every later step sees the same numbering.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return cut_lineage(texts.mapInArrow(_pieces(capacity, end_token, tokenizer), _PIECES), "pieces").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Replace ``block`` and ``place`` of token pieces by ``sequence_id`` and ``offset``; other columns stay."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(totals, capacity) or [(0, 0, 0, 0, 1, 0)],
                                 "run_length int, first long, count long, sequence long, per long, at long")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.join(counts.select("length", "block", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "block"])
              .withColumn("rank", F.col("earlier") + F.col("place")))
    # At most a few runs per length and sequence size: bounded by the capacity, not by the corpus.
    inside = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    step = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(runs), inside).select(
        *[c for c in pieces.columns if c not in ("block", "place")],
        (F.col("sequence") + F.floor(step / F.col("per"))).alias("sequence_id"),
        (F.col("at") + step % F.col("per") * F.col("length")).alias("offset"))


def packing_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The place of every piece of the corpus in sequences of 4096 tokens."""
    pieces = token_pieces(read_documents(spark, tables_root))
    slim = pieces.withColumn("ids_crc32", F.crc32("tokens")).withColumn("length", F.col("length")).drop("tokens")
    return pack(slim).select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
