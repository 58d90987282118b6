"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

A text is read once. At each position the automaton's output links name every
piece that ends there, and the position keeps the one that can follow the best
segmentation of what comes before it. For the merge models handled here, a
segmentation is the model's own exactly when each pair of neighbouring pieces
stays apart if merged alone, so a candidate scores by its left neighbour only and
one survives. Pieces never cross the start of a run of blanks, so every distinct
word of a slice of texts is encoded once, all words side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.llm.text_bytes import flat_text, slices
from fxloom.llm.word_tokens import ranges
from fxloom.session import ship_package

BLANK = "▁"
SLICE = 8 << 20
GLUE = "\x02"   # starts a unit that follows its neighbour without a blank
MEMORY_WORDS = 600_000
OTHER = 0   # a character outside the vocabulary, spelled in bytes


class PieceCodec:
    """Encoder and decoder of one SentencePiece merge model with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._score = {self.pieces[i]: model.get_score(i) for i in plain}
        self._id = {self.pieces[i]: i for i in plain}
        self._byte = np.zeros(256, dtype=np.int32)
        for i in range(size):
            if model.is_byte(i):
                self._byte[int(self.pieces[i][1:-1], 16)] = i   # written as <0x1F>
        spelled = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for b, i in enumerate(self._byte):
            spelled[i] = bytes([b])
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_size = np.array([len(x) for x in spelled])
        self._length = np.ones(size, dtype=np.int64)
        self._length[plain] = [len(self.pieces[i]) for i in plain]
        self._halves: dict[str, tuple[str, str]] = {}   # the last two parts of each piece as it is merged
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in plain:
            # A piece that merging alone would not give can't appear in any text.
            if self._merged(self.pieces[i]) == [self.pieces[i]]:
                self._automaton.add_word(self.pieces[i], i)
        self._automaton.make_automaton()
        self._pairs, self._apart = np.empty(0, np.int64), np.empty(0, bool)
        self._known: dict[str, bytes] = {}
        # No piece joins a letter or digit to one of these marks, so words end before them.
        joined = {b for p in self._id for a, b in zip(p, p[1:]) if a.isalnum()}
        marks = re.escape("".join(m for m in ".,!?*%$&#|:;" if m not in joined))
        self._cut_marks = rf"([\p{{L}}\p{{N}}])([{marks}]+)( |$)"

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> "PieceCodec":
        """The worker's own codec for a file, kept between tasks."""
        return PieceCodec(path)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored union first and the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self._score.get(parts[k] + parts[k + 1], -np.inf), -k))
            union = parts[best] + parts[best + 1]
            if union not in self._score:
                break
            if union == text:
                self._halves[union] = parts[0], parts[1]
            parts[best:best + 2] = [union]
        return parts

    def _never_join(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` alone ends in just these two pieces.

        The merges that made both are undone, the latest first. At each point in
        between, the parts that touch would have joined if their union scores
        better than what each of them went into; of equal unions the left one wins.
        """
        score, halves = self._score, self._halves
        left_into = right_into = -np.inf
        while True:
            union = score.get(left + right)
            if union is not None and union > left_into and union >= right_into:
                return False
            if right in halves and (left not in halves or score[right] <= score[left]):
                right_into, right = score[right], halves[right][0]
            elif left in halves:
                left_into, left = score[left], halves[left][1]
            else:
                return True

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, where = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
        new = np.setdiff1d(keys, self._pairs, assume_unique=True)
        if len(new):
            found = np.array([self._never_join(self.pieces[k >> 32], self.pieces[k & 0xFFFFFFFF]) for k in new.tolist()])
            found |= (new >> 32 == OTHER) | (new & 0xFFFFFFFF == OTHER)
            order = np.argsort(np.concatenate([self._pairs, new]), kind="stable")
            self._pairs = np.concatenate([self._pairs, new])[order]
            self._apart = np.concatenate([self._apart, found])[order]
        return self._apart[np.searchsorted(self._pairs, keys)][where]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids (32-bit) of words without a second blank, all read in one pass."""
        text = " ".join(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size + 1) - size - 1
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64).reshape(-1, 2)
        end, piece = hits[:, 0] + 1, hits[:, 1].astype(np.int32)
        single = np.zeros(len(text) + 1, dtype=bool)
        single[end[self._length[piece] == 1]] = True
        blank = np.zeros(len(text) + 1, dtype=bool)
        blank[start[1:]] = True
        strange = np.flatnonzero(~single & ~blank)[1:] if not single[0] else np.flatnonzero(~single & ~blank)
        end, piece = np.concatenate([end, strange]), np.concatenate([piece, np.zeros(len(strange), np.int32)])
        word = np.searchsorted(start, end - 1, side="right") - 1
        depth = end - start[word]
        order = np.argsort(depth, kind="stable")
        end, piece, depth = end[order], piece[order], depth[order]
        begin = end - self._length[piece]
        last = np.full(len(text) + 1, -1, dtype=np.int32)
        cut = np.flatnonzero(np.concatenate(([True], depth[1:] != depth[:-1]))) if len(depth) else []
        for lo, hi in zip(cut, np.append(cut[1:], len(depth))):
            e, p, b = end[lo:hi], piece[lo:hi], begin[lo:hi]
            fits = self._length[p] == depth[lo]
            follows = ~fits & (last[b] >= 0)
            fits[follows] = self._stay_apart(last[b[follows]], p[follows])
            last[e[fits]] = p[fits]
        at, open_words, steps = start + size, np.arange(len(words)), []
        while len(open_words):
            taken = last[at[open_words]]
            steps.append((open_words, taken, at[open_words]))
            at[open_words] -= self._length[taken]
            open_words = open_words[at[open_words] > start[open_words]]
        owner, ids, place = (np.concatenate([s[k] for s in steps]) for k in range(3))
        order = np.lexsort((place, owner))
        ids, place = ids[order], place[order]
        bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
        raw, cuts = ids.astype(np.int32).tobytes(), (4 * bounds).tolist()
        out = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        for w in np.unique(owner[order][ids == OTHER]).tolist():
            lo, hi = bounds[w], bounds[w + 1]
            spelled = [self._byte[list(text[p - 1].encode())] if i == OTHER else [i] for i, p in zip(ids[lo:hi], place[lo:hi])]
            out[w] = np.concatenate(spelled).astype(np.int32).tobytes()
        return out

    def _ids_of(self, words: list[str]) -> list[bytes]:
        plain = [k for k, w in enumerate(words) if BLANK not in w[1:]]
        out: list = [None] * len(words)
        for k, ids in zip(plain, self._encode_words([words[k] for k in plain]) if plain else []):
            out[k] = ids
        for k, w in enumerate(words):
            if out[k] is None:
                # Runs of blanks merge with equal scores, from the left; only plain merging orders them.
                ids = [[self._id[p]] if p in self._id else self._byte[list(p.encode())] for p in self._merged(w)]
                out[k] = np.concatenate(ids).astype(np.int32).tobytes()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and n+1 offsets of the texts among them."""
        texts = texts.fill_null("")
        runs = pc.or_(pc.match_substring_regex(texts, f"^ |  | $|{BLANK}|{GLUE}"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)
        cut = pc.replace_substring_regex(texts, self._cut_marks, rf"\1 {GLUE}\2\3")
        split = pc.split_pattern(pc.if_else(pa.array(runs), "", cut), " ")
        coded = pc.binary_join_element_wise(BLANK, split.flatten(), "").dictionary_encode()
        distinct, code = pc.replace_substring(coded.dictionary, BLANK + GLUE, "").to_pylist(), coded.indices.to_numpy()
        count = np.diff(split.offsets.to_numpy())
        if runs.any():
            known = {w: k for k, w in enumerate(distinct)}
            own = []
            for i in range(len(runs)):
                if runs[i]:
                    text = texts[i].as_py()
                    units = re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK)) if text else []
                    own.append(np.array([known.setdefault(u, len(known)) for u in units], np.int64))
            at, parts, mine = np.concatenate(([0], np.cumsum(count))), [], iter(own)
            parts = [next(mine) if runs[i] else code[at[i]:at[i + 1]] for i in range(len(runs))]
            distinct, code, count = list(known), np.concatenate(parts), np.array([len(p) for p in parts])
        if len(self._known) > MEMORY_WORDS:
            self._known.clear()
        new = [w for w in distinct if w not in self._known]
        self._known.update(zip(new, self._ids_of(new)))
        ids = [self._known[w] for w in distinct]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        tokens = flat[ranges((np.cumsum(size) - size)[code], size[code])] if len(code) else np.empty(0, np.int32)
        return tokens, np.concatenate(([0], np.cumsum(size[code])))[np.concatenate(([0], np.cumsum(count)))]

    def spell(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of many sequences of ids, given their n+1 offsets, and the n+1 offsets of the texts."""
        size = self._spelled_size[ids]
        data = self._spelled[ranges((np.cumsum(self._spelled_size) - self._spelled_size)[ids], size)]
        ends = np.concatenate(([0], np.cumsum(size)))[at]
        # Encoding puts one blank before each text that isn't empty.
        full = np.diff(ends) > 0
        return np.delete(data, ends[:-1][full]), ends - np.concatenate(([0], np.cumsum(full)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that aren't UTF-8 become U+FFFD."""
        return self.spell(ids, np.array([0, len(ids)]))[0].tobytes().decode(errors="replace")


def _codec_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives its text back.

    Returns the id, ``ids`` and ``round_trip``. A null text counts as empty and has
    no ids. A text that holds the blank sign U+2581 itself comes back with spaces
    there, so its ``round_trip`` is false. Ids may be null or repeat; other columns
    play no part. ``model`` is a SentencePiece file, by default the 32k-piece one
    in the folder TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]):
        codec = PieceCodec.of(_codec_path(model))
        for batch in batches:
            _, offsets = flat_text(batch.column(1))
            for lo, hi in slices(offsets, SLICE):
                texts = batch.column(1).slice(lo, hi - lo)
                ids, at = codec.encode(texts)
                data, ends = codec.spell(ids, at)
                decoded = pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                same = pc.equal(decoded, texts.fill_null("").cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(at.astype(np.int32), ids), same],
                                                 ["id", "ids", "round_trip"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, ids array<int>, round_trip boolean").withColumnRenamed("id", id_col)


def piece_ids_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The piece ids of every document of the corpus."""
    return encode_pieces(read_documents(spark, tables_root)).withColumn("n_tokens", F.size("ids").cast("long"))
