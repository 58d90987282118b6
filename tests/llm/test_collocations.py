"""Phrase counts and scores against a plain version over all phrases of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fxloom.llm import collocations as C


def _plain(rows, least, top):
    """Rows of the result, from counts of every phrase."""
    result, rows = [], [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in {lang for lang, _ in rows}:
        count, n = Counter(), 0
        for own, text in rows:
            if own == lang:
                small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    count.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {longer[i:j] for longer, a in frequent.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                  if j - i < len(longer) and count[longer[i:j]] <= a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def _rows(seed, n):
    """Made-up texts of few words with set phrases, nulls, repeated rows and a hot phrase."""
    rng = random.Random(seed)
    words = ["a", "B", "été", "co.uk", "d'", "X-ray", "的", "zz", "q", "Ω"]
    rows = []
    for _ in range(n):
        parts = [rng.choice([rng.choice(words), "New York", "once upon a time there", "A a a"]) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "fr", "und", None, ""]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "! "]) for p in parts)))
    return rows + rows[:5] * 3 + [("en", None), (None, ""), ("xx", "rare words"), ("en", "once upon a time there was " * 300)]


@pytest.mark.parametrize("seed, least, top, size, range_rows", [(1, 5, 2000, C.SLICE, C.RANGE_ROWS), (2, 12, 40, 1 << 10, 60), (3, 100, 7, C.SLICE, 300)])
def test_collocations_equal_a_plain_version(spark, monkeypatch, seed, least, top, size, range_rows):
    monkeypatch.setattr(C, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(C, "SLICE", size)
    rows = _rows(seed, 250)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string").repartition(6)
    assert sorted(tuple(r) for r in C.collocations(docs, least=least, top=top).collect()) == _plain(rows, least, top)


def test_ranges_add_up_to_all_prefixes():
    """Sorted suffixes cut anywhere: the counts of all ranges together are those of one."""
    rng = np.random.default_rng(0)
    suffixes = np.sort(rng.integers(1, 4, (600, 5)).astype("i8").view("i8,i8,i8,i8,i8").ravel()).view("i8").reshape(-1, 5)
    n = rng.integers(1, 4, 600)
    want = Counter()
    for row, k in zip(suffixes.tolist(), n.tolist()):
        want.update({tuple(row[:d]): k for d in range(2, 6)})
    got = Counter()
    for lo, hi in ((0, 1), (1, 130), (130, 131), (131, 400), (400, 600)):
        columns = list(suffixes[lo:hi].T)
        for row, words, count in [*C.frequent_prefixes(columns, n[lo:hi], 20), *C._edges(columns, n[lo:hi], 20)]:
            got[tuple(suffixes[lo + row][:words].tolist())] += count
    assert {p: c for p, c in got.items() if c >= 20} == {p: c for p, c in want.items() if c >= 20}


def test_long_texts_are_cut_at_marks(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(C, "SLICE", 64)
    text = "ab cd ef. " * 30 + "no marks here " * 20
    batch = pa.record_batch([pa.array([None, "en", "en"]), pa.array(["short", text, None])], ["lang", "text"])
    parts = [p for _, _, data, _ in C._texts(batch) if (p := bytes(data))]
    assert b"".join(parts) == b"short" + text.encode() and len(parts) > 4
    assert all(p.endswith(b".") for p in parts[1:-1])


def test_empty_tables_have_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
