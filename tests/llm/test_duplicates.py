"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fxloom.llm import repeated_passages
from fxloom.llm.exact_duplicates import mark_duplicates
from fxloom.llm.near_duplicates import near_duplicate_groups
from fxloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import documents, odd_texts


def test_exact_duplicates_match_brute_force(spark):
    rows = odd_texts()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = mark_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_of_repeated_rows_and_null_ids_one_stays(spark):
    got = mark_duplicates(documents(spark, [(5, "a b"), (5, "a  b"), (None, "a b"), (None, "c"), (None, "c")])).collect()
    assert sorted((r.text.split() != ["c"], r.kept) for r in got) == [(False, False), (False, True), (True, False), (True, False), (True, True)]
    assert {r.keep_id for r in got if r.text != "c"} == {5}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert mark_duplicates(none).count() == near_duplicate_groups(none).count() == remove_repeated_passages(none).count() == 0


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = odd_texts(1)
    sets = {i: _shingles(t, 3) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicate_groups(documents(spark, rows), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows = odd_texts(2)
    line = "This made-up line stands in very many documents, and each goes on in its own way."
    rows += [(i, f"{hashlib.sha256(b'%d' % i).hexdigest()} {line} {hashlib.md5(b'%d' % i).hexdigest()}") for i in range(1000, 1060)]
    seen, want = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert sum(w[1] for w in want.values()) > 2000


def test_a_common_line_fills_no_bucket():
    """Stretches and suffixes around a line that all documents share are dealt over the buckets."""
    line = "This made-up line stands in very many documents, and each goes on in its own way."
    texts = [f"{hashlib.md5(b'%d' % i).hexdigest()} {line} {hashlib.md5(b'-%d' % i).hexdigest()}" for i in range(3000)]
    docs = pa.RecordBatch.from_arrays([pa.array(range(3000), pa.int64()), pa.array(texts)], ["doc", "text"])
    buckets, size = 16, sum(map(len, texts))

    def dealt(made):
        rows = [r for b in made for r in b.to_pylist()]
        sizes = defaultdict(int)
        for r in rows:
            sizes[r["bucket"]] += len(r["records"])
        share = [n for b, n in sizes.items() if b >= 0]
        assert max(share) < 2 * np.mean(share)
        return rows

    def batch(rows):
        return pa.RecordBatch.from_pylist(sorted(rows, key=lambda r: r["bucket"]), schema=pa.schema(
            [("bucket", pa.int32()), ("doc", pa.int64()), ("text", pa.string()), ("records", pa.binary())]))

    sampled = dealt(repeated_passages._sampled(50, buckets, 100 / size)([docs]))
    places = [r for b in repeated_passages._compared_stretches(1, 100)([batch(sampled)]) for r in b.to_pylist() if r["bucket"] >= 0]
    with_texts = [r for b in repeated_passages._with_bucket(1)([docs]) for r in b.to_pylist()]
    dealt(repeated_passages._tied_stretches(50, buckets)([batch(places + with_texts)]))
