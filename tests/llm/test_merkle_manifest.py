"""The manifest against a plain tree built over all rows, on small blocks and whole ones."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fxloom.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string, place long, family string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], text)]
    return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _paths(nodes):
    """The root over all nodes, and each node's siblings on the left and right per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            lo = place // 8 * 8
            paths[i].append(("".join(nodes[lo:place]), "".join(nodes[place + 1:lo + 8])))
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], paths


def _plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row, row[4]), _leaf(row, row[5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _paths([leaf for *_, leaf, _ in sorted(groups[g])]) for g in order}
    root, upper = _paths([trees[g][0] for g in order])
    result = []
    for g, above in zip(order, upper):
        for (known, i, leaf, found), path in zip(sorted(groups[g]), trees[g][1]):
            for left, right in path + above:
                found = _hash(left, found, right)
            result.append((i if known else -1, leaf, trees[g][0], root, "".join(a + b for a, b in path + above), found))
    return sorted(result)


def _rows(n, seed):
    """Rows with nulls, copies and repeated ids, some changed after registration. All made up."""
    rng = random.Random(seed)
    langs = [None, "", "en", "en", "en", "de", "=x", "Ü"]
    rows = [(i, rng.choice(["a", None]), rng.choice(langs), rng.choice([3, None]), rng.choice(["Tée", "", None, "x" * 5000])) for i in range(n)]
    rows += [rows[0], rows[0], (1, "a", "en", 1, "other"), (None, None, None, None, None), (n, None, "alone", 1, "A")]
    return [(*r, "changed" if k % 3 == 0 else r[4], 1, "x") for k, r in enumerate(rows)]


@pytest.mark.parametrize("height, n", [(1, 100), (2, 150), (M.HEIGHT, 80)])
def test_manifest_equals_a_plain_tree(spark, height, n):
    rows = _rows(n, height)
    got = M.audit_documents(spark.createDataFrame(rows, SCHEMA), "found", height).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root) for r in got) == _plain(rows)


def test_a_version_shares_all_nodes_but_its_path():
    leaves = [str(i) for i in range(60)]
    before = M.tree(leaves, 2)
    after = M.changed(before, 13, 2, "new")
    assert after == M.tree(leaves[:13] + ["new"] + leaves[14:], 2)
    assert [a is b for a, b in zip(before[1], after[1])] == [i != 1 for i in range(8)]
    assert [a is b for a, b in zip(before[1][1][1], after[1][1][1])] == [i != 5 for i in range(8)]


def test_unchanged_rows_are_verified_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame(_rows(20, 5), SCHEMA)
    assert M.audit_digests(docs).where(~F.col("verified")).count() == 0
    changed = docs.where(~F.col("text").eqNullSafe(F.col("found"))).count()
    assert M.audit_digests(docs, "found").where(~F.col("verified")).count() == changed > 0
    assert M.audit_digests(docs.limit(0)).count() == 0
