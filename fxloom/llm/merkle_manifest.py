"""A Merkle manifest of a dataset: digests that prove every row, and find rows that changed.

Rows are leaves, in order of id within their group (for documents, the language).
Every FANOUT consecutive nodes become one, until a group has one root; the groups'
roots are joined the same way into the dataset's. Spark cuts each level into
aligned blocks of HEIGHT levels, and a task builds the tree of one block. The roots of
the blocks are the nodes of the next, far smaller, level.

A tree is persistent: a row found in another state gives a new version, which
copies only the nodes above that row and shares all others. All versions of a block
have the same nodes beside their path above the block, so each block receives those
siblings and continues its versions up to the dataset's root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.session import cut_lineage, ship_package

FANOUT, HEIGHT = 8, 4
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = "family string, place long, size long, digest string"


def digest(parts: list[str]) -> str:
    """Lowercase hexadecimal SHA-256 of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """A row's digest: each value as its UTF-8 length, a colon and itself; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


# A node is its digest and its children.
def _joined(children: tuple) -> tuple:
    return digest([c[0] for c in children]), children


def tree(leaves: list[str], height: int) -> tuple:
    """The root of a tree over at most FANOUT ** height leaves."""
    nodes = [(leaf, ()) for leaf in leaves]
    for _ in range(height):
        nodes = [_joined(tuple(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return nodes[0]


def changed(root: tuple, place: int, height: int, leaf: str) -> tuple:
    """The version of a tree that holds another leaf at ``place``: only the nodes above it are new."""
    if not height:
        return leaf, ()
    step = FANOUT ** (height - 1)
    children, own = root[1], place // step
    return _joined(children[:own] + (changed(children[own], place % step, height - 1, leaf),) + children[own + 1:])


def siblings(root: tuple, place: int, height: int) -> list[str]:
    """The digests beside the path to a leaf, from the lowest level up: those to its left, then those to its right."""
    found: list[str] = []
    for level in range(height - 1, -1, -1):
        children, own = root[1], place // FANOUT ** level
        found = ["".join(c[0] for c in children[:own]), "".join(c[0] for c in children[own + 1:])] + found
        root, place = children[own], place % FANOUT ** level
    return found


def continued(found: str, beside: list[str]) -> str:
    """The root above a node, given the digests beside its path."""
    for left, right in zip(beside[::2], beside[1::2]):
        found = digest([left, found, right])
    return found


def _block(nodes: pa.Table, most: int) -> tuple[pa.Table, tuple, int]:
    """A block's nodes in order, their tree, and its height: ``most``, unless one lower tree holds the whole level."""
    nodes, height = nodes.sort_by("place"), 0
    while height < most and FANOUT ** height < nodes["size"][0].as_py():
        height += 1
    return nodes, tree(nodes["digest"].to_pylist(), height), height


def _block_root(key: tuple, nodes: pa.Table, most: int) -> pa.Table:
    nodes, root, _ = _block(nodes, most)
    size = -(-nodes["size"][0].as_py() // FANOUT ** most)
    return pa.table({"family": [key[0].as_py()], "place": [key[1].as_py()], "size": [size], "digest": [root[0]]})


def _block_paths(key: tuple, nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Each node's siblings up to the root, from those in its block and those of the block itself."""
    nodes, root, height = _block(nodes, most)
    upper = above["beside"][0].as_py()
    return pa.table({"family": nodes["family"], "place": nodes["place"],
                     "beside": pa.array([siblings(root, i, height) + upper for i in range(len(nodes))], pa.list_(pa.string()))})


def _audited(key: tuple, nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Rows with their proofs and the root that each row's found state leads to."""
    nodes, root, height = _block(nodes, most)
    upper = above["beside"][0].as_py()
    proofs, roots = [], []
    for i, found in enumerate(nodes["found"].to_pylist()):
        proofs.append("".join(siblings(root, i, height) + upper))
        roots.append(continued(changed(root, i, height, found)[0], upper))
    return pa.table({"id": nodes["id"], "leaf": nodes["digest"], "subroot": [above["subroot"][0].as_py()] * len(nodes), "proof": proofs, "folded_root": roots})


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a row's position within its ``family`` by ``order``, and the family's ``size``.

    Rows are dealt to tasks by ranges of that order, so a large family has many
    tasks; only the number of rows per task and family meets in one place.
    """
    by = ["family", *[F.col(c).asc_nulls_first() for c in order], "draw"]
    rows = rows.withColumn("draw", F.monotonically_increasing_id())   # parts rows that are equal in all else
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("draw").withColumn("at", F.monotonically_increasing_id())
    parts = cut_lineage(dealt.withColumn("part", F.shiftright("at", 33)), "numbered")
    family = Window.partitionBy("family")
    earlier = F.sum("n").over(family.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (parts.groupBy("family", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
               .select("family", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(family).alias("size")))
    return parts.join(offsets, ["family", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _by_block(nodes: DataFrame, height: int):
    return nodes.groupBy("family", F.floor(F.col("place") / FANOUT ** height).alias("block"))


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The level given and those above it, each ``height`` levels of the tree apart, the last with one node per family."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        blocks = _by_block(levels[-1].select("family", "place", "size", "digest"), height)
        levels.append(cut_lineage(blocks.applyInArrow(lambda key, nodes: _block_root(key, nodes, height), _NODES), "level"))
        size = -(-size // FANOUT ** height)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The siblings up to the root of every node of the lowest of these levels."""
    for level in reversed(levels):
        nodes = level.select("family", "place", "size", "digest")
        above = _by_block(nodes, height).cogroup(above.groupBy("family", "place")).applyInArrow(
            lambda key, nodes, above: _block_paths(key, nodes, above, height), "family string, place long, beside array<string>")
    return above


def audit(rows: DataFrame, id_col: str, group_col: str, registered: Column, found: Column, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``rows`` as registered, checked against the rows as found.

    ``registered`` and ``found`` are digests of each row in both states. Returns for
    each row the id, ``leaf`` (the registered digest), ``subroot`` (its group's root),
    ``root`` (the dataset's), ``proof`` (the digests beside its path up to the root,
    level by level, left to right) and ``folded_root``, the root of the version in
    which this row is as found: it equals ``root`` exactly when the row is unchanged.

    Null groups are a group of their own, the first. Null ids come first in their
    group, repeated ids are ordered by their two digests, and repeated rows are a leaf
    each. An empty table gives no rows. Other columns play no part. ``height`` is the
    number of tree levels that one task builds at a time; it changes no result.
    """
    ship_package(rows.sparkSession)
    # A group's name is marked, so that the null group can be a key.
    family = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    states = rows.select(F.col(id_col).alias("id"), family.alias("family"), registered.alias("digest"), found.alias("found"))
    leaves = numbered(cut_lineage(states, "leaves"), ["id", "digest", "found"])
    levels = _levels(leaves, height)
    groups = numbered(levels[-1].select(F.lit("").alias("family"), F.col("family").alias("name"), "digest"), ["name"])
    group_levels = _levels(groups, height)
    top = group_levels[-1].select("family", "place", F.array().cast("array<string>").alias("beside"))
    subroots = groups.join(_descend(group_levels[:-1], top, height).select("place", "beside"), "place").select(
        F.col("name").alias("family"), F.lit(0).cast("long").alias("place"), "beside", F.col("digest").alias("subroot"))
    above = _descend(levels[1:-1], subroots.select("family", "place", "beside"), height).join(subroots.select("family", "subroot"), "family")
    root = group_levels[-1].first()
    audited = _by_block(leaves, height).cogroup(above.groupBy("family", "place")).applyInArrow(
        lambda key, nodes, above: _audited(key, nodes, above, height),
        f"id {states.schema['id'].dataType.simpleString()}, leaf string, subroot string, proof string, folded_root string")
    return audited.select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof", "folded_root")


def audit_documents(docs: DataFrame, found_text: str = "text", height: int = HEIGHT) -> DataFrame:
    """The manifest of documents, per language, checked against the texts in column ``found_text``."""
    registered = leaf_digest([F.col(c) for c in DOCUMENT_FIELDS])
    found = leaf_digest([F.col(found_text if c == "text" else c) for c in DOCUMENT_FIELDS])
    same = F.col("text").eqNullSafe(F.col(found_text))
    return audit(docs.withColumn("registered", registered), "doc_id", "lang", F.col("registered"),
                 F.when(same, F.col("registered")).otherwise(found), height)


def audit_digests(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """The audit of documents, with each proof as one digest and whether the row is as registered."""
    return audit_documents(docs, found_text).select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                                                    (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The manifest of the corpus as it stands."""
    return audit_digests(read_documents(spark, tables_root))
