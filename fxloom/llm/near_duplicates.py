"""Near-duplicate documents by word shingles: SetSketch candidates, confirmed on full sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import set_sketch
from fxloom.llm.components import connected_components
from fxloom.llm.shingles import set_keys, shingle_sets
from fxloom.llm.text_bytes import flat_text, slices
from fxloom.llm.tables import read_documents
from fxloom.session import bounded_broadcast, cut_lineage, ship_package

# Estimates within this distance below the threshold still go to the exact check;
# it is over four standard deviations of an estimate from 193 registers.
ESTIMATE_MARGIN = 0.11
BUCKET_BLOCK = 1024
BLOCK_SHINGLES = 2_000_000


def _linked_groups(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component numbers of ``count`` items; ``linked(i, others)`` says which others i links to.

    Only items not reached yet are compared, so a group around a common original
    costs a few passes and not all pairs.
    """
    label = np.full(count, -1)
    rest = np.arange(count)
    for seed in range(count):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        rest = rest[rest != seed]
        queue = [seed]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            queue.extend(rest[hit].tolist())
            label[rest[hit]] = seed
            rest = rest[~hit]
    return label


def _to_links(keys: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    member = np.flatnonzero(label != np.arange(len(label)))
    return keys[member], keys[label[member]]


def sketch_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: (id, text) to (id, n_shingles, set_key, sketch, bands)."""
    def run(batches):
        for batch in batches:
            data, offsets = flat_text(batch.column(1))
            for lo, hi in slices(offsets):
                own = offsets[lo:hi + 1]
                items, at = shingle_sets(data[own[0]:own[-1]], own - own[0], width)
                registers = set_sketch.sketch(items, at)
                bands = set_sketch.band_keys(registers)
                n = hi - lo
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, n),
                    pa.array(np.diff(at)),
                    pa.array(set_keys(items, at).view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(
                        (np.arange(n + 1) * set_sketch.REGISTERS).astype(np.int32)), pa.py_buffer(registers)]),
                    pa.ListArray.from_arrays((np.arange(n + 1) * set_sketch.BANDS).astype(np.int32), bands.reshape(-1)),
                ], ["id", "n_shingles", "set_key", "sketch", "bands"])
    return run


def _likely_links(similarity: float):
    """Arrow function: buckets of sketches to links between sets that may be similar enough."""
    def run(batches):
        for batch in batches:
            ends = [[], []]
            for members in batch.column(0):
                members = members.values
                keys = members.field("set_key").to_numpy()
                sizes = members.field("n_shingles").to_numpy().astype(float)
                regs = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(len(keys), -1)
                label = _linked_groups(len(keys), lambda i, rest: set_sketch.at_least(
                    regs[rest], sizes[rest], regs[i], sizes[i], similarity))
                for side, part in zip(ends, _to_links(keys, label)):
                    side.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in ends], ["a", "b"])
    return run


def _confirmed_links(width: int, percent: int):
    """Arrow function over one block pair of a candidate cluster: texts to confirmed links."""
    def run(table: pa.Table) -> pa.Table:
        data, offsets = flat_text(table.column("text"))
        items, at = shingle_sets(data, offsets, width)
        keys, sizes = table.column("set_key").to_numpy(), np.diff(at)
        distinct, codes = np.unique(items, return_inverse=True)
        marked = np.zeros(len(distinct), dtype=np.int64)

        def linked(i, rest):
            fits = (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])) & (sizes[rest] > 0)
            hit = np.zeros(len(rest), dtype=bool)
            near = rest[fits]
            if len(near):
                marked[codes[at[i]:at[i + 1]]] = 1
                part = np.concatenate([codes[at[j]:at[j + 1]] for j in near.tolist()])
                starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
                shared = np.add.reduceat(marked[part], starts)
                marked[codes[at[i]:at[i + 1]]] = 0
                hit[fits] = 100 * shared >= percent * (sizes[near] + sizes[i] - shared)
            return hit

        a, b = _to_links(keys, _linked_groups(len(keys), linked))
        return pa.table({"a": a, "b": b})
    return run


def _in_blocks(rows: DataFrame, group: str, blocks: F.Column, key: str) -> DataFrame:
    """Add (i, j): a group's rows are dealt to blocks, and each block meets every other once."""
    own = F.pmod(F.xxhash64(key), F.col("blocks"))
    return (rows.withColumn("blocks", blocks.cast("long")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "own", "other"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their distinct word shingles.

    Returns one row per input row: the id, ``n_shingles``, ``set_key`` (equal for
    equal shingle sets) and ``component_id``, the least id of all documents that
    links lead to. Two documents are linked when 100 x shared >= percent x united
    shingles. Documents of fewer than ``width`` words have one shingle; those
    without words (null, empty or blank text) stand alone, as do rows with null
    ids among them. Null ids lose against any other id. Repeated rows are equal
    sets and fall in one group. Other columns of ``docs`` play no part.

    Equal sets collapse first, so copies cost one sketch row each. Buckets and
    clusters above a size are compared block against block, never in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = cut_lineage(texts.mapInArrow(sketch_rows(width), "id long, n_shingles long, set_key long, sketch binary, bands array<long>"), "sketches")
    sets = rows.where("n_shingles > 0").dropDuplicates(["set_key"])

    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = (_in_blocks(banded.join(shared, "band"), "band", F.ceil(F.col("n") / BUCKET_BLOCK), "set_key")
               .groupBy("band", "i", "j").agg(F.sort_array(F.collect_set("set_key")).alias("members"))
               .where(F.size("members") > 1).select("members").distinct())
    sketched = (buckets.select(F.xxhash64("members").alias("bucket"), F.explode("members").alias("set_key"))
                .join(sets.select("set_key", "n_shingles", "sketch"), "set_key")
                .groupBy("bucket").agg(F.collect_list(F.struct("set_key", "n_shingles", "sketch")).alias("members"))
                .select("members"))
    likely = sketched.mapInArrow(_likely_links(percent / 100 - ESTIMATE_MARGIN), "a long, b long")
    clusters = connected_components(likely).withColumnRenamed("node", "set_key")

    holders = rows.where("id is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    members = cut_lineage(clusters.join(holders, "set_key"), "cluster-members")
    extent = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n"))
    with_text = texts.join(bounded_broadcast(members.join(extent, "component")), "id")
    confirmed = (_in_blocks(with_text, "component", F.col("n"), "set_key")
                 .groupBy("component", "i", "j").applyInArrow(_confirmed_links(width, percent), "a long, b long"))
    found = connected_components(confirmed).withColumnRenamed("node", "set_key")

    least = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("id")).join(found, "set_key", "left")
    least = least.withColumn("component", F.coalesce("component", "set_key"))
    group_id = least.groupBy("component").agg(F.min("id").alias("component_id"))
    by_set = least.join(group_id, "component").select("set_key", "component_id")
    return (rows.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(by_set, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col))))


def near_duplicates_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Near-duplicate groups of the corpus on three-word shingles at a similarity of 0.85."""
    groups = near_duplicate_groups(read_documents(spark, tables_root), width=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
