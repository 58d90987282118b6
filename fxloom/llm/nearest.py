"""Approximate nearest neighbours by few-dimensional stable projections in a kd-tree.

Vectors are projected with Gaussian weights to a few dimensions, where distances
keep their expected size. A query walks the leaves of a kd-tree over the
projections, nearest first, and verifies their vectors by the true inner product.
The ratio of projected to true squared distance follows a chi-square law, which
tells when a nearer neighbour beyond the leaves seen has become unlikely.

Inner products become distances by one more coordinate, which brings all vectors
to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_corpus_table
from fxloom.llm.text_bytes import mix
from fxloom.session import cut_lineage, ship_package

PROJECTED = 10
LEAF = 128
CELL_ROWS = 16_384
SAMPLE_ROWS = 20_000
QUERY_BLOCK = 256
# Queries that one group may hold.
QUERY_ROWS = 32_768


def chi_square_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(p) * a ** 0.5) ** 3


def _weights(dim: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(dim + 1, PROJECTED))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _project(vectors: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, extra]) @ _weights(vectors.shape[1])


def _splits(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """A complete kd-tree's (axis, value) splits in heap order, at medians of the widest axis."""
    tree, parts = [], [points]
    for _ in range(depth):
        following = []
        for part in parts:
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            tree.append((axis, value))
            right = part[:, axis] > value
            following += [part[~right], part[right]]
        parts = following
    return tree


def _cell_of(points: np.ndarray, tree: list[tuple[int, float]], depth: int) -> np.ndarray:
    axis, value = np.array([a for a, _ in tree], int), np.array([v for _, v in tree])
    node = np.zeros(len(points), dtype=np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (points[np.arange(len(points)), axis[node]] > value[node])
    return node - (2 ** depth - 1)


def _boxes(tree: list[tuple[int, float]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest projection that each cell can hold, per axis."""
    low, high = np.full((1, PROJECTED), -np.inf), np.full((1, PROJECTED), np.inf)
    for level in range(depth):
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        for k, (axis, value) in enumerate(tree[2 ** level - 1:2 ** (level + 1) - 1]):
            high[2 * k, axis] = min(high[2 * k, axis], value)
            low[2 * k + 1, axis] = max(low[2 * k + 1, axis], value)
    return low, high


def _gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    gap = np.zeros((len(point), len(low)))
    for d in range(PROJECTED):
        gap += np.maximum(np.maximum(low[:, d] - point[:, d, None], point[:, d, None] - high[:, d]), 0) ** 2
    return gap


def _within(gap: np.ndarray, length: np.ndarray, reached: np.ndarray, limit: float) -> np.ndarray:
    """Where the chi-square test leaves room for a score above the one reached."""
    return gap <= (limit * np.maximum(length - 2 * reached, 0) + 1e-9)[:, None]


def in_groups(members: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to groups of bounded size by ``cell``, ``slice`` and ``block``.

    A cell of many vectors, such as one with very many copies, is cut into slices,
    and the queries that reach it into blocks; every block meets every slice. Both
    are cut by the random number ``draw``.
    """
    sizes = (members.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("slices"))
             .join(questions.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "cell"))

    def dealt(side: DataFrame, own: str, number: str, other: str, others: str) -> DataFrame:
        return (side.join(F.broadcast(sizes), "cell").withColumn(own, F.pmod("draw", number))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))).drop("draw", "slices", "blocks"))

    return dealt(members, "slice", "slices", "block", "blocks"), dealt(questions, "block", "blocks", "slice", "slices")


class LeafIndex:
    """The leaves of a kd-tree over the projections of one group's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, longest: float):
        self._longest = longest
        depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / LEAF))))
        parts = [np.arange(len(ids))]
        for _ in range(depth):
            halves = []
            for part in parts:
                axis = np.argmax(np.ptp(projected[part], axis=0)) if len(part) else 0
                order = part[np.argsort(projected[part, axis], kind="stable")]
                halves += [order[:len(order) // 2], order[len(order) // 2:]]
            parts = halves
        parts = [p for p in parts if len(p)]
        width = max(map(len, parts))
        self._members = np.full((len(parts), width), -1)
        for k, part in enumerate(parts):
            self._members[k, :len(part)] = part
        self._low = np.stack([projected[p].min(axis=0) for p in parts])
        self._high = np.stack([projected[p].max(axis=0) for p in parts])
        self._ids, self._vectors = ids, vectors

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int, limit: float):
        """The best ``k`` of this group for each query, as (query position, id, score).

        ``floor`` is a score that each query's k-th neighbour is known to reach.
        """
        point = _project(queries, self._longest, query=True)
        gap = _gaps(point, self._low, self._high)
        order = np.argsort(gap, axis=1, kind="stable")
        length = self._longest ** 2 + (queries ** 2).sum(axis=1)
        best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
        best = np.full((len(queries), k), -np.inf)
        done = 0
        while done < order.shape[1]:
            # Twice as many leaves each time: still nearest first, but one product per leaf and round.
            leaf = order[:, done:2 * done + 1]
            done = 2 * done + 1
            reached = np.maximum(best[:, -1], floor)
            near = _within(np.take_along_axis(gap, leaf, 1), length, reached, limit)
            row, col = np.nonzero(near)
            if not len(row):
                break
            visited = leaf[row, col]
            by_leaf = np.argsort(visited, kind="stable")
            row, visited = row[by_leaf], visited[by_leaf]
            cut = np.flatnonzero(np.concatenate(([True], visited[1:] != visited[:-1])))
            hits = [np.repeat(np.arange(len(queries)), k)], [best_id.ravel()], [best.ravel()]
            for lo, hi in zip(cut, np.append(cut[1:], len(row))):
                own, members = row[lo:hi], self._members[visited[lo]]
                members = members[members >= 0]
                rough = queries[own] @ self._vectors[members].T
                q, m = np.nonzero(rough >= reached[own, None] - 1e-9 * length[own, None])
                q, m = own[q], members[m]
                # Exact scores are summed per pair in one order, so that equal vectors tie.
                score = (self._vectors[m] * queries[q]).sum(axis=1)
                other = self._ids[m] != query_ids[q]
                for out, x in zip(hits, (q[other], self._ids[m[other]], score[other])):
                    out.append(x)
            q, ids, score = map(np.concatenate, hits)
            rank = np.lexsort((ids, -score, q))
            first = np.searchsorted(q[rank], np.arange(len(queries)))
            top = rank[first[:, None] + np.arange(k)]
            best, best_id = score[top], ids[top]
        row, col = np.nonzero(best > -np.inf)
        return row, best_id[row, col], best[row, col]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, confidence: float = 0.99) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, found approximately.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision. Ties go to the smaller id, a query never
    finds its own id, and fewer candidates give fewer rows. Rows that repeat an id
    count once, with their best score. Vectors that are null, empty or all zero, or
    hold null or non-finite components, take no part, nor do those of another
    length than most, or with a null id. Other columns play no part.

    A kd-tree fitted on a sample of at most SAMPLE_ROWS projections deals all
    vectors to cells. A query first searches its own cell, which bounds the
    distance of its k-th neighbour, and then the other cells that the chi-square
    test doesn't exclude. No task holds more than a slice of a cell and a block of
    queries at once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        double = F.col(vector_col).cast("array<double>")
        sound = (F.col(id_col).isNotNull() & (F.size(double) > 0) & F.exists(double, lambda x: x != 0)
                 & F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        return df.where(F.coalesce(sound, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), double.alias("vector"))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    base = usable(vectors)
    sizes = base.groupBy(F.size("vector").alias("dim")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "dim").first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    dim, rows, longest = sizes
    base = base.where(F.size("vector") == dim)
    asked = usable(queries).where(F.size("vector") == dim)
    depth = max(0, int(np.ceil(np.log2(rows / CELL_ROWS))))
    sample = base.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect() if depth else []
    tree = _splits(_project(np.array([r["vector"] for r in sample]), longest), depth) if depth else []
    limit = chi_square_quantile(confidence, PROJECTED)

    def celled(query: bool):
        def run(batches: Iterator[pa.RecordBatch]):
            for batch in batches:
                if len(batch):
                    cell = _cell_of(_project(_matrix(batch.column(1)), longest, query), tree, depth)
                    # The place in the batch tells rows apart that repeat an id.
                    draw = mix(batch.column(0).to_numpy().astype(np.uint64) + mix(np.arange(len(batch), dtype=np.uint64)))
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(draw.astype(np.int64)), *batch.columns],
                                                     ["cell", "draw", "id", "vector"])
        return run

    rows_in_cells = "cell long, draw long, id long, vector array<double>"
    in_cells = cut_lineage(base.mapInArrow(celled(False), rows_in_cells), "vectors")
    asked = cut_lineage(asked.mapInArrow(celled(True), rows_in_cells), "queries")
    low, high = _boxes(tree, depth)

    def reaching(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lo in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(lo, QUERY_BLOCK)
                own = _matrix(part.column("vector"))
                near = _within(_gaps(_project(own, longest, query=True), low, high), longest ** 2 + (own ** 2).sum(axis=1),
                               part.column("floor").to_numpy(), limit)
                near[np.arange(len(part)), part.column("home").to_numpy()] = False
                ends = np.concatenate(([0], np.cumsum(near.sum(axis=1)))).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([cells, *[part.column(c) for c in ("draw", "id", "vector", "floor")]],
                                                 ["cells", "draw", "id", "vector", "floor"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[], [], []]
        if left.num_rows and right.num_rows:
            own = _matrix(left.column("vector").combine_chunks())
            index = LeafIndex(left.column("id").to_numpy(), own, _project(own, longest), longest)
            for lo in range(0, right.num_rows, QUERY_BLOCK):
                part = right.slice(lo, QUERY_BLOCK)
                ids = part.column("id").to_numpy()
                row, near, score = index.search(ids, _matrix(part.column("vector").combine_chunks()), part.column("floor").to_numpy(), k, limit)
                for out, x in zip(found, (ids[row], near, score)):
                    out.append(x)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: np.concatenate(x) if x else np.empty(0, t) for n, x, t in zip(("query_id", "id", "score"), found, kinds)})

    def searched(questions: DataFrame) -> DataFrame:
        members, questions = in_groups(in_cells, questions)
        group = ("cell", "slice", "block")
        return members.groupBy(*group).cogroup(questions.groupBy(*group)).applyInArrow(search, "query_id long, id long, score double")

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id")))
        return once.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("near"))

    found = searched(asked.withColumn("floor", F.lit(float("-inf"))))
    if depth:
        found = cut_lineage(found, "own-cell")
        floor = best(found).select(F.col("query_id").alias("id"), F.when(F.size("near") == k, -F.element_at("near", -1)["far"])
                                   .otherwise(float("-inf")).alias("floor"))
        others = asked.withColumnRenamed("cell", "home").join(floor, "id", "left").fillna(float("-inf"), ["floor"])
        others = cut_lineage(others.mapInArrow(reaching, "cells array<long>, draw long, id long, vector array<double>, floor double"), "reaching")
        found = found.union(searched(others.withColumn("cell", F.explode("cells")).drop("cells")))
    return best(found).select("query_id", F.posexplode("near").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.far")).alias("score"))


def nearest_neighbours_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_corpus_table(spark, tables_root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
