"""Nearest neighbours by cosine, with a forest of random-projection trees.

The trees are grown on a bounded sample, and every vector is then filed under
one leaf of each tree. A search takes leaves from all trees through one shared
priority queue, the leaves nearest to the query's side of the cuts first. The
vectors in those leaves are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_SAMPLE = 50_000


@dataclass
class Forest:
    """Cuts of all trees: ``normal`` and ``offset`` by node; a child below 0 is leaf ``-1 - child``."""
    roots: list[int]
    normal: np.ndarray
    offset: np.ndarray
    children: np.ndarray
    leaves: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.normal[at]) > self.offset[at]
                node[inner] = self.children[at, side.astype(int)]
            found[:, tree] = -1 - node
        return found

    def nearest_leaves(self, vector: np.ndarray, count: int) -> list[int]:
        """``count`` leaves of all trees, those first whose worst cut lies nearest to the vector."""
        margins = self.normal @ vector - self.offset
        queue = [(-np.inf, root) for root in self.roots]
        found: list[int] = []
        while queue and len(found) < count:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                side = int(margins[node] > 0)
                other = max(distance, abs(margins[node]))
                heapq.heappush(queue, (other, int(self.children[node, 1 - side])))
                node = int(self.children[node, side])
            found.append(-1 - node)
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 11) -> Forest:
    """Cut the sample in halves, across the line between two of its vectors, down to ``leaf_rows``."""
    draw = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            one, two = sample[draw.choice(rows, 2, replace=False)]
            normal = one - two
            along = sample[rows] @ normal
            cut = float(np.median(along))
            right = along > cut
            if right.any():  # else the vectors are all alike
                node = len(normals)
                length = np.linalg.norm(normal)
                normals.append(normal / length)
                offsets.append(cut / length)
                children.append([0, 0])
                children[node] = [grow(rows[~right]), grow(rows[right])]
                return node
        leaves += 1
        return -leaves

    width = sample.shape[1] if sample.ndim == 2 else 0
    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    return Forest(roots, np.array(normals).reshape(-1, width), np.array(offsets),
                  np.array(children, np.int64).reshape(-1, 2), leaves)


def _rows(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A matrix of vectors of equal length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _filed(batch: pa.RecordBatch, forest: Forest, search: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the batch, leaf, and whether the row is filed there (0) or searches there (1)."""
    vectors, asks = _unit(_rows(batch.column("vector"))), np.flatnonzero(np.asarray(batch.column("query")))
    own = forest.leaves_of(vectors)
    wanted = [forest.nearest_leaves(vectors[row], search) for row in asks]
    rows = np.concatenate([np.repeat(np.arange(len(vectors)), own.shape[1]),
                           np.repeat(asks, [len(leaves) for leaves in wanted])]).astype(np.int64)
    leaves = np.concatenate([own.ravel(), *(np.array(found, np.int64) for found in wanted)])
    return rows, leaves, (np.arange(len(rows)) >= own.size).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector, in double precision, of the rows that have a direction.

    Rows with a null vector, a null or non-finite component or only zeros are
    left out, and so are vectors of another length than most.
    """
    component = F.col("vector")
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("vector"))
             .where(F.col("vec_id").isNotNull() & component.isNotNull()
                    & F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                    & F.exists(component, lambda x: x != 0)))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (length.length if length else 0))


def _search_block(neighbours: int):
    def search(block: pa.Table) -> pa.Table:
        asks = np.asarray(block["role"]) == 1
        ids, vectors = np.asarray(block["vec_id"]), _rows(block["vector"])
        lengths = np.linalg.norm(vectors, axis=1)
        close = (vectors[asks] / lengths[asks, None]) @ (vectors[~asks] / lengths[~asks, None]).T
        close[ids[asks][:, None] == ids[~asks][None, :]] = -np.inf
        # an id in several rows takes several of the first places, but is returned once
        copies = np.unique(ids[~asks], return_counts=True)[1].max(initial=1)
        places = neighbours * int(copies)
        found = []
        for query, vector, length, row in zip(ids[asks], vectors[asks], lengths[asks], close):
            least = np.partition(row, -places)[-places] if len(row) > places else -2
            near = np.flatnonzero(row >= max(least, -2) - 1e-9)
            # summed in the same order for every pair, so equal vectors have equal scores
            score = (vectors[~asks][near] * vector).sum(axis=1) / (lengths[~asks][near] * length)
            best = np.lexsort((ids[~asks][near], -score))
            best = best[np.sort(np.unique(ids[~asks][near][best], return_index=True)[1])[:neighbours]]
            found.append((np.full(len(best), query), ids[~asks][near][best], score[best]))
        columns = [np.concatenate([row[k] for row in found]) if found else np.zeros(0) for k in range(3)]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return search


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query, neighbours: int = 5, trees: int = 8,
                       leaf_rows: int = 512, search_share: float = 0.15, block_rows: int = 2048,
                       max_sample: int = MAX_SAMPLE) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    All usable vectors but the query's own are candidates. Ties go to the
    smaller vec_id. An id held by several rows is returned once, with the
    nearest of its vectors. The trees are grown on at most ``max_sample`` vectors; each
    query searches ``search_share`` of all leaves. Leaves of more than
    ``block_rows`` vectors or queries are searched in blocks, so that a leaf of
    many equal vectors is spread over tasks.
    """
    usable = usable_vectors(vectors).withColumn("query", F.coalesce(is_query, F.lit(False)))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("vector").toPandas()["vector"]
    forest = grow_forest(_unit(np.array(sample.tolist()).reshape(len(sample), -1)) if len(sample) else np.zeros((0, 1)),
                         trees, leaf_rows)
    search = max(trees, int(np.ceil(forest.leaves * search_share)))
    shared = spark.sparkContext.broadcast(forest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, leaves, role = _filed(batch, shared.value, search)
            slot, n = np.unique(2 * leaves + role, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])

    blocks = np.ones(2 * forest.leaves, np.int64)
    for row in usable.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        blocks[row.slot] = -(-row.n // block_rows)
    dealt = spark.sparkContext.broadcast(blocks)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                rows, leaves, role = _filed(part, shared.value, search)
                own = np.asarray(part.column("deal"))[rows] % dealt.value[2 * leaves + role]
                copies = dealt.value[2 * leaves + 1 - role]  # each block of one role meets each of the other
                other = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                rows, leaves, role, own = (np.repeat(values, copies) for values in (rows, leaves, role, own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(rows)), pa.array(leaves), pa.array(role),
                     pa.array(np.where(role == 0, own, other)), pa.array(np.where(role == 1, own, other)),
                     part.column("vector").take(pa.array(rows))],
                    ["vec_id", "leaf", "role", "filed", "asked", "vector"])

    found = (usable.withColumn("deal", F.pmod(F.xxhash64("vec_id"), F.lit(2**31)))
             .mapInArrow(deal, "vec_id long, leaf long, role long, filed long, asked long, vector array<double>")
             .groupBy("leaf", "filed", "asked")
             .applyInArrow(_search_block(neighbours), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
