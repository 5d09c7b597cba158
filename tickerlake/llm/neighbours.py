"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors and splits space into
leaves; every vector is filed under its leaf. A query walks the tree best bin
first: a priority queue holds the branches not taken, nearest centre first, and
gives the leaves in the order in which they are worth a visit. How many leaves
to visit is calibrated on sampled vectors: visits widen until the wanted share
of true neighbours, known by brute force over the sample, is found.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored

VECTORS = "vec_id long, vector array<double>"


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Vectors in double precision, without null, zero and non-finite ones."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        rows.select(F.col(key).cast("long").alias("vec_id"), values.alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .where(finite.isNotNull() & finite & F.exists(F.col("vector"), lambda v: v != 0))
    )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None], 0)


@dataclass
class KMeansTree:
    """Inner nodes hold centres and children; a leaf is a number."""

    branches: int = 8
    leaf_size: int = 64
    rounds: int = 8
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    n_leaves: int = 0
    visits: int = 1

    def fit(self, sample: np.ndarray) -> KMeansTree:
        """Split the sample until nodes are small; node ``~n`` is leaf n."""
        self.root = self._split(sample, np.random.default_rng(7))
        return self

    def _split(self, points: np.ndarray, random: np.random.Generator) -> int:
        starts = np.unique(points, axis=0) if len(points) > self.leaf_size else points[:1]
        if len(starts) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        centres = starts[random.permutation(len(starts))[: self.branches]]
        for _ in range(self.rounds):
            nearest = squared_distances(points, centres).argmin(1)
            filled = np.unique(nearest)
            centres = np.array([points[nearest == k].mean(0) for k in filled])
        nearest = squared_distances(points, centres).argmin(1)
        if len(np.unique(nearest)) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._split(points[nearest == k], random) for k in range(len(centres))]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(vectors), np.int64)
        groups = [(self.root, np.arange(len(vectors)))]
        while groups:
            node, rows = groups.pop()
            if node < 0:
                leaves[rows] = -node - 1
            elif len(rows):
                nearest = squared_distances(vectors[rows], self.centres[node]).argmin(1)
                groups += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaves

    def best_leaves(self, vector: np.ndarray, most: int) -> list[int]:
        """Leaves in the order of a best-bin-first walk."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = squared_distances(vector[None], self.centres[node])[0]
                order = distances.argsort(kind="stable")
                for k in order[1:]:
                    heapq.heappush(queue, (float(distances[k]), self.children[node][k]))
                node = self.children[node][order[0]]
            found.append(-node - 1)
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> KMeansTree:
        """Visit as many leaves as give ``recall`` of the sample's own neighbours."""
        leaves = self.leaf_of(sample)
        asked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
        distances = squared_distances(sample[asked], sample)
        distances[np.arange(len(asked)), asked] = np.inf
        nearest = distances.argsort(1, kind="stable")[:, : min(k, len(sample) - 1)]
        rank_of_leaf = np.zeros((len(asked), self.n_leaves), np.int64)
        for row, query in enumerate(asked):
            rank_of_leaf[row, self.best_leaves(sample[query], self.n_leaves)] = np.arange(self.n_leaves)
        needed = np.take_along_axis(rank_of_leaf, leaves[nearest], 1).ravel()
        self.visits = 1 + int(np.quantile(needed, recall, method="higher")) if needed.size else 1
        return self


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    most_sampled: int = 10_000,
    most_in_bin: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each query, but for the query's own id.

    Both inputs have ``vec_id`` and ``vector``, of one length. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance; equal distances rank by smaller ``vec_id``. At most
    ``most_sampled`` vectors, chosen by a hash of their ids, shape the tree;
    all of them are filed and searched. A leaf with many vectors, such as
    copies of one, is dealt over bins of about ``most_in_bin``. No vectors or
    no queries give no rows; where fewer than ``k`` candidates lie in the
    leaves visited, the walk goes on through all leaves.
    """
    sampled = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sampled).select("vector").collect()
    if not sampled:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([row["vector"] for row in sampled], float)
    tree = KMeansTree().fit(sample).calibrate(sample, k, recall)

    def file(batches):
        for batch in batches:
            values = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(values))], names=["vec_id", "vector", "leaf"])

    filed = stored(vectors.mapInArrow(file, VECTORS + ", leaf long"), "filed")
    # One row per leaf, and the tree bounds their number.
    bins = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / most_in_bin).cast("int").alias("bins"))
    bins = F.broadcast(bins)
    held = np.zeros(tree.n_leaves, np.int64)
    for row in filed.groupBy("leaf").count().collect():
        held[row["leaf"]] = row["count"]
    def visit(batches):
        for batch in batches:
            values = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, -1)
            leaves = []
            for vector in values:
                walk = tree.best_leaves(vector, tree.n_leaves)
                enough = int(np.searchsorted(np.cumsum(held[walk]), k, "right")) + 1
                leaves.append(walk[: max(tree.visits, enough)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=["vec_id", "vector", "leaves"])

    placed = filed.join(bins, "leaf").withColumn("bin", F.pmod(F.xxhash64("vec_id"), F.col("bins")).cast("int"))
    asked = (
        queries.mapInArrow(visit, VECTORS + ", leaves array<long>")
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        .join(bins.toDF("leaf", "n_bins"), "leaf")
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)))
    )

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(candidates) and len(wanted):
            ids, points = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"])
            for query, vector in zip(wanted["vec_id"], wanted["vector"]):
                distances = np.sqrt(((points - vector) ** 2).sum(1))
                distances[ids == query] = np.inf
                bound = np.partition(distances, k - 1)[k - 1] if len(ids) > k else np.inf
                near = np.flatnonzero((distances <= bound) & np.isfinite(distances))
                near = near[np.lexsort((ids[near], distances[near]))][:k]
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distances[near]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (
        placed.groupBy("leaf", "bin")
        .cogroup(asked.groupBy("leaf", "bin"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
