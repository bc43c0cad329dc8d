"""Clustering of embeddings around centroids, each found by the threshold algorithm.

Every dimension keeps the centroids sorted by their value in it. For one vector,
all lists are walked outward from the vector's own value, one centroid a step. A
centroid met for the first time is measured exactly. One not met yet is, in every
dimension, at least as far away as that dimension's walk has come; so the walk
ends once the sum of those distances exceeds the best exact one. It goes on while
both are equal, so that ties always go to the smaller number.

Components are whole numbers, which makes every sum exact and the result the same
however Spark cuts the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage

# Vectors walked at a time.
BLOCK_VECTORS = 2048
# Larger components could take a squared distance out of 64 bits.
LARGEST = 1 << 26
_MISSING = np.int64(1) << 31


class _SortedLists:
    """The centroids, sorted by their value in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.sort(centroids, axis=0).T.copy()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector, and its squared distance."""
        count, dimensions = len(self.centroids), vectors.shape[1]
        each = np.arange(dimensions)
        right = np.stack([np.searchsorted(v, x) for v, x in zip(self.values, vectors.T)], axis=1)
        left = right - 1
        exact = np.full((len(vectors), count), np.iinfo(np.int64).max)
        open_rows = np.arange(len(vectors))
        for _ in range(count):
            x, l, r = vectors[open_rows], left[open_rows], right[open_rows]
            below = np.where(l >= 0, x - self.values[each, np.maximum(l, 0)], _MISSING)
            above = np.where(r < count, self.values[each, np.minimum(r, count - 1)] - x, _MISSING)
            down = below <= above
            met = self.order[each, np.where(down, l, r)]
            left[open_rows], right[open_rows] = l - down, r + ~down
            new = np.zeros((len(open_rows), count), bool)
            new[np.arange(len(open_rows))[:, None], met] = True
            new &= exact[open_rows] == np.iinfo(np.int64).max
            for number in np.flatnonzero(new.any(axis=0)):
                rows = np.flatnonzero(new[:, number])
                exact[open_rows[rows], number] = np.square(x[rows] - self.centroids[number]).sum(axis=1)
            frontier = np.square(np.minimum(below, above)).sum(axis=1)
            open_rows = open_rows[frontier <= exact[open_rows].min(axis=1)]
            if not len(open_rows):
                break
        best = exact.argmin(axis=1)
        return best, exact[np.arange(len(vectors)), best]


def _blocks(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, batch.num_rows, BLOCK_VECTORS):
        part = batch["vector"].slice(start, BLOCK_VECTORS)
        flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        yield slice(start, start + len(part)), flat.reshape(len(part), dimensions)


def _sums(centroids: np.ndarray):
    """Per task: each cluster's number of vectors and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = _SortedLists(centroids)
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, vectors in _blocks(batch, centroids.shape[1]):
                nearest, _ = lists.nearest(vectors)
                for number in np.unique(nearest):
                    mine = vectors[nearest == number]
                    sizes[number] += len(mine)
                    sums[number] += mine.sum(axis=0)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "size", "sums"],
        )

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = _SortedLists(centroids)
        for batch in batches:
            found = [lists.nearest(vectors) for _, vectors in _blocks(batch, centroids.shape[1])]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    names=["id", "cluster", "distance"],
                )

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    parts = vectors.select("vector").mapInArrow(_sums(centroids), "cluster bigint, size bigint, sums array<bigint>")
    wide = "decimal(38,0)"
    means = (
        parts.select("cluster", "size", F.posexplode("sums").alias("at", "part"))
        .groupBy("cluster", "at").agg(F.sum(F.col("part").cast(wide)).alias("sum"), F.sum("size").alias("size"))
    )
    moved = centroids.copy()
    # One row for each centroid and dimension, however many vectors there are.
    for row in means.collect():
        moved[row["cluster"], row["at"]] = int(row["sum"]) // row["size"]
    return moved


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """``vector`` with each component x as floor(scale * x); null if it can't take part."""
    number = vector.cast("array<double>")
    fits = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    return F.when((F.size(number) == dimensions) & fits, F.transform(number, lambda x: F.floor(x * scale)))


def cluster(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8, rounds: int = 10,
    dimensions: int = 64, scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per vector.

    Components are turned into whole numbers, ``scale`` to 1. The first centroids are the
    ``clusters`` vectors whose ``<seed>:<id>`` has the smallest SHA-256 digests. Each round assigns
    every vector to its nearest centroid (of equally near ones the one with the smaller number) and
    moves each centroid to the floor of its vectors' mean. ``distance`` is squared; the inertias are
    its sums over the cluster and over all. The digest is of the centroid's components, joined by commas.

    Vectors that are null, of another length, or hold null, non-finite or very large components
    (``LARGEST`` over ``scale``, or more) are left out, and so are rows without an id. Repeated rows
    count as often as they occur. With fewer vectors than ``clusters``, there are as many clusters as vectors.
    """
    vectors = cut_lineage(
        df.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), dimensions, scale).alias("vector"))
        .dropna(), "centroids",
    )
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(rank, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    kind = df.schema[id_col].dataType.simpleString()
    assigned = cut_lineage(
        vectors.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance bigint"), "centroids"
    )
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        F.col("id").alias(id_col), "cluster", "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
