"""Clusters of vectors around centroids, with subvector dictionaries.

Vectors become whole numbers, so every distance and mean is exact and each run
gives the same clusters.  They are stored in chunks.  A chunk holds, for each
pair of neighbouring dimensions, the different subvectors that occur there and
a code per vector.  A round prices each subvector against all centroids once and
sums the prices by code.  Only sums per centroid leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint

#: Dimensions that share a dictionary, and vectors in a chunk.
WIDTH, CHUNK = 2, 1 << 15
#: Components beyond this bound would give squared distances beyond 64 bits.
_BOUND = 1 << 27
_CHUNK = "ids array<long>, books array<binary>, codes array<binary>"


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors, with a dictionary of subvectors for each block of dimensions."""
    def chunk(ids: list, rows: np.ndarray) -> pa.RecordBatch:
        books, codes = [], []
        for at in range(0, rows.shape[1], WIDTH):
            book, code = np.unique(rows[:, at:at + WIDTH], axis=0, return_inverse=True)
            books.append(book.astype(np.int32).tobytes())
            codes.append(code.astype(np.uint16 if len(book) <= 1 << 16 else np.uint32).tobytes())
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([ids], pa.list_(pa.int64())), "books": pa.array([books], pa.list_(pa.binary())),
            "codes": pa.array([codes], pa.list_(pa.binary()))})

    ids, parts = [], []
    for batch in batches:
        ids += batch["vec_id"].to_pylist()
        parts.append(batch["whole"].flatten().to_numpy().reshape(len(batch), -1))
        if len(ids) >= CHUNK:
            yield chunk(ids, np.concatenate(parts))
            ids, parts = [], []
    if ids:
        yield chunk(ids, np.concatenate(parts))


class Chunk:
    """One stored chunk, read back."""

    def __init__(self, ids: list, books: list[bytes], codes: list[bytes], dimensions: int):
        self.ids, self.blocks = ids, []
        for at, book, code in zip(range(0, dimensions, WIDTH), books, codes):
            subvectors = np.frombuffer(book, np.int32).reshape(-1, min(WIDTH, dimensions - at)).astype(np.int64)
            own = np.frombuffer(code, np.uint16 if len(subvectors) <= 1 << 16 else np.uint32)
            self.blocks.append((at, subvectors, own))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid, the first of equally near ones, and its squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for at, subvectors, own in self.blocks:
            gaps = subvectors[:, None, :] - centroids[None, :, at:at + subvectors.shape[1]]
            total += np.einsum("ijk,ijk->ij", gaps, gaps)[own]
        best = total.argmin(axis=1)
        return best, total[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int, dimensions: int) -> np.ndarray:
        """The sum of each cluster's vectors, from how often it uses each subvector."""
        out = np.zeros((clusters, dimensions), np.int64)
        for at, subvectors, own in self.blocks:
            uses = np.bincount(cluster * len(subvectors) + own, minlength=clusters * len(subvectors))
            out[:, at:at + subvectors.shape[1]] = uses.reshape(clusters, -1) @ subvectors
        return out


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[Chunk]:
    for batch in batches:
        for k in range(len(batch)):
            yield Chunk(*[batch[c][k].as_py() for c in ("ids", "books", "codes")], dimensions)


def _round(centroids: np.ndarray):
    """Sums and sizes of each task's part of every cluster, as rows of (cluster, dimension)."""
    clusters, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for chunk in _chunks(batches, dimensions):
            cluster, _ = chunk.nearest(centroids)
            sums += chunk.sums(cluster, clusters, dimensions)
            sizes += np.bincount(cluster, minlength=clusters)
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(some, dimensions), pa.int32()),
            "dimension": pa.array(np.tile(np.arange(dimensions), len(some)), pa.int32()),
            "total": pa.array(sums[some].ravel()), "size": pa.array(np.repeat(sizes[some], dimensions))})
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, centroids.shape[1]):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(chunk.ids, pa.int64()), "cluster": pa.array(cluster, pa.int32()),
                                              "distance": pa.array(distance)})
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Assigns each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    A component x counts as the whole number floor(``scale`` * x).  The first
    centroids are the vectors whose ids have the smallest hashes under ``seed``.
    A round assigns each vector to the nearest centroid, the first of equally
    near ones, and moves each centroid to the floor of its vectors' mean; one
    without vectors stays where it is.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the centroid's components, joined by commas.

    * Vectors of another width, and those with a NULL, NaN, infinite or, scaled,
      beyond 2**27 component, are left out.
    * With fewer vectors than ``clusters``, each is the start of a cluster.
    * Repeated rows are vectors of their own.  Rows without ``vec_id`` start a
      cluster only where too few others can.
    * An empty table gives an empty result; other columns are not read.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double") * scale) < _BOUND))
    kept = vectors.select("vec_id", "embedding").where(sound).select("vec_id", whole.alias("whole"))
    # As many rows as there are clusters.
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "whole").limit(
        clusters).collect()
    names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], names)
    centroids = np.array([r["whole"] for r in first], np.int64)
    chunks = checkpoint(kept.mapInArrow(_encoded, _CHUNK), "vector-chunks")
    for _ in range(rounds):
        sums = chunks.mapInArrow(_round(centroids), "cluster int, dimension int, total long, size long").groupBy(
            "cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size"))
        # One row for each component of each centroid.
        for r in sums.collect():
            centroids[r["cluster"], r["dimension"]] = int(r["total"]) // r["size"]
    assigned = checkpoint(chunks.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = vectors.sparkSession.createDataFrame(
        [(k, n, sum(inertia.values()), digests[k]) for k, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
