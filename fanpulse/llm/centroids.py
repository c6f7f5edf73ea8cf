"""Centroid clustering in whole numbers, with most centroids ruled out by a few rotated coordinates.

Vectors are rotated to their principal axes. Of each one the leading coordinates are kept, and the length of the
rest. The distance of two vectors' leading coordinates, and the difference of their rests, bound their whole distance from
below. So only centroids whose bound is below the distance of the most promising one are compared in full,
in whole numbers. Assignments and means are therefore exact, and the same on every run and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.hashing import slices
from fanpulse.session import work_dir

#: Steps of a component for each unit; and the size from which squared distances no longer fit into 64 bits.
STEPS, TOO_LARGE = 256, 1 << 27
#: Leading rotated coordinates that are kept.
LEADING = 16
#: Rounding error that bounds may have, in proportion to the lengths of the two vectors.
ROUNDING = 1e-6


@dataclass
class Rotation:
    """The leading principal axes of the vectors, as columns."""

    axes: np.ndarray

    def shorten(self, vectors: np.ndarray) -> np.ndarray:
        """The leading coordinates of each vector, and the length of what they leave out."""
        vectors = vectors.astype(np.float64)
        leading = vectors @ self.axes
        rest = np.sqrt(np.maximum((vectors**2).sum(axis=1) - (leading**2).sum(axis=1), 0))
        return np.column_stack([leading, rest])


def assign(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first one, if several are) and its squared distance."""

    def distances(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return ((vectors[i] - centroids[j]) ** 2).sum(axis=1)

    sizes, centroid_sizes = (short**2).sum(axis=1), (short_centroids**2).sum(axis=1)
    bounds = np.sqrt(np.maximum(sizes[:, None] + centroid_sizes - 2 * short @ short_centroids.T, 0))
    bounds -= ROUNDING * (np.sqrt(sizes)[:, None] + np.sqrt(centroid_sizes) + 1)
    every = np.arange(len(vectors))
    likely = bounds.argmin(axis=1)
    best = distances(every, likely)
    # A centroid that may be as near counts too: it may have the smaller number.
    i, j = np.nonzero(bounds <= np.sqrt(best.astype(np.float64))[:, None])
    found = distances(i, j)
    order = np.lexsort((j, found, i))
    i, first = np.unique(i[order], return_index=True)
    nearest = likely.copy()
    nearest[i], best[i] = j[order][first], found[order][first]
    return nearest, best


def cluster(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, key: str = "vec_id", embedding: str = "embedding",
            seed: int = 2) -> DataFrame:
    """Each vector's ``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components x become floor(256 * x), and everything after that is in these whole numbers. The first
    centroids are the vectors whose keys have the smallest hashes, so they don't depend on the order of rows; the
    hash of the final one is that of its components, joined by commas. Every round replaces each
    centroid by the mean of its vectors, rounded down; one without vectors stays.

    Vectors that are null, of another length than ``dimensions``, or with a component that is null, not finite or beyond
    half a million take no part. Repeated rows count each. A row without a key is clustered as well, but starts
    no cluster. With fewer vectors than ``clusters``, each starts one; without any that can, no rows come back.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("x"))
    rows = rows.where((F.size("x") == dimensions) & F.forall("x", lambda v: F.coalesce(F.abs(v) < TOO_LARGE // STEPS, F.lit(False)))).select(
        "id", F.transform("x", lambda v: F.floor(v * STEPS).cast("int")).alias("x"))

    def components(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in slices(batches, 10_000):
            x = np.column_stack([components(batch.column(0)), np.ones(len(batch), np.int64)]).astype(np.float64)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    # One number for each pair of dimensions, whatever the number of vectors.
    sums = rows.select("x").mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    moment = np.zeros((dimensions + 1, dimensions + 1))
    moment.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy()
    mean = moment[-1, :-1] / max(moment[-1, -1], 1)
    rotation = Rotation(np.linalg.eigh(moment[:-1, :-1] / max(moment[-1, -1], 1) - np.outer(mean, mean))[1][:, ::-1][:, :LEADING])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            short = rotation.shorten(components(batch.column(1))).astype(np.float32)
            offsets = pa.array(np.arange(len(short) + 1, dtype=np.int32) * short.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(short.ravel()))], ["id", "x", "short"])

    path = work_dir(spark, "rotated-vectors")
    rows.mapInArrow(shorten, "id long, x array<int>, short array<float>").write.parquet(path)
    rotated = spark.read.parquet(path)

    first = rotated.where("id is not null").select("x", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash"))
    centroids = np.array([r["x"] for r in first.orderBy("hash", "x").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        rotated = rotated.limit(0)

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Components, clusters and distances of a batch whose last two columns are x and short."""
        x = components(batch.column(batch.num_columns - 2))
        short = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).astype(np.float64)
        return x, *assign(x, short, centroids, rotation.shorten(centroids))

    def sums_with(centroids: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in slices(batches, 10_000):
                x, found, _ = nearest(batch, centroids)
                order = np.argsort(found, kind="stable")
                present, starts = np.unique(found[order], return_index=True)
                totals[present] += np.add.reduceat(x[order], starts) if len(x) else 0
                counts += np.bincount(found, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(centroids))), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])
        return add

    def assign_with(centroids: np.ndarray):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 10_000):
                _, found, distance = nearest(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
        return place

    for _ in range(rounds if len(centroids) else 0):
        # One row for each cluster and task, added up before they are collected.
        parts = rotated.select("x", "short").mapInArrow(sums_with(centroids), "cluster long, n long, total array<long>")
        found = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"x{i}") for i in range(dimensions)])
        for r in found.where("n > 0").collect():
            centroids[r["cluster"]] = [r[f"x{i}"] // r["n"] for i in range(dimensions)]

    path = work_dir(spark, "clusters")
    rotated.select("id", "x", "short").mapInArrow(assign_with(centroids), "id long, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in sorted(inertia)]
    by_cluster = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.withColumnRenamed("id", key).join(F.broadcast(by_cluster), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
