"""Cluster integer vectors around centroids, with exact inner products kept up to date from round to round.

Every vector keeps its squared length and its inner product with every centroid. When a centroid moves, only the
components that changed enter the update, so a round costs what has changed; the nearest centroid then follows from
|x|^2 - 2 x.c + |c|^2 in whole numbers, without rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import materialize, scratch_path

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
MAX_PART = 1 << 27  # beyond this, squared distances could exceed 64 bits


def integer_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """vec_id and floor(64 * x) of the vectors of `width` finite components; all others are left out."""
    parts = F.transform("embedding", lambda v: v.cast("double") * SCALE)
    fits = lambda v: F.coalesce((F.abs(v) < MAX_PART) & ~F.isnan(v), F.lit(False))
    usable = vectors.where(F.size("embedding") == width).select("vec_id", parts.alias("x")).where(F.forall("x", fits))
    return usable.select("vec_id", F.transform("x", lambda v: F.floor(v).cast("int")).alias("x"))


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; vectors without an id come last."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("x", drawn.alias("drawn")).orderBy(F.col("drawn").asc_nulls_last(), "x").limit(clusters).collect()
    return np.array([r.x for r in rows], dtype=np.int64)


def move(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Bring the inner products from the old centroids to the new ones, and assign every vector anew."""
    width = new.shape[1]
    changes = [(j, np.flatnonzero(step), step[step != 0]) for j, step in enumerate(new - old) if step.any()]
    lengths = (new**2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
            dots = batch["dots"].flatten().to_numpy().reshape(-1, len(new)).copy()
            for j, parts, step in changes:
                dots[:, j] += x[:, parts] @ step
            apart = lengths - 2 * dots
            cluster = apart.argmin(axis=1)
            distance = apart[np.arange(len(x)), cluster] + (x**2).sum(axis=1)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(dots.ravel()), len(new)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"], rows, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "x", "dots", "cluster", "distance"]
            )

    path = scratch_path(state.sparkSession, "clusters")
    schema = f"vec_id {state.schema['vec_id'].dataType.simpleString()}, x array<int>, dots array<bigint>, cluster int, distance bigint"
    state.select("vec_id", "x", "dots").mapInArrow(update, schema).write.parquet(path)
    return state.sparkSession.read.parquet(path)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's exact mean; empty clusters keep their centroid. One row per cluster is collected."""
    sums = [F.sum(F.col("x")[i].cast("long")).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // n for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = 64) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every usable vector.

    Distances are squared, in units of 1/64; ties go to the smaller cluster. Vectors that are NULL, not of `width`
    components, hold NULL, NaN or infinite parts, or parts of two million and more are left out. Repeated rows are
    clustered as often as they occur. With fewer vectors than clusters there are fewer clusters; none gives no rows.
    """
    usable = materialize(integer_vectors(vectors, width))
    centroids = first_centroids(usable, clusters)
    if not len(centroids):
        return usable.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    state = usable.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    state = move(state, np.zeros_like(centroids), centroids)
    for _ in range(rounds):
        moved = means(state, centroids)
        state, centroids = move(state, centroids, moved), moved
    inertia = {r.cluster: int(r.total) for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(j, total, sum(inertia.values()), digest(centroids[j])) for j, total in inertia.items()]
    about = state.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
