"""Exact k-means on integer vectors, with few distances computed.

Each vector keeps the two centroids nearest to it and bounds on how far they
are. After the centroids have moved, most bounds still prove the assignment.
For the others, the search starts at the closer of the two. Any better centroid
lies in a ball around it, whose radius is the sum of the distances to both, so
centroids are visited in order of their distance from the start, and the ball
shrinks with every closer one found. Distances that decide are compared as
integers, so results do not depend on rounding or on how rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.session import run_folder

#: Bounds are widened by this share, far above the rounding errors of doubles.
SLACK = 1e-9
#: Squared distances of vectors with larger components might not fit into 64 bits.
LARGEST = 1 << 27
STATE = "vec_id long, vector array<int>, nearest int, second int, upper double, lower double"


@dataclass(frozen=True)
class Settings:
    """Number of clusters, of rounds, of components, and the factor that makes components integers."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1


@dataclass(frozen=True)
class Clustering:
    """``members``: vec_id, cluster, distance. ``clusters``: cluster, centroid, size, inertia, total_inertia; a row for each."""

    members: DataFrame
    clusters: DataFrame


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def assign(vectors: np.ndarray, state: tuple[np.ndarray, ...], centroids: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state (nearest, second, upper, lower) after each centroid moved by ``moved``.

    ``upper`` is at least the distance to the nearest centroid; ``lower`` is at
    most the distance to any other.
    """
    nearest, second, upper, lower = (s.copy() for s in state)
    count = len(centroids)
    gaps = np.sqrt(np.array([squared(centroids, c) for c in centroids], dtype=np.float64))
    others = np.where(np.eye(count, dtype=bool), np.inf, gaps).min(axis=1)
    most = np.array([np.delete(moved, i).max(initial=0) for i in range(count)])
    upper = (upper + moved[nearest]) * (1 + SLACK)
    lower = lower - most[nearest] - (lower + most[nearest]) * SLACK
    safe = np.maximum(lower, others[nearest] / 2 * (1 - SLACK))
    rows = np.flatnonzero(upper >= safe)
    exact = np.zeros(len(vectors), dtype=np.int64)
    for c in np.unique(nearest[rows]):
        own = rows[nearest[rows] == c]
        exact[own] = squared(vectors[own], centroids[c])
    upper[rows] = np.sqrt(exact[rows]) * (1 + SLACK)
    rows = rows[upper[rows] >= safe[rows]]
    pairs, pair_of = np.unique(np.stack([nearest[rows], second[rows]]), axis=1, return_inverse=True)
    for i, (a, b) in enumerate(pairs.T):
        own = rows[pair_of == i]
        nearest[own], second[own], upper[own], lower[own] = _searched(vectors[own], exact[own], a, b, centroids, gaps)
    return nearest, second, upper, lower


def _searched(vectors: np.ndarray, to_a: np.ndarray, a: int, b: int, centroids: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, ...]:
    """The two nearest centroids of vectors whose nearest ones were ``a`` and ``b``."""
    to_b = squared(vectors, centroids[b])
    from_b = (to_b < to_a) | ((to_b == to_a) & (b < a))
    low, high = np.where(from_b, to_b, to_a), np.where(from_b, to_a, to_b)
    first, second = np.where(from_b, b, a), np.where(from_b, a, b)
    for start in (a, b):
        rows = np.flatnonzero(from_b == (start == b))
        at = np.sqrt(low[rows])
        for c in np.argsort(gaps[start], kind="stable"):
            near = gaps[start, c] <= (at + np.sqrt(high[rows])) * (1 + SLACK)
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            if c in (a, b):
                continue
            found = squared(vectors[rows], centroids[c])
            best = (found < low[rows]) | ((found == low[rows]) & (c < first[rows]))
            next_best = ~best & (found < high[rows])
            over, new = rows[best], rows[next_best]
            high[over], second[over] = low[over], first[over]
            low[over], first[over] = found[best], c
            high[new], second[new] = found[next_best], c
    return first, second, np.sqrt(low) * (1 + SLACK), np.sqrt(high) * (1 - SLACK)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _vectors(table: DataFrame, settings: Settings, vector: str, vec_id: str) -> DataFrame:
    """``vec_id`` and ``vector`` (integers) of the rows with a whole, finite vector."""
    values = F.col(vector).cast("array<double>")
    usable = (F.size(values) == settings.dimensions) & F.forall(values, lambda x: F.abs(x) < F.lit(float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * settings.scale))
    fits = F.forall(values, lambda x: F.abs(x) * settings.scale < LARGEST)
    checked = F.when(fits, whole).otherwise(F.raise_error(F.lit(f"a vector component times {settings.scale} exceeds {LARGEST}")))
    return table.where(usable).select(F.col(vec_id).cast("long").alias("vec_id"), checked.cast("array<int>").alias("vector"))


def _first_centroids(vectors: DataFrame, settings: Settings) -> np.ndarray:
    key = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(settings.clusters).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64).reshape(-1, settings.dimensions)


def _assigned(table: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows of ``table`` with their state brought up to date; without one, every centroid is in question."""
    names = [f.split()[0] for f in STATE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if batch.num_columns > 2:
                state = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
            else:
                state = np.zeros(n, np.int32), np.full(n, min(1, len(centroids) - 1), np.int32), np.full(n, np.inf), np.zeros(n)
            nearest, second, upper, lower = assign(_matrix(batch.column(1), centroids.shape[1]).astype(np.int64), state, centroids, moved)
            state = pa.array(nearest, pa.int32()), pa.array(second, pa.int32()), pa.array(upper), pa.array(lower)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *state], names=names)

    return table.mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; one without members stays where it was.

    Each task adds up its own rows, so one row per task and cluster is shuffled.
    """
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            nearest, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), dimensions)
            for c in np.unique(nearest):
                own = nearest == c
                sums[c] += vectors[own].sum(axis=0, dtype=np.int64)
                sizes[c] += own.sum()
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(sizes[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], names=["cluster", "size", "sums"])

    partial = state.select("nearest", "vector").mapInArrow(run, "cluster int, size long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(dimensions)]
    means = centroids.copy()
    for cluster, size, *sums in partial.groupBy("cluster").agg(F.sum("size"), *total).collect():
        means[cluster] = [int(s) // size for s in sums]
    return means


def _members(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's cluster and its squared distance from the centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2).to_numpy()
            distances = squared(_matrix(batch.column(1), centroids.shape[1]).astype(np.int64), centroids[places])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(distances)], names=["vec_id", "cluster", "distance"])

    return state.select("vec_id", "vector", "nearest").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster(table: DataFrame, settings: Settings = Settings(), vector: str = "embedding", vec_id: str = "vec_id") -> Clustering:
    """Clusters of the vectors in ``table``.

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out. Components are multiplied by ``scale`` and rounded
    down; one beyond 2**27 then stops the job, as distances would overflow. The
    first centroids are the vectors whose ids have the smallest hashes; with
    fewer vectors than clusters, each is one. Vectors at equal distances go to
    the centroid with the smaller number. Rows with equal ids are clustered one
    by one. Each round's table is stored below the checkpoint folder.
    """
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "centroids")
    state = _vectors(table, settings, vector, vec_id)
    centroids = _first_centroids(state, settings)
    moved = np.zeros(len(centroids))
    if len(centroids):
        for i in range(settings.rounds + 1):
            _assigned(state, centroids, moved).write.parquet(f"{folder}/{i}")
            state = spark.read.parquet(f"{folder}/{i}")
            if i < settings.rounds:
                means = _means(state, centroids)
                moved = np.sqrt(((means - centroids) ** 2).sum(axis=1))
                centroids = means
    else:
        state = spark.createDataFrame([], STATE)
    members = _members(state, centroids)
    found = {r[0]: r[1:] for r in members.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()}
    total = sum(inertia for _, inertia in found.values())
    rows = [(i, c.tolist(), *found.get(i, (0, 0)), total) for i, c in enumerate(centroids)]
    return Clustering(members, spark.createDataFrame(rows, "cluster int, centroid array<int>, size long, inertia long, total_inertia long"))

