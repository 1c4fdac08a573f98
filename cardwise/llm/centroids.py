"""Centroid clustering of integer vectors with an exact, progressive nearest-centroid search.

A Walsh-Hadamard transform turns vectors and centroids into as many integer coefficients, ordered from
coarse (few changes of sign) to fine. Squared differences of coefficients sum to the squared distance
times the number of components, so a sum over the first coefficients is a lower bound. The search sums
coarse coefficients first, completes the centroid that looks nearest, drops every centroid whose sum is
already larger than that distance, and completes all others over all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text import stored

# Coefficients summed before the first, the second and the last comparison, as shares of all.
STEPS = (1 / 16, 1 / 4, 1)
# Up to this magnitude, all sums are exact in double precision; beyond it, Python's integers are used.
FLOAT_LIMIT = 2**16
LARGEST_LONG = 2**63 - 1


@cache
def walsh_hadamard(width: int) -> np.ndarray:
    """The transform's matrix for ``width`` (a power of two) components, its rows from coarse to fine."""
    if width & (width - 1) or width < 1:
        raise ValueError(f"the number of components must be a power of two, not {width}")
    matrix = np.ones((1, 1))
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it, exact, for every row of ``vectors``.

    Equal distances go to the smaller number.
    """
    width = vectors.shape[1]
    largest = max((abs(int(x)) for part in (vectors, centroids) if part.size for x in (part.min(), part.max())), default=0)
    exact = float if largest <= FLOAT_LIMIT else object
    transform = walsh_hadamard(width).astype(int).astype(exact).T
    v, c = vectors.astype(exact) @ transform, centroids.astype(exact) @ transform
    ends = [max(1, int(width * share)) for share in STEPS]

    sums = ((v[:, None, : ends[0]] - c[None, :, : ends[0]]) ** 2).sum(axis=2)
    every = np.arange(len(v))
    guess = sums.argmin(axis=1)
    bound = sums[every, guess] + ((v[:, ends[0] :] - c[guess, ends[0] :]) ** 2).sum(axis=1)
    rows, columns = np.nonzero(sums <= bound[:, None])
    left = sums[rows, columns]
    for start, end in zip(ends, ends[1:], strict=False):
        left = left + ((v[rows, start:end] - c[columns, start:end]) ** 2).sum(axis=1)
        near = left <= bound[rows]
        rows, columns, left = rows[near], columns[near], left[near]
    # By row, distance and number; the first of each row wins.
    order = np.lexsort((columns, left.astype(float), rows)) if exact is float else sorted(range(len(rows)), key=lambda i: (rows[i], left[i], columns[i]))
    order = np.asarray(order, int)
    first = order[np.unique(rows[order], return_index=True)[1]]
    return columns[first], left[first] // width


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` (whole numbers floor(``scale`` * x), at most what a long holds) of all rows
    of ``vectors`` whose ``embedding`` has ``width`` components, none of them null, infinite or NaN."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == width) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; null ids come last."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(chance.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], object)


def moved_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays.

    Every task sums its own vectors, so one row for each centroid and component leaves it.
    """
    clusters, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((clusters, width), object), np.zeros(clusters, int)
        for batch in batches:
            vectors = _matrix(batch, width)
            small = vectors.size == 0 or max(-int(vectors.min()), int(vectors.max())) < 2**40
            cluster, _ = nearest(vectors, centroids)
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                totals[k] += (own if small else own.astype(object)).sum(axis=0).astype(object)
                members[k] += len(own)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, width), pa.int32()),
                pa.array(np.tile(np.arange(width), len(used)), pa.int32()),
                pa.array([Decimal(int(x)) for x in totals[used].ravel()], pa.decimal128(38, 0)),
                pa.array(np.repeat(members[used], width), pa.int64()),
            ],
            names=["cluster", "place", "total", "members"],
        )

    parts = kept.select("vector").mapInArrow(sums, "cluster int, place int, total decimal(38,0), members long")
    # One row for each centroid and component, however many vectors there are.
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["members"]
    return moved


def assigned(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` (at most what a long holds) of every vector."""
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch, width), centroids)
            capped = [min(int(d), LARGEST_LONG) for d in distance]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(capped, pa.int64())],
                names=["vec_id", "cluster", "distance"],
            )

    fields = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    return kept.mapInArrow(assign, fields)


def _long_sum(value: Column) -> Column:
    return F.least(F.sum(value.cast("decimal(38,0)")), F.lit(Decimal(LARGEST_LONG))).cast("long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1
) -> DataFrame:
    """Cluster of every vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``,
    ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors of another width, and
    null ones or such with null, infinite or NaN components, take no part. Components become the whole
    numbers floor(``scale`` * x). ``rounds`` times, each vector goes to the nearest centroid and each
    centroid moves to the floor of its vectors' mean; then the vectors are assigned once more. ``distance``
    is squared, and both kinds of inertia are sums of it; sums beyond a long are given as the largest long.
    Repeated rows count, and are returned, as often as they occur. There are fewer clusters than asked for
    if there are fewer vectors, and no rows without any.
    """
    spark = vectors.sparkSession
    kept = stored(integer_vectors(vectors, width, scale), "vectors")
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        centroids = np.zeros((1, width), object)
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    result = stored(assigned(kept, centroids), "clusters")

    # One row for each cluster.
    inertia = {r["cluster"]: r["inertia"] for r in result.groupBy("cluster").agg(_long_sum(F.col("distance")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(k, v, min(sum(inertia.values()), LARGEST_LONG), digests[k]) for k, v in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return result.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
