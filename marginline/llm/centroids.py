"""Centroid clustering of vectors, with exact integer distances and a progressive search in Walsh-Hadamard space.

The transform multiplies every squared distance by the vectors' length and gathers most of a difference in its first,
coarse coefficients. A vector's nearest centroid is searched coarse to fine: a centroid whose distance so far is
already above that of a finished one is dropped, and the survivors' sums are finished over all coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
LARGEST = 2.0**40
STEPS = (8, 16, 32, WIDTH)
BLOCK_PAIRS = 1 << 18


def coarse_to_fine(width: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows with fewer sign changes first."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


HADAMARD = coarse_to_fine(WIDTH)


def transform(points: np.ndarray) -> np.ndarray:
    """Coefficients of every row: exact integers, from float products where those are exact too."""
    if points.dtype == object:
        return points @ HADAMARD.T.astype(object)
    return (points.astype(np.float64) @ HADAMARD.T.astype(np.float64)).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid by squared distance, the smaller number on ties, and that distance."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if largest >= 1 << 24:  # sums of squares could pass 64 bits
        points, centroids = points.astype(object), centroids.astype(object)
    fine, targets = transform(points), transform(centroids)
    cluster, distance = np.zeros(len(points), np.int32), np.zeros(len(points), points.dtype)
    rows = max(1, BLOCK_PAIRS // len(centroids))
    for start in range(0, len(points), rows):
        part = slice(start, start + rows)
        cluster[part], distance[part] = _search(fine[part], targets)
    return cluster, distance // WIDTH


def _search(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    def apart(row: np.ndarray, centroid: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((points[row, first:last] - centroids[centroid, first:last]) ** 2).sum(axis=1)

    every = np.arange(len(points))
    row, centroid = np.divmod(np.arange(len(points) * len(centroids)), len(centroids))
    so_far = apart(row, centroid, 0, STEPS[0])
    likely = so_far.reshape(len(points), -1).argmin(axis=1)
    bound = apart(every, likely, 0, WIDTH)
    for first, last in zip(STEPS, STEPS[1:]):
        open_ = so_far <= bound[row]
        row, centroid = row[open_], centroid[open_]
        so_far = so_far[open_] + apart(row, centroid, first, last)
    order = np.lexsort((centroid, so_far, row))
    best = order[np.searchsorted(row[order], every)]
    return centroid[best], so_far[best]


def usable(vector: Column) -> Column:
    """True for vectors of 64 components, all of them finite and below 2^40 in size."""
    within = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce((F.size(vector) == WIDTH) & within, F.lit(False))


def integers(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, WIDTH)


def first_centroids(vectors: DataFrame, count: int, id_col: str, vector_col: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 under a fixed prefix; rows without an id come last."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col(id_col).cast("string")), 256)
    chosen = vectors.select(digest.alias("digest"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = chosen.orderBy(F.asc_nulls_last("digest"), "vector").limit(count).collect()
    return integers(pa.array([r.vector for r in rows], pa.list_(pa.float64())))


def cluster_sums(vectors: DataFrame, centroids: np.ndarray, vector_col: str) -> list[tuple[int, int, list[int]]]:
    """Of every non-empty cluster its number, its summed distance, and its vectors' count and summed components.

    Each task adds up its own vectors, so that only sums are shuffled.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), WIDTH + 2), object)
        for batch in batches:
            points = integers(batch.column(0))
            cluster, distance = nearest(points, centroids)
            for number in np.unique(cluster):
                own = cluster == number
                total = points[own].sum(axis=0).astype(object)
                sums[number] += np.concatenate([[int(sum(distance[own].tolist())), int(own.sum())], total])
        number, place = np.nonzero(sums)
        values = pa.array([Decimal(int(v)) for v in sums[number, place]], pa.decimal128(38, 0))
        columns = [pa.array(number, pa.int32()), pa.array(place, pa.int32()), values]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "value"])

    parts = vectors.select(vector_col).mapInArrow(partial, "cluster int, place int, value decimal(38,0)")
    found: dict[int, list[int]] = {}
    for r in parts.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(r.cluster, [0] * (WIDTH + 2))[r.place] = int(r.value)
    return [(number, sums[0], sums[1:]) for number, sums in sorted(found.items())]


def cluster_vectors(
    vectors: DataFrame,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The usable rows of ``vectors`` with their cluster after ``rounds`` updates of ``count`` centroids.

    Components count as ``floor(64 * x)``. Adds ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all rows) and ``centroid``, the
    final centroid's components; columns of these names are replaced, all others stay. Rows whose vector is null, of
    another length, or has null, non-finite or larger components than 2^40 are left out. Repeated rows count each.
    With fewer vectors than ``count``, each starts a cluster; an empty cluster keeps its centroid. A sum beyond
    64 bits is null.

    The vectors are read once for the start, once for each round and twice for the result. They are never shuffled;
    no more than the clusters' sums reaches the driver.
    """
    kept = vectors.where(usable(F.col(vector_col)))
    centroids = first_centroids(kept, count, id_col, vector_col)
    for _ in range(rounds if len(centroids) else 0):
        for number, _, (size, *sums) in cluster_sums(kept, centroids, vector_col):
            centroids[number] = [total // size for total in sums]
    inertia = {number: total for number, total, _ in cluster_sums(kept, centroids, vector_col)} if len(centroids) else {}

    @F.arrow_udf("cluster int, distance decimal(38,0)")
    def assigned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            cluster, distance = nearest(integers(column), centroids)
            exact = pa.array([Decimal(int(d)) for d in distance], pa.decimal128(38, 0))
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), exact], ["cluster", "distance"])

    facts = F.array(*[
        F.struct(
            F.lit(Decimal(inertia.get(i, 0))).cast("decimal(38,0)").try_cast("long").alias("inertia"),
            F.lit(centroid.tolist()).cast("array<long>").alias("centroid"),
        )
        for i, centroid in enumerate(centroids)
    ]) if len(centroids) else F.lit(None).cast("array<struct<inertia:long,centroid:array<long>>>")
    found = kept.withColumn("cluster", assigned(F.col(vector_col)))
    return found.withColumns({
        "distance": F.col("cluster.distance").try_cast("long"),
        "cluster_inertia": facts[F.col("cluster.cluster")]["inertia"],
        "inertia": F.lit(Decimal(sum(inertia.values()))).cast("decimal(38,0)").try_cast("long"),
        "centroid": facts[F.col("cluster.cluster")]["centroid"],
        "cluster": F.col("cluster.cluster"),
    })


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 64-component embedding's cluster, its distance, the summed distances and the final centroid's digest."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
