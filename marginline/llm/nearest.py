"""Nearest neighbours by Euclidean distance with vantage-point trees.

Vectors are dealt into shards of bounded size, each searched through its own tree. At a node the triangle
inequality bounds how near anything on the far side can be; a far side that cannot improve a query's
current neighbours is skipped. The bound is multiplied by a factor: 1 keeps the search exact, larger factors
skip more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
QUERY_STRIDE = 100


class VantagePointTree:
    """Search tree over the rows of ``points``, known by ``ids``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        centre, rest = rows[0], rows[1:]
        apart = _distances(self.points[centre][None], self.points[rest])[0]
        radius = np.median(apart)
        near = apart <= radius
        if near.all():  # all at one distance: nothing to tell apart
            near[len(near) // 2 :] = False
        return centre, radius, self._build(rest[near]), self._build(rest[~near])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of each query's ``k`` nearest, nearest first, equal distances by id.

        A point with the query's own id is left out; missing places have distance infinity.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def consider(which: np.ndarray, rows: np.ndarray) -> np.ndarray:
            apart = _distances(queries[which], self.points[rows])
            own = query_ids[which][:, None] == self.ids[rows][None]
            all_apart = np.concatenate([best[which], np.where(own, np.inf, apart)], axis=1)
            all_ids = np.concatenate([found[which], np.broadcast_to(self.ids[rows], apart.shape)], axis=1)
            order = np.lexsort((all_ids, all_apart), axis=1)[:, :k]
            best[which] = np.take_along_axis(all_apart, order, axis=1)
            found[which] = np.take_along_axis(all_ids, order, axis=1)
            return apart

        def visit(node, which: np.ndarray) -> None:
            if not len(which):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(which), 64):
                    if len(node):
                        consider(which[start : start + 64], node)
                return
            centre, radius, near, far = node
            apart = consider(which, np.array([centre]))[:, 0]
            inside = apart <= radius
            visit(near, which[inside])
            visit(far, which[~inside])
            limit = best[which, -1] * (1 + 1e-9)
            gap = np.abs(apart - radius) * factor
            visit(far, which[inside & (gap <= limit)])
            visit(near, which[~inside & (gap <= limit)])

        visit(self.root, np.arange(len(queries)))
        return found, best


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a[:, None, :] - b[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", difference, difference))


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    factor: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``is_query`` selects: query_id, rank, vec_id, score.

    Unusable vectors (null, zero, or with null or non-finite components) and null ids take no part. Rows that
    repeat an id count as one, with the least of their vectors. Vectors are compared only with others of
    their length. Every query meets every shard, in blocks, so no task holds more than one shard and
    one block of queries.
    """
    rows = (
        vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        .select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("width", F.size("vector"))
    )
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards = max(1, -(-sizes["rows"] // shard_rows))
    blocks = max(1, -(-sizes["queries"] // QUERY_ROWS))
    place = F.xxhash64("id")
    stored = rows.select(
        "id", "vector", "width", F.pmod(place, F.lit(shards)).alias("shard"),
        F.explode(_first_numbers(blocks)).alias("block"),
    )
    asked = rows.where("asks").select(
        "id", "vector", "width", F.explode(_first_numbers(shards)).alias("shard"),
        F.pmod(place, F.lit(blocks)).alias("block"),
    )
    keys = ["width", "shard", "block"]

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, query_vectors = _matrix(queries)
        ids, matrix = _matrix(points)
        order = np.argsort(ids)
        if len(ids) and len(query_ids):
            found, apart = VantagePointTree(ids[order], matrix[order]).search(query_ids, query_vectors, k, factor)
        else:
            found, apart = np.zeros((len(query_ids), k), np.int64), np.full((len(query_ids), k), np.inf)
        real = np.isfinite(apart)
        return pa.table(
            {"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real], "score": apart[real]}
        )

    pairs = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _first_numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 1))
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STRIDE == 0)
