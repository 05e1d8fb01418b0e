"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
# Queries that every task holds at once; more of them take further passes over the vectors.
QUERY_BLOCK = 4096
# Parts of the sorted lists after which bounds are compared.
DEPTHS = (0.125, 0.25, 0.5)
RESULT = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(``id``, ``vector``) of rows with an id whose components are all present and finite."""
    infinite = F.lit(float("inf"))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .where("id IS NOT NULL AND vector IS NOT NULL")
            .where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < infinite, F.lit(False)))))


def scaled(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; short vectors are filled with zeros.

    Kept as doubles, which hold these whole numbers and their products' sums exactly below 2^53.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return np.floor(out * scale)[:, :width]


class SortedLists:
    """One list of a block's vectors per component, read from the end that suits a query's sign."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(ids))[:, None], axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each vector once ``depth`` entries of every list are
        read: an unread component lies between the last value read and the list's other end."""
        n = len(self.ids)
        low, high = np.zeros((2, len(queries), n))
        for part, seen, frontier, end in (
                (np.maximum(queries, 0), self.place >= n - depth, self.values[n - depth], self.values[0]),
                (np.minimum(queries, 0), self.place < depth, self.values[depth - 1], self.values[-1])):
            low += part @ np.where(seen, self.vectors, end).T
            high += part @ np.where(seen, self.vectors, frontier).T
        return low, high

    def candidates(self, queries: np.ndarray, query_ids: np.ndarray, k: int,
                   least: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the vectors that can be among the ``k`` best, given the score needed so far.

        Reading goes on until few enough vectors remain whose highest score reaches the ``k``-th best
        lowest score; whoever is outside can no longer qualify.
        """
        n = len(self.ids)
        open_queries = np.arange(len(queries))
        for share in DEPTHS:
            depth = math.ceil(share * n)
            low, high = self.bounds(queries[open_queries], depth)
            own = self.ids == query_ids[open_queries, None]
            low[own] = high[own] = -np.inf
            needed = least[open_queries]
            if n > k:
                needed = np.maximum(needed, np.partition(low, n - k, axis=1)[:, n - k])
            possible = (high >= needed[:, None]) & ~own
            few = possible.sum(axis=1) <= max(4 * k, n // 20)
            for q, row in zip(open_queries[few], possible[few], strict=True):
                yield q, np.flatnonzero(row)
            open_queries = open_queries[~few]
            if not len(open_queries):
                return
        for q in open_queries:  # the rest of the lists has to be read
            yield q, np.flatnonzero(self.ids != query_ids[q])


def top_k(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector: str = "embedding",
          k: int = TOP, scale: int = SCALE, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): each query's ``k`` highest inner products.

    ``is_query`` is a SQL condition on ``id``; all rows but those with the query's own id are
    candidates, and ties go to the smaller id.  Components count as whole numbers, ``scale`` times
    their value rounded down.  Vectors that are null or hold a null or non-finite component are left
    out; of two different lengths, the shorter counts as filled with zeros.  Scores must stay below
    2^53.  Of query rows that repeat an id, the one with the smallest vector is searched for; as
    candidates, such rows count one by one.  Every task keeps only its ``k`` best per query, so few rows are shuffled.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector)
    queries = rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / query_block))

    def search(block: int) -> DataFrame:
        mine = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        ids = mine.column("id").to_numpy()
        held = mine.column("vector").combine_chunks()
        held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
        width = max((len(v) for v in held), default=0)
        shared = spark.sparkContext.broadcast((ids, scaled(held, width, scale)))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, sought = shared.value
            found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in query_ids]
            least = np.full(len(query_ids), -np.inf)
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    part = batch.slice(at, 4096)
                    lists = SortedLists(part.column(0).to_numpy(), scaled(part.column(1), sought.shape[1], scale))
                    for first in range(0, len(query_ids), 256):
                        some = slice(first, first + 256)
                        for q, near in lists.candidates(sought[some], query_ids[some], k, least[some]):
                            scores = np.concatenate([found[first + q][0], lists.vectors[near] @ sought[first + q]])
                            named = np.concatenate([found[first + q][1], lists.ids[near]])
                            order = np.lexsort((named, -scores))[:k]
                            found[first + q] = scores[order], named[order]
                            if len(order) == k:
                                least[first + q] = scores[order[-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, [len(s) for s, _ in found]), pa.int64()),
                 pa.array(np.concatenate([[], *(n for _, n in found)]).astype(np.int64)),
                 pa.array(np.concatenate([[], *(s for s, _ in found)]).astype(np.int64))],
                ["query_id", "vec_id", "score"])

        return rows.mapInArrow(best, RESULT)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, map(search, range(blocks)))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 100 = 0")
