"""Exact search for the largest inner products, with two bounds that spare most of the arithmetic.

Vectors are tried in order of descending length, so once the length bound of
a query falls below its k-th best score, the rest can't matter.  Vectors and
queries are rotated onto the singular directions of the data; the products of
the first three quarters of the coordinates, plus the Cauchy-Schwarz bound of the remaining
ones, rule out most other candidates.  What is left is scored in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.vectors import best_per_query, search_blocks, usable_vectors
from airgrid.sources.tables import read_table

FIRST_TILE, LAST_TILE = 64, 1_024  # vectors tried between two looks at the bounds; doubles from tile to tile


def largest_products(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of every query with the vectors of other ids, ties to the smaller id."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    vec_ids, vectors = vec_ids[order], vectors[order]
    directions = np.linalg.svd(vectors.T @ vectors)[0]
    head = max(1, vectors.shape[1] * 3 // 4)
    turned, turned_queries = vectors @ directions, queries @ directions
    length, query_length = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    tail, query_tail = (np.linalg.norm(x[:, head:], axis=1) for x in (turned, turned_queries))
    slack = 1e-9 * (1 + query_length * length[0])  # for rounding in the rotated products

    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least = np.full(len(queries), -np.inf)  # the k-th best score so far
    at, size = 0, FIRST_TILE
    while at < len(vectors):
        alive = np.flatnonzero(query_length * length[at] + slack >= least)
        if not len(alive):
            break
        tile = slice(at, at + size)
        bound = turned_queries[alive, :head] @ turned[tile, :head].T + np.outer(query_tail[alive], tail[tile])
        possible = bound + slack[alive, None] >= least[alive, None]
        possible &= query_ids[alive, None] != vec_ids[None, tile]
        q, v = np.nonzero(possible)
        q, v = alive[q], v + at
        score = np.concatenate(  # in pieces, to bound memory
            [np.zeros(0), *(np.einsum("ij,ij->i", queries[q[i : i + 65_536]], vectors[v[i : i + 65_536]]) for i in range(0, len(q), 65_536))]
        )
        best = best_per_query(*(np.concatenate(pair) for pair in zip(best, (q, vec_ids[v], score), strict=True)), k)
        found, first, count = np.unique(best[0], return_index=True, return_counts=True)
        full = count == k
        least[found[full]] = best[2][first[full] + k - 1]
        at, size = at + size, min(2 * size, LAST_TILE)
    return query_ids[best[0]], best[1], best[2]


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """Each query's ``k`` largest inner products among all other ``vectors`` (id, vector), as ``search_blocks`` returns them.

    Whole-number vectors get exact scores as long as these stay below 2**53.
    An empty table, or one without queries, gives no rows.
    """
    return search_blocks(vectors, is_query, k, largest_products)


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest products of every fiftieth embedding, components scaled by 256 and rounded down."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    found = top_products(scaled, F.col("id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))
