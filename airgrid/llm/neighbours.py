"""Approximate nearest neighbours by inner product, through a few Gaussian projections and a kd-tree.

Vectors get one more coordinate that makes all of them equally long, so the
largest inner product is the smallest distance.  A projected squared distance
over the true one follows a chi-square distribution.  The tree yields vectors
by growing projected distance; each is compared in full, until that
distribution says that a nearer vector would most likely have come up already.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.vectors import best_per_query, search_blocks, usable_vectors
from airgrid.sources.tables import read_table

PROJECTIONS = 16  # even, for the closed form of the distribution
# Vectors come up leaf by leaf, so most near ones are seen long before the test holds: a low certainty keeps recall high.
CERTAINTY = 0.01
LEAF = 64
QUERIES_AT_ONCE = 256


def chi_square_cdf(x: np.ndarray, degrees: int) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: row numbers, halved at the median of the widest coordinate until a leaf is small."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        widest = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, widest], kind="stable")]
        open_nodes += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return leaves


def nearest(
    query_ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query, the ``k`` largest inner products found before the stopping test holds."""
    reach = np.linalg.norm(vectors, axis=1).max()
    lifted = np.c_[vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))]
    lengths = np.linalg.norm(queries, axis=1)
    lines = np.random.default_rng(11).standard_normal((lifted.shape[1], PROJECTIONS))
    shadows = lifted @ lines
    query_shadows = (queries * (reach / lengths)[:, None]) @ lines[:-1]
    leaves = tree_leaves(shadows)
    low, high = (np.array([f(shadows[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    members = np.full((len(leaves), LEAF), -1)
    for i, rows in enumerate(leaves):
        members[i, : len(rows)] = rows

    parts = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        gaps = np.stack([  # squared distance from each query's shadow to each leaf's box
            (np.maximum(np.maximum(low - p, p - high), 0) ** 2).sum(axis=1) for p in query_shadows[some]
        ])
        order = np.argsort(gaps, axis=1)
        top = np.full((len(some), k), -np.inf)
        going = np.arange(len(some))
        for step in range(len(leaves)):
            leaf = order[going, step]
            worst = 2 * reach * (reach - top[going, -1] / lengths[some[going]])  # squared distance of the k-th best
            seen = gaps[going, leaf] / np.maximum(worst, 1e-300)
            go_on = ~(chi_square_cdf(seen, PROJECTIONS) >= CERTAINTY)
            going, leaf = going[go_on], leaf[go_on]
            if not len(going):
                break
            rows = members[leaf]
            q = some[going]
            score = np.einsum("qd,qrd->qr", queries[q], vectors[rows])
            score[(rows < 0) | (vec_ids[rows] == query_ids[q, None])] = -np.inf
            top[going] = -np.partition(-np.c_[top[going], score], range(k), axis=1)[:, :k]
            hit = score >= top[going, -1:]
            hit &= score > -np.inf
            a, b = np.nonzero(hit)
            parts.append((q[a], vec_ids[rows[a, b]], score[a, b]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    q, match, score = best_per_query(*(np.concatenate(x) for x in zip(*parts, strict=True)), k)
    return query_ids[q], match, score


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """Each query's ``k`` nearest found among all other ``vectors`` (id, vector), as ``search_blocks`` returns them.

    All-zero vectors have no direction and take no part.  With fewer
    candidates than ``k``, all are returned.
    """
    pointing = vectors.where(F.exists("vector", lambda x: x != 0))
    return search_blocks(pointing, is_query, k, nearest)


def neighbouring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("id") % 20 == 0)
