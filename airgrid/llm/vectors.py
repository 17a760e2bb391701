"""Search a set of query vectors against all vectors of a table, block by block.

Vectors and queries are dealt into blocks of bounded size; every pair of a
vector block and a query block is one task, which returns its best matches
per query.  A last pass keeps the best of all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (doubles) of the rows whose vector is non-empty and holds only finite numbers.

    Rows without an id are left out.  Of rows that share an id, the smallest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("id").isNotNull())
    return rows.where((F.size("vector") > 0) & finite).groupBy("id").agg(F.min("vector").alias("vector"))


def best_per_query(
    query: np.ndarray, match: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of parallel arrays, each query's ``k`` highest scores, ties to the smaller match."""
    order = np.lexsort((match, -score, query))
    query, match, score = query[order], match[order], score[order]
    place = np.arange(len(query))
    starts = np.r_[True, query[1:] != query[:-1]] if len(query) else np.zeros(0, bool)
    kept = place - np.maximum.accumulate(np.where(starts, place, 0)) < k
    return query[kept], match[kept], score[kept]


def search_blocks(vectors: DataFrame, is_query, k: int, search: Search) -> DataFrame:
    """Each query's ``k`` best matches among all other ``vectors`` (id, vector): query_id, rank, vec_id, score (double).

    ``search`` gets query ids, queries, vector ids, vectors and k, and returns
    parallel arrays of query ids, vector ids and scores.  Vectors only match
    vectors of their own length.  Of equal vectors only the k + 1 smallest ids
    enter the search: no others can be among the best k.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    found_once = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    queries = vectors.where(is_query)
    blocks = vectors.count() // VECTORS_PER_BLOCK + 1
    chunks = queries.count() // QUERIES_PER_BLOCK + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        spread = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return rows.select("id", "vector", F.size("vector").alias("_length"), spread.alias(own), every.alias(other))

    def task(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(queries) and len(vectors):
            found = search(
                queries["id"].to_numpy(), np.stack(queries["vector"]), vectors["id"].to_numpy(), np.stack(vectors["vector"]), k
            )
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    key = ["_block", "_chunk", "_length"]
    matches = (
        dealt(queries, "_chunk", chunks, "_block", blocks).groupBy(*key)
        .cogroup(dealt(found_once, "_block", blocks, "_chunk", chunks).groupBy(*key))
        .applyInPandas(task, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
