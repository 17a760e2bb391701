"""Find the first keyword rule that each text contains, for rule tables of any size.

The keywords are indexed by one short piece of theirs: of all runs of up to
three characters in a keyword, the one that the fewest other keywords share.
Texts are joined with that index on their own pieces, and only the few
keywords found this way are looked for in the text.  The index, with one short
row per keyword, goes to every task.  The pieces of the texts, which are
hundreds of times as many as the texts, never leave the task that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3  # characters of a keyword that are looked up
PLACES = 1_000_003  # that rows without a text are spread over


def _pieces(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` once per distinct run of up to three characters in ``text``, as ``_piece``."""
    chars = F.col("_chars")  # a column of its own, so that a text is split only once

    def runs(size: int) -> Column:  # those at the end of the text are shorter
        return F.transform(chars, lambda _, at: F.concat_ws("", *[F.get(chars, at + n) for n in range(size)]))

    found = F.array_distinct(F.concat(*[runs(size) for size in range(1, PIECE + 1)]))
    return rows.withColumn("_chars", F.split(text, "")).withColumn("_piece", F.explode(found)).drop("_chars")


def keyword_index(rules: DataFrame) -> DataFrame:
    """``rules`` (scope, keyword, rule) with one row per keyword of a scope, its smallest rule, and its rarest ``_piece``."""
    unique = rules.where((F.col("keyword") != "") & F.col("scope").isNotNull()).groupBy("scope", "keyword").agg(
        F.min("rule").alias("rule")
    )
    size = F.least(F.length("keyword"), F.lit(PIECE))
    pieces = _pieces(unique.drop("rule"), "keyword").where(F.length("_piece") == size)
    shared = pieces.groupBy("scope", "_piece").agg(F.count(F.lit(1)).alias("_shared"))
    rarest = pieces.join(shared, ["scope", "_piece"]).groupBy("scope", "keyword").agg(
        F.min(F.struct("_shared", "_piece"))["_piece"].alias("_piece")
    )
    return unique.join(rarest, ["scope", "keyword"])


def with_first_rule(
    rows: DataFrame, scope: Column, text: Column, rules: DataFrame, name: str, texts: DataFrame | None = None
) -> DataFrame:
    """``rows`` plus ``name``, the smallest rule of the row's scope whose keyword its text contains, else NULL.

    ``rules`` has the columns scope, keyword and rule, a struct whose first
    field is the priority.  Empty keywords match nothing.  Every row is kept
    once, also equal rows and those whose text or scope is NULL.  The texts are
    read from ``texts``, an earlier table with the same ones, if that is given.
    """
    keyed = rows.withColumns({"_scope": scope, "_text": text})
    # Rows without a text match nothing. A negative size of their own keeps them from meeting in one task of the join.
    own = F.xxhash64(*[c for c, kind in keyed.dtypes if kind in ("string", "int", "bigint")])
    has_text = F.col("_scope").isNotNull() & (F.col("_text") != "")
    keyed = keyed.withColumn("_size", F.when(has_text, F.length("_text")).otherwise(-1 - F.pmod(own, F.lit(PLACES))))
    searched = (rows if texts is None else texts).select(scope.alias("_scope"), text.alias("_text"))
    searched = searched.where(F.col("_scope").isNotNull() & (F.col("_text") != ""))
    index = keyword_index(rules).withColumnRenamed("_piece", "_key")
    same = (F.col("_scope") == F.col("scope")) & (F.col("_piece") == F.col("_key")) & F.contains("_text", "keyword")
    first = (
        _pieces(searched, "_text").join(F.broadcast(index), same)
        .groupBy(F.col("_scope").alias("_s"), F.col("_text").alias("_t"), F.length("_text").cast("bigint").alias("_n"))
        .agg(F.min("rule").alias(name))
    )
    equal = (F.col("_scope") == F.col("_s")) & (F.col("_text") == F.col("_t")) & (F.col("_size") == F.col("_n"))
    return keyed.join(first, equal, "left").drop("_scope", "_text", "_size", "_s", "_t", "_n")
