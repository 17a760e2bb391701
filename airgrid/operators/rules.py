"""Small rule tables: folding them into one row and attaching that row to fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (such as a rule array) to every row.

    Uses an equi-join on a constant key against a broadcast build side of one
    row: no row pairs are formed and the fact side is not shuffled.
    """
    key = "_attach_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "left").drop(key)


def allowed_labels(label_rules: DataFrame) -> DataFrame:
    """Per genre, its distinct labels ordered by the first priority at which each appears."""
    first = (
        label_rules.where(F.col("genre").isNotNull() & F.col("label").isNotNull())
        .groupBy("genre", "label")
        .agg(F.min("priority").alias("p"))
    )
    return first.groupBy("genre").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "label"))), lambda x: x["label"]).alias("labels")
    )


def keyword_rules(label_rules: DataFrame, normalize) -> DataFrame:
    """scope (the genre), keyword (normalised like the text) and rule (priority, label)."""
    return label_rules.where(F.col("keyword").isNotNull()).select(
        F.col("genre").alias("scope"), normalize(F.col("keyword")).alias("keyword"), F.struct("priority", "label").alias("rule")
    )
