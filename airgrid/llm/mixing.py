"""A training mix that meets a word budget per source, drawn by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis), so better documents tend to come first.  A source's
budget is first spent on complete epochs; the rest goes to the documents with
the smallest keys, found by a prefix sum of their word counts.

A source may hold any share of the rows: its key range is cut into slices of
about ``SLICE_ROWS`` rows, whose totals give each slice its starting point, so
no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.plans.store import cut_lineage
from airgrid.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
SLICE_ROWS = 10_000
FILLS = 3  # prefix sums over a slice; each later one passes over documents too long for what is left


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Split ``share`` times all words over the sources (source, source_size) by weight, at most ``most`` times each.

    Sources take the weights in turn, in code-point order with NULL last.
    What a capped source can't take is shared by weight among the others: with
    sources ordered by cap per unit of weight, the final level is the first
    one that no longer exceeds the next source's cap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    by_turn = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_weight", by_turn).withColumn("_cap", F.col("source_size") * F.lit(most))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / onward
    fits = F.when(level <= F.col("_cap") / F.col("_weight"), level)
    return (
        ranked.withColumn("_fits", fits)
        .withColumn("_level", F.first("_fits", ignorenulls=True).over(everything))
        .select(
            "source", "source_size",
            F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target"),
        )
    )


def mix_to_targets(
    docs: DataFrame, quality: Column | None = None, weights: tuple[int, ...] = SOURCE_WEIGHTS,
    share: float = 1.5, most: float = 2.0, seed: int = 17, carry: list[str] | None = None,
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, size, and what ``quality`` reads).

    Returns doc_id, source, size, source_size, target, copies and taken
    (copies times size), and the columns named in ``carry``.  ``quality`` is a positive sampling weight; NULL or
    non-positive counts as 1.  A NULL source is a source of its own, a NULL
    size is 0, and repeated rows are drawn separately.  Documents stay whole: in
    the slice that a budget reaches, those too long for what is left are
    passed over, and the one that fits the last gap best closes it.  The same
    rows and seed give the same mix.
    """
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    carry = carry or []
    drawn = cut_lineage(
        docs.select(
            "doc_id", "source", *carry, F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            (-F.log(uniform) / weight).alias("_key"),
        )
    )
    slices = drawn.count() // SLICE_ROWS + 1
    drawn = drawn.withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * slices))

    totals = drawn.groupBy("source", "_slice").agg(F.sum("size").alias("_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        totals.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .select(F.col("source").alias("_source"), F.col("_slice").alias("_s"), "source_size", "target", "_before", "_epochs", "_rest")
    )
    placed = drawn.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_s")))

    group = Window.partitionBy("source", "_slice")
    by_key = group.orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    filled = placed.withColumn("_left", F.col("_rest") - F.col("_before")).withColumn("_in", F.lit(False))
    for _ in range(FILLS):
        fits = ~F.col("_in") & (F.col("size") <= F.col("_left")) & (F.col("_rest") > 0)
        filled = (
            filled.withColumn("_upto", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(by_key))
            .withColumn("_now", fits & (F.col("_upto") <= F.col("_left")))
            .withColumn("_left", F.col("_left") - F.sum(F.when(F.col("_now"), F.col("size")).otherwise(0)).over(group))
            .withColumn("_in", F.col("_in") | F.col("_now"))
        )
    misfit = F.abs(F.col("size") - F.col("_left"))
    closest = F.row_number().over(group.orderBy("_in", misfit, "_key", "doc_id")) == 1
    last = ~F.col("_in") & F.col("_closest") & (misfit < F.col("_left"))
    return (
        filled.withColumn("_closest", closest)
        .withColumn("copies", (F.col("_epochs") + (F.col("_in") | last).cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *carry)
    )


def graded_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, source, text_key, size in words, and a sampling grade: 2 for labelled good, 0.5 for poor, else 1."""
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
    grade = F.when(F.col("_good") == 1, 2.0).when(F.col("_good") == 0, 0.5).otherwise(1.0)
    return sized.join(good, "doc_id", "left").select("doc_id", "source", "text_key", "size", grade.alias("grade"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: 150% of their words, source weights 5, 2 and 1 in turn."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    mix = mix_to_targets(graded_sizes(docs, labels), F.col("grade"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def apply_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it; columns and texts stay as they are.

    Fully equal documents each appear as often as they are taken on average, rounded.
    """
    key = ["doc_id", "source", "text_key"]
    mix = mix_to_targets(graded_sizes(docs, labels), F.col("grade"), carry=["text_key"])
    copies = (
        mix.groupBy(F.xxhash64(*key).alias("_key"), F.hash(*key).alias("_check"))
        .agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
        .where("_copies > 0")
    )
    named = [F.col("doc_id"), F.col("source"), F.xxhash64("text")]
    marked = docs.withColumn("_key", F.xxhash64(*named)).withColumn("_check", F.hash(*named))
    return (
        marked.join(copies, ["_key", "_check"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
