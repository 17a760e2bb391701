"""The title cache: a type-1 dimension of metadata per clean title.

Winners per title are picked with ``min_by``/``max_by`` aggregates rather
than windows: the aggregate combines map-side, so a title that carries a large
share of all airings is reduced before the shuffle instead of landing whole
in one task.  Joins of airings to the cache use the cache made unique by
title, so a lookup never multiplies rows; AQE turns the join into a
broadcast when the cache is small and splits a skewed title partition when it
is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions import text
from airgrid.operators.keywords import with_first_rule
from airgrid.sources.tables import CACHE_COLUMNS, SIX_FIELDS

SPORTS = "스포츠"
# Fields a keyword rule sets (cast is never touched), and the fields besides the genre.
FIVE_FIELDS = [f for f in SIX_FIELDS if f != "cast"]
NON_GENRE = [f for f in SIX_FIELDS if f != "genre"]
_FAR_FUTURE_DAYS = 10_000_000


def _newest_first(updated_on):
    """Sort key putting the greatest date first and NULL last."""
    return F.coalesce(-F.unix_date(updated_on), F.lit(_FAR_FUTURE_DAYS))


def dedupe_title_cache(cache: DataFrame) -> DataFrame:
    """One row per exact title: newest ``updated_on`` wins, then the smallest fields."""
    order = F.struct(_newest_first(F.col("updated_on")).alias("d"), *SIX_FIELDS)
    best = cache.groupBy("title").agg(F.min_by(F.struct(*SIX_FIELDS, "updated_on"), order).alias("b"))
    return best.select("title", *[f"b.{c}" for c in [*SIX_FIELDS, "updated_on"]])


def lookup_cache(slots: DataFrame, cache_unique: DataFrame) -> DataFrame:
    """Attach cached fields by exact title; a hit supplies all six fields and the genre."""
    c = cache_unique.select("title", *[F.col(f).alias(f"c_{f}") for f in SIX_FIELDS], F.lit(True).alias("_hit"))
    joined = slots.join(c, "title", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = joined.withColumn("hit", hit).withColumn(
        "genre", F.when(hit, F.col("c_genre")).otherwise(F.col("genre"))
    )
    for f in NON_GENRE:
        out = out.withColumn(f, F.when(hit, F.col(f"c_{f}")))
    return out.drop("_hit", *[f"c_{f}" for f in SIX_FIELDS])


def find_cache_misses(slots: DataFrame, cache: DataFrame, airings: Column | None = None) -> DataFrame:
    """Distinct (title, genre) of slots whose title is absent from the cache, with airing counts.

    A row of ``slots`` is one airing, or ``airings`` of them.
    """
    # NULL titles are told by a count: Spark would move a test of the title itself to the airings, and clean each one's title.
    pairs = slots.groupBy("title", "genre").agg(
        F.sum(F.lit(1) if airings is None else airings).alias("airings"), F.count("title").alias("_titled")
    ).where(F.col("_titled") > 0).drop("_titled")
    titles = cache.select("title").where(F.col("title").isNotNull()).distinct()
    return pairs.join(titles, "title", "left_anti")


def exact_override_rules(overrides: DataFrame) -> DataFrame:
    """One row per exact-match keyword: the smallest-priority rule's six fields."""
    rules = overrides.where(F.col("match_kind") == "exact").select(
        "priority", F.explode("keywords").alias("keyword"), *SIX_FIELDS
    )
    return rules.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.min_by(F.struct(*SIX_FIELDS), "priority").alias("r")
    )


def apply_exact_overrides(misses: DataFrame, overrides: DataFrame) -> DataFrame:
    """Curated titles (matched on the twice-cleaned title) get the rule's six fields."""
    rules = exact_override_rules(overrides)
    keyed = misses.withColumn("_key", text.clean_title(F.col("title")))
    joined = keyed.join(rules, keyed["_key"] == rules["keyword"], "left")
    hit = F.col("r").isNotNull()
    out = joined.withColumn("overridden", hit).withColumn(
        "genre", F.when(hit, F.col("r.genre")).otherwise(F.col("genre"))
    )
    for f in NON_GENRE:
        out = out.withColumn(f, F.when(hit, F.col(f"r.{f}")))
    return out.drop("_key", "keyword", "r")


def apply_genre_defaults(pairs: DataFrame) -> DataFrame:
    """Sports titles get fixed metadata and need no lookup."""
    return pairs.where(F.col("genre") == SPORTS).select(
        "title",
        F.lit(SPORTS).alias("genre"),
        F.lit(SPORTS).alias("subgenre"),
        F.col("title").alias("description"),
        F.lit("").alias("thumbnail"),
        F.lit(text.ALL_AGES).alias("age_rating"),
        F.lit("정보 없음").alias("cast"),
    ).distinct()


def keyword_override_rules(overrides: DataFrame) -> DataFrame:
    """One row per keyword, lower-cased, with its rule: priority and five fields."""
    rules = overrides.where(F.col("match_kind") == "keyword").withColumn("keyword", F.explode("keywords"))
    return rules.select(
        F.lit("title").alias("scope"), F.lower("keyword").alias("keyword"),
        F.struct("priority", *FIVE_FIELDS).alias("rule"),
    )


def apply_keyword_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """The first keyword rule contained in the title (ignoring case) sets five fields; cast is kept."""
    ruled = with_first_rule(rows, F.lit("title"), F.lower("title"), keyword_override_rules(overrides), "_win")
    out = ruled.withColumn("rule", F.col("_win.priority"))
    for f in FIVE_FIELDS:
        out = out.withColumn(f, F.when(F.col("_win").isNotNull(), F.col(f"_win.{f}")).otherwise(F.col(f)))
    return out.drop("_win")


def upsert_cache(
    old_cache: DataFrame, airings: DataFrame, run_date, overrides: DataFrame | None = None
) -> DataFrame:
    """Merge a day's enriched airings into the cache, newest row per title winning.

    New airings beat stored rows; among a title's airings the greatest
    (channel, seq) wins, then the smallest fields; among stored rows the newest ``updated_on`` then the
    smallest fields.  Both sides are reduced per title with map-side
    combining aggregates before they meet.
    """
    day = F.lit(run_date).cast("date")
    new = (
        airings.where(F.col("title").isNotNull())
        .groupBy("title", "channel", "seq").agg(F.min(F.struct(*SIX_FIELDS)).alias("a"))  # equal places: smallest fields
        .groupBy("title").agg(F.max_by("a", F.struct("channel", "seq")).alias("b"))
        .select("title", *[f"b.{c}" for c in SIX_FIELDS], day.alias("updated_on"), F.lit(1).alias("_new"))
    )
    old = dedupe_title_cache(old_cache).withColumn("_new", F.lit(0))
    merged = new.unionByName(old).groupBy("title").agg(
        F.max_by(F.struct(*SIX_FIELDS, "updated_on"), "_new").alias("b")
    )
    out = merged.select("title", *[f"b.{c}" for c in [*SIX_FIELDS, "updated_on"]])
    if overrides is not None:
        out = apply_keyword_overrides(out, overrides).select(*CACHE_COLUMNS)
    return out


def cache_growth(old_cache: DataFrame, new_cache: DataFrame) -> DataFrame:
    """One row: stored rows before, rows after the upsert, and the difference."""
    before = old_cache.agg(F.count(F.lit(1)).alias("before"))
    after = new_cache.agg(F.count(F.lit(1)).alias("after"))
    from airgrid.operators.rules import attach_one_row

    return attach_one_row(before, after).select(
        "before", "after", (F.col("after") - F.col("before")).alias("added")
    )


def cache_hit_rate(slots: DataFrame, cache: DataFrame) -> DataFrame:
    """Per broadcast date: airings, cache hits, sports misses and distinct lookups needed."""
    titles = cache.select("title").where(F.col("title").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    j = slots.join(titles, "title", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    sports = ~hit & (F.col("genre") == SPORTS)
    other_miss = ~hit & ~F.coalesce(F.col("genre") == SPORTS, F.lit(False)) & F.col("title").isNotNull()
    return (
        j.groupBy("broadcast_date")
        .agg(
            F.count(F.lit(1)).alias("airings"),
            F.count(F.when(hit, 1)).alias("hits"),
            F.count(F.when(sports, 1)).alias("sports"),
            F.count_distinct(F.when(other_miss, F.struct("title", "genre"))).alias("miss_titles"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("airings"))
    )
