"""The daily load: schedule, cache lookup, enrichment, listings and cache.

``refresh_day`` is one incremental run for a broadcast date.  It reads only
state dated before that date (the previous cache snapshot and earlier IDs),
computes the day's enriched airings once, cuts their lineage with a reliable
checkpoint, and feeds three sinks from them: the numbered daily listing, the
per-channel listings and the new cache snapshot.  Each sink overwrites only
its own partitions, so a rerun after a stop or a finish gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions import text
from airgrid.operators import cache, enrich, ids, schedule
from airgrid.operators.rules import attach_one_row
from airgrid.plans import store
from airgrid.sources import listings as listing_src
from airgrid.sources import pages as page_src
from airgrid.sources.tables import SIX_FIELDS, read_optional, read_table

DAILY_COLUMNS = [
    "program_id", "broadcast_date", "channel", "airtime", "title", "episode", "genre", "subgenre",
    "runtime", "description", "thumbnail", "age_rating", "cast",
]
CHANNEL_COLUMNS = [
    "channel_name", "channel", "broadcast_date", "position", "airtime", "title", "episode", "genre",
    "subgenre", "runtime", "description", "thumbnail", "age_rating", "cast",
]


@dataclass
class Sources:
    """The landed input tables of one data folder, read lazily with declared schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """The named table; a title cache that doesn't exist yet is empty."""
        if name == "title_cache":
            return read_optional(self.spark, f"{self.data_dir.rstrip('/')}/{name}.parquet", name)
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def listing_records(self) -> DataFrame:
        return listing_src.read_listings(self.table("listing_files"), with_written_at=True)

    def listing_records_before(self, run_date) -> DataFrame:
        """Records of the daily files dated before ``run_date``; other files aren't parsed."""
        files = self.table("listing_files")
        earlier = listing_src.file_date(F.col("file_name")) < F.lit(run_date).cast("date")
        return listing_src.read_listings(files.where(earlier), with_written_at=True)


# --------------------------------------------------------------- schedule


def feed_slots(src: Sources, run_date=None) -> DataFrame:
    feed = src.table("slot_feed")
    if run_date is not None:
        feed = feed.where(F.col("broadcast_date") == F.lit(run_date).cast("date"))
    return schedule.ingest_slot_feed(feed)


def page_slots(src: Sources, run_date=None) -> DataFrame:
    pages = src.table("schedule_pages")
    if run_date is not None:
        pages = pages.where(F.col("broadcast_date") == F.lit(run_date).cast("date"))
    return page_src.extract_slots(pages)


def combined_schedule(src: Sources, run_date=None) -> tuple[DataFrame, DataFrame]:
    """Clean slots from feed and pages (feed wins per channel-day), and rejected rows."""
    slots = schedule.combine_slot_sources(feed_slots(src, run_date), page_slots(src, run_date))
    return schedule.build_schedule(slots)


# ---------------------------------------------------------------- airings


def enrich_misses(misses: DataFrame, src: Sources) -> DataFrame:
    """The enrichment of ``misses``.

    The misses and the two tables the enrichment reads twice are checkpointed;
    the result itself is read by one join, whose output the caller cuts.
    """
    misses = store.cut_lineage(misses)
    enriched = enrich.enrich_titles(
        misses,
        src.table("title_overrides"),
        src.table("label_rules"),
        src.table("catalog_search"),
        src.table("catalog_items"),
        src.table("search_pages"),
        src.table("llm_replies"),
        cut=store.cut_lineage,
    )
    return enriched


def enriched_airings(slots: DataFrame, cache_prev: DataFrame, src: Sources, enriched: DataFrame | None = None) -> DataFrame:
    """Every slot with its six fields: cached on a hit, enriched on a miss.

    A pending miss keeps its listed genre and NULL fields.  The enrichment
    runs on distinct (title, genre) pairs and is joined back on that key;
    ``enriched`` may be given precomputed for a superset of the misses.
    """
    looked = cache.lookup_cache(slots, cache.dedupe_title_cache(cache_prev))
    if enriched is None:
        enriched = enrich_misses(cache.find_cache_misses(slots, cache_prev), src)
    e = enriched.select(
        "title",
        F.col("listed_genre").alias("genre"),
        F.lit(True).alias("_enriched"),
        F.col("pending").alias("_pending"),
        *[F.col(f).alias(f"e_{f}") for f in SIX_FIELDS],
    )
    j = looked.join(e, ["title", "genre"], "left")
    use = ~F.col("hit") & F.coalesce(F.col("_enriched"), F.lit(False)) & ~F.coalesce(F.col("_pending"), F.lit(True))
    out = j
    for f in SIX_FIELDS:
        out = out.withColumn(f, F.when(use, F.col(f"e_{f}")).otherwise(F.col(f)))
    pending = ~F.col("hit") & ~use
    return out.withColumn("pending", pending).drop("_enriched", "_pending", *[f"e_{f}" for f in SIX_FIELDS])


# ---------------------------------------------------------------- listings


def sentinel_to_null(df: DataFrame, sentinel: str = "정보 없음") -> DataFrame:
    """Every string cell exactly equal to the sentinel becomes NULL."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            cols.append(F.nullif(F.col(field.name), F.lit(sentinel)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def tidy_text_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("subgenre", text.tidy_subgenre(F.col("subgenre"))).withColumn(
        "description", text.tidy_description(F.col("description"))
    )


def last_issued_id(src: Sources, root: str | None, run_date) -> DataFrame:
    """One row ``last_id``: the greatest ID before ``run_date`` in stored files and written listings."""
    from_files = listing_src.last_program_id(src.listing_records_before(run_date), run_date)
    if root is None:
        return from_files
    written = store.listings_before(src.spark, root, run_date)
    if written is None:
        return from_files
    w = written.agg(F.max("program_id").alias("w"))
    both = attach_one_row(from_files, w)
    return both.select(F.greatest(F.col("last_id"), F.coalesce("w", F.lit(0))).cast("bigint").alias("last_id"))


def daily_listing(airings: DataFrame, last_id: DataFrame) -> DataFrame:
    """Sentinel removed, text tidied, IDs continuing from ``last_id``."""
    rows = tidy_text_fields(sentinel_to_null(airings))
    numbered = ids.assign_program_ids(rows, last_id)
    return numbered.select(*DAILY_COLUMNS, "seq")


def channel_listing(airings: DataFrame) -> DataFrame:
    """Per channel and day in airtime order, sentinel kept, no IDs."""
    rows = airings.withColumn("subgenre", text.tidy_subgenre(F.col("subgenre")))
    ranked = ids.sort_listings(rows)
    return ranked.select(
        text.channel_name(F.col("channel")).alias("channel_name"),
        "channel", "broadcast_date", F.col("channel_position").alias("position"),
        "airtime", "title", "episode", "genre", "subgenre", "runtime", "description", "thumbnail",
        "age_rating", "cast",
    )


def export_csv(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """CSV copy with a header whose first name carries a byte-order mark."""
    first = df.columns[0]
    out = df.withColumnRenamed(first, "﻿" + first)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(*partition_cols)
        .csv(path)
    )


# -------------------------------------------------------------- the run


def refresh_day(spark: SparkSession, data_dir: str, run_date, root: str | None = None, csv: bool = False) -> DataFrame:
    """Run the daily load for ``run_date``; returns the one-row summary."""
    root = root or store.output_root(spark)
    src = Sources(spark, data_dir)
    slots, rejected = combined_schedule(src, run_date)
    return _load_day(spark, src, run_date, root, slots, rejected, None, csv)


def _load_day(spark, src: Sources, run_date, root: str, slots, rejected, enriched, csv: bool) -> DataFrame:
    day = F.lit(run_date).cast("date")
    cache_prev = store.cache_snapshot_before(spark, root, run_date, src.table("title_cache"))
    airings = store.cut_lineage(enriched_airings(slots, cache_prev, src, enriched))

    n_slots = airings.count()
    quarantined = schedule.quarantine_channel_days(rejected.drop("reason"))
    listing = store.cut_lineage(daily_listing(airings, last_issued_id(src, root, run_date)))
    own = F.col("broadcast_date") == day
    store.write_partitions(listing, f"{root}/listings", ["broadcast_date"], own)
    store.write_partitions(channel_listing(airings), f"{root}/channel_listings", ["broadcast_date", "channel_name"], own)
    store.write_partitions(quarantined, f"{root}/quarantine", ["broadcast_date"], own)
    if csv:
        export_csv(listing.drop("seq"), f"{root}/export/daily", ["broadcast_date"])
    if n_slots > 0:
        cacheable = airings.where(~F.col("pending"))
        new_cache = store.cut_lineage(cache.upsert_cache(cache_prev, cacheable, run_date, src.table("title_overrides")))
        store.write_cache_snapshot(new_cache, root, run_date)
    else:
        new_cache = cache_prev
        store.publish(spark, root, [run_date], None)
    ids_of_day = listing.agg(F.min("program_id").alias("first_id"), F.max("program_id").alias("last_id"))
    after = new_cache.agg(F.count(F.lit(1)).alias("cache_after"))
    stats = airings.agg(F.count(F.lit(1)).alias("slots"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
    rej = quarantined.agg(F.count(F.when(F.col("rejected"), 1)).alias("rejected_days"))
    before = cache_prev.agg(F.count(F.lit(1)).alias("cache_before"))
    summary = stats
    for one_row in (rej, ids_of_day, before, after):
        summary = attach_one_row(summary, one_row)
    return summary.select(
        day.alias("run_date"),
        F.col("slots").cast("bigint"),
        F.col("rejected_days").cast("bigint"),
        F.col("hits").cast("bigint"),
        "first_id",
        "last_id",
        F.col("cache_before").cast("bigint"),
        F.col("cache_after").cast("bigint"),
    )


def feed_dates(src: Sources) -> list:
    """Broadcast dates present in the feed or the pages (a small distinct aggregate)."""
    d = src.table("slot_feed").select("broadcast_date").unionByName(src.table("schedule_pages").select("broadcast_date"))
    return [r[0] for r in d.distinct().orderBy("broadcast_date").collect()]
