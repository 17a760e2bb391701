"""Runnable jobs over a folder of landed tables.

Each public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a DataFrame over the whole of its input tables.  Jobs that
persist results write under the state root (``airgrid.plans.store``), in a
folder of their own per data folder, and return what they wrote read back.
Jobs with a run date default to the newest broadcast date in the landed
schedules, which is the day a daily run would load.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airgrid.functions import text
from airgrid.operators import broadcasts, cache, catalog, completion, enrich, ids, labels, requests, retries, rules, schedule
from airgrid.plans import backfill, daily, rounds, store
from airgrid.sources import listings as listing_src
from airgrid.sources import pages as page_src
from airgrid.sources import search
from airgrid.sources.tables import SIX_FIELDS, empty_table

# ------------------------------------------------------------------ helpers


def _src(spark: SparkSession, data_dir: str) -> daily.Sources:
    return daily.Sources(spark, data_dir)


def state_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """A state folder of this job for this data folder."""
    tag = re.sub(r"[^A-Za-z0-9.-]", lambda m: f"_{ord(m[0]):x}_", data_dir.rstrip("/"))  # no two folders share a tag
    return f"{store.output_root(spark)}/{tag}/{job}"


def default_run_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The newest broadcast date in the landed feed and pages (one aggregate row)."""
    src = _src(spark, data_dir)
    d = src.table("slot_feed").select("broadcast_date").unionByName(src.table("schedule_pages").select("broadcast_date"))
    return d.agg(F.max("broadcast_date")).first()[0]


def _run_date(spark, data_dir, run_date):
    return run_date if run_date is not None else default_run_date(spark, data_dir)


def _feed(spark, data_dir) -> DataFrame:
    return schedule.ingest_slot_feed(_src(spark, data_dir).table("slot_feed"))


def _accepted_feed(spark, data_dir) -> DataFrame:
    return schedule.accepted_rows(schedule.flag_channel_days(_feed(spark, data_dir)))


def _schedule(spark, data_dir, merge: bool = True) -> DataFrame:
    slots, _ = schedule.build_schedule(_feed(spark, data_dir), merge)
    return slots.select(*schedule.SCHEDULE_COLUMNS)


def _misses(spark, data_dir) -> DataFrame:
    lines = schedule.listed_titles(_accepted_feed(spark, data_dir))
    return cache.find_cache_misses(lines, _cache_rows(spark, data_dir), F.col("airings"))


def _enrichment(spark, data_dir) -> enrich.Enrichment:
    src = _src(spark, data_dir)
    return enrich.Enrichment(
        store.cut_lineage(_misses(spark, data_dir)),
        src.table("title_overrides"),
        src.table("label_rules"),
        src.table("catalog_search"),
        src.table("catalog_items"),
        src.table("search_pages"),
        src.table("llm_replies"),
        cut=store.cut_lineage,
    )


def _cache_rows(spark, data_dir) -> DataFrame:
    return _src(spark, data_dir).table("title_cache")


# ----------------------------------------------------------------- schedule


def ingest_slot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing per channel-day, repeats collapsed; written partitioned by broadcast_date."""
    root = state_root(spark, data_dir, "clean_feed")
    kept = _feed(spark, data_dir)
    store.write_partitions(kept, f"{root}/slots", ["broadcast_date"], cluster_by=["broadcast_date", "channel"])
    store.write_partitions(schedule.ingest_report(_src(spark, data_dir).table("slot_feed")), f"{root}/report", [])
    return store.read_partitioned(spark, f"{root}/slots", kept.schema).select(*schedule.FEED_COLUMNS)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.ingest_report(_src(spark, data_dir).table("slot_feed"))


def quarantine_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel-day of the latest landing: slot and bad-airtime counts and the verdict."""
    root = state_root(spark, data_dir, "quarantine")
    flagged = schedule.flag_channel_days(_feed(spark, data_dir))
    store.write_partitions(schedule.rejected_rows(flagged), f"{root}/rejected_rows", ["broadcast_date"])
    return schedule.quarantine_channel_days(_feed(spark, data_dir))


def extract_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme lines of the stored pages, written by broadcast date; skipped lines are counted in the same pass."""
    root = state_root(spark, data_dir, "page_slots")
    counts = Observation("page_lines")
    slots = page_src.extract_slots(_src(spark, data_dir).table("schedule_pages"), counts)
    store.write_partitions(slots, f"{root}/slots", ["broadcast_date"])
    store.write_partitions(spark.createDataFrame([counts.get], "pages bigint, lines bigint, skipped_lines bigint"), f"{root}/report", [])
    return store.read_partitioned(spark, f"{root}/slots", slots.schema).select(*slots.columns)


def page_extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_src.extraction_report(_src(spark, data_dir).table("schedule_pages"))


def combine_slot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.combine_slot_sources(_feed(spark, data_dir), page_src.extract_slots(_src(spark, data_dir).table("schedule_pages")))


def drop_off_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.drop_off_air(_accepted_feed(spark, data_dir)).select(*schedule.SLOT_COLUMNS)


def map_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.map_genre(drop_off_air(spark, data_dir))


def derive_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.derive_runtime(map_genre(spark, data_dir)).select(*schedule.SLOT_COLUMNS, "runtime")


def slot_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.slot_overlap_report(derive_runtime(spark, data_dir))


def merge_adjacent_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.merge_adjacent_slots(derive_runtime(spark, data_dir)).select(*schedule.SLOT_COLUMNS, "runtime")


def extract_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = merge_adjacent_slots(spark, data_dir)
    ep = rows.withColumn("episode", text.extract_episode(F.col("raw_title")))
    return ep.select(
        "channel", "broadcast_date", "seq", "raw_title", "episode",
        text.remove_episode(F.col("raw_title"), F.col("episode")).alias("rest"),
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = extract_episode(spark, data_dir)
    return rows.select("raw_title", text.clean_title(F.col("rest")).alias("title"))


def build_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean timed slots of every accepted channel-day; writes slots and quarantined rows."""
    root = state_root(spark, data_dir, "schedule")
    # Both writes read the flagged feed: materialise it once instead of shuffling the feed twice.
    flagged = store.cut_lineage(schedule.flag_channel_days(_feed(spark, data_dir)))
    slots = schedule.clean_slots(schedule.accepted_rows(flagged)).select(*schedule.SCHEDULE_COLUMNS)
    rejected = schedule.rejected_rows(flagged)
    store.write_partitions(slots, f"{root}/slots", ["broadcast_date"], cluster_by=["broadcast_date", "channel"])
    store.write_partitions(rejected, f"{root}/quarantine", ["broadcast_date"])
    return store.read_partitioned(spark, f"{root}/slots", slots.schema).select(*schedule.SCHEDULE_COLUMNS)


def build_schedule_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule build on slots extracted from stored pages; writes quarantined rows."""
    root = state_root(spark, data_dir, "schedule_from_pages")
    slots, rejected = schedule.build_schedule(extract_slots(spark, data_dir))
    store.write_partitions(rejected, f"{root}/quarantine", ["broadcast_date"])
    return slots.select("page_id", *schedule.SCHEDULE_COLUMNS)


def merge_repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.merge_repeated_titles(_schedule(spark, data_dir, merge=False))


def derive_channel_name(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = _src(spark, data_dir).table("channel_list")
    return ch.select("channel", text.channel_name(F.col("channel")).alias("channel_name"))


def build_schedule_requests(spark: SparkSession, data_dir: str, run_date=None, offsets=(0,)) -> DataFrame:
    rd = _run_date(spark, data_dir, run_date)
    return requests.build_schedule_requests(_src(spark, data_dir).table("channel_list"), rd, offsets)


def missing_schedule_days(spark: SparkSession, data_dir: str, run_date=None, offsets=(0,)) -> DataFrame:
    src = _src(spark, data_dir)
    rd = _run_date(spark, data_dir, run_date)
    return requests.missing_schedule_days(
        src.table("channel_list"), src.table("slot_feed"), src.table("schedule_pages"), rd, offsets
    )


def sort_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ids.sort_listings(_schedule(spark, data_dir))
    return ranked.select("broadcast_date", "channel", "seq", "position", "channel_position")


# -------------------------------------------------------------------- cache


def dedupe_title_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache.dedupe_title_cache(_cache_rows(spark, data_dir))


def lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    looked = cache.lookup_cache(_schedule(spark, data_dir), cache.dedupe_title_cache(_cache_rows(spark, data_dir)))
    return looked.select("channel", "broadcast_date", "seq", "title", "hit", *SIX_FIELDS)


def find_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _misses(spark, data_dir)


def apply_exact_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cache.apply_exact_overrides(_misses(spark, data_dir).select("title", "genre"), _src(spark, data_dir).table("title_overrides"))
    return out.select("title", "overridden", *SIX_FIELDS)


def apply_keyword_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cache_rows(spark, data_dir).select("title", *SIX_FIELDS)
    out = cache.apply_keyword_overrides(rows, _src(spark, data_dir).table("title_overrides"))
    return out.select("title", "rule", *SIX_FIELDS)


def apply_genre_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _schedule(spark, data_dir).select("title", "genre").distinct()
    return cache.apply_genre_defaults(pairs)


def _day_airings(spark, data_dir, run_date):
    src = _src(spark, data_dir)
    slots, _ = schedule.build_schedule(daily.feed_slots(src, run_date))
    return daily.enriched_airings(slots, src.table("title_cache"), src)


def _merged_cache(spark, data_dir, run_date) -> DataFrame:
    """The cache after merging the run date's enriched airings (pending ones left out)."""
    rd = _run_date(spark, data_dir, run_date)
    src = _src(spark, data_dir)
    airings = store.cut_lineage(_day_airings(spark, data_dir, rd)).where(~F.col("pending"))
    return cache.upsert_cache(src.table("title_cache"), airings, rd, src.table("title_overrides"))


def _write_merged_cache(spark, data_dir, run_date, job: str) -> DataFrame:
    rd = _run_date(spark, data_dir, run_date)
    root = state_root(spark, data_dir, job)
    store.write_cache_snapshot(_merged_cache(spark, data_dir, rd), root, rd)
    return store.read_cache_snapshot(spark, root, rd)


def upsert_cache(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Merge the run date's enriched airings into the stored cache, as a new dated snapshot."""
    return _write_merged_cache(spark, data_dir, run_date, "upserted_cache")


def write_cache(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Write the upserted cache as the run date's snapshot and read it back."""
    return _write_merged_cache(spark, data_dir, run_date, "cache")


def cache_growth(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return cache.cache_growth(_cache_rows(spark, data_dir), _merged_cache(spark, data_dir, run_date))


def cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache.cache_hit_rate(_schedule(spark, data_dir), _cache_rows(spark, data_dir))


def listing_files_to_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_src.listing_files_to_cache(_src(spark, data_dir).listing_records)


# ----------------------------------------------------------------- listings


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing records; malformed ones are written to a quarantine table."""
    files = _src(spark, data_dir).table("listing_files")
    root = state_root(spark, data_dir, "listing_files")
    store.write_partitions(listing_src.listing_quarantine(files), f"{root}/quarantine", [])
    return listing_src.read_listings(files)


def listing_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_src.listing_layouts(_src(spark, data_dir).table("listing_files"))


def last_program_id(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    rd = _run_date(spark, data_dir, run_date)
    return listing_src.last_program_id(_src(spark, data_dir).listing_records_before(rd), rd)


def program_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_src.program_id_audit(_src(spark, data_dir).listing_records)


def assign_program_ids(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    rd = _run_date(spark, data_dir, run_date)
    rows = _schedule(spark, data_dir).where(F.col("broadcast_date") == F.lit(rd).cast("date"))
    numbered = ids.assign_program_ids(rows, last_program_id(spark, data_dir, rd))
    return numbered.select("program_id", "channel", "broadcast_date", "seq")


def write_daily_listing(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The run date's numbered listing, written to its partition and as CSV."""
    rd = _run_date(spark, data_dir, run_date)
    root = state_root(spark, data_dir, "daily_listing")
    src = _src(spark, data_dir)
    airings = store.cut_lineage(_day_airings(spark, data_dir, rd))
    listing = store.cut_lineage(daily.daily_listing(airings, daily.last_issued_id(src, root, rd)))
    store.write_partitions(listing, f"{root}/listings", ["broadcast_date"], F.col("broadcast_date") == F.lit(rd).cast("date"))
    daily.export_csv(listing.drop("seq"), f"{root}/export", ["broadcast_date"])
    return listing.select(*daily.DAILY_COLUMNS)


def write_channel_listings(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The run date's listing of each channel, written to partitions of their own."""
    rd = _run_date(spark, data_dir, run_date)
    root = state_root(spark, data_dir, "channel_listings")
    out = store.cut_lineage(daily.channel_listing(_day_airings(spark, data_dir, rd)))
    own = F.col("broadcast_date") == F.lit(rd).cast("date")
    store.write_partitions(out, f"{root}/listings", ["broadcast_date", "channel_name"], own)
    return out


def refresh_day(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    rd = _run_date(spark, data_dir, run_date)
    return daily.refresh_day(spark, data_dir, rd, state_root(spark, data_dir, "refresh_day"))


def backfill_days(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Reload every landed broadcast date in order (or the given dates)."""
    ds = dates if dates is not None else daily.feed_dates(_src(spark, data_dir))
    return backfill.backfill_days(spark, data_dir, ds, state_root(spark, data_dir, "backfill"))


def enrichment_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all missed titles from nothing, each round reading the landed responses to the last one's requests."""
    src = _src(spark, data_dir)
    misses = store.cut_lineage(_misses(spark, data_dir))
    landed = {name: src.table(name) for name in rounds.LANDED}
    nothing = {name: empty_table(spark, name) for name in rounds.LANDED}
    return rounds.enrichment_rounds(misses, src.table("title_overrides"), src.table("label_rules"), nothing, rounds.answers_from(landed))


# ------------------------------------------------------------------ rules


def allowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.allowed_labels(_src(spark, data_dir).table("label_rules"))


def _label_rows(spark, data_dir) -> DataFrame:
    return _cache_rows(spark, data_dir).select("title", *SIX_FIELDS)


def keep_allowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.keep_allowed_labels(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))
    return out.select("title", "genre", "subgenre", "kept")


def classify_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.classify_by_keywords(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))
    return out.select("title", "genre", "description", "guess")


def fallback_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.fallback_label(_label_rows(spark, data_dir)).select("title", "genre", "label")


def drop_forbidden_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.drop_forbidden_labels(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))
    return out.select("title", "genre", "subgenre")


def drop_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.drop_conflicting_labels(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))
    return out.select("title", "genre", "subgenre")


def repair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.repair_labels(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))
    return out.select("title", "genre", "subgenre", "repaired")


def reclassify_by_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache rows with the genre hint of their title's web-search info page."""
    src = _src(spark, data_dir)
    rows = _label_rows(spark, data_dir).withColumn("_q", requests.web_query(F.col("title"), "info"))
    cards = search.extract_search_card(src.table("search_pages")).select(F.col("query").alias("_q"), "hint")
    j = rows.join(cards, "_q", "left")
    out = labels.reclassify_by_hint(j, F.coalesce(F.col("hint"), F.lit("")))
    return out.select("title", "genre", "subgenre")


def fold_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.fold_genres(_label_rows(spark, data_dir)).select("title", "genre", "subgenre")


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_quality_report(_label_rows(spark, data_dir), _src(spark, data_dir).table("label_rules"))


# ------------------------------------------------------------------- text


def _distinct_titles(spark, data_dir) -> DataFrame:
    return _cache_rows(spark, data_dir).select("title").distinct()


def clean_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_titles(spark, data_dir).select("title", text.clean_search_terms(F.col("title")).alias("terms"))


def clean_url_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_titles(spark, data_dir).select("title", text.clean_url_terms(F.col("title")).alias("terms"))


def clean_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cache_rows(spark, data_dir)
    return rows.select("title", "description", text.clean_free_text(F.col("description")).alias("clean"))


def tidy_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.tidy_text_fields(_cache_rows(spark, data_dir).select("title", "subgenre", "description"))


def normalize_age_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cache_rows(spark, data_dir)
    return rows.select("title", "age_rating", text.normalize_age_rating(F.col("age_rating")).alias("rating"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.sentinel_to_null(_label_rows(spark, data_dir))


def select_untranslated(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.select_untranslated(_cache_rows(spark, data_dir))


# --------------------------------------------------------------- catalogue


def parse_catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and result IDs per query and content type; malformed bodies written to quarantine."""
    src = _src(spark, data_dir)
    root = state_root(spark, data_dir, "catalog_search")
    store.write_partitions(catalog.search_quarantine(src.table("catalog_search")), f"{root}/quarantine", [])
    return catalog.parse_catalog_search(src.table("catalog_search"))


def parse_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    parsed = catalog.parse_catalog_items(src.table("catalog_items"))
    root = state_root(spark, data_dir, "catalog_items")
    bad = parsed.where(F.col("status") == "malformed").select("content_type", "content_id", "kind", "fetched_at")
    store.write_partitions(bad, f"{root}/quarantine", [])
    return parsed


def _matches(spark, data_dir) -> DataFrame:
    src = _src(spark, data_dir)
    return catalog.select_catalog_match(_misses(spark, data_dir), catalog.parse_catalog_search(src.table("catalog_search")))


def select_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matches(spark, data_dir)


def _matched_items(spark, data_dir) -> DataFrame:
    src = _src(spark, data_dir)
    chosen = _matches(spark, data_dir).where("matched").select("content_type", "content_id").distinct()
    wide = catalog.items_wide(catalog.parse_catalog_items(src.table("catalog_items")))
    return wide.join(chosen, ["content_type", "content_id"], "left_semi")


def extract_catalog_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.extract_catalog_details(_matched_items(spark, data_dir))


def map_genre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.map_genre_codes(extract_catalog_details(spark, data_dir))


def top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.top_cast(_matched_items(spark, data_dir))


def select_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.select_certification(_matched_items(spark, data_dir))


def catalogue_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _enrichment(spark, data_dir).catalogue
    return cat.where(~F.col("pending")).select(
        "title", "genre", "matched", "description", "thumbnail", "subgenre", "age_rating", "cast"
    )


def _unsettled_pairs(spark, data_dir) -> DataFrame:
    return _enrichment(spark, data_dir).rest


def build_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return requests.build_lookup_requests(_unsettled_pairs(spark, data_dir), src.table("catalog_search"), src.table("search_pages"))


def build_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return catalog.build_item_requests(_matches(spark, data_dir), catalog.parse_catalog_items(src.table("catalog_items")))


# -------------------------------------------------------------- web search


def extract_search_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.extract_search_card(_src(spark, data_dir).table("search_pages"))


def extract_search_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.extract_search_cast(_src(spark, data_dir).table("search_pages"))


def web_search_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    return enrich.web_search_enrichment(_misses(spark, data_dir).select("title", "genre"), src.table("search_pages"))


def coalesce_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with thumbnail and cast gaps filled from web search (keyed by listed genre)."""
    co = _enrichment(spark, data_dir).coalesced.where(~F.col("pending"))
    return co.select("title", F.col("listed_genre").alias("genre"), "thumbnail", "cast")


# ---------------------------------------------------------- language model


def _incomplete(spark, data_dir) -> DataFrame:
    settled = _enrichment(spark, data_dir).incomplete.where("settled")
    return settled.select("title", F.col("listed_genre").alias("genre"), "selected")


def select_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose lookups are all answered, by listed genre, and whether a field is still missing."""
    return _incomplete(spark, data_dir)


def build_fill_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _src(spark, data_dir)
    inc = _enrichment(spark, data_dir).incomplete
    ctx = labels.with_label_context(inc, src.table("label_rules"))
    return completion.build_fill_prompts(ctx, F.col("_allowed_map"))


def apply_fill_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = _enrichment(spark, data_dir).after_fill.where("selected")
    # A title listed under several genres gives one row, that of the first genre.
    first = F.min_by(F.struct(*SIX_FIELDS), F.coalesce("listed_genre", F.lit(""))).alias("first")
    return filled.groupBy("title").agg(first).select("title", "first.*")


def pending_fill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.pending_fill_requests(_incomplete(spark, data_dir), _src(spark, data_dir).table("llm_replies"))


def _catalogue_casts(spark, data_dir) -> DataFrame:
    return _enrichment(spark, data_dir).catalogue.where(~F.col("pending")).select("cast")


def build_translation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion.build_translation_prompts(_catalogue_casts(spark, data_dir))


def apply_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    casts = completion.select_untranslated(_catalogue_casts(spark, data_dir)).where("selected")
    casts = casts.where(F.size(completion.cast_names(F.col("cast"))) > 0)
    return completion.apply_translations(casts, _src(spark, data_dir).table("llm_replies"))


def enrich_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrichment(spark, data_dir).enriched


# ------------------------------------------------------- what was broadcast


def broadcast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of the feed with its real start and end."""
    timeline = broadcasts.broadcast_timeline(_schedule(spark, data_dir))
    return timeline.select("channel", "broadcast_date", "seq", "title", "episode", "starts_at", "ends_at")


def episode_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First showings and repeats of every episode."""
    return broadcasts.episode_showings(broadcasts.broadcast_timeline(_schedule(spark, data_dir)))


def title_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All broadcast titles with airing figures and cached metadata."""
    return broadcasts.title_catalogue(_schedule(spark, data_dir), cache.dedupe_title_cache(_cache_rows(spark, data_dir)))


def cast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and the broadcast titles they appear in."""
    return broadcasts.cast_index(title_catalogue(spark, data_dir))


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landing of a channel-day changed against the one before it."""
    return broadcasts.schedule_changes(_src(spark, data_dir).table("slot_feed"))


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata requests to send again."""
    return retries.retry_requests(*(_src(spark, data_dir).table(name) for name in rounds.LANDED))


def relabel_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored titles without the labels that clash with their genre."""
    stored = cache.dedupe_title_cache(_cache_rows(spark, data_dir)).select("title", "genre", "subgenre")
    return labels.relabel_cache(stored, _src(spark, data_dir).table("label_rules"))


# ------------------------------------------------------------- streaming


def stream_schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from airgrid.streaming.pages import run_page_stream

    root = state_root(spark, data_dir, "page_stream")
    # A one-character class makes the path a glob, which the file stream source accepts for a single file.
    return run_page_stream(spark, f"{data_dir.rstrip('/')}/schedule_pages.parque[t]", root, max_files_per_trigger=None)


__all__ = [name for name in dir() if not name.startswith("_")]
