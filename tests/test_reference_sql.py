"""Jobs compared with their reference SQL, run by DuckDB over the same tables.

Both run over a whole data folder: the sf0.01 tables and the small folder of
odd rows (NULLs, repeated rows and repeated keys).
"""

import datetime as dt
import os

import duckdb
import pytest

from airgrid import jobs
from airgrid.operators import broadcast_sql
from airgrid.operators import reference_sql as ref

CASES = [
    ("broadcast_timeline", broadcast_sql.TIMELINE_SQL),
    ("title_catalogue", broadcast_sql.TITLE_CATALOGUE_SQL),
    ("cast_index", broadcast_sql.CAST_INDEX_SQL),
    ("schedule_changes", broadcast_sql.SCHEDULE_CHANGES_SQL),
    ("ingest_slot_feed", ref.LATEST_LANDING_SQL),
    ("quarantine_channel_days", ref.CHANNEL_DAY_VERDICT_SQL),
    ("drop_off_air", ref.ON_AIR_SLOTS_SQL),
    ("map_genre", ref.STANDARD_GENRE_SQL),
    ("derive_runtime", ref.SLOT_RUNTIME_SQL),
    ("derive_channel_name", ref.CHANNEL_NAME_SQL),
    ("dedupe_title_cache", ref.UNIQUE_CACHE_SQL),
    ("merge_adjacent_slots", ref.MERGED_SLOTS_SQL),
    ("extract_episode", ref.EPISODE_SQL),
    ("sort_listings", ref.LISTING_ORDER_SQL),
    ("allowed_labels", ref.ALLOWED_LABELS_SQL),
    ("normalize_age_rating", ref.AGE_RATING_SQL),
    ("sentinel_to_null", ref.SENTINEL_FREE_SQL),
    ("select_untranslated", ref.UNTRANSLATED_CAST_SQL),
    ("clean_titles", ref.CLEAN_TITLE_SQL),
    ("build_schedule", ref.SCHEDULE_SQL),
    ("lookup_cache", ref.CACHE_LOOKUP_SQL),
    ("find_cache_misses", ref.CACHE_MISS_SQL),
    ("cache_hit_rate", ref.HIT_RATE_SQL),
    ("apply_exact_overrides", ref.EXACT_OVERRIDE_SQL),
    ("apply_keyword_overrides", ref.KEYWORD_OVERRIDE_SQL),
    ("apply_genre_defaults", ref.SPORTS_DEFAULTS_SQL),
    ("clean_search_terms", ref.SEARCH_TERMS_SQL),
    ("clean_url_terms", ref.URL_TERMS_SQL),
    ("clean_free_text", ref.FREE_TEXT_SQL),
    ("tidy_text_fields", ref.TIDY_FIELDS_SQL),
    ("keep_allowed_labels", ref.KEPT_LABELS_SQL),
    ("fold_genres", ref.FOLDED_GENRES_SQL),
    ("drop_forbidden_labels", ref.FILM_LABELS_SQL),
    ("drop_conflicting_labels", ref.CONFLICTING_LABELS_SQL),
    ("classify_by_keywords", ref.KEYWORD_GUESS_SQL),
    ("fallback_label", ref.FALLBACK_LABEL_SQL),
    ("label_quality_report", ref.LABEL_REPORT_SQL),
    ("build_schedule_requests", ref.SCHEDULE_REQUESTS_SQL),
    ("parse_catalog_items", ref.ITEM_BODIES_SQL),
    ("parse_catalog_search", ref.SEARCH_RESULTS_SQL),
    ("select_catalog_match", ref.CATALOG_MATCH_SQL),
    ("top_cast", ref.TOP_CAST_SQL),
    ("extract_catalog_details", ref.CATALOG_DETAILS_SQL),
    ("select_certification", ref.CERTIFICATION_SQL),
    ("map_genre_codes", ref.GENRE_CODES_SQL),
    ("missing_schedule_days", ref.MISSING_DAYS_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return repr([_norm(x) for x in v])
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _key(row):
    return tuple((v is not None, v or "") for v in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    got_cols, got = spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = duckdb_rows(folder, sql)
    assert got_cols == want_cols
    assert len(got) == len(want)
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
