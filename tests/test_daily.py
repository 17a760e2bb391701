"""The daily load: cache upsert laws and restart-safe reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airgrid.operators import cache
from airgrid.plans import daily, store

D = dt.date(2026, 1, 6)
CACHE = (
    "title string, genre string, subgenre string, description string, thumbnail string, "
    "age_rating string, cast string, updated_on date"
)
AIRINGS = (
    "channel string, seq bigint, title string, genre string, subgenre string, description string, "
    "thumbnail string, age_rating string, cast string"
)
RULES = (
    "priority int, match_kind string, keywords array<string>, genre string, subgenre string, "
    "description string, thumbnail string, age_rating string, cast string"
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_laws(spark):
    old = spark.createDataFrame([
        ("a", "드라마", "s", "d", "", "", "", dt.date(2026, 1, 1)),
        ("a", "예능", "s", "d", "", "", "", dt.date(2026, 1, 2)),
        ("b", "보도", "", "", "", "", "", None),
    ], CACHE)
    airings = spark.createDataFrame([
        ("X[1]", 1, "a", "영화", "x", "new", "", "", ""),
        ("Y[2]", 3, "a", "영화", "y", "newer", "", "", ""),
        ("X[1]", 2, "c", "예능", "", "", "", "", ""),
    ], AIRINGS)
    rules = spark.createDataFrame([(1, "keyword", ["C"], "보도", "뉴스", "kw", "", "전체 이용가", None)], RULES)
    once = cache.upsert_cache(old, airings, D, rules)
    got = {r.title: r for r in once.collect()}
    assert sorted(got) == ["a", "b", "c"]
    assert got["a"].description == "newer" and got["a"].updated_on == D
    assert got["b"].updated_on is None
    assert (got["c"].genre, got["c"].description, got["c"].cast) == ("보도", "kw", "")
    twice = cache.upsert_cache(once, airings, D, rules)
    assert _rows(twice) == _rows(once)


def test_refresh_day_rerun_gives_the_same_rows(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    day = daily.feed_dates(daily.Sources(spark, data))[1]
    root = str(tmp_path / "state")
    first = daily.refresh_day(spark, data, day, root).collect()
    listing = _rows(spark.read.schema(store.LISTING_DDL).parquet(f"{root}/listings"))
    snap = _rows(store.read_cache_snapshot(spark, f"{root}", day))
    again = daily.refresh_day(spark, data, day, root).collect()
    assert first == again
    assert _rows(spark.read.schema(store.LISTING_DDL).parquet(f"{root}/listings")) == listing
    assert _rows(store.read_cache_snapshot(spark, f"{root}", day)) == snap
    ids = spark.read.schema(store.LISTING_DDL).parquet(f"{root}/listings").agg(
        F.count(F.lit(1)), F.countDistinct("program_id"), F.min("program_id"), F.max("program_id")
    ).first()
    assert ids[0] == ids[1] == first[0]["slots"]
    assert (ids[2], ids[3]) == (first[0]["first_id"], first[0]["last_id"])
