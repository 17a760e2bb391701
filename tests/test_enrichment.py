"""Enrichment over responses that land in rounds, on invented titles and responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airgrid.operators import catalog
from airgrid.operators.enrich import Enrichment
from airgrid.sources.tables import empty_table

T = dt.datetime(2026, 1, 5)
PAGE = '<html><body><img src="http://x/p.jpg"></body></html>'


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up responses: the series' detail failed, so the film of the same name is used."""
    def table(name, rows):
        return spark.createDataFrame(rows, empty_table(spark, name).schema)

    detail = {"overview": "두 번째 후보의 설명", "poster_path": "/p.jpg", "genres": [{"id": 18, "name": "Drama"}]}
    ratings = {"results": [{"iso_3166_1": "KR", "release_dates": [{"certification": "15"}]}]}
    return {
        "catalog_search": table("catalog_search", [
            ("달빛", kind, T, json.dumps({"results": [{"id": i}]})) for kind, i in (("tv", 1), ("movie", 2))
        ]),
        "catalog_items": table("catalog_items", [
            ("tv", 1, "detail", T, None), ("tv", 1, "credits", T, None), ("tv", 1, "ratings", T, None),
            ("movie", 2, "detail", T, json.dumps(detail)), ("movie", 2, "ratings", T, json.dumps(ratings)),
            ("movie", 2, "credits", T, json.dumps({"cast": [{"name": "Jane Doe", "order": 0}]})),
        ]),
        "search_pages": table("search_pages", [(f"달빛 {word}", kind, T, PAGE) for word, kind in (("정보", "info"), ("출연진", "cast"))]),
        "llm_replies": table("llm_replies", [
            ("Jane Doe", "translate", T, "제인 도"), ("달빛", "fill", T, "서브장르: 로맨스\n연령등급: 15세 이상"),
        ]),
    }


def start(spark, genre="드라마"):
    misses = spark.createDataFrame([("달빛", genre)], "title string, genre string")
    return misses, empty_table(spark, "title_overrides"), empty_table(spark, "label_rules")


def test_candidates_without_an_item_stay_out_of_the_item_join(spark):
    """They have no key, so a join would collect them all in one task."""
    pairs = spark.range(1_000).select(F.concat(F.lit("title "), "id").alias("title"), F.lit("영화").alias("genre"))
    parsed = catalog.parse_catalog_search(empty_table(spark, "catalog_search"))
    wide = catalog.items_wide(catalog.parse_catalog_items(empty_table(spark, "catalog_items")))
    out = catalog.catalogue_enrichment(pairs, parsed, wide)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "isnotnull(content_id" in plan
    assert out.where("pending").count() == 1_000


def test_item_join_carries_fields_not_responses(spark, stored):
    """Responses are far longer than the fields read from them, and many titles may share an item."""
    pairs = spark.createDataFrame([("달빛", "드라마")], "title string, genre string")
    wide = catalog.items_wide(catalog.parse_catalog_items(stored["catalog_items"]))
    out = catalog.catalogue_enrichment(pairs, catalog.parse_catalog_search(stored["catalog_search"]), wide)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.rindex("Join LeftOuter, ((content_type")]
    assert "from_json" not in above
    assert [(r.content_id, r.description, r.age_rating, r.cast) for r in out.collect()] == [(2, "두 번째 후보의 설명", "15", "Jane Doe")]


def test_latest_response_is_shuffled_once(spark, stored):
    latest = catalog.parse_catalog_items(stored["catalog_items"])
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "min_by" not in plan  # it would carry each body twice: as the value and to order by
