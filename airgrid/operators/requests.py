"""Request tables for the outside fetcher: schedule pages and lookups.

Fetching is not done here.  Each function emits the requests still needed,
left-anti-joined against what has already landed, so an outside fetcher can
work through them and a rerun asks only for what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions import text

# Weekday names, Monday first, as shown on schedule pages.
WEEKDAYS = ["월", "화", "수", "목", "금", "토", "일"]

WEB_KINDS = {"info": " 정보", "cast": " 출연진"}
CONTENT_TYPES = ["tv", "movie"]


def build_schedule_requests(channels: DataFrame, run_date, offsets: list[int] = (0,)) -> DataFrame:
    """Every channel paired with run_date + each distinct offset, with date text and label."""
    offs = sorted(set(int(o) for o in offsets))
    day = F.date_add(F.lit(run_date).cast("date"), F.col("_off"))
    reqs = channels.select("channel", F.explode(F.array(*[F.lit(o) for o in offs])).alias("_off"))
    label = F.concat(
        F.month(day).cast("string"), F.lit("월 "),
        F.dayofmonth(day).cast("string"), F.lit("일 ("),
        F.get(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(day)), F.lit(")"),
    )
    return reqs.select(
        "channel",
        day.alias("broadcast_date"),
        F.date_format(day, "yyyy-MM-dd").alias("date_text"),
        label.alias("date_label"),
    )


def missing_schedule_days(
    channels: DataFrame, feed: DataFrame, pages: DataFrame, run_date, offsets: list[int] = (0,)
) -> DataFrame:
    """Requested channel-days with no feed row and no usable page, with their failed-fetch counts."""
    day = ["channel", "broadcast_date"]
    reqs = build_schedule_requests(channels, run_date, offsets).select(*day)
    have_feed = feed.select(*day).distinct()
    have_page = pages.where(F.col("html").isNotNull()).select(*day).distinct()
    failed = pages.where(F.col("html").isNull()).groupBy(*day).agg(F.count(F.lit(1)).alias("failed_fetches"))
    missing = reqs.join(have_feed, day, "left_anti").join(have_page, day, "left_anti")
    return missing.join(failed, day, "left").select(
        *day, F.coalesce("failed_fetches", F.lit(0)).cast("bigint").alias("failed_fetches")
    ).distinct()


def web_query(title, kind: str):
    """Search query for a title: cleaned again, plus the kind's suffix."""
    return F.concat(text.clean_title(title), F.lit(WEB_KINDS[kind]))


def build_lookup_requests(pairs: DataFrame, catalog_search: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Catalogue searches per content type and web searches per kind, minus those landed."""
    titles = pairs.select("title").where(F.col("title").isNotNull()).distinct()
    cat = titles.select(
        F.lit("catalog_search").alias("kind"),
        F.explode(F.array(*[F.lit(t) for t in CONTENT_TYPES])).alias("content_type"),
        F.col("title").alias("query"),
    )
    cat_landed = catalog_search.select("query", "content_type").distinct()
    cat = cat.join(cat_landed, ["query", "content_type"], "left_anti")
    # The kinds are added to the title before it is cleaned, in a column of its own: once for all of them.
    suffixes = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(s).alias("suffix")) for k, s in WEB_KINDS.items()])
    web = titles.select(text.clean_title(F.col("title")).alias("_clean")).distinct().select("_clean", F.explode(suffixes).alias("r"))
    web = web.select("r.kind", F.lit(None).cast("string").alias("content_type"), F.concat("_clean", "r.suffix").alias("query"))
    web_landed = search_pages.select("query", "kind").distinct()
    web = web.join(web_landed, ["query", "kind"], "left_anti")
    reqs = cat.select("kind", "content_type", "query").unionByName(web.select("kind", "content_type", "query"))
    return reqs.distinct().withColumn("url_query", text.url_quote(F.col("query")))
