"""Requests to send again because their latest response can't be used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.text import strip_ws
from airgrid.operators import catalog

KEY = ["kind", "content_type", "subject"]


def retry_requests(searches: DataFrame, items: DataFrame, pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Per request whose latest response is missing, blank or malformed: its responses so far and the last try.

    A search without results is an answer.  A later usable response ends the retries.
    """
    def shaped(rows: DataFrame, kind: Column, content_type: Column, subject: str, *more: str) -> DataFrame:
        return rows.select(kind.alias("kind"), content_type.alias("content_type"), F.col(subject).cast("string").alias("subject"), *more)

    none, kind = F.lit(None).cast("string"), F.col("kind")
    sources = [
        (searches, F.lit("catalog_search"), F.col("content_type"), "query", catalog.parse_catalog_search),
        (items.where(kind.isin(catalog.KINDS)), kind, F.col("content_type"), "content_id", catalog.parse_catalog_items),
    ]
    tried = [shaped(rows, k, t, s, "fetched_at") for rows, k, t, s, _ in sources]
    bad = [shaped(parse(rows).where(F.col("status").isin("failed", "malformed")), k, t, s) for rows, k, t, s, parse in sources]
    for rows, subject, body, kinds in ((pages, "query", "html", ["info", "cast"]), (replies, "subject", "reply", ["fill", "translate"])):
        rows = rows.where(kind.isin(kinds))
        latest = catalog._latest(rows, [subject, "kind"], body)
        tried.append(shaped(rows, kind, none, subject, "fetched_at"))
        bad.append(shaped(latest.where(F.coalesce(strip_ws(F.col(body)), F.lit("")) == ""), kind, none, subject))
    attempts = reduce(DataFrame.union, tried).groupBy(*KEY).agg(
        F.count_distinct("fetched_at").alias("attempts"), F.max("fetched_at").alias("last_try")
    )
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in KEY]
    return attempts.alias("a").join(reduce(DataFrame.union, bad).alias("b"), same, "left_semi")
