"""Genre hints, thumbnails and cast names from stored web-search pages.

Search result pages need ancestor and child matching, which regular
expressions cannot do reliably, so each page is parsed by a small tree
builder (``airgrid.functions.html``) inside ``mapInPandas``.  Spark picks the
latest fetch per (query, kind) first with a map-side combining aggregate, so
each page is parsed once, in parallel across tasks, and Arrow batches carry
the rows to and from Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions import html as H

_FAR = 9_000_000_000_000_000

OUT_SCHEMA = "query string, kind string, hint string, thumbnail string, cast string"

THUMBNAIL_PATH = [
    (H.tag("*", id="main_pack"), "descendant"),
    (H.class_contains("div", "_broadcast_button_scroller"), "descendant"),
    (H.tag("div", "cm_content_wrap", "_broadcast_normal_total"), "descendant"),
    (H.first_child_element(H.tag("div")), "child"),
    (H.tag("div", "detail_info"), "descendant"),
    (H.tag("a"), "descendant"),
    (H.tag("img"), "descendant"),
]

CAST_PRIMARY_PATH = [
    (H.tag("*", id="main_pack"), "descendant"),
    (
        H.tag(
            "div", "sc_new", "_kgs_broadcast", "cs_common_module", "_broadcast_button_scroller",
            "case_normal", "color_13",
        ),
        "child",
    ),
    (H.tag("div", "cm_content_wrap", "_broadcast_normal_total"), "child"),
    (H.tag("div"), "child"),
    (H.tag("div", "list_image_info", "_content"), "child"),
    (H.tag("ul"), "child"),
    (H.tag("li"), "child"),
    (H.tag("div"), "child"),
    (H.tag("div"), "child"),
    (H.tag("span"), "child"),
    (H.tag("a"), "child"),
]

CAST_BACKUP_PATH = [
    (H.tag("*", id="main_pack"), "descendant"),
    (H.tag("div", "cm_content_wrap", "_broadcast_normal_total"), "descendant"),
    (H.tag("ul"), "descendant"),
    (H.tag("li"), "descendant"),
    (H.tag("div"), "descendant"),
    (H.tag("div"), "descendant"),
    (H.tag("strong"), "descendant"),
    (H.tag("a"), "descendant"),
]

MAX_CAST = 5


def card_fields(html: str | None) -> tuple[str, str]:
    """(hint, thumbnail) of an info page; each '' when absent."""
    if html is None:
        return "", ""
    root = H.parse(html)
    hint = ""
    box = H.first(root.iter(), lambda el: el.tag == "div" and "sub_title" in el.classes)
    if box is not None:
        span = H.first(box.iter(), H.tag("span"))
        if span is not None:
            hint = span.text().strip()
    img = H.first(root.iter(), lambda el: H.matches_path(el, THUMBNAIL_PATH))
    thumb = img.attrs.get("src", "") if img is not None else ""
    return hint, thumb


def cast_field(html: str | None, limit: int = MAX_CAST) -> str:
    """Up to ``limit`` stripped anchor texts from the primary list, else the backup list."""
    if html is None:
        return ""
    root = H.parse(html)
    for path in (CAST_PRIMARY_PATH, CAST_BACKUP_PATH):
        names = [el.text().strip() for el in root.iter() if el.tag == "a" and H.matches_path(el, path)]
        if names:
            return ", ".join(names[:limit])
    return ""


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        hints, thumbs, casts = [], [], []
        for kind, html in zip(pdf["kind"], pdf["html"]):
            h = None if html is None or (isinstance(html, float)) else html
            if kind == "info":
                hint, thumb = card_fields(h)
                hints.append(hint)
                thumbs.append(thumb)
                casts.append(None)
            else:
                hints.append(None)
                thumbs.append(None)
                casts.append(cast_field(h))
        yield pd.DataFrame(
            {"query": pdf["query"], "kind": pdf["kind"], "hint": hints, "thumbnail": thumbs, "cast": casts}
        )


def latest_search_pages(pages: DataFrame, kinds: list[str]) -> DataFrame:
    """Per (query, kind): the greatest fetched_at; ties to the smaller html, NULL last."""
    order = F.struct(
        F.coalesce(-F.unix_micros("fetched_at"), F.lit(_FAR)).alias("t"),
        F.col("html").isNull().alias("n"),
        F.col("html").alias("h"),
    )
    best = (
        pages.where(F.col("kind").isin(kinds) & F.col("query").isNotNull())
        .groupBy("query", "kind")
        .agg(F.min_by(F.col("html"), order).alias("html"))
    )
    return best


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Hint and thumbnail of every info page, cast of every cast page (latest fetch each)."""
    return latest_search_pages(pages, ["info", "cast"]).mapInPandas(_extract, OUT_SCHEMA)


def extract_search_card(pages: DataFrame) -> DataFrame:
    parsed = parse_search_pages(pages.where(F.col("kind") == "info"))
    return parsed.select("query", "hint", "thumbnail")


def extract_search_cast(pages: DataFrame) -> DataFrame:
    parsed = parse_search_pages(pages.where(F.col("kind") == "cast"))
    return parsed.select("query", "cast")
