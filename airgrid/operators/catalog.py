"""Film/TV catalogue enrichment from landed JSON responses.

Responses are rows (``catalog_search``: one per query and content type;
``catalog_items``: one per item and kind).  JSON is read with ``from_json``
into declared schemas and higher-order array functions; there is no Python
in this module.  All tables here are keyed by title or item, not by airing,
so their size follows the number of distinct titles rather than the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.labels import DRAMA, NEWS, VARIETY

# Public image host of the catalogue; a poster path is appended to it.
IMAGE_BASE = "https://image.tmdb.org/t/p/w500"

# Default rank overrides: titles whose catalogue item is result 1, not 0.
RANK_OVERRIDES = {"인간극장": 1}

# Genres that try the TV catalogue before films.
TV_FIRST_GENRES = [DRAMA, VARIETY, NEWS]

# Catalogue genre IDs and the subgenre labels they map to.
GENRE_CODES = {
    28: "액션", 12: "모험", 16: "애니메이션", 35: "코미디", 80: "스릴러", 99: "다큐멘터리",
    18: "드라마", 14: "판타지", 27: "공포", 9648: "미스터리", 10749: "로맨스", 878: "SF",
    10770: "드라마", 53: "스릴러", 10752: "액션", 37: "모험",
}

# English catalogue genre names and their labels, used only when no ID maps.
GENRE_NAMES = {
    "Action": "액션", "Thriller": "스릴러", "Comedy": "코미디", "Drama": "드라마", "Romance": "로맨스",
    "Fantasy": "판타지", "Science Fiction": "SF", "Mystery": "미스터리", "Animation": "애니메이션",
    "Horror": "공포", "Documentary": "다큐멘터리", "Adventure": "모험", "Talk": "토크쇼",
    "Reality": "버라이어티", "Sci-Fi & Fantasy": "판타지",
}

KINDS = ["detail", "credits", "ratings"]

_DETAIL = "struct<overview:string,poster_path:string,genres:array<string>>"
_GENRE = "struct<id:bigint,name:string>"
_CREDITS = "struct<cast:array<string>>"
_PERSON = "struct<name:string>"
_TV_RATINGS = "struct<results:array<struct<iso_3166_1:string,rating:string>>>"
_FILM_RATINGS = (
    "struct<results:array<struct<iso_3166_1:string,release_dates:array<struct<certification:string>>>>>"
)
_FAR = 9_000_000_000_000_000


def _latest_first(ts: Column) -> Column:
    return F.coalesce(-F.unix_micros(ts), F.lit(_FAR))


def _latest(df: DataFrame, keys: list[str], body: str) -> DataFrame:
    """Per key, the row with the greatest fetched_at; ties go to the smaller body, NULL last.

    The order and the wanted fields are one struct, so that each body is shuffled and sorted once.
    """
    row = F.struct(_latest_first(F.col("fetched_at")).alias("t"), F.col(body).isNull().alias("n"), body, "fetched_at")
    best = df.groupBy(*keys).agg(F.min(row).alias("x"))
    return best.select(*keys, "x.fetched_at", f"x.{body}")


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


# ------------------------------------------------------------- searches


def parse_catalog_search(search: DataFrame) -> DataFrame:
    """Per (query, content_type): status of the latest response and its result IDs."""
    latest = _latest(search, ["query", "content_type"], "body")
    results = F.from_json(F.col("body"), "struct<results:array<string>>")["results"]
    results_raw = F.get_json_object(F.col("body"), "$.results")
    is_list = results.isNotNull() & F.coalesce(F.startswith(F.ltrim(results_raw), F.lit("[")), F.lit(False))
    status = (
        F.when(F.col("body").isNull(), "failed")
        .when(~is_json_object(F.col("body")) | ~is_list, "malformed")
        .when(F.size(results) == 0, "empty")
        .otherwise("ok")
    )
    ids = F.filter(F.transform(results, lambda e: F.from_json(e, "struct<id:bigint>")["id"]), lambda x: x.isNotNull())
    return latest.withColumn("status", status).select(
        "query",
        "content_type",
        "status",
        F.when(F.col("status") == "ok", ids).otherwise(F.array().cast("array<bigint>")).alias("ids"),
        "fetched_at",
    )


def search_quarantine(search: DataFrame) -> DataFrame:
    """Malformed landed search responses, kept for inspection."""
    return (
        parse_catalog_search(search)
        .where(F.col("status") == "malformed")
        .select("query", "content_type", "fetched_at", F.lit("malformed").alias("reason"))
    )


def _type_order(genre: Column) -> Column:
    tv_first = genre.isin(TV_FIRST_GENRES)
    return F.when(tv_first, F.array(F.lit("tv"), F.lit("movie"))).otherwise(F.array(F.lit("movie"), F.lit("tv")))


def _candidates(pairs: DataFrame, parsed: DataFrame, rank_overrides: dict[str, int]) -> DataFrame:
    """Per (title, genre): ``cands``, the content types in try order with search state and item ID."""
    p = parsed.select(
        F.col("query").alias("title"),
        "content_type",
        F.struct("status", "ids").alias("r"),
    )
    j = pairs.select("title", "genre").join(p, "title", "left")
    per = j.groupBy("title", "genre").agg(
        F.first(F.when(F.col("content_type") == "tv", F.col("r")), ignorenulls=True).alias("tv"),
        F.first(F.when(F.col("content_type") == "movie", F.col("r")), ignorenulls=True).alias("movie"),
    )
    if rank_overrides:
        rank_map = F.create_map(*[F.lit(x) for kv in rank_overrides.items() for x in kv])
        rank = F.coalesce(F.try_element_at(rank_map, F.col("title")), F.lit(0))
    else:
        rank = F.lit(0)

    def cand(t: str) -> Column:
        r = F.col(t)
        usable = (r["status"] == "ok") & (F.size(r["ids"]) > 0)
        state = F.when(r.isNull(), "pending").when(usable, "ok").otherwise("skip")
        item = F.coalesce(F.get(r["ids"], rank), F.get(r["ids"], 0))
        return F.struct(F.lit(t).alias("content_type"), state.alias("state"), item.alias("content_id"))

    order = _type_order(F.col("genre"))
    cands = F.when(order[0] == "tv", F.array(cand("tv"), cand("movie"))).otherwise(F.array(cand("movie"), cand("tv")))
    return per.select("title", "genre", cands.alias("cands"))


def select_catalog_match(
    pairs: DataFrame, parsed: DataFrame, rank_overrides: dict[str, int] = RANK_OVERRIDES
) -> DataFrame:
    """Each pair's catalogue item: the first usable content type in genre order, or pending."""
    c = _candidates(pairs, parsed, rank_overrides)
    first = F.get(F.filter(F.col("cands"), lambda x: x["state"] != "skip"), 0)
    matched = F.coalesce(first["state"] == "ok", F.lit(False))
    return c.select(
        "title",
        "genre",
        matched.alias("matched"),
        F.coalesce(first["state"] == "pending", F.lit(False)).alias("pending"),
        F.when(matched, first["content_type"]).alias("content_type"),
        F.when(matched, first["content_id"]).alias("content_id"),
    )


# ---------------------------------------------------------------- items


def parse_catalog_items(items: DataFrame) -> DataFrame:
    """Latest response per (content_type, content_id, kind) with a status."""
    latest = _latest(items.where(F.col("kind").isin(KINDS)), ["content_type", "content_id", "kind"], "body")
    status = F.when(F.col("body").isNull(), "failed").when(~is_json_object(F.col("body")), "malformed").otherwise("ok")
    return latest.select("content_type", "content_id", "kind", status.alias("status"), "fetched_at", "body")


def items_wide(parsed_items: DataFrame) -> DataFrame:
    """One row per item with (status, body) of each kind; absent kinds are NULL."""
    aggs = [
        F.first(F.when(F.col("kind") == k, F.struct("status", "body")), ignorenulls=True).alias(k) for k in KINDS
    ]
    return parsed_items.groupBy("content_type", "content_id").agg(*aggs)


def detail_fields(body: Column, image_base: str = IMAGE_BASE) -> Column:
    """struct(description, thumbnail, genre_ids, genre_names) from a detail body."""
    d = F.from_json(body, _DETAIL)
    genres = F.transform(F.coalesce(d["genres"], F.array().cast("array<string>")), lambda g: F.from_json(g, _GENRE))
    poster = d["poster_path"]
    return F.struct(
        F.coalesce(d["overview"], F.lit("")).alias("description"),
        F.when(F.coalesce(poster, F.lit("")) != "", F.concat(F.lit(image_base), poster)).otherwise(F.lit("")).alias("thumbnail"),
        F.filter(F.transform(genres, lambda g: g["id"].cast("int")), lambda x: x.isNotNull()).alias("genre_ids"),
        F.transform(genres, lambda g: g["name"]).alias("genre_names"),
    )


def genre_subgenre(genre_ids: Column, genre_names: Column) -> Column:
    """Subgenre text from genre IDs (distinct, first-seen order), else from English names."""
    codes = F.create_map(*[F.lit(x) for kv in GENRE_CODES.items() for x in kv])
    names = F.create_map(*[F.lit(x) for kv in GENRE_NAMES.items() for x in kv])
    by_id = F.array_distinct(F.filter(F.transform(genre_ids, lambda i: F.try_element_at(codes, i)), lambda x: x.isNotNull()))
    by_name = F.filter(
        F.transform(F.coalesce(genre_names, F.array().cast("array<string>")), lambda n: F.try_element_at(names, n)),
        lambda x: x.isNotNull(),
    )
    return F.array_join(F.when(F.size(by_id) > 0, by_id).otherwise(by_name), ", ")


def cast_names(body: Column, n: int = 5) -> Column:
    """First ``n`` named cast members in list order, joined by ', '; '' when none."""
    c = F.from_json(body, _CREDITS)
    names = F.filter(
        F.transform(F.coalesce(c["cast"], F.array().cast("array<string>")), lambda p: F.from_json(p, _PERSON)["name"]),
        lambda x: x.isNotNull(),
    )
    return F.coalesce(F.array_join(F.slice(names, 1, n), ", "), F.lit(""))


def certification(content_type: Column, body: Column, country: str = "KR") -> Column:
    """Age certification for one country: TV first entry's rating; film last entry with one."""
    tv = F.from_json(body, _TV_RATINGS)["results"]
    tv_hit = F.get(F.filter(tv, lambda e: e["iso_3166_1"] == country), 0)
    film = F.from_json(body, _FILM_RATINGS)["results"]

    def certs(e):
        return F.filter(
            F.transform(F.coalesce(e["release_dates"], F.array().cast("array<struct<certification:string>>")), lambda r: r["certification"]),
            lambda c: c.isNotNull() & (c != ""),
        )

    film_hits = F.filter(film, lambda e: (e["iso_3166_1"] == country) & (F.size(certs(e)) > 0))
    last = F.try_element_at(film_hits, F.lit(-1))
    film_cert = F.get(certs(last), 0)
    return F.coalesce(F.when(content_type == "tv", tv_hit["rating"]).otherwise(film_cert), F.lit(""))


def extract_catalog_details(wide: DataFrame, image_base: str = IMAGE_BASE) -> DataFrame:
    ok = wide.where(F.col("detail.status") == "ok")
    return ok.withColumn("d", detail_fields(F.col("detail.body"), image_base)).select(
        "content_type", "content_id", "d.description", "d.thumbnail", "d.genre_ids", "d.genre_names"
    )


def map_genre_codes(details: DataFrame) -> DataFrame:
    return details.select("content_type", "content_id", genre_subgenre(F.col("genre_ids"), F.col("genre_names")).alias("subgenre"))


def top_cast(wide: DataFrame) -> DataFrame:
    ok = wide.where(F.col("credits.status") == "ok")
    return ok.select("content_type", "content_id", cast_names(F.col("credits.body")).alias("cast"))


def select_certification(wide: DataFrame, country: str = "KR") -> DataFrame:
    rated = wide.where(F.col("ratings").isNotNull())
    body = F.when(F.col("ratings.status") == "ok", F.col("ratings.body"))
    return rated.select("content_type", "content_id", certification(F.col("content_type"), body, country).alias("age_rating"))


# ------------------------------------------------------------ enrichment


def _read_items(wide: DataFrame, image_base: str, country: str) -> DataFrame:
    """Per item: the state of its detail (``detail_state``) and the five fields read from its responses (``item``)."""
    d = detail_fields(F.col("detail.body"), image_base)
    rated = F.when(F.col("ratings.status") == "ok", F.col("ratings.body"))
    fields = F.struct(
        d["description"].alias("description"),
        d["thumbnail"].alias("thumbnail"),
        genre_subgenre(d["genre_ids"], d["genre_names"]).alias("subgenre"),
        certification(F.col("content_type"), rated, country).alias("age_rating"),
        F.when(F.col("credits.status") == "ok", cast_names(F.col("credits.body"))).otherwise(F.lit("")).alias("cast"),
    )
    state = F.when(F.col("detail").isNull(), "pending").when(F.col("detail.status") == "ok", "ok").otherwise("skip")
    return wide.select("content_type", "content_id", state.alias("detail_state"), fields.alias("item"))


def catalogue_enrichment(
    pairs: DataFrame,
    parsed_search: DataFrame,
    wide: DataFrame,
    rank_overrides: dict[str, int] = RANK_OVERRIDES,
    image_base: str = IMAGE_BASE,
    country: str = "KR",
) -> DataFrame:
    """Five catalogue fields per pair; a failed detail moves on to the next content type.

    Returns every pair with ``pending`` (a response still to land) and
    ``matched``; unmatched settled pairs carry '' in all five fields.
    ``content_type`` and ``content_id`` name the item in use or waited for.
    """
    c = _candidates(pairs, parsed_search, rank_overrides)
    ex = c.select("title", "genre", F.posexplode("cands").alias("pos", "cand")).select(
        "title", "genre", "pos", "cand.*"
    )
    # Items are read before the join: many titles may share one, and its responses are far longer than its fields.
    items = _read_items(wide, image_base, country)
    # Candidates without an item match nothing; in the join they would all meet in one task.
    known = ex.where(F.col("content_id").isNotNull()).join(items, ["content_type", "content_id"], "left")
    j = known.unionByName(ex.where(F.col("content_id").isNull()), allowMissingColumns=True)
    state = F.when(F.col("state") == "ok", F.coalesce("detail_state", F.lit("pending"))).otherwise(F.col("state"))
    fields = F.struct(state.alias("state"), "content_type", "content_id", "item")
    live = state != "skip"
    best = j.groupBy("title", "genre").agg(F.min_by(F.when(live, fields), F.when(live, F.col("pos"))).alias("b"))
    matched = F.coalesce(F.col("b.state") == "ok", F.lit(False))
    pending = F.coalesce(F.col("b.state") == "pending", F.lit(False))
    out = best.select(
        "title", "genre", matched.alias("matched"), pending.alias("pending"), "b.content_type", "b.content_id",
        *[F.when(matched, F.col(f"b.item.{f}")).otherwise(F.lit("")).alias(f) for f in ["description", "thumbnail", "subgenre", "age_rating", "cast"]],
    )
    return out


# -------------------------------------------------------------- requests


def build_item_requests(matches: DataFrame, parsed_items: DataFrame) -> DataFrame:
    """Detail, credits and ratings requests for matched items that have not landed."""
    reqs = matches.where("matched").select(
        "content_type", "content_id", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    )
    landed = parsed_items.select("content_type", "content_id", "kind")
    return reqs.join(landed, ["content_type", "content_id", "kind"], "left_anti").distinct()
