"""Enrichment of missed titles: every source merged into the six fields.

The unit is the distinct (title, genre) pair of cache misses, so the work
grows with new titles, not with airings.  Sources are landed tables keyed by
query, item or subject; each is reduced to one row per key with map-side
combining aggregates and joined to the pairs on that key.  The order of the
steps is the specification:

1. curated exact-title rules, then sports defaults, settle a pair at once;
2. catalogue: matched item, overview, poster, genre labels, rating, cast;
3. web search: thumbnail gap filled, genre hint read;
4. the hint (or a music genre) may overwrite genre and subgenre, and films
   lose forbidden labels;
5. an all-Latin cast is replaced by its landed translation;
6. a blank or sentinel cast takes the web-search cast;
7. conflicting labels are dropped and the subgenre repaired;
8. pairs still missing a field take the landed fill reply, then the
   subgenre is repaired again with the new genre;
9. description tidied, rating normalised, genres folded.

A pair whose needed response has not landed yet is ``pending``: it is kept
with its listed genre and NULL fields so listing IDs never shift, and it is
never written to the cache.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid import SENTINEL
from airgrid.functions import labels as L
from airgrid.functions import text
from airgrid.operators import cache, catalog, completion, labels, requests
from airgrid.sources import search
from airgrid.sources.tables import SIX_FIELDS

PAIR = ["title", "genre"]
FIVE = ["subgenre", "description", "thumbnail", "age_rating", "cast"]


def web_search_enrichment(pairs: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per pair: hint, thumbnail and cast from its web-search pages, with landed flags."""
    parsed = search.parse_search_pages(search_pages)
    info = parsed.where(F.col("kind") == "info").select(
        F.col("query").alias("_qi"), F.col("hint").alias("hint"), F.col("thumbnail").alias("s_thumbnail"), F.lit(True).alias("info_landed")
    )
    casts = parsed.where(F.col("kind") == "cast").select(
        F.col("query").alias("_qc"), F.col("cast").alias("s_cast"), F.lit(True).alias("cast_landed")
    )
    keyed = pairs.select(
        *PAIR,
        requests.web_query(F.col("title"), "info").alias("_qi"),
        requests.web_query(F.col("title"), "cast").alias("_qc"),
    )
    j = keyed.join(info, "_qi", "left").join(casts, "_qc", "left")
    return j.select(
        *PAIR,
        F.coalesce("hint", F.lit("")).alias("hint"),
        F.coalesce("s_thumbnail", F.lit("")).alias("thumbnail"),
        F.coalesce("s_cast", F.lit("")).alias("cast"),
        F.coalesce("info_landed", F.lit(False)).alias("info_landed"),
        F.coalesce("cast_landed", F.lit(False)).alias("cast_landed"),
    )


def _settled(misses: DataFrame, overrides: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(overridden pairs, sports pairs, pairs needing lookups); the first two carry ``listed_genre``."""
    keyed = misses.select(*PAIR).withColumn("listed_genre", F.col("genre"))
    ov = cache.apply_exact_overrides(keyed, overrides)
    overridden = ov.where("overridden").select("title", "listed_genre", *SIX_FIELDS)
    base = ov.where(~F.col("overridden")).select("title", F.col("listed_genre").alias("genre"))
    sports = cache.apply_genre_defaults(base).withColumn("listed_genre", F.col("genre"))
    rest = base.where(~F.coalesce(F.col("genre") == cache.SPORTS, F.lit(False)))
    return overridden, sports, rest


def cast_after_translation(cast: Column, translated: Column, t_pending: Column) -> Column:
    """An all-Latin cast becomes its translation ('' when it names nobody)."""
    needs = cast.isNotNull() & (cast != "") & text.all_ascii(cast)
    names = completion.cast_names(cast)
    return (
        F.when(needs & (F.size(names) == 0), F.lit(""))
        .when(needs & ~F.coalesce(t_pending, F.lit(True)), translated)
        .otherwise(cast)
    )


class Enrichment:
    """The enrichment of missed titles as a graph of tables.

    Each table is built when it is first asked for, with those it needs and no
    others, so a job that lists requests never runs the later steps.

    ``cut`` materialises a table that later steps read more than once (the
    pairs before translation and the pairs before the fill); a reliable
    checkpoint there keeps the plan small and makes a lost executor recompute
    only the last step.  Without it the plan stays lazy.
    """

    def __init__(
        self,
        misses: DataFrame,
        overrides: DataFrame,
        label_rules: DataFrame,
        catalog_search: DataFrame,
        catalog_items: DataFrame,
        search_pages: DataFrame,
        llm_replies: DataFrame,
        rank_overrides: dict[str, int] = catalog.RANK_OVERRIDES,
        image_base: str = catalog.IMAGE_BASE,
        country: str = "KR",
        cut: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.misses, self.overrides, self.label_rules = misses, overrides, label_rules
        self.search_bodies, self.item_bodies = catalog_search, catalog_items
        self.search_pages, self.llm_replies = search_pages, llm_replies
        self.options = (rank_overrides, image_base, country)
        self.cut = cut or (lambda d: d)

    @cached_property
    def settled(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return _settled(self.misses, self.overrides)

    @property
    def rest(self) -> DataFrame:
        """Pairs that need lookups."""
        return self.settled[2]

    @cached_property
    def parsed_search(self) -> DataFrame:
        return catalog.parse_catalog_search(self.search_bodies)

    @cached_property
    def parsed_items(self) -> DataFrame:
        return catalog.parse_catalog_items(self.item_bodies)

    @cached_property
    def catalogue(self) -> DataFrame:
        return catalog.catalogue_enrichment(self.rest, self.parsed_search, catalog.items_wide(self.parsed_items), *self.options)

    @cached_property
    def merged(self) -> DataFrame:
        """Catalogue and web search together, genres reclassified and films without forbidden labels."""
        w = web_search_enrichment(self.rest, self.search_pages).select(
            *PAIR, "hint", F.col("thumbnail").alias("w_thumbnail"), F.col("cast").alias("w_cast"), "info_landed", "cast_landed"
        )
        df = self.catalogue.join(w, PAIR, "left")
        df = df.withColumn(
            "thumbnail", F.when(F.coalesce(F.col("thumbnail"), F.lit("")) != "", F.col("thumbnail")).otherwise(F.col("w_thumbnail"))
        )
        hinted = L.reclassify(F.coalesce("hint", F.lit("")), F.col("genre"), F.col("subgenre"))
        df = df.withColumn("listed_genre", F.col("genre")).withColumn("_gs", hinted)
        df = df.withColumn("genre", F.col("_gs.genre")).withColumn("subgenre", F.col("_gs.subgenre")).drop("_gs")
        df = labels.with_label_context(df, self.label_rules)
        df = df.withColumn("subgenre", L.drop_forbidden(F.col("genre"), F.col("subgenre"), labels.allowed_for(F.lit(L.VARIETY))))
        return self.cut(labels.drop_context(df))

    @cached_property
    def translated(self) -> DataFrame:
        """Latin-script casts replaced by their landed translations; only rows that have one are joined."""
        latin = F.coalesce((F.col("cast") != "") & text.all_ascii(F.col("cast")), F.lit(False))
        foreign = self.merged.where(latin)
        tr = completion.apply_translations(foreign.select("cast"), self.llm_replies).select(
            F.col("cast").alias("_tc"), F.col("translated").alias("_tr"), F.col("pending").alias("_tp")
        )
        df = foreign.join(tr, foreign["cast"] == tr["_tc"], "left")
        named = F.size(completion.cast_names(F.col("cast"))) > 0
        df = df.withColumn("translation_pending", named & F.coalesce("_tp", F.lit(True)))
        df = df.withColumn("cast", cast_after_translation(F.col("cast"), F.col("_tr"), F.col("_tp"))).drop("_tc", "_tr", "_tp")
        return df.unionByName(self.merged.where(~latin).withColumn("translation_pending", F.lit(False)))

    @cached_property
    def coalesced(self) -> DataFrame:
        """Missing casts taken from web search."""
        cast_gap = text.is_blank(F.col("cast")) | (F.col("cast") == SENTINEL)
        df = self.translated.withColumn("cast_search_pending", cast_gap & ~F.col("cast_landed"))
        return df.withColumn("cast", F.when(cast_gap & (F.col("w_cast") != ""), F.col("w_cast")).otherwise(F.col("cast")))

    def _repair(self, df: DataFrame, texts: DataFrame | None = None) -> DataFrame:
        repaired = labels.repair_labels(df, self.label_rules, F.col("hint"), texts)
        return repaired.withColumn("subgenre", F.col("repaired")).drop("repaired")

    @cached_property
    def incomplete(self) -> DataFrame:
        """All looked-up pairs with repaired labels, and which of them go to the language model."""
        df = labels.drop_conflicting_labels(self.coalesced, self.label_rules)
        # A prompt waits until every lookup of its title is answered, or it would ask for what is still to come.
        waiting = F.col("pending") | ~F.col("info_landed") | F.col("translation_pending") | F.col("cast_search_pending")
        df = completion.select_incomplete(self._repair(df, self.merged)).withColumn("settled", ~waiting)
        return self.cut(df.withColumn("selected", F.col("selected") & F.col("settled")))

    @cached_property
    def after_fill(self) -> DataFrame:
        filled = completion.apply_fill_replies(self.incomplete.where("selected"), self.llm_replies)
        return self._repair(filled).unionByName(self.incomplete.where(~F.col("selected")).withColumn("answered", F.lit(False)))

    @cached_property
    def enriched(self) -> DataFrame:
        """Six fields per pair, with ``pending`` and the settling ``source``."""
        df = self.after_fill.withColumn("description", text.tidy_description(F.col("description")))
        df = df.withColumn("age_rating", text.normalize_age_rating(F.col("age_rating")))
        df = df.withColumn("_gs", L.fold(F.col("genre"), F.col("subgenre")))
        df = df.withColumn("genre", F.col("_gs.genre")).withColumn("subgenre", F.col("_gs.subgenre")).drop("_gs")
        looked_up = df.withColumn("pending", ~F.col("settled") | (F.col("selected") & ~F.col("answered")))

        known = [F.when(~F.col("pending"), F.col(f)).alias(f) for f in SIX_FIELDS if f != "genre"]
        genre = F.when(F.col("pending"), F.col("listed_genre")).otherwise(F.col("genre")).alias("genre")
        enriched = looked_up.select("title", "listed_genre", genre, *known, "pending", F.lit("lookup").alias("source"))
        for fixed, source in zip(self.settled, ("override", "sports")):
            enriched = enriched.unionByName(
                fixed.select("title", "listed_genre", *SIX_FIELDS, F.lit(False).alias("pending"), F.lit(source).alias("source"))
            )
        return enriched


def enrich_titles(misses: DataFrame, overrides, label_rules, catalog_search, catalog_items, search_pages, llm_replies, **kw) -> DataFrame:
    """Six fields per missed (title, listed genre), with ``pending`` and the settling ``source``."""
    return Enrichment(misses, overrides, label_rules, catalog_search, catalog_items, search_pages, llm_replies, **kw).enriched
