"""Subgenre label rules as column expressions.

The rule data arrives as columns: ``allowed`` is the array of labels allowed
for the row's genre (see ``airgrid.operators.labels.with_label_context``).  Everything here is
a native higher-order array expression, evaluated in the JVM per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.functions.text import squash_ws, strip_ws

DRAMA, VARIETY, FILM, NEWS = "드라마", "예능", "영화", "보도"
ANIMATION, DOCUMENTARY, EDUCATION, MUSIC = "애니", "다큐", "교육", "공연/음악"
COMEDY = "코미디"
CRIME_THRILLER = "범죄 스릴러_수사극"

# Drama-only labels a variety row may not carry (whole-string comparison).
DRAMA_ONLY_LABELS = [
    "휴먼", "로맨스", "판타지", "무협", "공포", "복수", "의학", "웹툰_소설 원작", "정치_권력",
    "법정", "청춘", "오피스 드라마", "사극_시대극", "타임슬립", "범죄 스릴러_수사극",
]

# Last-resort keyword groups, tested in this order: (keywords, genre required, label).
FALLBACK_GROUPS = [
    (["키즈", "어린이", "유아", "동요", "TV만화", "아동"], ANIMATION, "키즈"),
    (["교육", "학습", "영어", "수학", "학교", "과학"], VARIETY, "교육예능"),
    (["정보", "생활", "교양", "인문학", "문화", "지식"], VARIETY, "교양"),
]

# Genre hints from web search that overwrite (genre, subgenre).
HINT_GENRES = [("애니", ANIMATION, "키즈"), ("시사/교양", VARIETY, "교양"), ("시사/보도", NEWS, "보도")]

# Final genre folds: genre -> (genre, subgenre).
GENRE_FOLDS = [(DOCUMENTARY, VARIETY, "다큐멘터리"), (ANIMATION, ANIMATION, "키즈"), (EDUCATION, VARIETY, "교육예능")]

def _empty() -> Column:
    return F.array().cast("array<string>")


def split_labels(subgenre: Column) -> Column:
    """Comma-separated labels, each stripped of white space."""
    return F.transform(F.split(F.coalesce(subgenre, F.lit("")), ","), strip_ws)


def keep_allowed(subgenre: Column, allowed: Column) -> Column:
    """Labels allowed for the genre, in order and with repeats, joined by ', '."""
    allowed = F.coalesce(allowed, _empty())
    kept = F.filter(split_labels(subgenre), lambda x: F.array_contains(allowed, x))
    return F.array_join(kept, ", ")


def normalize_for_keywords(c: Column) -> Column:
    """Non-word characters to spaces, lower-case, squash and strip."""
    return squash_ws(F.lower(F.regexp_replace(c, "(?U)[^\\p{L}\\p{Nd}_\\s]", " ")))


def fallback_label(txt: Column, genre: Column) -> Column:
    """First keyword group found in the text decides; a genre mismatch gives ''."""
    out = F.lit("")
    for keywords, need, label in reversed(FALLBACK_GROUPS):
        found = F.lit(False)
        for k in keywords:
            found = found | (F.instr(txt, F.lit(k)) > 0)
        out = F.when(found, F.when(genre == need, F.lit(label)).otherwise(F.lit(""))).otherwise(out)
    return out


def each_label(subgenre: Column, check: Callable[[Column], Column]) -> Column:
    """``check`` applied to every label by itself; those that it blanks are left out."""
    kept = F.filter(F.transform(split_labels(subgenre), check), lambda x: x != "")
    return F.when(subgenre.isNotNull(), F.array_join(kept, ", "))


def drop_forbidden(genre: Column, subgenre: Column, variety_allowed: Column) -> Column:
    """Films lose a subgenre that is wholly a variety label or the crime-thriller label."""
    variety_allowed = F.coalesce(variety_allowed, _empty())
    forbidden = F.array_contains(variety_allowed, subgenre) | (subgenre == CRIME_THRILLER)
    return F.when((genre == FILM) & F.coalesce(forbidden, F.lit(False)), F.lit("")).otherwise(subgenre)


def drop_conflicting(genre: Column, subgenre: Column, drama_allowed: Column) -> Column:
    """Comedy stays; variety loses drama-only labels; drama loses anything not one allowed label."""
    drama_allowed = F.coalesce(drama_allowed, _empty())
    in_drama = F.coalesce(F.array_contains(drama_allowed, subgenre), F.lit(False))
    return (
        F.when(subgenre == COMEDY, subgenre)
        .when((genre == VARIETY) & subgenre.isin(DRAMA_ONLY_LABELS), F.lit(""))
        .when((genre == DRAMA) & ~in_drama, F.lit(""))
        .otherwise(subgenre)
    )


def repair(genre, subgenre, description, hint, allowed, guess, drama_allowed) -> Column:
    """Allowed labels if any; else the keyword ``guess`` if it survives the checks; else the fallback."""
    desc = F.coalesce(description, F.lit(""))
    hint = F.coalesce(hint, F.lit(""))
    allowed = F.coalesce(allowed, _empty())
    tier1 = keep_allowed(subgenre, allowed)
    guess = drop_conflicting(genre, guess, drama_allowed)
    tier3 = fallback_label(F.concat_ws(" ", desc, hint), genre)
    return (
        F.when(tier1 != "", tier1)
        .when(F.coalesce(F.array_contains(allowed, guess), F.lit(False)), guess)
        .otherwise(tier3)
    )


def reclassify(hint: Column, genre: Column, subgenre: Column) -> Column:
    """struct(genre, subgenre) after the web-search hint or a music genre."""
    out = F.when(genre == MUSIC, F.struct(F.lit(VARIETY).alias("genre"), F.lit("음악예능").alias("subgenre")))
    out = out.otherwise(F.struct(genre.alias("genre"), subgenre.alias("subgenre")))
    for h, g, s in reversed(HINT_GENRES):
        out = F.when(hint == h, F.struct(F.lit(g).alias("genre"), F.lit(s).alias("subgenre"))).otherwise(out)
    return out


def fold(genre: Column, subgenre: Column) -> Column:
    """struct(genre, subgenre) after the final documentary/animation/education fold."""
    out = F.struct(genre.alias("genre"), subgenre.alias("subgenre"))
    for src, g, s in reversed(GENRE_FOLDS):
        out = F.when(genre == src, F.struct(F.lit(g).alias("genre"), F.lit(s).alias("subgenre"))).otherwise(out)
    return out
